"""Streaming forms of the keyed operators equal their batch forms.

The odd readings (nulls, NaN, repeated deliveries, a hot sensor) are replayed
in arrival-ordered slices, with a stop and a restart from the checkpoint
after each.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventloom.operators import running
from eventloom.sources.replay import Replay
from eventloom.sources.tables import SCHEMAS, read_table
from eventloom.streaming import stateful
from eventloom.streaming.runner import run_available


def run_stream(spark, readings, build, rows_per_slice=2000):
    work = tempfile.mkdtemp(prefix="stream-forms-", dir=spark.conf.get("spark.checkpoint.dir"))
    rp = Replay(spark, readings, os.path.join(work, "src"), "seq", SCHEMAS["sensor_readings"],
                rows_per_slice=rows_per_slice)
    out = os.path.join(work, "out")

    def start():
        run_available(build(rp.stream()).writeStream.format("parquet").option("path", out)
                      .option("checkpointLocation", os.path.join(work, "ckpt")).outputMode("append"))
    rp.run_by_slice(start)
    return spark.read.parquet(out)


def rows(df, cols):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
                   for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def odd_readings(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "sensor_readings").where(F.col("seq") <= 6000)


def run_carried(spark, df, order, schema, sink, build=lambda s: s):
    """Replay ``df`` in slices through a carried-state sink, repeating the last micro-batch as a retry would."""
    work = tempfile.mkdtemp(prefix="carried-", dir=spark.conf.get("spark.checkpoint.dir"))
    held, last = sink(os.path.join(work, "state")), []

    def write(batch, batch_id):
        held(batch, batch_id)
        last[:] = [batch_id]
        held(batch, batch_id)
    rp = Replay(spark, df, os.path.join(work, "src"), order, schema, rows_per_slice=2000)
    rp.run_by_slice(lambda: run_available(build(rp.stream()).writeStream.foreachBatch(write)
                                          .option("checkpointLocation", os.path.join(work, "ckpt"))))
    assert last[0] >= 2
    return held.read(spark)


def run_event_time_stream(spark, readings, build, name):
    """Replay with a stop and restart, then one far-future reading so every timer passes."""
    work = tempfile.mkdtemp(prefix=f"stream-{name}-", dir=spark.conf.get("spark.checkpoint.dir"))
    # end of input: one reading far in the future (made up for the test) lets the watermark pass every row
    end = spark.createDataFrame([(6001, "~end", 7258118400, None)], SCHEMAS["sensor_readings"])
    rp = Replay(spark, readings.unionByName(end), os.path.join(work, "src"), "seq", SCHEMAS["sensor_readings"],
                rows_per_slice=2000)
    out = os.path.join(work, "out")
    rp.run_by_slice(lambda: run_available(build(rp.stream()).writeStream.format("parquet").option("path", out)
                                          .option("checkpointLocation", os.path.join(work, "ckpt")).outputMode("append")))
    return spark.read.parquet(out).where(F.col("id") != "~end")


def test_over_rows_stream_equals_batch(spark, odd_readings):
    from eventloom.operators import state
    streamed = run_event_time_stream(spark, odd_readings, lambda s: stateful.over_rows_count_avg(s, 2, "2 hours"),
                                     "over-rows")
    batch = state.over_rows_count_avg(odd_readings)
    assert rows(streamed, batch.columns) == rows(batch, batch.columns)


def test_state_profile_stream_equals_batch(spark, odd_readings):
    from eventloom.operators import state
    from eventloom.sinks.keyed_store import FileStore
    work = tempfile.mkdtemp(prefix="stream-profile-", dir=spark.conf.get("spark.checkpoint.dir"))
    rp = Replay(spark, odd_readings, os.path.join(work, "src"), "seq", SCHEMAS["sensor_readings"], rows_per_slice=2000)
    store = FileStore(os.path.join(work, "store"))

    def start():
        run_available(stateful.keyed_state_profile(rp.stream()).withColumn("order", F.lit(0))
                      .writeStream.outputMode("update").foreachBatch(store.write_batch)
                      .option("checkpointLocation", os.path.join(work, "ckpt")))
    rp.run_by_slice(start)
    streamed = store.read_latest(spark, "id", "order").drop("order")
    batch = state.keyed_state_profile(odd_readings)
    assert rows(streamed, batch.columns) == rows(batch, batch.columns)


def test_followup_timers_stream_equals_batch(spark, odd_readings):
    from eventloom.operators import state
    streamed = run_event_time_stream(spark, odd_readings, lambda s: stateful.followup_timers(s, 60), "followup")
    batch = state.event_time_followups(odd_readings, 60)
    assert rows(streamed, batch.columns) == rows(batch, batch.columns)


def test_result_does_not_depend_on_the_number_of_slices(spark, odd_readings):
    two, many = (rows(run_stream(spark, odd_readings, stateful.changelog, n), running.retract_changelog(odd_readings).columns)
                 for n in (1_000_000, 300))
    assert two == many
