"""Sources and sinks: round trips through files, topics stood in by folders, and keyed stores."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.sinks import  keyed_store
from eventloom.sources.collections import from_rows, number_sequence


def scratch(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="sources-", dir=root)


def test_sequence_and_collection(spark):
    assert [r.id for r in number_sequence(spark, 1, 10).collect()] == list(range(1, 11))
    df = from_rows(spark, [("a", 1)], "k string, v int")
    assert df.collect()[0].v == 1


def test_hash_sink_is_idempotent_and_last_arrival_wins(spark):
    store = keyed_store.FileStore(scratch(spark))
    sink = keyed_store.HashSink(store, "sensor_temp", F.col("id"), F.col("temperature").cast("string"))
    schema = "seq long, id string, timestamp long, temperature double"
    b0 = spark.createDataFrame([(1, "a", 0, 1.0), (2, "a", 0, 2.0), (3, "b", 0, float("nan"))], schema)
    b1 = spark.createDataFrame([(4, "a", 0, 3.0), (5, "b", 0, 4.0)], schema)
    sink(b0, 0)
    sink(b1, 1)
    sink(b1, 1)  # a retried batch replaces itself
    assert sorted(map(tuple, sink.read(spark).collect())) == [("a", "3.0"), ("b", "4.0")]


def test_ingest_writes_typed_rows_and_quarantine(spark):
    from eventloom.plans.ingest import ingest_sensor_lines, read_quarantine
    lines = spark.createDataFrame([(0, "sensor_1,1,2.5"), (1, "id,timestamp,temperature"), (2, "")],
                                  "msg_offset long, arrival_ts timestamp, value string".replace(
                                      "arrival_ts timestamp, ", ""))
    out = scratch(spark)
    typed = ingest_sensor_lines(spark, lines, out, view_name="ingested")
    assert [tuple(r) for r in typed.collect()] == [(0, "sensor_1", 1, 2.5)]
    assert spark.sql("SELECT count(*) AS n FROM ingested").first().n == 1
    bad = {r.msg_offset: (r.value, r.reason) for r in read_quarantine(spark, out).collect()}
    assert bad == {1: ("id,timestamp,temperature", "bad timestamp"), 2: ("", "empty")}


def test_average_merges_accumulators_of_slices(spark):
    from eventloom.operators import udfs
    df = spark.createDataFrame([("a", 1, 0.1), ("a", 2, 0.2), ("a", 2, None), ("b", 1, float("nan")), ("c", 1, 35.8),
                                ("d", 1, float("inf")), ("d", 2, 1.0), ("e", 1, 1e30), ("e", 2, 0.5), ("e", 3, -1e30)],
                               "id string, day int, temperature double")
    udfs.register_average(spark, "mean_t")
    df.createOrReplaceTempView("mean_src")
    days = "SELECT id, sum(s.total) total, sum(s.rest) rest, sum(s.n) n FROM " \
           "(SELECT id, day, mean_t_state(temperature) s FROM mean_src) GROUP BY id, day"
    found = {r.id: r.m for r in spark.sql(
        f"SELECT id, mean_t(sum(total), sum(rest), sum(n)) AS m FROM ({days}) GROUP BY id").collect()}
    assert found == {r.id: r.avg_temp for r in udfs.average_by_key(df).collect()}
    assert found == {"a": (0.1 + 0.2) / 2, "b": None, "c": 35.8, "d": float("inf"), "e": 0.5 / 3}
