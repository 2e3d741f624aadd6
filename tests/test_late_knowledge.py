"""Arrival estimates and first deliveries do not depend on how the stream is cut."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_query
from eventloom.operators import arrivals
from eventloom.plans import sql_text, streams, taxi
from eventloom.sources import replay
from eventloom.sources.tables import SENSOR_READINGS, TAXI_RIDES, read_table
from eventloom.streaming import first_deliveries
from eventloom.streaming.first_deliveries import FirstDeliveries


def test_estimates_from_unsorted_files(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="unsorted-", dir=spark.conf.get("spark.checkpoint.dir", None))
    rides = read_table(spark, sf_small, "taxi_rides")
    rides.repartition(3, F.xxhash64(*rides.columns)).write.parquet(os.path.join(folder, "taxi_rides.parquet"))
    assert_same_rows(taxi.arrival_estimates(spark, folder, files_per_batch=1), duck_query(sf_small, sql_text("arrival_estimates")))


def test_no_rides_give_no_estimates(spark):
    due, after = arrivals.next_estimates(spark.createDataFrame([], TAXI_RIDES), spark.createDataFrame([], arrivals.STATE), 1)
    assert due.count() == after.count() == arrivals.last_estimates(after).count() == 0


def test_first_deliveries_and_their_repeats(spark):
    nan = float("nan")
    readings = [(1, "a", 10, 0.0), (2, "a", 10, -0.0), (3, "a", 10, None), (4, "a", 10, nan), (5, "A", 10, 0.0),
                (6, "a", 10, nan), (7, "a", 10, None), (8, "a", 10, 0.5), (9, "a", 99_999_999, 0.0), (10, "a", 10, 0.0)]
    for cuts in ([0, 10], [0, 1, 4, 4, 7, 10]):
        sink = FirstDeliveries(tempfile.mkdtemp(prefix="first-", dir=spark.conf.get("spark.checkpoint.dir", None)))
        for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
            for _attempt in range(2):
                sink(spark.createDataFrame(readings[low:high], SENSOR_READINGS), k)
        assert sorted(r.seq for r in sink.read(spark).collect()) == [1, 3, 4, 5, 8, 9]
        assert sorted(map(tuple, sink.read_repeats(spark).collect())) == [(2, 1), (6, 4), (7, 3), (10, 1)]


def test_first_deliveries_in_many_slices(spark, sf_odd):
    assert_same_rows(streams.deduplicated_readings(spark, sf_odd, 7_000), duck_query(sf_odd, sql_text("deduplicated_readings")))


def test_only_deliveries_of_the_same_times_are_compared(spark):
    sink = FirstDeliveries(tempfile.mkdtemp(prefix="first-", dir=spark.conf.get("spark.checkpoint.dir", None)))
    sink(spark.createDataFrame([(n, "a", n, 1.0) for n in range(100)], SENSOR_READINGS), 0)
    times = spark.createDataFrame([(7,), (500,)], "timestamp long")
    assert [r.seq for r in sink._seen(spark, 1, [0], times).collect()] == [7]
    sink(spark.createDataFrame([(100, "a", 7, 1.0), (101, "a", 500, 1.0)], SENSOR_READINGS), 1)
    assert sink.read(spark).count() == 101 and [tuple(r) for r in sink.read_repeats(spark).collect()] == [(100, 7)]


@pytest.mark.parametrize("sent", [first_deliveries.SENT_READINGS, 0])
def test_a_micro_batch_is_read_at_most_three_times(spark, monkeypatch, sent):
    monkeypatch.setattr(first_deliveries, "SENT_READINGS", sent)
    reads = spark.sparkContext.accumulator(0)
    # Neighbouring doubles are different readings; one without an id is kept once per micro-batch and not logged.
    readings = [(0, "a", 5, 0.1), (1, "a", 5, math.nextafter(0.1, 1)), (2, "a", 5, 0.1), (3, None, 5, 1.0), (4, None, 5, 1.0),
                (5, "a", 5, 0.1), (6, "b", 5, 0.1), (7, "b", 5, 0.1), (8, "b", 5, 0.1), (9, None, 5, 1.0)]

    def read(reading):
        reads.add(1)
        return reading

    sink = FirstDeliveries(tempfile.mkdtemp(prefix="first-", dir=spark.conf.get("spark.checkpoint.dir", None)))
    for k, rows in enumerate((readings[:5], readings[5:])):
        sink(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(read), SENSOR_READINGS), k)
    assert reads.value <= 2 * 5 + 3 * 5
    assert sorted(r.seq for r in sink.read(spark).collect()) == [0, 1, 3, 6, 9]
    assert sorted(map(tuple, sink.read_repeats(spark).collect())) == [(2, 0), (5, 0), (7, 6), (8, 6)]


def test_a_larger_table_has_larger_slices_not_more(spark, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_SLICE", 10)
    readings = spark.createDataFrame([(n, "a", n, 1.0) for n in range(1000)], SENSOR_READINGS)
    slices = []
    folder = os.path.join(tempfile.mkdtemp(prefix="slices-", dir=spark.conf.get("spark.checkpoint.dir", None)), "source")
    job = replay.Replay(spark, readings, folder, "seq", SENSOR_READINGS)
    job.run_by_slice(lambda: slices.append(job.slice))
    assert slices == list(range(replay.MOST_SLICES)) and spark.read.parquet(folder).count() == 1000
