"""Taxi and word jobs on a few rows, made up for the tests, with results worked out by hand."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventloom.operators import geo, lateness, udfs
from eventloom.plans import taxi, words
from eventloom.sources.tables import SCHEMAS

PICKUP, OUTSIDE = (-74.0, 40.7495), (-75.0, 40.0)
CELL = 35 + 250 * 200  # column floor(0.05 / 0.0014), row floor(0.2505 / 0.00125)

RIDES = [
    # ride, start?, start, end, place
    (1, True, "10:00", "10:00", PICKUP), (1, True, "10:00", "10:00", PICKUP), (1, False, "10:00", "10:30", PICKUP),
    (2, True, "10:10", "10:10", PICKUP), (2, False, "10:10", "13:00", PICKUP),
    (3, True, "11:00", "11:00", OUTSIDE),
]
FARES = [(1, "10:00", "CARD", 2.5), (2, "10:10", " cash ", None), (9, "10:59", "", 1.0)]


def stored(spark, folder, name, rows):
    schema = SCHEMAS[name]
    texts = spark.createDataFrame([tuple(None if v is None else str(v) for v in row) for row in rows],
                                  ", ".join(f"{f.name} string" for f in schema))
    texts.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="small-", dir=spark.conf.get("spark.checkpoint.dir"))
    day = "2020-01-01 "
    stored(spark, folder, "taxi_rides", [(r, s, day + a, day + b, *at, *at, 1, 100 + r, 200 + r)
                                         for r, s, a, b, at in RIDES])
    stored(spark, folder, "taxi_fares", [(r, 100 + r, 200 + r, day + t, kind, tip, 0.0, 10.0)
                                         for r, t, kind, tip in FARES])
    return folder


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def hour(name="window_start"):
    return F.date_format(name, "HH:mm")


def test_enrichment_pairs_each_start_once(spark, tables):
    assert found(taxi.rides_fares_enrichment(spark, tables), "ride_id", "tip") == [(1, 2.5), (2, None)]


def test_cleansing_keeps_events_inside_the_area(spark, tables):
    assert found(taxi.ride_cleansing(spark, tables), "ride_id") == [(1,), (1,), (1,), (2,), (2,)]


def test_cells(spark, tables):
    assert found(taxi.grid_cell_density(spark, tables), "cell", "n") == [(CELL, 3)]
    assert found(taxi.tips_by_pickup_cell(spark, tables), "cell", "rides", "tips") == [(CELL, 2, 2.5)]
    assert found(taxi.long_rides_by_cell(spark, tables), "cell", "alerts") == [(CELL, 1)]


def test_hourly_reports(spark, tables):
    assert found(taxi.rides_per_hour(spark, tables), hour(), "rides") == [("10:00", 2), ("11:00", 1)]
    assert found(taxi.payment_type_summary(spark, tables), hour(), "payment", "fares", "tips", "mean_tip") == [
        ("10:00", "CARD", 1, 2.5, 2.5), ("10:00", "CASH", 1, 0.0, None), ("10:00", "UNKNOWN", 1, 1.0, 1.0)]


def test_late_words_are_not_counted(spark):
    lines = spark.createDataFrame(enumerate(["1000 a", "4999 a", "5000 b", "2000 a", "x y", "7000", "9999 b c"]),
                                  "msg_offset long, value string")
    counts = lateness.tumbling_word_count(lines)
    assert found(counts, "word", F.unix_millis("window_start"), "n") == [("a", 0, 2), ("b", 5000, 2)]


def test_headings_of_rides_in_each_direction(spark):
    x, y = PICKUP
    ends = {"still": (x, y), "west": (x - 0.1, y), "east": (x + 0.1, y), "north": (x, y + 0.1), "south": (x, y - 0.1)}
    rides = spark.createDataFrame([(k, True, x, y, *end) for k, end in enumerate(ends.values())],
                                  "ride_id long, is_start boolean, start_lon float, start_lat float, end_lon float, end_lat float")
    # The cosine of the latitude, taken as radians, is negative here, which mirrors east and west.
    assert [tuple(r) for r in geo.ride_heading_histogram(rides).orderBy("angle").collect()] == [(89, 1), (179, 2), (269, 1), (359, 1)]


def test_table_aggregate_ranks_two_values_over_slices(spark):
    wide = 1 << 21  # rows this far apart are aggregated in different slices
    rows = [("a", 1, 3.0), ("a", 2, float("nan")), ("a", wide, 5.0), ("a", 2 * wide, 4.0), ("b", 1, 1.0), ("b", 2, 1.0), ("c", 1, None)]
    readings = spark.createDataFrame(rows, "id string, seq long, temperature double")
    assert found(udfs.top2_table_aggregate(readings), "id", "rank", "temperature") == [
        ("a", 1, 5.0), ("a", 2, 4.0), ("b", 1, 1.0), ("b", 2, 1.0)]


def test_an_empty_table_gives_an_empty_word_index(spark):
    folder = tempfile.mkdtemp(prefix="empty-", dir=spark.conf.get("spark.checkpoint.dir"))
    stored(spark, folder, "text_lines", [])
    assert words.word_search_index(spark, folder).count() == 0
