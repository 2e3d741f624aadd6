"""Operator tests on small hand-built inputs: recorded sensor runs, edge cases of every rule."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.functions.hashing import jvm_string_hash, scaled_hash
from eventloom.operators import ( keyed, lateness, state, udfs)
from eventloom.sources.tables import SENSOR_READINGS

BASE = 1547718000  # epoch offset of the recorded sensor run


def readings(spark, rows):
    """rows: (seq, id, time offset, temperature)."""
    return spark.createDataFrame([(s, i, BASE + t, v) for s, i, t, v in rows], SENSOR_READINGS)


# The 17 readings of the recorded late-data run, in arrival order.
RECORDED = [
    (1, "sensor_1", 199, 35.8), (2, "sensor_6", 201, 15.4), (3, "sensor_7", 202, 6.7),
    (4, "sensor_10", 205, 38.1), (5, "sensor_1", 206, 32.0), (6, "sensor_1", 208, 36.2),
    (7, "sensor_1", 210, 29.7), (8, "sensor_1", 213, 30.9), (9, "sensor_1", 212, 28.1),
    (10, "sensor_1", 225, 29.0), (11, "sensor_1", 228, 32.3), (12, "sensor_1", 213, 19.5),
    (13, "sensor_1", 215, 27.6), (14, "sensor_1", 285, 28.0), (15, "sensor_1", 218, 24.4),
    (16, "sensor_1", 288, 30.0), (17, "sensor_1", 219, 23.0),
]


def test_recorded_late_data_run(spark):
    df = readings(spark, RECORDED)
    fired = lateness.allowed_lateness_firings(df, 15, 3, 60)
    got = sorted((r.id, r.window_start.timestamp() - BASE, r.fired_by, r.min_temperature,
                  r.last_timestamp - BASE) for r in fired.collect())
    expected = sorted([
        ("sensor_1", 195, 8, 32.0, 208), ("sensor_6", 195, 8, 15.4, 201), ("sensor_7", 195, 8, 6.7, 202),
        ("sensor_10", 195, 8, 38.1, 205),
        ("sensor_1", 210, 11, 28.1, 212), ("sensor_1", 210, 12, 19.5, 213), ("sensor_1", 210, 13, 19.5, 215),
        ("sensor_1", 225, 14, 29.0, 228), ("sensor_1", 210, 15, 19.5, 218),
        ("sensor_1", 285, 0, 28.0, 288),
    ])
    assert got == expected
    late = lateness.late_side_output(df, 15, 3, 60).collect()
    assert [(r.seq, r.temperature) for r in late] == [(17, 23.0)]


def test_watermark_per_row(spark):
    wm = lateness.watermark_per_row(readings(spark, RECORDED), 3, chunk_width=4).orderBy("seq").collect()
    assert [int(r.watermark.timestamp()) - BASE for r in wm] == [
        196, 198, 199, 202, 203, 205, 207, 210, 210, 222, 225, 225, 225, 282, 282, 285, 285]


SAMPLE = RECORDED[:8]


def rising_brute_force(rows, interval=10):
    """The rising-alert rule applied row by row (rows: seq, id, timestamp, temperature)."""
    out = []
    by_id = {}
    for r in rows:
        if r[3] is None or r[3] != r[3]:
            continue
        by_id.setdefault(r[1], []).append(r)
    for key, rs in by_id.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        prev, timer = 0.0, None
        for seq, _, ts, t in rs:
            if timer is not None and timer + interval <= ts:
                out.append((key, timer))
                timer = None
            if t > prev and timer is None:
                timer = ts
            elif t < prev:
                timer = None
            prev = t
        if timer is not None:
            out.append((key, timer))
    return sorted(out)


# --- chunked scans give the same result as one chunk ------------------------------

def random_readings(spark, n=3000, seed=3):
    import random
    rnd = random.Random(seed)
    rows, t = [], 0
    for seq in range(1, n + 1):
        t += rnd.choice([0, 0, 1, 2, 7, 15])
        key = "sensor_1" if rnd.random() < 0.35 else f"sensor_{rnd.randint(2, 9)}"
        temp = None if rnd.random() < 0.02 else (float("nan") if rnd.random() < 0.01 else round(rnd.uniform(-5, 40), 1))
        rows.append((seq, key, BASE + t, temp))
    return spark.createDataFrame(rows, SENSOR_READINGS)


def same(a, b):
    ra = sorted(map(lambda r: tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r), a.collect()),
                key=repr)
    rb = sorted(map(lambda r: tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r), b.collect()),
                key=repr)
    assert ra == rb


# --- scalar functions ---------------------------------------------------------------

def test_jvm_hash_values(spark):
    df = spark.createDataFrame([("sensor_1",), ("sensor_6",), ("sensor_7",), ("sensor_10",), ("",), ("é🙂",)],
                               "id string")
    native = [r.h for r in df.select(scaled_hash("id", 23).alias("h")).collect()]
    assert native[:4] == [-1036134876, -1036134761, -1036134738, -2055108980]
    python = [udfs.jvm_hash_scaled_py(s, 23) for s in ["sensor_1", "sensor_6", "sensor_7", "sensor_10", "", "é🙂"]]
    assert native == python
    assert [r.h for r in df.select(udfs.hash_udf(23)("id").alias("h")).collect()] == python
    udfs.register_hash_function(spark, "hash_code_t", 23)
    df.createOrReplaceTempView("hash_ids")
    assert [r.h for r in spark.sql("SELECT hash_code_t(id) AS h FROM hash_ids").collect()] == python
    # the plain JVM String.hashCode of "a" is 97
    assert spark.range(1).select(jvm_string_hash(F.lit("a")).alias("h")).first().h == 97


def test_split_pieces_native_and_udtf(spark):
    df = spark.createDataFrame([(1, "sensor_10"), (2, "a__b_"), (3, "_"), (4, "x🙂_y")], "seq long, id string")
    native = sorted(tuple(r) for r in udfs.split_pieces(df).collect())
    assert (1, "sensor_10", 1, "sensor", 6) in native and (1, "sensor_10", 2, "10", 2) in native
    assert [r for r in native if r[0] == 2] == [(2, "a__b_", 1, "a", 1), (2, "a__b_", 2, "", 0),
                                               (2, "a__b_", 3, "b", 1)]
    assert not [r for r in native if r[0] == 3]
    assert (4, "x🙂_y", 1, "x🙂", 3) in native
    python = sorted(tuple(r) for r in udfs.split_pieces_sql(spark, df, "split_src").collect())
    assert python == native


# --- taxi rules ----------------------------------------------------------------------

def ride(spark, rid, start_min, end_min=None, is_start=True):
    import datetime as dt
    t0 = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    start = t0 + dt.timedelta(minutes=start_min)
    end = t0 + dt.timedelta(minutes=end_min) if end_min is not None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (rid, is_start, start, end, -73.9, 40.7, -73.95, 40.75, 1, 10, 100 + rid)


def test_exact_sum_is_the_correctly_rounded_binary_sum(spark):
    import random
    from eventloom.functions.numbers import exact_avg, exact_sum
    rnd = random.Random(5)
    groups = {g: [round(rnd.uniform(-50, 50), rnd.choice([1, 2, 7])) for _ in range(rnd.randint(1, 40))]
              for g in range(60)}
    groups[60] = [0.1, 0.2, -0.3]          # decimal texts cancel, binary values do not
    groups[61] = [1e16, 1.0, -1e16]         # a naive double sum loses the 1.0
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [(62, None), (62, float("nan"))]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.s, r.a) for r in df.groupBy("g").agg(exact_sum("v").alias("s"), exact_avg("v").alias("a")).collect()}
    from fractions import Fraction
    for g, vs in groups.items():
        assert got[g][0] == math.fsum(vs), g
        assert got[g][1] == float(sum(map(Fraction, vs)) / len(vs)), g
    assert got[62] == (None, None)
    assert got[60][0] == math.fsum([0.1, 0.2, -0.3]) != 0.0
    assert got[61][0] == 1.0


def test_chunks_are_spread_by_their_rows(spark):
    df = spark.range(1000).selectExpr("'a' AS id", "id DIV 10 AS _chunk")
    spread = keyed.spread_chunks(df, "id", rows=50)
    tasks = spread.groupBy(F.spark_partition_id().alias("task"), "_chunk").count()
    assert spread.rdd.getNumPartitions() == 20 and tasks.count() == 100
    assert keyed.spread_chunks(df, "id") is df
