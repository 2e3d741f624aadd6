"""Geometry jobs checked against exact brute force."""

import os
import random
from fractions import Fraction

from pyspark.sql import functions as F

from eventloom.operators import geo as geo_ops
from eventloom.operators import ordering
from eventloom.sources.tables import read_table


def crossed_cells_exact(xs, ys, xe, ye):
    """Cells whose open square meets the segment between the two cell centres (exact rationals)."""
    ax, ay = Fraction(2 * xs + 1, 2), Fraction(2 * ys + 1, 2)
    bx, by = Fraction(2 * xe + 1, 2), Fraction(2 * ye + 1, 2)
    out = set()
    for x in range(min(xs, xe), max(xs, xe) + 1):
        for y in range(min(ys, ye), max(ys, ye) + 1):
            lo, hi = Fraction(-10**9), Fraction(10**9)
            ok = True
            for a, d, c in ((ax, bx - ax, x), (ay, by - ay, y)):
                if d == 0:
                    ok = ok and c < a < c + 1
                else:
                    t1, t2 = (c - a) / d, (c + 1 - a) / d
                    lo, hi = max(lo, min(t1, t2)), min(hi, max(t1, t2))
            if ok and lo < hi and lo < 1 and hi > 0:
                out.add((x, y))
    return out


def test_route_cells_match_exact_geometry(spark):
    rnd = random.Random(11)
    segs = [(0, 1, 1, 0), (0, 0, 3, 3), (5, 5, 5, 9), (2, 7, 9, 7), (0, 0, 0, 0), (3, 1, 0, 2)]
    segs += [(rnd.randint(0, 30), rnd.randint(0, 30), rnd.randint(0, 30), rnd.randint(0, 30)) for _ in range(200)]
    df = spark.createDataFrame([(i, *s) for i, s in enumerate(segs)], "seg long, xs long, ys long, xe long, ye long")
    got = {}
    for r in geo_ops.route_cells(df).collect():
        got.setdefault(r.seg, []).append((r.x, r.y))
    for i, (xs, ys, xe, ye) in enumerate(segs):
        cells = got.get(i, [])
        assert len(cells) == len(set(cells))
        assert set(cells) == crossed_cells_exact(xs, ys, xe, ye), (xs, ys, xe, ye)


def test_near_point_bands_equal_all_pairs(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rides = read_table(spark, base, "taxi_rides")
    points = read_table(spark, base, "geo_points")
    banded = geo_ops.rides_near_points(rides, points, 1.0)
    pos = rides.select("ride_id", "is_start",
                       F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon")).alias("r_lon"),
                       F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat")).alias("r_lat"))
    from eventloom.functions.geo import euclidean_distance
    pairs = (pos.crossJoin(points.select("point_id", F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat")))
             .withColumn("distance", euclidean_distance("p_lon", "p_lat", "r_lon", "r_lat"))
             .where(~F.isnan("distance") & (F.col("distance") < 1.0))
             .select("ride_id", "is_start", "point_id", "distance"))
    assert sorted(map(tuple, banded.collect())) == sorted(map(tuple, pairs.collect()))


def test_event_log_positions_do_not_depend_on_bucket_width(spark, data_root):
    rides = read_table(spark, os.path.join(data_root, "odd"), "taxi_rides")
    a = ordering.order_event_log(rides, 3600).orderBy("event_order").collect()
    b = ordering.order_event_log(rides, 60).orderBy("event_order").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert [r.event_order for r in a] == list(range(1, len(a) + 1))
