"""Hourly summaries merged from micro-batches equal summaries of all readings at once."""

from collections import defaultdict
from fractions import Fraction

import pytest

from eventloom.operators import rollup
from eventloom.plans import streams
from eventloom.sources.tables import read_table


@pytest.mark.parametrize("rows_per_slice", [None, 9_000])
def test_every_level_weighs_each_reading_equally(spark, sf_odd, rows_per_slice):
    groups = defaultdict(list)
    for r in read_table(spark, sf_odd, "sensor_readings").collect():
        hour = r.timestamp // 3600 * 3600
        for key in (("sensor_hour", r.id, hour), ("sensor", r.id, None), ("hour", None, hour), ("all", None, None)):
            groups[key].append(r.temperature)
    expected = {}
    for key, values in groups.items():
        known = [v for v in values if v is not None and v == v]
        mean = float(sum(map(Fraction, known)) / len(known)) if known else None
        expected[key] = (len(values), mean, min(known, default=None), max(known, default=None))
    rows = streams.sensor_hour_rollup(spark, sf_odd, rows_per_slice).selectExpr("*", "unix_seconds(window_start) AS hour").collect()
    found = {(r.level, r.id, r.hour): (r.readings, r.avg_temperature, r.min_temperature, r.max_temperature) for r in rows}
    assert len(rows) == len(found)
    assert found == expected


def test_no_summaries_give_no_rows(spark):
    rollup.register_mean(spark)
    assert rollup.roll_up(spark.createDataFrame([], rollup.SUMMARY)).count() == 0
