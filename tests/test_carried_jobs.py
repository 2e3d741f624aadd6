"""Stream jobs that carry state from one micro-batch to the next, against plain runs row by row."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_query
from eventloom.operators import lateness, running
from eventloom.plans import sql_text, streams
from eventloom.sources.tables import SENSOR_READINGS, read_table


def top2_by_hand(readings):
    best, log = {}, []
    for seq, id_, _, value in sorted(readings):
        if value is None or value != value:
            continue
        old = best.get(id_, [])
        new = best[id_] = sorted(old + [value], reverse=True)[:2]
        for rank in range(len(new)):
            before = old[rank] if rank < len(old) else None
            if before != new[rank]:
                log += [(seq, False, id_, rank + 1, before)] * (before is not None) + [(seq, True, id_, rank + 1, new[rank])]
    return sorted(log)


def test_top_two_changes_of_the_recorded_run(spark):
    readings = [(1, "a", 0, 20.0), (2, "a", 0, 30.0), (3, "a", 0, 30.0), (4, "a", 0, 25.0), (5, "b", 0, None)]
    found = sorted(map(tuple, running.top2_changes(spark.createDataFrame(readings, SENSOR_READINGS))[0].collect()))
    assert found == [(1, True, "a", 1, 20.0), (2, False, "a", 1, 20.0), (2, True, "a", 1, 30.0), (2, True, "a", 2, 20.0),
                     (3, False, "a", 2, 20.0), (3, True, "a", 2, 30.0)]


def test_top_two_changelog_equals_a_plain_run(spark, sf_odd):
    readings = [tuple(r) for r in read_table(spark, sf_odd, "sensor_readings").collect()]
    assert sorted(map(tuple, streams.top2_changelog(spark, sf_odd, 12_000).collect())) == top2_by_hand(readings)


@pytest.mark.parametrize("rows_per_slice", [None, 7_000])
def test_firings_do_not_depend_on_the_cut(spark, sf_odd, rows_per_slice):
    found = streams.stream_allowed_lateness(spark, sf_odd, rows_per_slice)
    assert_same_rows(found, duck_query(sf_odd, sql_text("allowed_lateness_updates")))


def test_firings_and_expired_readings_cut_anywhere(spark):
    rng, clock, readings = random.Random(8), 1000, []
    for seq in range(60):
        clock += rng.choice([0, 1, 9, 30])
        readings.append((seq, rng.choice("ab"), clock - rng.choice([0, 0, 5, 40, 100]), rng.choice([1.5, 2.5, None, float("nan")])))
    table = spark.createDataFrame(readings, SENSOR_READINGS).cache()
    expected = sorted(map(tuple, lateness.allowed_lateness_firings(table).collect()), key=str)
    held, found, expired = spark.createDataFrame([], lateness.WINDOW_STATE), [], []
    for low, high in ((0, 1), (1, 23), (23, 40), (40, 60)):
        fired, after, late = lateness.next_firings(table.where(F.col("seq").between(low, high - 1)), held)
        found += fired.collect()
        expired += [r.seq for r in late.collect()]
        held = spark.createDataFrame(after.collect(), lateness.WINDOW_STATE)
    found += lateness.last_firings(held).collect()
    assert sorted(map(tuple, found), key=str) == expected
    assert sorted(expired) == sorted(r.seq for r in lateness.late_side_output(table).collect()) != []


def alerts_by_hand(lines):
    """Both kinds of alert, a line at a time; ``lines`` has (offset, id, arrival in seconds, temperature)."""
    last, timers, found = {}, {}, []
    for offset, id_, at, value in lines:
        timer = timers.get(id_)
        if timer and timer[3] <= at:
            found.append(("rise", *timers.pop(id_)))
        if id_ in last and abs(value - last[id_]) > 10:
            found.append(("jump", offset, id_, value, at))
        before = last.get(id_, 0.0)
        if value > before and id_ not in timers:
            timers[id_] = (offset, id_, value, at + 10)
        elif value < before:
            timers.pop(id_, None)
        last[id_] = value
    return sorted(found + [("rise", *timer) for timer in timers.values()])
