"""Jobs whose result SQL cannot state, checked against native forms and brute force on the tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from eventloom.functions.hashing import scaled_hash
from eventloom.plans import sensors, taxi
from eventloom.sources.tables import read_table

from test_geo import crossed_cells_exact
from test_operators import rising_brute_force


def test_scalar_hash_job_equals_native_form(spark, sf_mid):
    job = {r.seq: r.hash for r in sensors.udf_scalar_hash(spark, sf_mid).collect()}
    native = {r.seq: r.h for r in read_table(spark, sf_mid, "sensor_readings")
              .select("seq", scaled_hash("id", 23).alias("h")).collect()}
    assert job == native


def test_rising_alert_job_equals_brute_force(spark, sf_odd):
    rows = [tuple(r) for r in read_table(spark, sf_odd, "sensor_readings").collect()]
    got = sorted((r.id, int(r.armed_at.timestamp())) for r in sensors.rising_alert(spark, sf_odd).collect())
    assert got == rising_brute_force(rows)


def test_route_traffic_job_equals_brute_force(spark, sf_small):
    rides = read_table(spark, sf_small, "taxi_rides")
    from eventloom.functions import geo
    cells = (rides.where(F.col("is_start") & geo.on_grid("start_lon", "start_lat") & geo.on_grid("end_lon", "end_lat"))
             .select(geo.grid_x("start_lon").alias("xs"), geo.grid_y("start_lat").alias("ys"),
                     geo.grid_x("end_lon").alias("xe"), geo.grid_y("end_lat").alias("ye")).collect())
    expected = Counter()
    for r in cells:
        for x, y in crossed_cells_exact(r.xs, r.ys, r.xe, r.ye):
            expected[x + 250 * y] += 1
    got = {r.cell: r.n for r in taxi.route_cell_traffic(spark, sf_small).collect()}
    assert got == dict(expected)


def test_processing_time_is_within_the_run(spark, sf_small):
    before = dt.datetime.now(dt.timezone.utc)
    rows = sensors.processing_time_column(spark, sf_small).collect()
    after = dt.datetime.now(dt.timezone.utc)
    assert len(rows) == read_table(spark, sf_small, "sensor_readings").count()
    for r in rows:
        t = r.proc_time.replace(tzinfo=dt.timezone.utc) if r.proc_time.tzinfo is None else r.proc_time
        assert before - dt.timedelta(seconds=1) <= t <= after + dt.timedelta(seconds=1)


def test_lifecycle_opens_once_and_closes_after_last_batch_and_on_failure():
    import pandas as pd
    import pytest
    from eventloom.operators import udfs

    events = []

    class Recording(udfs.LabelResource):
        def open(self):
            events.append("open")
            super().open()

        def close(self):
            events.append("close")
            super().close()

    batches = [pd.DataFrame({"seq": [1, 2], "id": ["a", "b"]}), pd.DataFrame({"seq": [3], "id": ["c"]})]
    out = list(udfs.label_batches(iter(batches), Recording("temperature")))
    assert events == ["open", "close"]
    assert [list(b["label"]) for b in out] == [["atemperature", "btemperature"], ["ctemperature"]]

    def failing():
        yield batches[0]
        raise ValueError("made-up task failure for the test")

    events.clear()
    with pytest.raises(ValueError):
        list(udfs.label_batches(failing(), Recording("temperature")))
    assert events == ["open", "close"]


def test_rich_map_job_labels_every_reading(spark, sf_small):
    out = sensors.rich_map_lifecycle(spark, sf_small)
    assert out.count() == read_table(spark, sf_small, "sensor_readings").count()
    assert out.where(~F.col("label").endswith("temperature")).count() == 0
