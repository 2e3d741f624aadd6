"""Event-time jobs over files whose rows and files are in no order, a file per micro-batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import  spark_rows
from eventloom.operators import ordering, state
from eventloom.sources.tables import read_table


@pytest.fixture(scope="module")
def shuffled_tables(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="unsorted-", dir=spark.conf.get("spark.checkpoint.dir", None))
    for name in ("taxi_fares", "taxi_rides"):
        table = read_table(spark, sf_small, name)
        table.repartition(3, F.xxhash64(*table.columns)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_event_log_with_a_crowded_instant(spark, sf_small):
    rides = read_table(spark, sf_small, "taxi_rides").withColumn("start_time", F.date_trunc("hour", "start_time"))
    small, whole = ordering.order_event_log(rides, 5), ordering.order_event_log(rides)
    columns = ["event_order", "ride_id", "is_start", "event_time"]
    assert sorted(map(str, spark_rows(small.select(columns)))) == sorted(map(str, spark_rows(whole.select(columns))))
