"""Sorted exports with explicit positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.operators import keyed


def ride_event_time(rides: DataFrame) -> DataFrame:
    """Event time of a ride event: start time for START rows, end time for END rows."""
    return rides.withColumn("event_time", F.when(F.col("is_start"), F.col("start_time"))
                            .otherwise(F.col("end_time")))


def order_event_log(rides: DataFrame, bucket_rows: int = keyed.CHUNK_ROWS) -> DataFrame:
    """Ride events numbered by (event time, START before END, ride id).

    Positions are assigned per event-time bucket and offset by the sizes of the
    earlier buckets, so the sort is spread over many tasks.  The fullest second
    tells how many seconds fit into a bucket of ``bucket_rows`` rows; if it holds
    more by itself, buckets are ranges of ride ids within one instant.
    """
    d = ride_event_time(rides)
    order = [F.col("event_time"), F.col("is_start").desc(), F.col("ride_id"), F.col("taxi_id"),
             F.col("driver_id")]
    fullest = keyed.fullest_second(d, [], F.unix_seconds("event_time"))
    if fullest <= bucket_rows:
        bucket = F.floor(F.unix_seconds("event_time") / F.lit(bucket_rows // fullest))
    else:
        bucket = F.when(F.col("event_time").isNotNull(), F.struct(
            "event_time", (~F.col("is_start")).alias("is_end"), keyed.seq_chunk("ride_id", bucket_rows).alias("part")))
    numbered = keyed.global_positions(d, order, bucket, "event_order")
    return numbered.select("event_order", "ride_id", "is_start", "event_time", "taxi_id", "driver_id")
