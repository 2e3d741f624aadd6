"""Declared schemas of the stored event tables and readers that use them.

Schemas are fixed and never inferred: every reader passes a ``StructType``.
Timestamps are Spark ``TIMESTAMP`` (UTC instants).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TAXI_RIDES = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
])

TAXI_FARES = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("tip", T.FloatType()),
    T.StructField("tolls", T.FloatType()),
    T.StructField("total_fare", T.FloatType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TIMED_WORDS = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.StringType()),
])

GEO_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

# Typed reading as produced by the line parser (message offset instead of seq).
PARSED_READING = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": SENSOR_LINES,
    "taxi_rides": TAXI_RIDES,
    "taxi_fares": TAXI_FARES,
    "text_lines": TEXT_LINES,
    "timed_words": TIMED_WORDS,
    "geo_points": GEO_POINTS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream_table(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a stream (new files under its path are picked up)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    path = table_path(base_dir, name)
    if os.path.isfile(path):
        # A single-file table: watch its folder, restricted to that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
