"""Ingest jobs: raw sensor lines to a typed readings table plus a quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import parsing
from eventloom.session import new_work_dir
from eventloom.sources.tables import PARSED_READING, read_table


def ingest_sensor_lines(spark: SparkSession, lines: DataFrame, out_dir: str,
                        view_name: str = "readings") -> DataFrame:
    """Parse ``lines``; write valid rows to ``out_dir/readings`` and invalid ones
    (offset, value, reason) to ``out_dir/quarantine``; register the typed table
    as ``view_name`` and return it."""
    # One pass over the input writes both outputs, as two partitions of one dataset.
    parsed = parsing.parse_lines(lines)
    rows = parsed.select(
        "msg_offset", F.col("p.id").alias("id"), F.col("p.timestamp").alias("timestamp"),
        F.col("p.temperature").alias("temperature"),
        F.when(F.col("p.reason").isNotNull(), F.col("value")).alias("value"),
        F.col("p.reason").alias("reason"),
        F.when(F.col("p.reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"))
    rows.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    typed = spark.read.schema(PARSED_READING).parquet(os.path.join(out_dir, "status=valid"))
    typed.createOrReplaceTempView(view_name)
    return typed


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Invalid lines of an ingest run: offset, raw value and reason."""
    return spark.read.parquet(os.path.join(out_dir, "status=quarantine")).select("msg_offset", "value", "reason")


def sensor_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch ingest of ``sensor_lines`` into a typed readings table and a quarantine."""
    out_dir = new_work_dir(spark, "sensor_csv_ingest")
    return ingest_sensor_lines(spark, read_table(spark, base_dir, "sensor_lines"), out_dir)
