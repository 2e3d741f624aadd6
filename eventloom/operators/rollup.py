"""Hourly temperature summaries that later readings merge into, rolled up over hours and sensors.

A summary holds the parts of the average, not the average, so every level
weighs each reading equally.  The average is offered to SQL under the name
``mean_reading`` (see :func:`eventloom.operators.udfs.register_average`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.numbers import nan_as_null
from eventloom.operators.udfs import register_average

SUMMARY = ("id string, hour bigint, readings bigint, total decimal(38,0), rest double, n bigint, "
           "min_temperature double, max_temperature double")


def register_mean(spark: SparkSession) -> None:
    """Offer ``mean_reading_state`` and ``mean_reading`` to SQL; needed before the other functions here."""
    register_average(spark, "mean_reading")


def _merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("id", "hour").agg(
        *[F.sum(c).alias(c) for c in ("readings", "total", "rest", "n")],
        F.min("min_temperature").alias("min_temperature"), F.max("max_temperature").alias("max_temperature"))


def merge_readings(readings: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The summaries that ``readings`` change, and all summaries after them; ``held`` has those before."""
    one = (readings.withColumn("s", F.expr("mean_reading_state(temperature)"))
           .select("id", (F.col("timestamp") - F.pmod("timestamp", F.lit(3600))).alias("hour"),
                   F.lit(1).cast("long").alias("readings"), "s.total", "s.rest", "s.n",
                   nan_as_null("temperature").alias("min_temperature"), nan_as_null("temperature").alias("max_temperature")))
    new = _merged(one)
    after = _merged(held.unionByName(new))
    return after.join(new.select("id", "hour"), ["id", "hour"], "left_semi"), after


def roll_up(summaries: DataFrame) -> DataFrame:
    """Summaries per sensor and hour, per sensor, per hour and over everything, from those per sensor and hour."""
    return summaries.sparkSession.sql("""
        SELECT CASE grouping_id(id, hour) WHEN 0 THEN 'sensor_hour' WHEN 1 THEN 'sensor' WHEN 2 THEN 'hour' ELSE 'all' END AS level,
               id, timestamp_seconds(hour) AS window_start, sum(readings) AS readings,
               mean_reading(sum(total), sum(rest), sum(n)) AS avg_temperature,
               min(min_temperature) AS min_temperature, max(max_temperature) AS max_temperature
        FROM {summaries} GROUP BY GROUPING SETS ((id, hour), (id), (hour), ())""", summaries=summaries)
