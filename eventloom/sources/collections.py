"""In-memory and generated sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def from_rows(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A small DataFrame from local rows with a declared schema."""
    return spark.createDataFrame(rows, schema)


def number_sequence(spark: SparkSession, first: int, last: int) -> DataFrame:
    """The numbers ``first`` to ``last``, both included, as column ``id``."""
    return spark.range(first, last + 1)
