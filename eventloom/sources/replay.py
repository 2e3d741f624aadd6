"""Replay a stored table as a stream, in arrival order and in slices.

The table is cut into consecutive slices of an order column (arrival sequence,
message offset or event time).  A slice is one micro-batch, whatever its number of
files, and a stop and restart lies between any two.

An end-of-input marker (one row far in the event-time future) can be staged
after the last slice, to let event-time operators close their last windows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.sources.tables import SCHEMAS, read_stream_table, read_table

ROWS_PER_SLICE = 1_000_000

# A micro-batch is spread over all tasks, so larger tables have larger slices instead of
# more: each slice costs a restart, and what a job carries is read once per slice.
MOST_SLICES = 8

# Event time of the end-of-input marker: far beyond any real event.
END_OF_INPUT = "2200-01-01 00:00:00"


def spread_seconds(left: DataFrame, right: DataFrame, key: str, time: str) -> int:
    """How far the times of rows with the same key lie apart, within and across two tables."""
    rows = left.select(key, time).unionByName(right.select(key, time))
    spans = rows.groupBy(key).agg((F.unix_micros(F.max(time)) - F.unix_micros(F.min(time))).alias("span"))
    return (spans.agg(F.max("span")).first()[0] or 0) // 1_000_000 + 1


def disorder_seconds(table: DataFrame, time: Column) -> int:
    """How far event time may have run ahead of a row when a stream of the table's files reads it.

    A micro-batch takes whole files, oldest first; files of equal age come in any
    order.  As a watermark delay this keeps every row, and state no longer than needed.
    """
    files = table.select(time.alias("t"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_modification_time").alias("age"))
    ages = files.groupBy("age").agg(F.min("t").alias("low"), F.max("t").alias("high"),
                                    F.count_distinct("file").alias("files"))
    earlier = F.max("high").over(Window.orderBy("age").rowsBetween(Window.unboundedPreceding, -1))
    ages = ages.withColumn("ahead", F.greatest(earlier, F.when(F.col("files") > 1, F.col("high"))))
    most = ages.agg(F.max(F.unix_seconds("ahead") - F.unix_seconds("low"))).first()[0]
    return max(0, most or 0) + 1


class TableStream:
    """A stored table as an event-time stream that ends.

    Its files are read where they lie and in any order, ``files_per_batch`` in a
    micro-batch (default: all).  ``time`` is the event time that ``delay``, a
    watermark delay that keeps every row, is measured on.
    """

    def __init__(self, spark: SparkSession, base_dir: str, name: str, time: Column, folder: str,
                 files_per_batch: int | None = None):
        self.spark, self.base_dir, self.name, self.schema = spark, base_dir, name, SCHEMAS[name]
        self.end, self.files_per_batch = folder, files_per_batch
        self.delay = f"{disorder_seconds(read_table(spark, base_dir, name), time)} seconds"
        spark.createDataFrame([], self.schema).write.parquet(folder)

    def read(self) -> DataFrame:
        rows = read_stream_table(self.spark, self.base_dir, self.name, self.files_per_batch)
        return rows.unionByName(read_slices(self.spark, self.end, self.schema))

    def stage_end(self, column: str, values: dict) -> None:
        """Add an end-of-input row with these values and ``column`` far in the future."""
        stage_end_marker(self.spark, self.end, self.schema, column, values)

    def run(self, start: Callable[[], object], ends: dict[str, dict]) -> None:
        """Run the query that ``start`` starts over all rows, and past the end of input.

        ``ends`` has the values of an end-of-input row for each event-time column.
        It comes with the rows if they are one micro-batch, else in a second run
        that resumes from the first one's checkpoint.
        """
        if self.files_per_batch:
            start()
        for column, values in ends.items():
            self.stage_end(column, values)
        start()


class Replay:
    """A table as a stream in arrival order, cut into slices of about ``rows_per_slice`` rows (two at least).

    By default a table has a slice per million rows, but no more than ``MOST_SLICES``.

    One pass over the table writes all slices, each to a folder of its own.  Every run of
    the stream reads the next slice, in one micro-batch, and resumes from the checkpoint of
    the run before.  Rows without an order value are left out.
    """

    def __init__(self, spark: SparkSession, df: DataFrame, folder: str, order: Column | str, schema,
                 rows_per_slice: int | None = None):
        self.spark, self.df, self.folder, self.schema, self.slice = spark, df, folder, schema, 0
        self.order = F.col(order) if isinstance(order, str) else order
        self.rows_per_slice = rows_per_slice

    def _write_slices(self) -> list[int]:
        seen = self.df.agg(F.min(self.order), F.max(self.order), F.count(self.order)).first()
        lowest, highest, rows = (int(v or 0) for v in seen)
        slices = -(-rows // self.rows_per_slice) if self.rows_per_slice else min(MOST_SLICES, -(-rows // ROWS_PER_SLICE))
        width = max(1, -(-(highest - lowest + 1) // max(2, slices)))
        number = F.floor((self.order - F.lit(lowest)) / F.lit(width))
        self.df.where(self.order.isNotNull()).withColumn("_slice", number).write.partitionBy("_slice").parquet(self.folder)
        if not rows:
            self.df.limit(0).write.parquet(os.path.join(self.folder, "_slice=0"))
            return [0]
        return [k for (k,) in self.spark.read.parquet(self.folder).select("_slice").distinct().orderBy("_slice").collect()]

    def stream(self) -> DataFrame:
        """The current slice."""
        # A pattern, since a resumed query may also look at files of the slice before.
        return read_slices(self.spark, os.path.join(self.folder, f"_slice={{{self.slice}}}"), self.schema)

    def run_by_slice(self, start_query: Callable[[], object]) -> None:
        """Run the query that ``start_query`` starts over one slice after the other."""
        for self.slice in self._write_slices():
            start_query()


def stage_end_marker(spark: SparkSession, folder: str, schema, time_col: str, fill: dict | None = None) -> None:
    """Append one end-of-input row whose ``time_col`` lies far in the future."""
    values = {f.name: None for f in schema.fields}
    values.update(fill or {})
    row = spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)
    row = row.withColumn(time_col, F.to_timestamp(F.lit(END_OF_INPUT)).cast(schema[time_col].dataType))
    row.coalesce(1).write.mode("append").parquet(folder)


def read_slices(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Stream over a landing folder of staged slices; a run takes all that is new in one micro-batch."""
    return spark.readStream.schema(schema).parquet(folder)
