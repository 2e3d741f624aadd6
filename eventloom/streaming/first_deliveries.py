"""Keep rows that a feed delivers for the first time, however much later it repeats them."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.streaming.kept import kept_results

# Event hours share this many folders, so a micro-batch looks for earlier
# deliveries only where its own event times lie, and junk times open no new folders.
FOLDERS = 1024

# So many different event times of a micro-batch are sent to every task, to leave
# out earlier deliveries of other times before they are shuffled.
SENT_TIMES = 1 << 20

# So many readings that a micro-batch delivers again are sent to every task, to log
# their repeats without shuffling all rows.
SENT_READINGS = 1 << 18


class FirstDeliveries:
    """``foreachBatch`` sink for sensor readings that arrive in ``seq`` order.

    Readings with equal id, timestamp and temperature are one reading (null
    equals null, NaN equals NaN, -0.0 equals 0.0).  The first delivery is appended
    to the clean table, which is also the memory of what has been seen; each
    repeat is logged with the seq of its first delivery.  A retried micro-batch
    looks only at earlier ones and replaces what its first attempt wrote.
    """

    def __init__(self, folder: str):
        self.clean, self.repeats = os.path.join(folder, "clean"), os.path.join(folder, "repeats")

    def _seen(self, spark: SparkSession, before: int, folders: list[int], times: DataFrame | None) -> DataFrame:
        schema = "seq bigint, id string, timestamp bigint, temperature double, batch_id bigint, folder int"
        if before == 0:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).option("basePath", self.clean).parquet(self.clean)
        rows = rows.where((F.col("batch_id") < before) & F.col("folder").isin(folders))
        return rows if times is None else rows.join(F.broadcast(times), "timestamp", "left_semi")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "id", "timestamp", "temperature")
        with kept_results() as keep:
            found = keep(self._found(rows, batch_id, keep))
            found.where("seen_seq is null").select(
                "seq", F.col("_id").alias("id"), F.col("_time").alias("timestamp"), "temperature", _folder("_time")).write.mode(
                "overwrite").partitionBy("folder").parquet(os.path.join(self.clean, f"batch_id={batch_id}"))
            again = found.where("seen_seq is not null or times > 1").select(*KEY, F.coalesce("seen_seq", "seq").alias("first_seq"))
            if again.count() <= SENT_READINGS:
                again = F.broadcast(again)
            rows.select("seq", *_reading(rows)).join(again, KEY).where("seq != first_seq").select("seq", "first_seq").write.mode(
                "overwrite").parquet(os.path.join(self.repeats, f"batch_id={batch_id}"))

    def _found(self, rows: DataFrame, batch_id: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The different readings of a micro-batch: the first row of each, how many ``times`` it
        comes, and as ``seen_seq`` the seq of an earlier micro-batch's delivery."""
        folders, times = [], None
        if batch_id:
            times = keep(rows.select("timestamp").distinct())
            counts = times.groupBy(_folder("timestamp")).count().collect()
            folders = [folder for folder, _ in counts]
            times = times if sum(n for _, n in counts) <= SENT_TIMES else None
        seen = self._seen(rows.sparkSession, batch_id, folders, times)
        readings = rows.groupBy(*_reading(rows)).agg(F.min(F.struct("seq", "temperature")).alias("r"), F.count(F.lit(1)).alias("times"))
        # The join finds the groups where the aggregate left them, and in its order.
        return readings.join(seen.select(F.col("seq").alias("seen_seq"), *_reading(seen)), KEY, "left").select(
            *KEY, "r.*", "times", "seen_seq")

    def read(self, spark: SparkSession) -> DataFrame:
        """The clean table: the first delivery of every reading."""
        schema = "seq bigint, id string, timestamp bigint, temperature double"
        return spark.read.schema(schema + ", batch_id bigint, folder int").parquet(self.clean).select(
            "seq", "id", "timestamp", "temperature")

    def read_repeats(self, spark: SparkSession) -> DataFrame:
        """The log of repeats: ``(seq, first_seq)``."""
        return spark.read.schema("seq bigint, first_seq bigint, batch_id bigint").parquet(self.repeats).drop("batch_id")


def _folder(time: str) -> Column:
    return F.pmod(F.floor(F.col(time) / 3600), F.lit(FOLDERS)).cast("int").alias("folder")


def _reading(df: DataFrame) -> list:
    """What makes two rows the same reading, without nulls.

    The temperature is text, which is as exact: Spark would shuffle the groups of a
    floating-point key again to join them.
    """
    temperature = df["temperature"]
    value = F.when(temperature == 0, "0.0").otherwise(F.coalesce(temperature.cast("string"), F.lit("")))
    return [df["id"].alias("_id"), df["timestamp"].alias("_time"), value.alias("_value")]


KEY = ["_id", "_time", "_value"]
