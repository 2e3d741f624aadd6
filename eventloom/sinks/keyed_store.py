"""Keyed stores written per micro-batch: key-value hashes and search indexes.

The store clients of the services these stand for (a key-value server's
hash, a search index) are not part of this library.  Writes go through a
small client interface; the file-backed client here writes each micro-batch
to its own folder ``batch_id=<n>`` with overwrite, so a retried batch
replaces itself instead of adding rows.  Reading the store resolves each key
to its last write (largest batch id, then largest order value).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.numbers import usable


class FileStore:
    """A store kept as one Parquet folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={int(batch_id)}"))

    def read_all(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def read_latest(self, spark: SparkSession, key: str, order: str) -> DataFrame:
        """The last write of every key."""
        rows = self.read_all(spark)
        cols = [c for c in rows.columns if c != "batch_id"]
        best = F.max_by(F.struct(*cols), F.struct("batch_id", order))
        return rows.groupBy(key).agg(best.alias("r")).select("r.*")


class HashSink:
    """``foreachBatch`` sink setting ``field -> value`` in a named hash; last arrival wins per field.

    ``field`` and ``value`` are Column expressions over the readings, so both
    layouts (id as field with temperature text as value, or the reverse) are
    the same sink with different parameters.
    """

    def __init__(self, store: FileStore, hash_name: str, field, value, order: str = "seq"):
        self.store, self.hash_name, self.field, self.value, self.order = store, hash_name, field, value, order

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(usable("temperature"))
                .select(F.lit(self.hash_name).alias("hash"), self.field.alias("field"),
                        self.value.alias("value"), F.col(self.order).alias("order"))
                .groupBy("hash", "field").agg(F.max_by("value", "order").alias("value"),
                                              F.max("order").alias("order")))
        self.store.write_batch(rows, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        latest = self.store.read_latest(spark, "field", "order")
        return latest.where(F.col("hash") == self.hash_name).select("field", "value")


class DocumentAppendSink:
    """``foreachBatch`` sink appending one JSON document per row to an index, no document id."""

    def __init__(self, store: FileStore, index: str, doc):
        self.store, self.index, self.doc = store, index, doc

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write_batch(batch.select(F.lit(self.index).alias("index"), "*",
                                            F.to_json(self.doc).alias("doc")), batch_id)


class DocumentUpsertSink:
    """``foreachBatch`` sink upserting one JSON document per key (the key is the document id)."""

    def __init__(self, store: FileStore, index: str, key: str, doc):
        self.store, self.index, self.key, self.doc = store, index, key, doc

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write_batch(batch.select(F.lit(self.index).alias("index"), "*",
                                            F.to_json(self.doc).alias("doc"),
                                            F.lit(0).alias("order")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.store.read_latest(spark, self.key, "order")
