"""Shared pieces of the corpus operators: tables, word hashing and work folders."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from eventloom.session import new_work_dir

MASK64 = (1 << 64) - 1


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored corpus table (``documents``, ``pages``, ``benchmark``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and not a recomputation.
    """
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, job: str) -> str:
    return new_work_dir(spark, job)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20):
    """Split an Arrow batch into slices of about ``max_bytes`` of text.

    Yields ``(slice, texts)`` with the texts as UTF-8 bytes (null: empty), so the
    memory of a task depends on its longest text and not on rows per batch.
    """
    index = batch.schema.get_field_index(column)
    texts = batch.column(index).cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]) \
        if len(texts) else np.zeros(0, np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > max_bytes:
            yield batch.slice(start, i - start), [t or b"" for t in texts.slice(start, i - start).to_pylist()]
            start, held = i, 0
        held += size
    if start < len(texts):
        yield batch.slice(start), [t or b"" for t in texts.slice(start).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int, multiplier: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes (empty if there are fewer)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for j in range(1, width):
        out *= np.uint64(multiplier)
        out += hashes[j: j + count]
    return mix(out)
