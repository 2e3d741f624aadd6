"""Documents with identical texts, found by recipes of shared chunks.

Texts are cut into chunks where their own bytes say so, so a passage gives the same
chunks wherever it stands.  Each chunk moves through the cluster once, to check that
its identifier stands for one content only.  From then on a text is its recipe, the
list of its chunks' identifiers: two texts are equal exactly if their recipes are,
and long documents need not be moved or compared again.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from eventloom.llm.common import mix, read_corpus, stored, text_slices, work_dir

#: Bytes in a chunk: at least, on average beyond that, and at most.
LEAST, AVERAGE, MOST = 1 << 11, 1 << 12, 1 << 16
ID_BYTES = 16

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunks(text: bytes) -> list[bytes]:
    """Cut a text where a hash of the last 32 bytes is low; ``b"".join`` gives it back."""
    if len(text) <= LEAST:
        return [text] if text else []
    rolled, reach = _BYTE_VALUES[np.frombuffer(text, np.uint8)], 1
    while reach < 32:
        longer = rolled.copy()
        longer[reach:] += rolled[:-reach] << np.uint32(reach)
        rolled, reach = longer, 2 * reach
    cuts = [0]
    for end in (np.flatnonzero(rolled < (1 << 32) // AVERAGE) + 1).tolist() + [len(text)]:
        while end - cuts[-1] > MOST:
            cuts.append(cuts[-1] + MOST)
        if end - cuts[-1] >= LEAST or end == len(text):
            cuts.append(end)
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if b > a]


def identical_texts(docs: DataFrame, folder: str, id_bytes: int = ID_BYTES) -> DataFrame:
    """Groups of documents whose texts are identical, byte for byte.

    ``docs`` needs ``doc_id`` (integer) and ``text``; a null text equals an empty one.
    Returns one row per input row: ``(doc_id, text_sha256, recipe, keep_id, group_size,
    kept)``, with the largest doc_id of the group as ``keep_id``.  It stays; null ids
    stay only in a group without any other.  Rows that repeat both id and text stay or
    go together.  ``recipe`` holds the identifiers of the text's chunks, one after the
    other.  Intermediate tables are written to ``folder``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for seed in count():
        size = min(ID_BYTES, id_bytes << seed)

        def recipes(batches):
            for batch in batches:
                for part, slice_texts in text_slices(batch, "text"):
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array([sha256(t).hexdigest() for t in slice_texts], pa.string()),
                         pa.array([b"".join(xxh3_128_digest(c, seed)[:size] for c in chunks(t)) for t in slice_texts],
                                  pa.binary())], names=["doc_id", "text_sha256", "recipe"])

        def contents(batches):
            for batch in batches:
                for _, slice_texts in text_slices(batch, "text"):
                    found = {c for t in slice_texts for c in chunks(t)}
                    yield pa.RecordBatch.from_pydict({
                        "id": pa.array([xxh3_128_digest(c, seed)[:size] for c in found], pa.binary()),
                        "chunk": pa.array(list(found), pa.binary())})

        named = texts.select("text").mapInArrow(contents, "id binary, chunk binary").distinct()
        # Two contents under one identifier: name all chunks anew.
        if named.groupBy("id").count().where("count > 1").isEmpty():
            break
    rows = stored(texts.mapInArrow(recipes, "doc_id long, text_sha256 string, recipe binary"), folder, "recipes")
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("largest"), F.count("*").alias("size"))
    groups = stored(groups.where("size > 1"), folder, "groups")
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("largest"))
    return rows.join(groups, "recipe", "left").select(
        "doc_id", "text_sha256", "recipe", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"))


def documents_with_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents, each with the identical one that stays in its place."""
    found = identical_texts(read_corpus(spark, base_dir, "documents"), work_dir(spark, "exact_duplicates"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
