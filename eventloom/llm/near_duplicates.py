"""Near-duplicate documents by a multi-index Hamming join over minhash signatures.

Each document's set of distinct word shingles gets a signature of ``chunks *
length`` minhash symbols of 16 bits.  The signature is split into chunks.
By the pigeonhole principle, two signatures that differ in fewer than
``chunks * (errors + 1)`` symbols agree in some chunk up to ``errors`` symbols,
so each document is indexed under every chunk with every choice of ``errors``
symbols left out, and such a pair always meets under one key.  With the default
8 chunks of 5 symbols and one error, all pairs up to 15 of 40 differing symbols
meet; a pair at similarity 0.8 (8 differing symbols on average) fails to meet
under any key with a probability of about 2e-5.

Pairs that meet are confirmed on their full shingle sets.  Documents with equal
sets are one class from the start, and classes are linked through the smallest
id under each key first; only documents that are still apart afterwards are
compared with the others under their keys.  A large group of copies thus costs
a few comparisons per document and not all pairs.  Where many documents that
are similar, but apart, crowd one key, blocks of them are compared as a whole and
only their links are put out.
"""

from __future__ import annotations

import hashlib
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import (mix, read_corpus, stored, text_slices, window_hashes, word_hashes, work_dir)
from eventloom.llm.components import connected_components



class Index(NamedTuple):
    """How signatures are split: ``chunks`` of ``length`` symbols, each found despite ``errors`` errors."""

    chunks: int = 8
    length: int = 5
    errors: int = 1


#: Keys with more ids than CROWDED are compared in blocks of about BLOCK documents, COLUMNS shingles at a time.
CROWDED, BLOCK, COLUMNS = 32, 1000, 2048


def shingle_set(text: bytes, width: int) -> set:
    """Distinct ``width``-word shingles of a lower-cased text; all words as one if there are fewer."""
    words = text.lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(width))))


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    hashes = word_hashes(text.lower().split())
    if 0 < len(hashes) < width:
        return window_hashes(hashes, len(hashes))
    return np.unique(window_hashes(hashes, width))


def _minhash(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """One 16-bit symbol per (factor, shift): a hash of the smallest permuted shingle."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 4096):
        block = values[None, start: start + 4096] * factors[:, None] + shifts[:, None]
        np.minimum(lowest, block.min(axis=1), out=lowest)
    return (mix(lowest.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def signatures(docs: DataFrame, width: int, symbols: int, seed: int = 1) -> DataFrame:
    """``(doc_id, n_shingles, digest, signature)`` per row; equal sets have equal digests."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, symbols, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, symbols, np.uint32)

    def sketch(batches):
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                sizes, digests, signs = [], [], []
                for text in texts:
                    shingles = _shingle_hashes(text, width)
                    sizes.append(len(shingles))
                    digests.append(hashlib.md5(shingles.tobytes()).digest())
                    signs.append(_minhash(shingles, factors, shifts).tobytes() if len(shingles) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(signs, pa.binary())], names=["doc_id", "n_shingles", "digest", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, signature binary")


def index_keys(signed: DataFrame, index: Index) -> DataFrame:
    """``(key, id)``: each signature under every chunk with every choice of ``errors`` symbols left out."""
    chunks, length, errors = index
    kept = list(combinations(range(length), length - errors))

    def expand(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16)
            signs = signs.reshape(-1, chunks, length).astype(np.uint64)
            keys = np.empty((len(signs), chunks, len(kept)), np.uint64)
            for k, places in enumerate(kept):
                key = np.arange(chunks, dtype=np.uint64)[None, :] * np.uint64(len(kept)) + np.uint64(k + 1)
                for place in places:
                    key = mix(key * np.uint64(0x100000001B3) + signs[:, :, place])
                keys[:, :, k] = key
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), chunks * len(kept))
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(ids)],
                                             names=["key", "id"])

    return signed.where("signature is not null").select("id", "signature").mapInArrow(expand, "key long, id long")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets share at least ``percent`` % of their union."""

    def compare(batches):
        last, held = None, set()
        for batch in batches:
            for part, firsts in text_slices(batch, "text_a"):
                seconds = part.column(3).cast(pa.large_binary()).to_pylist()
                good = []
                for first, second in zip(firsts, seconds):
                    if first != last:
                        last, held = first, shingle_set(first, width)
                    other = shingle_set(second or b"", width)
                    shared = len(held & other)
                    good.append(shared > 0 and 100 * shared >= percent * (len(held) + len(other) - shared))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(
                    pa.array(good, pa.bool_()))

    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    rows = pairs.select("a", "b").join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b")
    return rows.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          index: Index = Index()) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` needs ``doc_id`` and ``text``.  Words are runs of characters other
    than ASCII white space, with A-Z lower-cased.  Two documents are linked if
    their sets of distinct ``width``-word shingles share ``percent`` % of their
    union.  Returns ``(doc_id, n_shingles, component_id, kept)`` per input row,
    ``component_id`` being the smallest doc_id that links lead to.

    A null or empty text has no shingles and stays alone.  Rows that repeat a
    doc_id are one document that has the links of each row.  A row without
    doc_id cannot be linked and is kept, with a null component.
    """
    folder = work_dir(docs.sparkSession, "near_duplicates")
    rows = stored(signatures(docs, width, index.chunks * index.length), folder, "signatures")
    full = rows.where("doc_id is not null and n_shingles > 0")
    classes = stored(full.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")),
                     folder, "classes")
    keys = index_keys(classes, index)
    shared = keys.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("top")).where("pivot < top")
    met = stored(keys.join(shared.select("key", "pivot"), "key"), folder, "met")
    ids = met.select("id").distinct()
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi"),
                   folder, "texts")

    # Ids that repeat with different texts tie the classes of those texts together.
    several = full.groupBy("doc_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low < high")
    ties = full.join(several.select("doc_id"), "doc_id").join(classes.select("digest", "id"), "digest").select(
        F.col("doc_id").alias("a"), F.col("id").alias("b"))

    # 1. Each class with the smallest id that it meets most often.
    stars = stored(met.where("pivot < id").groupBy(F.col("pivot").alias("a"), F.col("id").alias("b"))
                   .agg(F.count("*").alias("n")), folder, "stars")
    best = stars.groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a"))
    links = stored(confirmed(best, texts, width, percent).unionByName(ties), folder, "links-1")
    groups = stored(connected_components(links, work_dir(docs.sparkSession, "components")), folder, "groups-1")

    # 2. The other smallest ids, where both are still apart.
    apart = _apart(stars.join(best, ["a", "b"], "left_anti"), groups)
    links = links.unionByName(stored(confirmed(apart, texts, width, percent), folder, "links-2"))
    groups = stored(connected_components(links, work_dir(docs.sparkSession, "components")), folder, "groups-2")

    # 3. Everything else that is apart: pair by pair under keys with few ids, and
    # block by block where many ids crowd a key.
    held = _grouped(met, "id", groups)
    mixed = held.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                    F.count("*").alias("n")).where("low < high").select("key", "n")
    left = stored(held.join(mixed, "key").select("key", "id", "group", "n"), folder, "left")
    few = _pairs_apart(left.where(F.col("n") <= CROWDED))
    links = links.unionByName(stored(confirmed(few, texts, width, percent), folder, "links-3"))
    crowded = left.where(F.col("n") > CROWDED)
    links = links.unionByName(stored(_crowd_links(crowded, texts, width, percent), folder, "links-4"))
    groups = connected_components(links, work_dir(docs.sparkSession, "components"))

    final = _grouped(classes.select("digest", "id"), "id", groups).select(
        "digest", F.col("group").alias("component_id"))
    out = rows.join(final, "digest", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return out.select("doc_id", "n_shingles", "component_id",
                      F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _grouped(df: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """``df`` with ``group``: the component of ``column``, itself if it has no links."""
    known = groups.select(F.col("id").alias(column), F.col("component").alias("group"))
    return df.join(known, column, "left").withColumn("group", F.coalesce("group", column))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    a = _grouped(pairs, "a", groups).withColumnRenamed("group", "group_a")
    return _grouped(a, "b", groups).where("group_a != group").select("a", "b")


def _pairs_apart(held: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` of ids in different groups that share a key."""
    mixed = held.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    held = held.select("key", "id", "group").join(mixed.select("key"), "key")
    other = held.select("key", F.col("id").alias("a"), F.col("group").alias("group_a"))
    return other.join(held.withColumnRenamed("id", "b"), "key").where("a < b and group_a != group").select(
        "a", "b").distinct()


def _crowd_links(crowded: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between ids in different groups under crowded keys.

    Keys that share ids form a crowd.  A crowd is dealt into blocks, and a task
    counts the shingles shared between two blocks with a matrix product.  Only
    true links leave it, however many documents are merely similar.
    """
    folder = work_dir(texts.sparkSession, "crowds")
    pivots = crowded.groupBy("key").agg(F.min("id").alias("a"))
    crowds = stored(connected_components(crowded.join(pivots, "key").select("a", F.col("id").alias("b")), folder),
                    folder, "crowds")
    sizes = crowds.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = crowds.join(sizes, "component").join(crowded.select("id", "group").distinct(), "id")
    block = F.pmod(F.xxhash64("id"), "blocks")
    cells = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("id", "group", "component", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))

    def compare(batches):
        cell, held = None, []
        for batch in batches:
            for part, documents in text_slices(batch, "text"):
                keys = zip(*(part.column(k).to_pylist() for k in range(3)))
                rows = zip(part.column(3).to_pylist(), part.column(4).to_pylist(), documents)
                for key, (doc_id, group, text) in zip(keys, rows):
                    if key != cell:
                        yield linked_pairs(held, percent)
                        cell, held = key, []
                    held.append((doc_id, group, _shingle_hashes(text, width)))
        yield linked_pairs(held, percent)

    rows = cells.join(texts, "id").select("component", "low", "high", "id", "group", "text")
    rows = rows.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    return rows.mapInArrow(compare, "a long, b long").distinct()


def linked_pairs(documents: list, percent: int) -> pa.RecordBatch:
    """Pairs of ``(id, group, shingles)`` in different groups that share enough of their shingles."""
    ids = np.array([d[0] for d in documents], np.int64)
    groups = np.array([d[1] for d in documents], np.int64)
    found = [np.zeros((2, 0), np.int64)]
    if len(np.unique(groups)) > 1:
        sizes = np.array([len(d[2]) for d in documents])
        names, counts = np.unique(groups, return_counts=True)
        outside = np.flatnonzero(groups != names[counts.argmax()])
        _, columns, uses = np.unique(np.concatenate([d[2] for d in documents]), return_inverse=True, return_counts=True)
        rows = np.repeat(np.arange(len(ids)), sizes)
        # A shingle of one document adds nothing to what two share.
        rank = np.cumsum(uses > 1) - 1
        rows, columns = rows[uses[columns] > 1], rank[columns[uses[columns] > 1]]
        shared = np.zeros((len(outside), len(ids)), np.float32)
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        for start in range(0, int(rank[-1]) + 1, COLUMNS):
            a, b = np.searchsorted(columns, (start, start + COLUMNS))
            held = np.zeros((len(ids), COLUMNS), np.float32)
            held[rows[a:b], columns[a:b] - start] = 1
            shared += held[outside] @ held.T
        union = sizes[outside][:, None] + sizes[None, :] - shared
        x, y = np.nonzero((100 * shared >= percent * union) & (groups[outside][:, None] != groups[None, :]))
        found.append(np.stack((ids[outside[x]], ids[y])))
    a, b = np.concatenate(found, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, index: Index = Index()) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest doc_id.

    Columns are unchanged.  Rows without doc_id all stay.  If doc_ids repeat, rows go by
    doc_id and text together: each different text is a document, one row of it stays,
    and any document of a group may be the one that stays.
    """
    ids = docs.groupBy("doc_id").count()
    unique = ids.where("doc_id is not null and count > 1").isEmpty()
    mark = F.col("doc_id") if unique else F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(docs.select(mark.alias("doc_id"), "text").distinct() if not unique
                                   else docs.select("doc_id", "text"), width, percent, index)
    groups = stored(groups, work_dir(docs.sparkSession, "near_duplicate_groups"), "groups")
    dropped = groups.where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    kept = docs.join(dropped, mark == F.col("_dropped"), "left_anti").select(docs.columns)
    if unique:
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(kept.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles at 80 %."""
    return near_duplicate_groups(read_corpus(spark, base_dir, "documents"), width=2, percent=80)
