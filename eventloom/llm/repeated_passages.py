"""Removal of passages that repeat across a corpus, found by a count-min prefilter.

A passage is a window of consecutive words.  Nearly all windows occur once, so
they are counted roughly first: each partition fills a sketch of counters, and
the merged sketch never shows less than the true count.  Only windows that it
shows as repeated go on to the second pass, which groups them exactly; none that
repeats is lost.

A window is entered in the sketch through its rarest-looking part: of its runs of
``PART`` words the one with the smallest hash.  Neighbouring windows mostly share
it, which saves most entries, and equal windows always do.  The sketch has a
fixed size; on a corpus too large for it more windows are grouped exactly.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import mix, read_corpus, text_slices, window_hashes, word_hashes

WIDTH, PART = 20, 8
SKETCH_BITS, ROWS = 29, 4
#: Tasks whose cells are merged in one go.
MERGED_TOGETHER = 128
SECOND = 0xC2B2AE3D27D4EB4F


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` consecutive values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _highest(values: np.ndarray, size: int) -> np.ndarray:
    return ~_lowest(~values, size)


def part_hashes(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the smallest part hash of each window, and the part hashes picked at least once.

    A part that two overlapping windows pick is listed once, so each value is
    listed at least as often as any window that picks it occurs.
    """
    part = min(PART, width)
    hashes = word_hashes(words)
    if len(words) < width:
        return hashes, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    parts, span = window_hashes(hashes, part), width - part + 1
    lowest = _lowest(parts, span)
    edge = np.zeros(span - 1, np.uint64)
    picked = parts[_highest(np.concatenate((edge, lowest, edge)), span) == parts]
    return hashes, lowest, picked


def _cells(parts: np.ndarray, bits: int) -> np.ndarray:
    """The counters of each part, a row for each of the ``ROWS`` rows of the sketch."""
    width, cells, value = np.uint64((1 << bits) // ROWS), [], parts
    for row in range(ROWS):
        cells.append(value % width + np.uint64(row) * width)
        value = mix(value)
    return np.stack(cells)


def _rows(batches):
    for batch in batches:
        for k in range(len(batch)):
            yield tuple(column[k].as_py() for column in batch.columns)


def repeat_sketch(docs: DataFrame, width: int = WIDTH, bits: int = SKETCH_BITS) -> np.ndarray:
    """Which counters of the merged sketch reached two, as packed bits (2^bits / 8 bytes).

    Tasks send the cells that they touched, in slices of the cell range.  Cells are
    sorted, so two bytes of each are sent with the number of cells in every block of
    2^16.  A slice is merged over groups of tasks first, then over the groups.
    """
    slice_bits = max(16, bits - 6)
    slices, blocks = 1 << max(0, bits - slice_bits), 1 << (slice_bits - 16)

    def touched(batches):
        group = TaskContext.get().partitionId() // MERGED_TOGETHER
        for batch in batches:
            found = [part_hashes(t.split(), width)[2] for _, texts in text_slices(batch, "text") for t in texts]
            if not found:
                continue
            cells = np.sort(_cells(np.concatenate(found), bits).reshape(-1))
            at = np.searchsorted(cells, np.arange(slices * blocks + 1, dtype=np.uint64) << np.uint64(16))
            low, counts = cells.astype(np.uint16), np.diff(at).astype(np.uint32).reshape(slices, blocks)
            edges = at[::blocks].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(slices), pa.int32()), pa.array([group] * slices, pa.int32()),
                 pa.array([c.tobytes() for c in counts]),
                 pa.array([low[a:b].tobytes() for a, b in zip(edges, edges[1:])])],
                names=["slice", "group", "counts", "cells"])

    def merge_cells(batches):
        for (k, _), rows in groupby(_rows(batches), lambda row: row[:2]):
            once, twice = np.zeros((2, 1 << slice_bits), bool)
            for _, _, counts, cells in rows:
                high = np.repeat(np.arange(blocks) << 16, np.frombuffer(counts, np.uint32))
                cells = high + np.frombuffer(cells, np.uint16)
                twice[cells[once[cells]]] = True
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()),
                                              "once": [np.packbits(once, bitorder="little").tobytes()],
                                              "twice": [np.packbits(twice, bitorder="little").tobytes()]})

    def merge_groups(batches):
        for k, rows in groupby(_rows(batches), lambda row: row[0]):
            once, twice = np.zeros((2, (1 << slice_bits) // 8), np.uint8)
            for _, *bits_of_group in rows:
                more_once, more_twice = (np.frombuffer(b, np.uint8) for b in bits_of_group)
                twice |= more_twice | once & more_once
                once |= more_once
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "bits": [twice.tobytes()]})

    sent = docs.select("text").mapInArrow(touched, "slice int, group int, counts binary, cells binary")
    # Sorted, so that a task holds one slice at a time.
    sent = sent.repartition("slice", "group").sortWithinPartitions("slice", "group")
    grouped = sent.mapInArrow(merge_cells, "slice int, once binary, twice binary")
    grouped = grouped.repartition("slice").sortWithinPartitions("slice")
    out = np.zeros((slices, (1 << slice_bits) // 8), np.uint8)
    for k, merged in grouped.mapInArrow(merge_groups, "slice int, bits binary").toLocalIterator():
        out[k] = np.frombuffer(merged, np.uint8)
    return out.reshape(-1)


def repeated_windows(lowest: np.ndarray, sketch: np.ndarray, bits: int) -> np.ndarray:
    """Starts of the windows that the sketch shows as repeated."""
    left = np.arange(len(lowest))
    for cells in _cells(lowest, bits):
        cells = cells[left]
        left = left[(sketch[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
    return left


def without_repeats(docs: DataFrame, width: int = WIDTH, bits: int = SKETCH_BITS) -> DataFrame:
    """Remove every word that lies in a window of ``width`` words which also starts earlier.

    ``docs`` needs ``doc_id`` (integer) and ``text``; words are runs of characters
    other than ASCII white space.  Earlier means in a document of smaller doc_id,
    or further up in the same one; windows are judged on the input.  Returns
    ``(doc_id, n_words, n_removed, text)`` per input row, with the words that
    stay joined by single spaces.  Null texts have no words.  Null ids count as
    the largest id.  Rows that repeat an id are the same document: of windows
    that start at the same word in them, none is earlier.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), "text")
    sketch = spark.sparkContext.broadcast(repeat_sketch(docs, width, bits))

    def windows(batches):
        for batch in batches:
            for part, texts in text_slices(batch, "text", 1 << 20):
                found = []
                for doc_id, text in zip(part.column(0).to_pylist(), texts):
                    hashes, lowest, _ = part_hashes(text.split(), width)
                    at = repeated_windows(lowest, sketch.value, bits)
                    if len(at):
                        found.append((window_hashes(hashes, width)[at].view(np.int64),
                                      window_hashes(hashes, width, SECOND)[at].astype(np.uint32).view(np.int32),
                                      np.full(len(at), doc_id), at.astype(np.int32)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     names=["hash", "hash_2", "doc_id", "start"])

    def cut(batches):
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                sizes, removed, kept = [], [], []
                for text, firsts in zip(texts, part.column(2)):
                    words = text.split()
                    sizes.append(len(words))
                    starts = repeated_windows(part_hashes(words, width)[1], sketch.value, bits)
                    if not len(starts):
                        removed.append(0)
                        kept.append(b" ".join(words))
                        continue
                    again = np.zeros(len(words) + 1, np.int64)
                    if firsts.is_valid:
                        starts = np.setdiff1d(starts, firsts.values.to_numpy(), assume_unique=False)
                    again[starts] += 1
                    again[starts + width] -= 1
                    stays = np.cumsum(again)[:-1] == 0
                    removed.append(len(words) - int(stays.sum()))
                    kept.append(b" ".join([words[i] for i in np.flatnonzero(stays).tolist()]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    found = docs.mapInArrow(windows, "hash long, hash_2 int, doc_id long, start int")
    firsts = found.groupBy("hash", "hash_2").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    firsts = firsts.groupBy(F.col("first.doc_id").alias("_id")).agg(F.collect_set("first.start").alias("firsts"))
    judged = docs.join(firsts, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "firsts")
    judged = judged.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
    return judged.withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1)))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents without repeated passages, with a digest of what stays."""
    return without_repeats(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
