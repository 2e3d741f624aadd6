"""Ranked search for the words of an item, over a K2-treap of terms and documents.

The index is a grid with a row per term and a column per document, in blocks of
documents.  A block is a compressed quadtree: each cell that is not empty knows which of
its four quarters are not, and the highest impact (the term's share in a score, before
its weight) inside.  A search follows the rows of all its terms down together.  At every
level it holds ranges of documents; the impact maxima of the terms' cells bound what a
document of the range can score, and the ranges with the highest bounds are opened first.
Ranges that cannot reach the best documents found so far are never opened.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.common import read_corpus, stored, text_slices, work_dir

#: A block is closed when it holds so many different (term, document) pairs.
PAIRS = 1 << 20
#: Ranges of documents opened together; terms of items that are searched together.
OPENED, TERMS_AT_ONCE = 256, 200_000
#: Impacts are below 2^20.  Inner cells hold them in one byte, rounded up.
ROUGH = 12
NO_ID = (1 << 63) - 1

#: Letters A to Z become lower case; what is neither letter, digit nor beyond ASCII parts terms.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_QUARTERS = np.array([bin(m).count("1") for m in range(16)], np.uint8)
_BEFORE = np.array([[bin(m & ((1 << q) - 1)).count("1") for q in range(4)] for m in range(16)], np.int32)


def term_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Per different term of each text: index of the text, of the term, and occurrences; and the terms."""
    ends = np.cumsum([0] + [len(t) for t in texts], dtype=np.int64)
    data = pa.py_buffer(b"".join(texts).translate(_FOLDED))
    words = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends), data]))
    coded = words.values.dictionary_encode()
    at = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    codes, terms = coded.indices.to_numpy(), coded.dictionary
    blank = pc.index(terms, pa.scalar("", terms.type)).as_py()
    if blank >= 0:
        at, codes = at[codes != blank], codes[codes != blank]
    pairs, counts = np.unique(at * max(len(terms), 1) + codes, return_counts=True)
    return pairs // max(len(terms), 1), pairs % max(len(terms), 1), counts, terms


def vocabulary(docs: DataFrame) -> DataFrame:
    """``(term, documents, words)``: documents that hold each term and its occurrences.

    The row whose term is null counts the documents that have a term, and all words.
    """
    def count(batches):
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                at, codes, counts, terms = term_counts(texts)
                holding = np.bincount(codes, minlength=len(terms))
                words = np.bincount(codes, counts, len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.to_pylist() + [None], pa.string()),
                     pa.array(np.append(holding, len(np.unique(at)))), pa.array(np.append(words, counts.sum()))],
                    names=["term", "documents", "words"])

    found = docs.select("text").mapInArrow(count, "term string, documents long, words long")
    return found.where("documents > 0").groupBy("term").agg(F.sum("documents").alias("documents"),
                                                            F.sum("words").alias("words"))


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of 32-bit values."""
    x = x.astype(np.uint64)
    for shift, held in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(held)
    return x


def impact(counts: np.ndarray, slowness: np.ndarray) -> np.ndarray:
    """Share of a term in the score of a document, before the term's weight."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * slowness)


def build_treap(rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, slowness: np.ndarray) -> dict:
    """The quadtree over cells ``(row, column)``, level by level from the whole grid to single cells."""
    height = max(int(rows.max()), int(columns.max()), 1).bit_length()
    cells = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(cells)
    cells, counts = cells[order], counts[order]
    highest = ((impact(counts, slowness[columns[order]]) + (1 << ROUGH) - 1) >> ROUGH).astype(np.uint8)
    quarters, maxima = [], []
    for _ in range(height):
        parents = cells >> np.uint64(2)
        first = np.flatnonzero(np.concatenate(([True], parents[1:] != parents[:-1])))
        quarters.append(np.bitwise_or.reduceat(np.uint8(1) << (cells & np.uint64(3)).astype(np.uint8), first))
        highest = np.maximum.reduceat(highest, first)
        maxima.append(highest)
        cells = parents[first]
    return {"quarters": quarters[::-1], "maxima": maxima[::-1], "counts": counts.astype(np.uint32)}


class Block:
    """A block of the index, opened for searching."""

    def __init__(self, doc_ids, slowness, terms, quarters, maxima, counts):
        self.doc_ids, self.slowness, self.terms = doc_ids, slowness, terms
        # Each level ends with an empty cell, which index -1 finds.
        self.quarters = [np.append(q, np.uint8(0)) for q in quarters]
        self.first = [np.cumsum(_QUARTERS[q], dtype=np.int32) - _QUARTERS[q] for q in self.quarters]
        self.maxima = [np.append(m, np.uint8(0)).astype(np.int64) << ROUGH for m in maxima[1:]]
        self.counts = np.append(counts, np.uint32(0)).astype(np.int64)
        self.height = len(quarters)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, found: list) -> list:
        """The ``k`` best of ``found`` and this block's documents, as sorted ``(-score, doc_id)``."""
        # Per level: bound, first document and the terms' cells of each range that is not opened yet.
        waiting = {0: (np.array([NO_ID]), np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int32))}
        while waiting:
            least = -found[-1][0] if len(found) == k else 1
            level = max(waiting, key=lambda at: (waiting[at][0].max(), at))
            bounds, at, cells = waiting.pop(level)
            if bounds.max() < least:
                break
            if len(bounds) > OPENED:
                order = np.argpartition(-bounds, OPENED)
                later = order[OPENED:][bounds[order[OPENED:]] >= least]
                if len(later):
                    waiting[level] = bounds[later], at[later], cells[later]
                at, cells = at[order[:OPENED]], cells[order[:OPENED]]
            below, halves = self.height - 1 - level, []
            row_bit, quarters, first = (rows >> below & 1) * 2, self.quarters[level][cells], self.first[level][cells]
            for half in (0, 1):
                q = row_bit + half
                halves.append(np.where(quarters >> q & 1, first + _BEFORE[quarters, q], -1))
            at, cells = np.concatenate((at, at | 1 << below)), np.concatenate(halves)
            if below:
                bounds = self.maxima[level][cells] @ weights
                open_ = np.flatnonzero(bounds >= least)
                if len(open_):
                    new = bounds[open_], at[open_], cells[open_]
                    held = waiting.get(level + 1)
                    waiting[level + 1] = tuple(map(np.concatenate, zip(held, new))) if held else new
                continue
            real = at < len(self.slowness)
            at, counts = at[real], self.counts[cells[real]]
            scores = impact(counts, self.slowness[at][:, None]) @ weights
            good = np.flatnonzero(scores >= least)
            found = sorted(found + list(zip((-scores[good]).tolist(), self.doc_ids[at[good]].tolist())))[:k]
        return found


def build_index(docs: DataFrame, totals, folder: str, pairs: int = PAIRS) -> DataFrame:
    """Index all of ``docs`` in blocks and store it in ``folder``; ``totals`` are those of :func:`vocabulary`."""
    n_docs, n_words = totals.documents, totals.words

    def blocks(batches):
        held, ids, sizes = [], [], []

        def closed():
            terms = pa.concat_arrays([h[3] for h in held]).dictionary_encode()
            starts = np.cumsum([0] + [len(h[3]) for h in held])
            rows = np.concatenate([terms.indices.to_numpy()[s: s + len(h[3])][h[1]] for h, s in zip(held, starts)])
            columns, counts = (np.concatenate([h[j] for h in held]) for j in (0, 2))
            # Common terms first and short documents first, so that neighbouring cells are alike.
            length = np.bincount(columns, counts, len(ids)).astype(np.int64)
            slowness = np.array([10 + 90 * n * n_docs // n_words for n in length.tolist()], np.int64)
            by_length = np.lexsort((ids, slowness))
            by_count = np.argsort(-np.bincount(rows, minlength=len(terms.dictionary)), kind="stable")
            column, row = np.empty_like(by_length), np.empty_like(by_count)
            column[by_length], row[by_count] = np.arange(len(ids)), np.arange(len(row))
            treap = build_treap(row[rows], column[columns], counts, slowness[by_length])
            names = terms.dictionary.take(pa.array(by_count)).cast(pa.string())
            return pa.RecordBatch.from_pydict({
                "doc_ids": [np.array(ids, np.int64)[by_length].tobytes()], "slowness": [slowness[by_length].tobytes()],
                "terms": pa.ListArray.from_arrays([0, len(names)], names),
                "quarters": [[q.tobytes() for q in treap["quarters"]]],
                "maxima": [[m.tobytes() for m in treap["maxima"]]], "counts": [treap["counts"].tobytes()]})

        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                at, codes, counts, terms = term_counts(texts)
                if not len(at):
                    continue
                held.append((at + len(ids), codes, counts, terms))
                ids += part.column(0).to_pylist()
                sizes.append(len(at))
                if sum(sizes) >= pairs:
                    yield closed()
                    held, ids, sizes = [], [], []
        if held:
            yield closed()

    numbered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return stored(numbered.mapInArrow(blocks, "doc_ids binary, slowness binary, terms array<string>, "
                                              "quarters array<binary>, maxima array<binary>, counts binary"),
                  folder, "index")


def _terms_of(items: DataFrame) -> DataFrame:
    """The different terms of each item: ``(item_id, term)``."""
    def split(batches):
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                at, codes, _, terms = term_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(at)), terms.take(pa.array(codes)).cast(pa.string())],
                    names=["item_id", "term"])

    return items.mapInArrow(split, f"item_id {items.schema['item_id'].dataType.simpleString()}, term string").distinct()


def search(docs: DataFrame, items: DataFrame, folder: str, k: int = 10, pairs: int = PAIRS,
           terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``(item_id, rank, doc_id, score)``.

    ``docs`` needs ``doc_id`` (integer) and ``text``, ``items`` ``item_id`` and ``text``.
    Only documents that share a term of positive weight with the item score; equal scores
    are ranked by doc_id, null ids last.  Rows that repeat a doc_id are ranked one by
    one; rows that repeat an item_id are one item.  Null and empty texts have no terms.
    Items are searched in groups of about ``terms_at_once`` terms.  The index and each
    group's result are stored in ``folder``.
    """
    spark = docs.sparkSession
    known = stored(vocabulary(docs), folder, "vocabulary")
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, rank int, doc_id long, score long"
    totals = known.where("term is null").first()
    if totals is None:
        return spark.createDataFrame([], schema)
    weight = F.floor(1000 * F.log((2.0 * totals.documents + 2) / (2.0 * F.col("documents") + 1))).cast("long")
    weighted = _terms_of(items.select("item_id", "text")).join(known, "term").select("item_id", "term", weight.alias("weight"))
    asked = weighted.where("weight > 0").groupBy("item_id").agg(
        F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    asked = stored(asked, folder, "items")
    groups = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // terms_at_once)
    index, results = build_index(docs, totals, folder, pairs), []
    for number in range(groups):
        here = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == number).toArrow()
        results.append(stored(_search_group(index, spark.sparkContext.broadcast(here), kind, k), folder, f"found-{number}"))
    if not results:
        return spark.createDataFrame([], schema)
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _search_group(index: DataFrame, asked, kind: str, k: int) -> DataFrame:
    """Best documents of each task's blocks for the items in the broadcast table ``asked``."""
    def find(batches):
        items = asked.value.combine_chunks()
        ids, terms = items.column("item_id"), items.column("terms").combine_chunks()
        ends, words = terms.offsets.to_numpy(), terms.values
        weights = items.column("weights").combine_chunks().values.to_numpy()
        found = [[] for _ in range(len(items))]
        for batch in batches:
            for row in range(len(batch)):
                ids_, slowness, names, quarters, maxima, counts = (batch.column(j)[row] for j in range(6))
                block = Block(np.frombuffer(ids_.as_py(), np.int64), np.frombuffer(slowness.as_py(), np.int64), names.values,
                              [np.frombuffer(q, np.uint8) for q in quarters.as_py()],
                              [np.frombuffer(m, np.uint8) for m in maxima.as_py()],
                              np.frombuffer(counts.as_py(), np.uint32))
                rows = pc.fill_null(pc.index_in(words, value_set=block.terms), -1).to_numpy(zero_copy_only=False)
                for j, (a, b) in enumerate(zip(ends, ends[1:])):
                    here = rows[a:b] >= 0
                    if here.any():
                        found[j] = block.best(rows[a:b][here].astype(np.int64), weights[a:b][here], k, found[j])
        picked = [(j, doc_id, -score) for j, best in enumerate(found) for score, doc_id in best]
        if picked:
            at, doc_ids, scores = zip(*picked)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(at)).combine_chunks(), pa.array(doc_ids, pa.int64()),
                                              pa.array(scores, pa.int64())], names=["item_id", "doc_id", "score"])

    return index.mapInArrow(find, f"item_id {kind}, doc_id long, score long")


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten stored documents that score highest for each benchmark item."""
    return search(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"),
                  work_dir(spark, "lexical_search"))
