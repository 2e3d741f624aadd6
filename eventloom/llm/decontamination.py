"""Benchmark decontamination: find and remove benchmark passages in training text.

The word n-grams of all benchmark items form a hash set that every task holds.
Training texts are scanned window by window against it, and a hit is confirmed
on the words themselves.  The set is built from benchmark items only, in blocks
of at most ``block_words`` words; a larger benchmark takes several scans, whose
hits are merged, so the memory of a task stays bounded.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import read_corpus, stored, text_slices, window_hashes, word_hashes, work_dir

WIDTH, BLOCK_WORDS = 13, 500_000

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
NORMALISE = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                  for c in range(256))


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALISE).split()


class WindowSet:
    """The windows of some benchmark items, by length, with the items that hold each."""

    def __init__(self, items: list[tuple[str, list[bytes]]], width: int):
        self.known = {w for _, words in items for w in words}
        self.windows: dict[int, dict[tuple, set[str]]] = {}
        for item, words in items:
            size = min(width, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                self.windows.setdefault(size, {}).setdefault(tuple(words[i: i + size]), set()).add(item)
        self.hashes = {size: np.unique(np.concatenate([window_hashes(word_hashes(list(w)), size) for w in held]))
                       for size, held in self.windows.items()}

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans ``(start, end)`` of the words that lie in a known window, and the items hit."""
        known = np.fromiter(map(self.known.__contains__, words), bool, len(words))
        spans, items = [], set()
        if not known.any():
            return spans, items
        runs = np.flatnonzero(np.diff(np.concatenate(([False], known, [False]))))
        for start, end in zip(runs[::2].tolist(), runs[1::2].tolist()):
            sizes = [s for s in self.windows if s <= end - start]
            hashes = word_hashes(words[start:end]) if sizes else None
            for size in sizes:
                for i in np.flatnonzero(np.isin(window_hashes(hashes, size), self.hashes[size])).tolist():
                    found = self.windows[size].get(tuple(words[start + i: start + i + size]))
                    if found:
                        spans.append((start + i, start + i + size))
                        items |= found
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of spans, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS):
    """The items as lists of ``(item_id, words)`` with at most ``block_words`` words each (one item at least)."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        words = normal_words((row[1] or "").encode())
        if block and held + len(words) > block_words:
            yield block
            block, held = [], 0
        block.append((row[0] or "", words))
        held += len(words)
    yield block


SPANS, ITEMS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())
FOUND = "_n_words long, _spans array<struct<start:int,end:int>>, _items array<string>"


@lru_cache(maxsize=1)
def worker_windows(held: Broadcast, width: int) -> WindowSet:
    """One window set per Python worker, so that later tasks find it built."""
    return WindowSet(held.value, width)


def _scan(docs: DataFrame, held: Broadcast, width: int, keep_text: bool) -> DataFrame:
    """Add ``_n_words``, ``_spans`` and ``_items``, joined with those of an earlier scan."""
    fields = [f for f in docs.schema.fields if f.name not in ("_n_words", "_spans", "_items")
              and (keep_text or f.name != "text")]
    names, again = [f.name for f in fields], "_spans" in docs.columns

    def scan(batches):
        known = worker_windows(held, width)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                before = part.select(["_spans", "_items"]).to_pylist() if again else [None] * len(texts)
                counts, spans, hit = [], [], []
                for text, old in zip(texts, before):
                    words = normal_words(text)
                    own, own_items = known.hits(words)
                    if old and old["_spans"]:
                        own = merged(own + [(x["start"], x["end"]) for x in old["_spans"]])
                    counts.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in own])
                    hit.append(sorted(own_items.union(old["_items"] if old else ())))
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names]
                    + [pa.array(counts, pa.int64()), pa.array(spans, SPANS), pa.array(hit, ITEMS)],
                    names=names + ["_n_words", "_spans", "_items"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields) + FOUND
    return docs.mapInArrow(scan, schema)


def with_hits(docs: DataFrame, benchmark: DataFrame, width: int, block_words: int, keep_text: bool) -> DataFrame:
    """``docs`` with ``_n_words``, ``_spans``, ``_items``, ``_n_hit`` and ``_contaminated``."""
    blocks, folder, k = benchmark_blocks(benchmark, block_words), None, 0
    items, following = next(blocks), next(blocks, None)
    while following is not None:
        # The driver holds a block and the next one, never the whole benchmark.
        folder, held = folder or work_dir(docs.sparkSession, "decontamination"), docs.sparkSession.sparkContext.broadcast(items)
        docs, k = stored(_scan(docs, held, width, True), folder, f"block-{k}"), k + 1
        held.unpersist()
        items, following = following, next(blocks, None)
    docs = _scan(docs, docs.sparkSession.sparkContext.broadcast(items), width, keep_text)
    n_hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.withColumn("_n_hit", n_hit).withColumn(
        "_contaminated", (F.col("_n_hit") > 0) & (20 * F.col("_n_hit") >= F.col("_n_words")))


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark hits per document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Words are runs of ASCII letters and digits and of characters
    beyond ASCII, with A-Z lower-cased.  A window is ``width`` consecutive words
    of an item, or all of a shorter item.  Returns ``(doc_id, n_words, n_hit,
    spans, items, contaminated)`` per input row: the words inside any window,
    their spans in word positions, the items whose windows occur, and whether at
    least one word in twenty is hit.  Null texts have no words; items without
    words hit nothing; repeated rows are judged one by one.
    """
    found = with_hits(docs.select("doc_id", "text"), benchmark, width, block_words, keep_text=False)
    return found.select("doc_id", *[F.col(f"_{c}").alias(c) for c in
                                    ("n_words", "n_hit", "spans", "items", "contaminated")])


def without_spans(text: str | None, spans: list) -> str | None:
    """The text with each span of words, and what lies between its words, cut out."""
    if not spans:
        return text
    data = text.encode()
    flat, edges, end, out, at = data.translate(NORMALISE), [], 0, [], 0
    for word in flat.split():
        start = flat.index(word, end)
        end = start + len(word)
        edges.append((start, end))
    for first, last in spans:
        out.append(data[at: edges[first][0]])
        at = edges[last - 1][1]
    return (b"".join(out) + data[at:]).decode()


def decontaminated(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, block_words: int = BLOCK_WORDS,
                   cut_spans: bool = False) -> DataFrame:
    """``docs`` without its contaminated rows; columns and other rows are unchanged.

    With ``cut_spans`` all rows stay and the hit spans are cut from their texts.
    """
    # Columns go by their place, so that none can clash with those of the scan.
    names = ["text" if name == "text" else f"c{k}" for k, name in enumerate(docs.columns)]
    found = with_hits(docs.toDF(*names), benchmark, width, block_words, keep_text=True)
    if cut_spans:
        found = found.withColumn("text", F.udf(without_spans, "string")("text", "_spans"))
    else:
        found = found.where(~F.col("_contaminated"))
    return found.select(names).toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark hits of every stored document, with a digest of the items hit."""
    found = contamination(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
