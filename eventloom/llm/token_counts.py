"""Token counts under a byte-pair vocabulary, without producing tokens.

The symbols of a word form a linked list, and a heap holds its adjacent pairs
that the vocabulary can merge.  The pair of lowest rank is merged again and
again; the count is the number of first symbols less the number of merges.
Words repeat, so each task remembers the counts of words that it has seen.
"""

from __future__ import annotations

import heapq
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import read_corpus, text_slices

SPACE = "▁"
REMEMBERED = 500_000


def piece_ranks(model_file: str) -> dict[str, float]:
    """Merge ranks of the pieces of a SentencePiece BPE model, the lowest merging first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


def count_merged(symbols: str, ranks: dict[str, float]) -> int:
    """Tokens left of ``symbols``; characters outside the vocabulary count once per UTF-8 byte."""
    size = len(symbols)
    count = sum(1 if c in ranks else len(c.encode()) for c in symbols)
    ends, after, before = list(range(1, size + 1)), list(range(1, size + 1)), list(range(-1, size - 1))
    heap = []
    for i in range(size - 1):
        rank = ranks.get(symbols[i: i + 2])
        if rank is not None:
            heap.append((rank, i, i + 2))
    heapq.heapify(heap)
    while heap:
        _, left, end = heapq.heappop(heap)
        right = after[left] if ends[left] else size
        if right >= size or ends[right] != end:
            continue  # one of the two symbols has been merged since
        count -= 1
        ends[left], ends[right], after[left] = end, 0, after[right]
        if after[left] < size:
            before[after[left]] = left
            rank = ranks.get(symbols[left: ends[after[left]]])
            if rank is not None:
                heapq.heappush(heap, (rank, left, ends[after[left]]))
        if before[left] >= 0:
            rank = ranks.get(symbols[before[left]: end])
            if rank is not None:
                heapq.heappush(heap, (rank, before[left], end))
    return count


class WordCounts(dict):
    """Counts of words with the spaces before them, computed when first asked for."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        count = count_merged(word.replace(" ", SPACE), self.ranks)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = count
        return count


def _word_pattern(ranks: dict[str, float]) -> re.Pattern:
    """Cuts a text where no piece of the vocabulary reaches across: before spaces and around line ends."""
    if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in ranks):
        return re.compile(r"(?s).+")
    return re.compile(r" *[^ \n]+|\n| +")


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` per row of ``docs`` (``doc_id``, ``text``).

    Counts equal those of the SentencePiece library for a BPE model with byte
    fallback, a space put before the text and no other normalisation, without
    begin and end tokens.  Null and empty texts have no tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(piece_ranks(model_file))

    def count(batches):
        counts = WordCounts(ranks.value)
        words = _word_pattern(ranks.value).findall
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                tokens = [sum(map(counts.__getitem__, words(" " + t.decode().replace(SPACE, " ")))) if t else 0
                          for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(tokens, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all stored documents; the vocabulary lies in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_corpus(spark, base_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
