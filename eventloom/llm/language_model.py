"""Scores of documents under a log-bilinear language model trained on the corpus.

Every word that occurs at least ``MIN_COUNT`` times in the training texts has its
own vectors, so the vocabulary grows with the corpus; only rarer words share one.
The model predicts a token from the two before it: a linear map of their vectors
is matched first with the vector of each class of words, then with the vector of
each word of the class.  Classes hold words of like frequency.  Both steps are
normalised in full.  Among the rare words a word's probability follows its count,
so every word, seen or not, has a probability, and they sum to one.

Training is by noise-contrastive estimation, in numpy and in parallel: in every
round each task trains a copy of the model on its own documents, and the vectors
are averaged by how often a task has met their words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventloom.llm.common import read_corpus, stored, text_slices, word_hashes, work_dir

MIN_COUNT, SIZE, NOISE, ROUNDS, BATCH, RATE = 20, 24, 64, 3, 1 << 14, 0.05

#: Rows of the model that are averaged together, and scores held at once.
PIECE, CELLS = 1 << 14, 1 << 17

#: The end of a text; no word is empty.
END = xxh3_64_intdigest(b"")


def token_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a text, A-Z in lower case, and of its end."""
    return word_hashes(text.lower().split() + [b""])


def token_statistics(docs: DataFrame) -> DataFrame:
    """``(hash, n)``: how often each token occurs in ``docs``."""

    def count(batches):
        for batch in batches:
            for _, texts in text_slices(batch, "text", 32 << 20):
                tokens, counts = np.unique(word_hashes([w for t in texts for w in (*t.lower().split(), b"")]),
                                           return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)],
                                                 names=["hash", "n"])

    return docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Words with vectors, numbered from 1 by falling count; number 0 stands for all rarer ones."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    groups: np.ndarray
    tokens: int
    distinct: int

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """The number of each token."""
        # Hashes are spread evenly, so the first bits of one lead to its place or just before it.
        bits = max(1, len(self.hashes).bit_length())
        first = np.searchsorted(self.hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        at = np.minimum(first, len(self.hashes) - 1)[tokens >> np.uint64(64 - bits)]
        later = np.flatnonzero(self.hashes[at] < tokens)
        while len(later):
            at[later] += 1
            later = later[at[later] < len(self.hashes) - 1]
            later = later[self.hashes[at[later]] < tokens[later]]
        at = np.minimum(at, len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, self.numbers[at], 0)


def vocabulary(counts: DataFrame, least: int = MIN_COUNT) -> Vocabulary:
    """All tokens that occur ``least`` times or more.

    A class ends where the square roots of its words' shares add up to one: this
    keeps the sum of classes and of words in a token's class small.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    own = counts.where(F.col("n") >= least).toArrow()
    hashes, numbers = own["hash"].to_numpy().view(np.uint64), own["n"].to_numpy()
    order = np.lexsort((hashes, -numbers))
    hashes, numbers = hashes[order], numbers[order]
    roots = np.floor(np.cumsum(np.sqrt(numbers / max(1, total[0])))).astype(np.int32)
    order = np.argsort(hashes)
    return Vocabulary(np.append(hashes[order], np.uint64(0)) if not len(order) else hashes[order],
                      (order + 1).astype(np.int32) if len(order) else np.zeros(1, np.int32),
                      np.append(total[0] - numbers.sum(), numbers).astype(np.int64),
                      np.append(0, roots - roots[:1] + 1).astype(np.int32), total[0], total[1])


def contexts(words: np.ndarray, starts: np.ndarray, before: int) -> np.ndarray:
    """For each token the last and the second last word before it in its text (``before``: none)."""
    place = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    return np.stack([np.where(place >= k, np.roll(words, k), before) for k in (1, 2)])


class Model:
    """Vectors of words as context and as target, of classes, and a map per context place, in one table.

    Targets and classes are matched by their deviation from the shares in the
    corpus; their last value is a bias.
    """

    def __init__(self, words: Vocabulary, size: int = SIZE, table: np.ndarray | None = None):
        n, groups = len(words.counts), int(words.groups[-1]) + 1
        if table is None:
            table = np.zeros((n + 1 + groups + 2 * size, 2 * size + 1), np.float32)
            table[:n + 1, :size] = np.random.default_rng(5).normal(0, 0.3, (n + 1, size))
            table[n + 1 + groups:, :size] = np.tile(np.eye(size), (2, 1))
        self.table = table.astype(np.float32)
        self.context, self.targets = self.table[:n + 1, :size], self.table[:n, size:]
        self.classes, self.maps = self.table[n + 1: n + 1 + groups, size:], self.table[n + 1 + groups:, :size]
        self.before, self.groups = n, words.groups
        self.edges = np.searchsorted(words.groups, np.arange(groups + 1))
        held = np.add.reduceat(words.counts, self.edges[:-1])
        self.class_logs = np.log((held + 1) / (held + 1).sum()).astype(np.float32)
        self.word_logs = np.log(np.maximum(words.counts, 1) / np.maximum(held, 1)[words.groups]).astype(np.float32)

    def predicted(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of the context words side by side, and the vector expected next with a one for the bias."""
        given = np.concatenate([self.context[place] for place in context], axis=1)
        vector = np.ones((len(given), self.maps.shape[1] + 1), np.float32)
        np.matmul(given, self.maps, out=vector[:, :-1])
        return given, vector

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log of each target's probability after its context: that of its class, then of the word in it."""
        logs, order = np.empty(len(target)), np.argsort(target, kind="stable")
        for start in range(0, len(order), 1 << 16):
            at = order[start: start + (1 << 16)]
            word, vector = target[at], self.predicted(context[:, at])[1]
            group = self.groups[word]
            found = _picked(vector, self.classes, self.class_logs, group)
            for g, a, b in _runs(group):
                first, end = self.edges[g: g + 2]
                if end - first > 1:
                    found[a:b] += _picked(vector[a:b], self.targets[first:end], self.word_logs[first:end],
                                          word[a:b] - first)
            logs[at] = found
        return logs

    def train(self, context: np.ndarray, target: np.ndarray, pool: np.ndarray, rng, squares: np.ndarray):
        """One step of noise-contrastive estimation: tell the targets from words drawn by frequency.

        ``target`` and ``pool`` are sorted.  Noise comes from ``pool``, for the
        second step from its words of the target's class.
        """
        given, vector = self.predicted(context)
        group, size, level = self.groups[target], self.maps.shape[1], np.float32(np.log(NOISE))
        back, n = np.zeros_like(vector), self.before + 1
        rows, steps = [], []

        def repelled(vectors, noise, weights):
            """Steps of the vectors, and of the noise drawn for them; also for stacks of both."""
            down = vectors @ noise.swapaxes(-1, -2)
            np.subtract(level, down, out=down)
            np.exp(down, out=down)
            down += 1
            np.divide(weights, down, out=down)
            return down @ noise, down.swapaxes(-1, -2) @ vectors

        def contrast(values, logs, a, b, draw, first):
            # Few candidates all count, by their share; of many some are drawn, anew for every few tokens.
            every = len(values) <= NOISE
            for at in range(a, b, 2048 if every else 512):
                part = slice(at, min(b, at + (2048 if every else 512)))
                noise = np.arange(len(values)) if every else draw()
                moved, step = repelled(vector[part], values[noise], -NOISE * np.exp(logs) if every else np.float32(-1))
                back[part] += moved
                rows.append(noise + first)
                steps.append(step)

        def attract(values, own, first):
            kept = values[own]
            up = 1 / (1 + np.exp(np.einsum("ij,ij->i", vector, kept) - level))[:, None]
            np.add(back, up * kept, out=back)
            rows.append(own + first)
            steps.append(up * vector)

        attract(self.classes, group, n)
        contrast(self.classes, self.class_logs, 0, len(target),
                 lambda: self.groups[pool[rng.integers(len(pool), size=NOISE)]], n)
        attract(self.targets, target, 0)
        large = []
        for g, a, b in _runs(group):
            first, end = self.edges[g: g + 2]
            if end - first <= NOISE:
                contrast(self.targets[first:end], self.word_logs[first:end], a, b, None, first)
            else:
                large += [(g, at, min(b, at + 512)) for at in range(a, b, 512)]
        if large:
            # Most classes have few tokens in a step, so those with like numbers of tokens are taken together.
            g, a, b = np.array(large).T
            places = np.searchsorted(pool, self.edges)
            noise = pool[rng.integers(places[g][:, None], places[g + 1][:, None], size=(len(g), NOISE))]
            for runs, at, inside in _stacks(a, b - a):
                moved, step = repelled(vector[at] * inside[:, :, None], self.targets[noise[runs]], np.float32(-1))
                back[at[inside]] += moved[inside]
                rows.append(noise[runs].reshape(-1))
                steps.append(step.reshape(-1, size + 1))
        back = back[:, :-1]
        maps = given.T @ back
        words = (back @ self.maps.T).reshape(-1, size)
        _move(self.table[:, size:], squares[1], np.concatenate(rows), np.concatenate(steps))
        _move(self.table[:, :size], squares[0], context.T.reshape(-1), words)
        _move(self.table[:, :size], squares[0], np.arange(len(self.table) - len(maps), len(self.table)), maps)


def _runs(sorted_values: np.ndarray):
    """``(value, start, end)`` of each run of equal values."""
    edges = np.flatnonzero(np.diff(sorted_values, prepend=-1, append=-1))
    return zip(sorted_values[edges[:-1]].tolist(), edges[:-1].tolist(), edges[1:].tolist())


def _stacks(starts: np.ndarray, sizes: np.ndarray):
    """Runs of rows in stacks of equal width: ``(runs, rows, inside)``, where rows not ``inside`` only fill up."""
    # Widths grow by half an octave, so little is filled up.
    widths = np.ceil(2 ** (np.ceil(2 * np.log2(sizes)) / 2)).astype(np.int64)
    for width in np.unique(widths):
        runs = np.flatnonzero(widths == width)
        place = np.arange(width)
        inside = place < sizes[runs, None]
        yield runs, np.where(inside, starts[runs, None] + place, starts[runs, None]), inside


def _picked(vectors: np.ndarray, values: np.ndarray, logs: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Natural log of the probability of ``own`` among all ``values``, per vector."""
    found, rows = np.empty(len(own), np.float32), max(1, min(len(own), CELLS // len(values)))
    # The vectors end in a one, so the logs can be added to the biases.
    values = np.concatenate([values[:, :-1], values[:, -1:] + logs[:, None]], axis=1)
    held, ones = np.empty((rows, len(values)), np.float32), np.ones(len(values), np.float32)
    for start in range(0, len(own), rows):
        part = slice(start, start + rows)
        scores = np.matmul(vectors[part], values.T, out=held[:len(own) - start])
        found[part] = scores[np.arange(len(scores)), own[part]]
        with np.errstate(over="ignore"):
            sums = np.exp(scores, out=scores) @ ones
        if not (sums.min() > 1e-30 and sums.max() < 1e30):
            # Floats hold no such powers: take each row relative to its largest score.
            np.matmul(vectors[part], values.T, out=scores)
            most = scores.max(axis=1)
            scores -= most[:, None]
            found[part] -= most
            sums = np.exp(scores, out=scores) @ ones
        found[part] -= np.log(sums)
    return found


def _move(values: np.ndarray, squares: np.ndarray, rows: np.ndarray, steps: np.ndarray) -> None:
    """Add up the steps of each row and take them, shorter the more a row has moved."""
    order = np.argsort(rows.astype(np.int32))
    rows = rows[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    step = np.empty((len(starts), steps.shape[1]), np.float32)
    for runs, at, inside in _stacks(starts, np.diff(np.append(starts, len(rows)))):
        part = steps.take(order[at], axis=0)
        step[runs] = part[:, 0] if part.shape[1] == 1 else (inside.astype(np.float32)[:, None] @ part)[:, 0]
    rows = rows[starts]
    squares[rows] += np.einsum("ij,ij->i", step, step) / step.shape[1]
    values[rows] += RATE * step / np.sqrt(squares[rows])[:, None]


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of several texts in a row, and where each text starts."""
    parts = [token_hashes(t) for t in texts]
    sizes = np.array([len(p) for p in parts])
    return np.concatenate(parts), np.cumsum(sizes) - sizes


def fit(model: Model, known: Vocabulary, texts: list[bytes], rng, squares: np.ndarray) -> np.ndarray:
    """Train ``model`` on some texts; returns how often each row of its table was met."""
    tokens, starts = _joined(texts)
    target = known.find(tokens)
    context, pool = contexts(target, starts, model.before), np.sort(target)
    order = rng.permutation(len(target))
    # Few texts are learned in small steps: a handful of large ones would overshoot.
    size = min(BATCH, max(256, len(order) // 16))
    for at in range(0, len(order), size):
        part = order[at: at + size]
        part = part[np.argsort(target[part], kind="stable")]
        model.train(context[:, part], target[part], pool, rng, squares)
    met = np.full(len(model.table), len(target))
    met[:model.before + 1] = np.bincount(target, minlength=model.before + 1)
    met[model.before] = len(texts)
    return met


def trained_model(docs: DataFrame, words: Vocabulary, rounds: int = ROUNDS, size: int = SIZE) -> Model:
    """A model trained on all ``docs``, each in one of the ``rounds``."""
    spark, model = docs.sparkSession, Model(words, size)
    pieces = -(-len(model.table) // PIECE)
    for k in range(rounds):
        start = spark.sparkContext.broadcast((words, model.table.astype(np.float16)))

        def learn(batches):
            known, table = start.value
            own, met, rng = Model(known, size, table), 0, np.random.default_rng(k)
            squares = np.ones((2, len(table)), np.float32)
            for batch in batches:
                for _, texts in text_slices(batch, "text"):
                    met = met + fit(own, known, texts, rng, squares)
            rows = np.flatnonzero(met)
            for piece in np.unique(rows // PIECE).tolist():
                part = rows[rows // PIECE == piece]
                yield pa.RecordBatch.from_pydict({
                    "piece": [piece], "rows": [(part % PIECE).astype(np.int16).tobytes()],
                    "met": [met[part].astype(np.int32).tobytes()],
                    "part": [own.table[part].astype(np.float16).tobytes()]})

        def average(batches):
            sums: dict[int, tuple] = {}
            for batch in batches:
                for row in batch.to_pylist():
                    at, met = np.frombuffer(row["rows"], np.int16), np.frombuffer(row["met"], np.int32)
                    seen, value = sums.setdefault(row["piece"], (np.zeros(PIECE), np.zeros((PIECE, 2 * size + 1))))
                    seen[at] += met
                    value[at] += met[:, None] * np.frombuffer(row["part"], np.float16).reshape(len(at), -1)
            for piece, (seen, value) in sums.items():
                at = np.flatnonzero(seen)
                yield pa.RecordBatch.from_pydict({
                    "piece": [piece], "rows": [at.astype(np.int16).tobytes()], "met": [b""],
                    "part": [(value[at] / seen[at, None]).astype(np.float16).tobytes()]})

        own = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k).select("text")
        kind = "piece long, rows binary, met binary, part binary"
        for piece, rows, _, part in own.mapInArrow(learn, kind).repartition(pieces, "piece").mapInArrow(
                average, kind).collect():
            at = np.frombuffer(rows, np.int16).astype(np.int64) + piece * PIECE
            model.table[at] = np.frombuffer(part, np.float16).reshape(len(at), -1)
    return model


def scored(docs: DataFrame, train: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """Log10 probabilities of all ``docs`` (``doc_id``, ``text``) under a model learned from ``train``.

    Tokens are runs of characters other than ASCII white space, A-Z in lower
    case, and the end of the text.  Those that occur ``least`` times or more in
    ``train`` have their own vectors.  Returns ``(doc_id, n_tokens, n_known,
    train_tokens, base_score, score)`` per input row: the tokens, those that
    occur in ``train``, its size, the score by token counts alone (with one added
    to each) and the model's.  A null text is empty and consists of its end;
    repeated rows are scored one by one; without training texts all tokens are
    unknown.
    """
    folder = work_dir(docs.sparkSession, "language_model")
    counts = stored(token_statistics(train), folder, "counts")
    words = vocabulary(counts, least)
    model = trained_model(train, words)
    held = docs.sparkSession.sparkContext.broadcast((words, model.table.astype(np.float16)))
    rare_total = np.log10(int(words.counts[0]) + words.distinct - len(words.counts) + 2)
    total = np.log10(words.tokens + words.distinct + 1)

    def score(batches):
        known, table = held.value
        own = Model(known, (table.shape[1] - 1) // 2, table)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                tokens, starts = _joined(texts)
                word = known.find(tokens)
                model_log = own.log_probabilities(contexts(word, starts, own.before), word) / np.log(10)
                # The rare words' own part of the score follows from their counts, which are joined below.
                model_log -= np.where(word == 0, rare_total, 0)
                base_log = np.where(word == 0, 0, np.log10(known.counts + 1.0)[word])
                sizes = np.diff(np.append(starts, len(tokens)))
                rare = np.flatnonzero(word == 0)
                ends = np.searchsorted(rare, np.append(starts, len(tokens)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base_log, starts) - sizes * total),
                     pa.array(np.add.reduceat(model_log, starts)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens[rare].view(np.int64)))],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), folder, "rows")
    # Counts of rare tokens come by a join; unseen tokens add log 1.
    rare = rows.select("row", F.explode("rare").alias("hash")).join(counts, "hash").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(words.tokens)).cast("long").alias("train_tokens"), (F.col("base_score") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"))


def held_out(doc_id: Column) -> Column:
    """One document in seven, by its id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all stored documents, learned from those that are not held out."""
    docs = read_corpus(spark, base_dir, "documents")
    found = scored(docs, docs.where(~held_out(F.col("doc_id"))))
    return found.withColumn("held_out", held_out(F.col("doc_id"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
