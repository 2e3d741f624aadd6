"""Identical texts, ranked search and whitening against plain versions on small invented rows."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from corpus_rows import corpus, odd_texts

from eventloom.llm import exact_duplicates, lexical_search, whitening
from eventloom.llm.common import work_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_chunks_rejoin_and_follow_the_content():
    rng = random.Random(1)
    text = rng.randbytes(300_000)
    found = exact_duplicates.chunks(text)
    assert b"".join(found) == text and len(found) > 20
    assert all(exact_duplicates.LEAST <= len(c) <= exact_duplicates.MOST for c in found[:-1])
    moved = exact_duplicates.chunks(b"a new start" + text)
    assert len(set(found) & set(moved)) >= len(found) - 2
    for other in (b"", b"x", b"ab" * 100_000):
        assert b"".join(exact_duplicates.chunks(other)) == other


@pytest.mark.parametrize("id_bytes", [1, 16])
def test_identical_texts_equal_plain_groups(spark, id_bytes):
    rng = random.Random(2)
    long = ["".join(rng.choices("abcdefg \n", k=20_000)) for _ in range(30)]
    texts = odd_texts() + long + long[:4] + [long[0][:-1] + "x", long[0] + " ", "Two words", "two words "]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    # With identifiers of one byte several chunks share one, and all are named anew.
    found = exact_duplicates.identical_texts(corpus(spark, texts), work_dir(spark, "test"), id_bytes).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected


def test_identical_texts_with_missing_and_repeated_ids(spark):
    docs = corpus(spark, ["a", "a", "a", "b", "b"], [None, 3, 3, None, None])
    found = exact_duplicates.identical_texts(docs, work_dir(spark, "test")).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found), key=str) == [
        (3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 2, True), (None, None, 2, True)]
    assert exact_duplicates.identical_texts(corpus(spark, []), work_dir(spark, "test")).count() == 0


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _ranked(texts, items, k):
    docs = {i: Counter(_terms(t)) for i, t in enumerate(texts) if _terms(t)}
    words = {i: sum(c.values()) for i, c in docs.items()}
    holding = Counter(term for c in docs.values() for term in c)
    rows = set()
    for item, text in items:
        scores = Counter()
        for term in set(_terms(text)) & holding.keys():
            weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[term] + 1)))
            for i, counts in docs.items():
                if counts[term]:
                    slow = 10 + 90 * words[i] * len(docs) // sum(words.values())
                    scores[i] += weight * (10 ** 9 * counts[term] // (1000 * counts[term] + 8 * slow))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    return rows


@pytest.mark.parametrize("pairs, terms_at_once", [(50, 20), (1 << 21, 200_000)])
def test_search_equals_scoring_all_documents(spark, pairs, terms_at_once):
    texts = odd_texts() + ["w3 w3 w3 W4", "İ ß ẞ ÀB àb", "one"] * 7
    items = [("a", "W3 w4, w5"), ("b", None), ("c", "nowhere"), ("d", "one ÀB\nUBER über"), (None, "naïve it's #tag"),
             ("e", texts[20]), ("f", "")]
    rows = spark.createDataFrame(items, "item_id string, text string")
    found = lexical_search.search(corpus(spark, texts), rows, work_dir(spark, "test"), 10, pairs, terms_at_once)
    assert {tuple(r) for r in found.collect()} == _ranked(texts, items, 10)


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    for docs, asked in ((corpus(spark, []), items), (corpus(spark, [None, "--"]), items),
                        (corpus(spark, ["w1", "w2"]), items.limit(0))):
        found = lexical_search.search(docs, asked, work_dir(spark, "test"))
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.isEmpty()


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, v string, whitened int")


def test_whitening_equals_numpy_on_sound_rows(spark):
    rng = np.random.default_rng(4)
    sound = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + rng.normal(size=12) * 50).astype(np.float32)
    rows = [(i, v.tolist(), 1, "x", None) for i, v in enumerate(sound)] + [(7, sound[7].tolist(), 1, "x", None)]
    bad = [None, [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("-inf")], [], [1.0] * 5]
    done, model = whitening.whitened(_vectors(spark, rows + [(1000 + i, v, 1, "x", None) for i, v in enumerate(bad)]),
                                     work_dir(spark, "test"))
    x = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64) + 100_000
    n, off = len(x), len(x) * x - x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = off / n @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = sorted(done.collect(), key=lambda r: r.vec_id)
    order = sorted(range(n), key=lambda i: rows[i][0])
    assert [r.vec_id for r in found] == [rows[i][0] for i in order]
    assert [int(r.deviation) for r in found] == [int((off[i].astype(object) ** 2).sum()) for i in order]
    assert np.allclose(np.abs([r.whitened for r in found]), np.abs(expected[order]), atol=1e-8)
    assert model["n"] == n and model["identity_error"] < 1e-9
    assert np.allclose(model["explained"], values[::-1][:8] / values.sum())


def test_covariance_is_exact_for_values_of_any_size(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.25, -3.5, 1e9, -1e14, 3e14]) for _ in range(4)]) for i in range(40)]
    n, sums, matrix = whitening.covariance(spark.createDataFrame(rows, "vec_id long, v array<double>"), 4)
    x = [[math.floor(1024 * e) + 100_000 for e in v] for _, v in rows]
    assert sums == [sum(c) for c in zip(*x)]
    for a in range(4):
        for b in range(4):
            exact = sum((n * r[a] - sums[a]) * (n * r[b] - sums[b]) for r in x)
            assert matrix[a, b] == exact / n ** 3


def test_whitening_without_spread(spark):
    for rows in ([], [(1, None, 1, "x", 1)], [(i, [1.0, 2.0], 1, "x", 1) for i in range(5)]):
        done, model = whitening.whitened(_vectors(spark, rows), work_dir(spark, "test"))
        assert [r.whitened for r in done.collect()] == [[]] * (len(rows) if len(rows) > 1 else 0)
        assert model["explained"] == [] and model["identity_error"] == 0.0
