"""Archives, token counts, token files and language-model scores: round trips and library results."""

import gzip
import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus_rows import corpus, odd_texts

from eventloom.llm import language_model, token_counts, token_files, web_archive
from eventloom.llm.common import work_dir


@pytest.fixture(scope="module")
def docs(spark):
    return corpus(spark, odd_texts()).cache()


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_archives_compressed_record_by_record():
    def record(payload):
        http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
        return b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" % len(http) + http + b"\r\n\r\n"

    payloads = [b"one", b"", b"\r\n\r\nWARC/1.1\r\n" * 9000]
    for content in (b"".join(gzip.compress(record(p)) for p in payloads), gzip.compress(b"".join(map(record, payloads)))):
        assert [payload for _, _, payload in web_archive.parse_archive(content)] == payloads
    assert list(web_archive.parse_archive(gzip.compress(b""))) == []


def test_archives_give_the_pages_back(spark):
    long, other = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 80, "<b>x</b>" * 200
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"),
             (5, "http://e", None), (6, "http://f", other), (7, "http://g", long), (7, "http://g", long), (None, "u", other)]
    folder = work_dir(spark, "test") + "/archives"
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = web_archive.read_archives(spark, folder).collect()
    assert len(rows) == len(pages)
    sha = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    expected = Counter((i, sha(h), len((h or "").encode()),
                        7 if h == long and i != 7 else 6 if i is None else None) for i, _, h in pages)
    assert Counter((r.page_id, r.payload_digest, r.payload_bytes, r.refers_to) for r in rows) == expected
    html = {i: h for i, _, h in pages}
    for r in rows:
        assert (r.record_type == "revisit") == (r.refers_to is not None) == (r.payload is None)
        assert r.payload is None or r.payload.decode() == (html[r.page_id] or "")
    assert {r.url for r in rows if r.page_id == 1} == {"http://a/%20b"}


def test_token_counts_equal_the_library(docs, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor

    name = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=name)
    found = {r.doc_id: r for r in token_counts.token_counts(docs, name).collect()}
    for i, text in enumerate(odd_texts()):
        n = len(library.encode(text or ""))
        assert (found[i].n_tokens, found[i].over_limit, found[i].n_bytes) == (n, n > 4096, len((text or "").encode()))


@pytest.mark.parametrize("text", ["  a  b\n\tc ", "<s> </s>ﬁ①", "a▁b", "x" * 300, "aaaa bbbb    ", "\n \n  z", "👍🏽 ok"])
def test_merging_counts_odd_strings_like_the_library(tokenizers_dir, text):
    from sentencepiece import SentencePieceProcessor

    name = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    ranks = token_counts.piece_ranks(name)
    whole = token_counts.SPACE + text.replace(" ", token_counts.SPACE)
    assert token_counts.count_merged(whole, ranks) == len(SentencePieceProcessor(model_file=name).encode(text))


def test_token_files_give_the_ids_back(spark, docs, tokenizers_dir):
    from pyarrow import ipc, memory_map
    from tokenizers import Tokenizer

    name = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    folder = work_dir(spark, "test") + "/tokens"
    files = spark.createDataFrame(token_files.write_token_files(docs, name, 2, folder, length=64, batch=4).collect())
    found = {r.doc_id: r for r in token_files.read_documents(files).collect()}
    tokenizer, start, every = Tokenizer.from_file(name), 0, []
    for i, text in enumerate(odd_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
        every += ids
    read = []
    for row in sorted(files.collect()):
        with memory_map(row.path.removeprefix("file:") + ".arrow") as source:
            table = ipc.open_file(source).read_all()
        assert all(len(s) == 64 for s in table.column("ids").to_pylist())
        ids, mask = (np.array(table.column(c).to_pylist()).reshape(-1) for c in ("ids", "mask"))
        read += ids[mask].tolist()
    assert read == every


def test_language_model_scores(spark):
    rng = np.random.default_rng(1)
    # Two invented languages: the words before a word tell which one it comes from.
    texts = [" ".join(f"{'ab'[i % 2]}{k}" for k in rng.zipf(1.5, 300).clip(1, 400)) for i in range(240)] + [None, ""]
    docs = corpus(spark, texts)
    train = docs.where(~language_model.held_out(docs.doc_id))
    found = language_model.scored(docs, train).collect()
    words = [(t or "").encode().lower().split() + [b""] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for tokens, h in zip(words, held) if not h for w in tokens)
    total = sum(counts.values())
    for r in found:
        tokens = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert r.base_score == pytest.approx(base)
    unseen = [r for r in found if held[r.doc_id]]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.05 * sum(r.n_tokens for r in unseen)


def word_counts(spark, counts):
    return spark.createDataFrame([(k * 7919, n) for k, n in enumerate(counts, 1)], "hash long, n long")


def test_probabilities_of_all_words_sum_to_one(spark):
    words = language_model.vocabulary(word_counts(spark, [900, 400, 90, *[25] * 700, 3, 1]))
    model = language_model.Model(words)
    model.table += np.random.default_rng(2).normal(0, 0.3, model.table.shape)
    every = np.arange(len(words.counts))
    assert len(model.classes) < len(every) == 704
    for context in ([0, 3], [700, model.before], [model.before, model.before]):
        logs = model.log_probabilities(np.repeat(np.array(context)[:, None], len(every), axis=1), every)
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_words_are_found_by_their_hashes():
    rng = np.random.default_rng(3)
    for n in (1, 2, 700):
        hashes = np.unique(np.append(rng.integers(1 << 64, size=n, dtype=np.uint64), np.uint64(5)))
        words = language_model.Vocabulary(hashes, np.arange(1, len(hashes) + 1), *[None] * 4)
        others = np.array([0, 4, 6, (1 << 64) - 1], np.uint64)
        assert words.find(np.append(hashes, others)).tolist() == [*range(1, len(hashes) + 1), 0, 0, 0, 0]


def test_steps_of_a_row_are_added_up():
    rng = np.random.default_rng(6)
    rows, steps = rng.zipf(1.3, 3000).clip(1, 500), rng.normal(size=(3000, 5)).astype(np.float32)
    values, squares, sums = np.zeros((501, 5), np.float32), np.ones(501, np.float32), np.zeros((501, 5))
    language_model._move(values, squares, rows, steps)
    np.add.at(sums, rows, steps)
    norms = 1 + (sums ** 2).mean(axis=1)
    assert np.allclose(squares, norms, rtol=1e-3)
    assert np.allclose(values, language_model.RATE * sums / np.sqrt(norms)[:, None], atol=1e-4)


def test_probabilities_of_extreme_scores():
    vectors = np.array([[200, 1], [-200, 1], [0, 1]], np.float32)
    values, logs = np.array([[1, 0], [-1, 0], [0.5, 0]], np.float32), np.log(np.array([0.5, 0.25, 0.25], np.float32))
    found = language_model._picked(vectors, values, logs, np.array([2, 1, 0]))
    assert found == pytest.approx([-100 + np.log(0.5), 0, np.log(0.5)], abs=1e-3)


def test_every_word_above_the_minimum_count_is_learned_in_its_context(spark):
    # Invented pairs: 1,500 words, none of them frequent, and each is always followed by the same other word.
    rng = np.random.default_rng(4)
    texts = [" ".join(f"a{k} b{k}" for k in rng.integers(1500, size=400)) for _ in range(400)]
    found = language_model.scored(corpus(spark, texts), corpus(spark, texts)).collect()
    gain = sum(r.score - r.base_score for r in found) / sum(r.n_tokens for r in found)
    assert gain > 0.5


def test_empty_tables(spark, tokenizers_dir):
    empty = corpus(spark, [])
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = work_dir(spark, "test")
    web_archive.write_archives(pages, folder + "/archives")
    assert web_archive.read_archives(spark, folder + "/archives").isEmpty()
    assert token_counts.token_counts(empty, os.path.join(tokenizers_dir, "piece_bpe_32k.model")).isEmpty()
    files = token_files.write_token_files(empty, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), 2, folder + "/t")
    assert token_files.read_documents(files).isEmpty()
    assert language_model.scored(empty, empty).isEmpty()
