"""Digests and sizes that the jobs over stored tables return, against plain Python."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from corpus_rows import corpus, odd_texts

from eventloom.llm import decontamination, mixing, repeated_passages, sharding
from eventloom.llm.common import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = odd_texts()


@pytest.fixture(scope="module")
def stored_tables(spark):
    folder = work_dir(spark, "stored_results")
    corpus(spark, TEXTS).write.parquet(f"{folder}/documents.parquet")
    # Ids that sort differently as strings than as numbers.
    items = [(k, f"w{k}") for k in (1, 2, 9, 10, 11, 21)] + [(3, None), (100, "no such words")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_digest_of_benchmark_items(spark, stored_tables):
    found = {r.doc_id: r for r in decontamination.contaminated_documents(spark, stored_tables).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        items = sorted(str(k) for k in (1, 2, 9, 10, 11, 21) if f"w{k}" in words)
        hits = sum(w in {f"w{k}" for k in items} for w in words)
        assert (found[i].n_words, found[i].n_hit, found[i].n_items) == (len(words), hits, len(items))
        assert found[i].items_sha256 == sha256(",".join(items).encode()).hexdigest()
        assert found[i].contaminated == (hits > 0 and 20 * hits >= len(words))


def test_digest_of_what_stays_without_repeats(spark, stored_tables):
    found = {r.doc_id: r for r in repeated_passages.documents_without_repeats(spark, stored_tables).collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        removed = set()
        for k in range(len(words) - 19):
            window = tuple(words[k: k + 20])
            if window in seen:
                removed.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in removed)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(removed))
        assert found[i].kept_sha256 == sha256(kept.encode()).hexdigest()


def test_words_taken_by_the_mix(spark, stored_tables):
    rows = mixing.mixed_documents(spark, stored_tables).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}
    sources = defaultdict(list)
    for r in rows:
        sources[None if r.doc_id % 4 == 0 else r.doc_id % 4].append(r)
    for members in sources.values():
        size = sum(r.size for r in members)
        assert {r.source_size for r in members} == {size} and len({r.target for r in members}) == 1
        rate = members[0].target / size
        # Every document is taken its expected number of times, rounded down or up.
        assert all(r.size == 0 == r.taken or abs(r.taken / r.size - rate) < 1 for r in members)
        assert abs(sum(r.taken for r in members) - members[0].target) <= max(r.size for r in members)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_shards_hold_every_text_once(spark, stored_tables):
    rows = sharding.sharded_documents(spark, stored_tables).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)}
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    assert set(shards) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
