"""Operators on documents against brute-force versions on small invented rows."""

import re

from collections import Counter, defaultdict

import pytest
from corpus_rows import corpus, odd_texts

from eventloom.llm import decontamination, mixing, near_duplicates, quality_rules, repeated_passages, sharding
from eventloom.llm.components import connected_components
from eventloom.llm.common import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return corpus(spark, odd_texts()).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return corpus(spark, [])


def _components(links, ids):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), work_dir(spark, "test"))
    expected = _components(links[:-1], {i for pair in links[:-1] for i in pair})
    assert {r.id: r.component for r in found.collect()} == expected


def _sets(texts, width):
    return [near_duplicates.shingle_set((t or "").encode(), width) for t in texts]


def _linked(sets, percent=80):
    return [(a, b) for b, y in enumerate(sets) for a, x in enumerate(sets[:b])
            if x and 100 * len(x & y) >= percent * len(x | y)]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, width):
    sets = _sets(odd_texts(), width)
    expected = _components(_linked(sets), range(len(sets)))
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, width).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.n_shingles == len(sets[i]) and r.kept == (expected[i] == i) for i, r in found.items())


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    base = [f"w{k}" for k in range(100)]
    # Each text replaces its own stretch of the base, so most pairs are similar but not linked.
    texts = [" ".join(base[:s] + [f"v{s}x{k}" for k in range(n)] + base[s + n:]) for s in range(0, 80, 4) for n in (9, 12)]
    sets = _sets(texts, 2)
    expected = _components(_linked(sets), range(len(sets)))
    found = near_duplicates.near_duplicate_groups(corpus(spark, texts), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert 1 < len(set(expected.values())) < len(texts)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    docs = corpus(spark, [text, text, "other words here", None, text, "without id"], [3, 1, 2, 4, 1, None])
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [1, 2, 4, None]


def test_repeated_ids_tie_their_texts_together(spark):
    one, two = (" ".join(f"{c}{k}" for k in range(50)) for c in "ab")
    found = near_duplicates.near_duplicate_groups(corpus(spark, [one, one, two, two], [1, 5, 5, 7]), 2).collect()
    assert {r.component_id for r in found} == {1}


def test_rows_that_share_an_id_keep_each_text(spark):
    one, two = (" ".join(f"{c}{k}" for k in range(50)) for c in "ab")
    left = near_duplicates.without_near_duplicates(corpus(spark, [one, one, two, two, two], [1, 5, 5, 7, 7])).collect()
    assert sorted(r.text for r in left) == [one, two]


def test_decontamination_leaves_columns_named_like_its_own(spark):
    rows = spark.createDataFrame([(1, "a b c", 5, "x", 7), (2, "d e f", 6, "y", 8)],
                                 "doc_id long, text string, _spans int, _items string, _n_words int")
    left = decontamination.decontaminated(rows, spark.createDataFrame([(1, "b")], "item_id long, text string"))
    assert [r.asDict() for r in left.collect()] == [rows.where("doc_id = 2").first().asDict()]


def test_rules_run_by_what_they_reject_of_the_rest():
    # The second rule rejects most, but nothing that the cheap first one leaves.
    patterns = [((True, True, False), 60), ((False, False, True), 5), ((False, False, False), 100), ((True, False, False), 1)]
    assert quality_rules.by_rejections_per_cost([1.0, 1.0, 4.0], patterns) == [0, 2, 1]
    assert quality_rules.by_rejections_per_cost([2.0, 1.0, 3.0], [((False, False, False), 9)]) == [1, 0, 2]
    assert quality_rules.by_rejections_per_cost([2.0, 1.0], []) == [1, 0]


def test_quality_statistics_equal_a_plain_count(docs):
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    for i, text in enumerate(odd_texts()):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k: k + 5]) for k in range(len(words) - 4)]
        counts, covered = Counter(windows), set()
        for k, window in enumerate(windows):
            if counts[window] > 1:
                covered.update(range(k, k + 5))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_rule_order_does_not_change_what_stays(docs):
    rules = quality_rules.style_rules()
    judged = {r.doc_id for r in quality_rules.judge_documents(docs).where("kept").collect()}
    for order in (rules, rules[::-1]):
        left = quality_rules.keep_good_documents(docs, order)
        assert left.columns == docs.columns
        assert {r.doc_id for r in left.collect()} == judged


def _hits(text, items, width=13):
    normal = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words, hit, found = normal.findall(lower(text)), set(), set()
    for item, passage in items:
        passage = normal.findall(lower(passage))
        size = min(width, len(passage))
        windows = {tuple(passage[k: k + size]) for k in range(len(passage) - size + 1)} if size else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k: k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [10, 1_000_000])
def test_decontamination_equals_a_plain_search(spark, docs, block_words):
    texts = odd_texts()
    items = [(1, " ".join(texts[20].split()[:30]).upper()), (2, "w1, w2!"), (3, None), (4, "..."), (5, texts[60])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, benchmark, block_words=block_words).collect()}
    expected = {i: _hits(t, items) for i, t in enumerate(texts)}
    assert {i: (r.n_words, r.n_hit, r.items) for i, r in found.items()} == expected
    left = decontamination.decontaminated(docs, benchmark, block_words=block_words)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (n, hit, _) in expected.items() if not (hit and 20 * hit >= n)}
    cut = decontamination.decontaminated(docs, benchmark, block_words=block_words, cut_spans=True)
    assert {r.doc_id: _hits(r.text, [])[0] for r in cut.collect()} == {i: n - hit for i, (n, hit, _) in expected.items()}


@pytest.mark.parametrize("bits", [12, 22])
def test_repeated_passages_equal_a_plain_search(docs, bits):
    seen, expected = set(), {}
    for i, text in enumerate(odd_texts()):
        words = WORD.findall(text or "")
        stays = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k: k + 20])
            if window in seen:
                stays[k: k + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(words), stays.count(False), " ".join(w for w, s in zip(words, stays) if s))
    found = repeated_passages.without_repeats(docs, bits=bits).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected


def test_mix_comes_near_its_targets(spark):
    texts = [" ".join(["w"] * (1 + 7 * i % 40)) for i in range(900)] + [None, ""]
    docs = corpus(spark, texts)
    rows = mixing.copies(docs, block=20).collect()
    assert sorted(r.doc_id for r in rows) == list(range(902))
    taken, targets, sizes = Counter(), {}, {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        targets[r.source], sizes[r.source] = r.target, r.source_size
    total = sum(sizes.values())
    level = {s: w for s, w in zip(["s1", "s2", "s3", None], (3, 1, 2, 3))}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    free = [s for s in targets if targets[s] < 2 * sizes[s]]
    assert len({round(targets[s] / level[s], 6) for s in free}) <= 1
    assert all(abs(taken[s] - targets[s]) <= 80 for s in targets)
    assert sorted(rows) == sorted(mixing.copies(docs.repartition(7), block=20).collect())
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == {
        r.doc_id: r.copies for r in mixing.copies(docs).collect() if r.copies}


def test_shards_hold_every_row_once_in_random_order(spark, docs, tmp_path):
    found = sharding.shuffled_shards(docs, shards=7, bucket_bytes=20_000).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(odd_texts())))
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shuffled_shards(docs.repartition(5), shards=7, bucket_bytes=20_000,
                                     folder=str(tmp_path / "shards")).collect()
    place = lambda rows: {r.doc_id: (r.shard, r.slot) for r in rows}
    assert place(found) == place(again)
    order = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert order != sorted(order)


def test_sharded_documents_come_from_written_shards(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.sharded_documents(spark, str(tmp_path))
    assert found.count() == docs.count()
    assert {int(re.search(r"/shard=(\d+)/", f)[1]) for f in found.inputFiles()} == set(range(sharding.SHARDS))


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(empty).isEmpty()
    assert quality_rules.judge_documents(empty).isEmpty()
    assert decontamination.contamination(empty, benchmark).isEmpty()
    assert repeated_passages.without_repeats(empty, bits=12).isEmpty()
    assert mixing.copies(empty).isEmpty()
    assert sharding.shuffled_shards(empty).isEmpty()
