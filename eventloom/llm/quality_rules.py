"""Quality rules over documents as a short-circuit cascade of native expressions.

A document is kept if it passes every rule.  The rules differ widely in cost and
in how much they reject, so both are estimated on a sample first, and the rules
then run in the order of rejections per cost: most bad documents leave after a
cheap test, and the expensive ones only see what is left.  The order changes the
running time but never the verdict.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import read_corpus, stored, work_dir

SYMBOLS = "#*$%&|<>"
WINDOW = 5


class Rule(NamedTuple):
    """A named test; ``passes`` may use ``text`` and the columns of ``with_words``."""

    name: str
    passes: Column


def _with(docs: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    The one-element explode keeps the optimizer from copying the expression into
    every test, filter and lambda that uses the column.
    """
    return docs.select("*", F.explode(F.array(value)).alias(name))


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``_words``, the runs of characters other than ASCII white space, and ``_n``, their number."""
    spaced = F.coalesce(F.col("text").cast("string"), F.lit(""))
    for blank in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return _with(docs, "_words", F.array_remove(F.split(spaced, " "), "")).withColumn("_n", F.size("_words"))


def _count(text: Column, characters: str) -> Column:
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.length(text) - F.length(rest)


def n_symbols() -> Column:
    return F.coalesce(_count(F.col("text"), SYMBOLS), F.lit(0)).cast("long")


def word_chars() -> Column:
    return F.length(F.array_join("_words", "")).cast("long")


def _lines() -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def n_dup_lines() -> Column:
    return (F.size(_lines()) - F.size(F.array_distinct(_lines()))).cast("long")


def _joined(hashes: Column, other: Column | None, step: int) -> Column:
    """Hashes of runs of words, each joined with the run that starts ``step`` words later in ``other``."""
    other = hashes if other is None else other
    later = F.slice(other, F.lit(step + 1), F.greatest(F.size(other) - step, F.lit(0)))
    return F.zip_with(F.slice(hashes, F.lit(1), F.size(later)), later, lambda a, b: F.xxhash64(a, b))


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in five-word windows that occur more than once in the text.

    Windows are compared by hashes that leave room for the position in the low
    digits (64 bits less those of the number of words), so one sort brings equal
    windows together.  Texts without a repeated window skip the sort.
    """
    n = F.col("_n").cast("long")
    docs = _with(docs, "_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    docs = _with(docs, "_fours", _joined(_joined(F.col("_hashes"), F.col("_hashes"), 1), None, 2))
    docs = _with(docs, "_windows", F.transform(_joined(F.col("_fours"), F.col("_hashes"), WINDOW - 1),
                                               lambda h: h.bitwiseAND(F.lit((1 << 63) - 1))))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = _with(docs, "_sorted", F.when(repeated, F.sort_array(F.transform(
        "_windows", lambda h, i: h - h % n + i))))

    def same(k: Column, other: Column) -> Column:
        return F.coalesce(k - k % n == other - other % n, F.lit(False))

    starts = F.array_sort(F.transform(F.filter("_sorted", lambda k, i: same(k, F.get("_sorted", i - 1))
                                               | same(k, F.get("_sorted", i + 1))), lambda k: k % n))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(starts, zero, lambda a, p: F.struct(
        (p + WINDOW).alias("end"), (a["n"] + p + WINDOW - F.greatest(a["end"], p)).alias("n")), lambda a: a["n"])
    return _with(docs, "n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "_hashes", "_fours", "_windows", "_sorted")


def style_rules() -> list[Rule]:
    """Tests of how a text is written: symbols, shouting, stuttering, odd words and repeated lines."""
    n = F.col("_n")
    stutter = F.size(F.filter("_words", lambda w, i: F.coalesce(w == F.get("_words", i - 1), F.lit(False))))
    return [
        Rule("few symbols", 10 * n_symbols() <= n),
        Rule("few exclamation marks", 10 * F.coalesce(_count(F.col("text"), "!"), F.lit(0)) <= 3 * n),
        Rule("few capitals", F.coalesce(F.regexp_count("text", F.lit("[A-Z]{3}")), F.lit(0)) <= n),
        Rule("word length", word_chars().between(2 * n, 25 * n)),
        Rule("no stutter", 10 * stutter <= 3 * n),
        Rule("few repeated lines", 2 * n_dup_lines() <= F.size(_lines())),
    ]


def by_rejections_per_cost(costs: list[float], patterns: list[tuple[tuple[bool, ...], int]]) -> list[int]:
    """Places of rules in the order in which to run them.

    ``patterns`` counts sampled documents by which rules reject them.  The next
    rule is always the one that rejects most per cost of what the rules before it
    leave; cheap ones come first where nothing more is rejected.
    """
    order, left = [], list(range(len(costs)))
    while left:
        def gain(k):
            return sum(n for rejected, n in patterns if rejected[k]) / costs[k], -costs[k]
        best = max(left, key=gain)
        order.append(best)
        left.remove(best)
        patterns = [(rejected, n) for rejected, n in patterns if not rejected[best]]
    return order


def ordered_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = 1000) -> list[Rule]:
    """The rules by descending rejections per second, measured on at most ``sample_rows`` documents.

    A rule's cost is the time that its test adds to a job that only reads the sample.
    """
    sample = stored(with_words(docs.select("text").limit(sample_rows)), work_dir(docs.sparkSession, "rules"), "sample")
    rejects = [~F.coalesce(rule.passes, F.lit(False)) for rule in rules]

    def seconds(test: Column) -> float:
        times = []
        for _ in range(2):
            started = time.perf_counter()
            sample.where(test).count()
            times.append(time.perf_counter() - started)
        return min(times)

    reading = seconds(F.length("text") + F.size("_words") < 0)
    costs = [max(seconds(test) - reading, 1e-3) for test in rejects]
    counted = sample.groupBy(F.array(*rejects).alias("rejected")).count().collect()
    order = by_rejections_per_cost(costs, [(tuple(r["rejected"]), r["count"]) for r in counted])
    return [rules[k] for k in order]


def verdict(rules: list[Rule]) -> Column:
    """True if all rules pass; a rule is only evaluated when those before it have passed."""
    passed = F.lit(True)
    for rule in reversed(rules):
        passed = F.when(F.coalesce(rule.passes, F.lit(False)), passed).otherwise(False)
    return passed


def base_statistics(docs: DataFrame) -> DataFrame:
    """Add the text statistics and ``base_failed``: under ten words, or over 20 % repeated ones."""
    docs = with_repeats(docs).withColumn("n_words", F.col("_n").cast("long")).withColumn("word_chars", word_chars())
    docs = docs.withColumn("n_symbols", n_symbols()).withColumn("n_dup_lines", n_dup_lines())
    return docs.withColumn("base_failed", (F.col("n_words") < 10)
                           | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def judge_documents(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Statistics and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept)`` per input row.  A null or empty text has no words and
    fails; repeated rows are judged one by one.
    """
    docs = docs.select("doc_id", "text")
    rules = ordered_rules(docs, style_rules() if rules is None else rules)
    judged = base_statistics(with_words(docs))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", F.when(F.col("base_failed"), False).otherwise(verdict(rules)).alias("kept"))


def keep_good_documents(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged.

    The cheap tests run first, in the estimated order, and repeated windows are
    only searched in texts that passed them.
    """
    rules = ordered_rules(docs, [Rule("ten words", F.col("_n") >= 10)] + (style_rules() if rules is None else rules))
    names = docs.columns
    data = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), F.col("text"))
    passed = with_repeats(with_words(data).where(verdict(rules)))
    return passed.where(100 * F.col("n_repeat_words") <= 20 * F.col("_n")).select("_row.*")


def judge_all_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of every stored document."""
    return judge_documents(read_corpus(spark, base_dir, "documents"))
