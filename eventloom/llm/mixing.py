"""Mixing sources to target weights by systematic sampling.

Each source has a number of words to contribute.  Its documents are lined up by
size, and each takes a stretch of a number line as long as the copies expected
of it: the source's target over its size.  With one random offset per source, a
document is emitted once for each whole number that its stretch crosses.
Neighbours on the line are alike in size, so what is taken comes close to the
target, and no document is taken more often than its expectation rounded up.

The prefix sums are distributed: counts per (source, size, block) come first,
their running totals give each block's start, and only the few thousand
documents of a block are numbered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.common import read_corpus, stored, work_dir

WEIGHTS, SHARE, MOST_COPIES, BLOCK = (3.0, 1.0, 2.0), 1.5, 2.0, 10_000


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space (null: 0)."""
    spaced = F.coalesce(text.cast("string"), F.lit(""))
    for blank in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Words to take per source: ``(source, source_size, target)``.

    Sources in code-point order, null last, have the ``weights`` in turn and
    share ``share`` times all words.  No target exceeds ``most_copies`` times its
    source; the excess goes to the others by weight.  That is one common level:
    with the sources in order of limit per weight, it is the largest of "words
    left over weights left".  The table has a row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    sources = sources.withColumn("weight", weight).withColumn("limit", most_copies * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = (order.rowsBetween(Window.unboundedPreceding, -1),
                     Window.orderBy((F.col("limit") / F.col("weight")).desc(), F.col("source").desc_nulls_first())
                     .rowsBetween(Window.unboundedPreceding, 0))
    left = share * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(after))
    level = F.max("level").over(Window.partitionBy())
    return sources.withColumn("target", F.least("limit", F.col("weight") * level)).select(
        "source", "source_size", "target")


def copies(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most_copies: float = MOST_COPIES,
           seed: int = 7, block: int = BLOCK) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns ``(doc_id, source,
    size, source_size, target, copies)``, one row per distinct doc_id, source and
    size: rows that repeat all three are one document.  Null sources are a source
    of their own; a null doc_id is an id like any other; documents without words
    count nothing and may be taken.  The same input and seed give the same mix.
    """
    folder = work_dir(docs.sparkSession, "mixing")
    sizes = stored(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), folder, "sizes")
    targets = source_targets(sizes, weights, share, most_copies)
    ids = sizes.distinct()

    # Documents of one source and size are split into blocks of about `block` rows.
    groups = ids.groupBy("source", "size").agg(F.count("*").alias("rows"))
    groups = groups.withColumn("blocks", F.ceil(F.col("rows") / block))
    ids = stored(_join(ids, groups, "source", "size").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks")), folder, "blocks")
    blocks = ids.groupBy("source", "size", "block").agg(F.count("*").alias("n"))
    order = Window.partitionBy("source").orderBy("size", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("start", F.coalesce(F.sum("n").over(order), F.lit(0)))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    starts = _join(blocks, targets, "source").withColumn("offset", offset).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))

    within = F.row_number().over(Window.partitionBy("source", "size", "block").orderBy("doc_id"))
    placed = _join(ids.select("doc_id", "source", "size", "block", within.alias("place")),
                   starts.select("source", "size", "block", "start", "rate", "offset", "source_size", "target"),
                   "source", "size", "block")
    end = F.col("start") + F.col("place")
    crossed = F.floor(end * F.col("rate") + F.col("offset")) - F.floor((end - 1) * F.col("rate") + F.col("offset"))
    return placed.select("doc_id", "source", "size", "source_size", "target", crossed.alias("copies"))


def _join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join in which null keys meet."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    matched = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(right, matched).drop(*[f"_{k}" for k in keys])


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes its document, columns unchanged."""
    taken = copies(docs, **settings).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "copies")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    rows = rows.join(taken, F.col("_row.doc_id").eqNullSafe(F.col("_id"))
                     & F.col("_row.source").eqNullSafe(F.col("_source"))
                     & (n_words(F.col("_row.text")) == F.col("_size")))
    return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix of all stored documents takes from each."""
    found = copies(read_corpus(spark, base_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
