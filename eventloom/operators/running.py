"""Running (rolling) aggregates: one output per input row, per key in arrival order.

Batch forms use the chunked keyed scans of :mod:`eventloom.operators.keyed`
so that a hot key is spread over many tasks.  Streaming forms live in
:mod:`eventloom.streaming.stateful`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.numbers import nan_as_null, usable
from eventloom.functions.text import space_tokens, word_tokens
from eventloom.operators import keyed


def running_min(readings: DataFrame, chunk_width: int = keyed.SEQ_CHUNK) -> DataFrame:
    """Rolling minimum temperature per id; other fields held from the id's first reading."""
    d = readings.withColumn("_t", nan_as_null("temperature")).withColumn("_first", F.struct("seq", "timestamp"))
    out = keyed.running_aggregates(d, "id", "seq", keyed.seq_chunk("seq", chunk_width),
                                   {"_min": ("min", "_t"), "_first_row": ("min", "_first")})
    return out.select("seq", "id", F.col("_first_row.timestamp").alias("timestamp"),
                      F.col("_min").alias("temperature"))


def running_min_latest(readings: DataFrame, chunk_width: int = keyed.SEQ_CHUNK) -> DataFrame:
    """Rolling reduce per id: own (newest arrival's) timestamp and the minimum so far."""
    d = readings.withColumn("_t", nan_as_null("temperature"))
    out = keyed.running_aggregates(d, "id", "seq", keyed.seq_chunk("seq", chunk_width),
                                   {"min_temperature": ("min", "_t")})
    return out.select("seq", "id", "timestamp", "min_temperature")


def group_count(readings: DataFrame, key: str = "id") -> DataFrame:
    """Count of rows per key (a continuously updated table on streams)."""
    return readings.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def retract_changelog(readings: DataFrame, chunk_width: int = keyed.SEQ_CHUNK) -> DataFrame:
    """The per-id count as a changelog of (seq, flag, id, count) rows.

    Each row inserts its new count; every row but an id's first also retracts
    the previous count.  Applying the rows in seq order leaves the group count.
    """
    counted = keyed.row_numbers(readings.select("seq", "id"), "id", "seq",
                                keyed.seq_chunk("seq", chunk_width), name="count")
    changes = F.when(F.col("count") > 1,
                     F.array(F.struct(F.lit(False).alias("flag"), (F.col("count") - 1).alias("count")),
                             F.struct(F.lit(True).alias("flag"), F.col("count").alias("count")))) \
        .otherwise(F.array(F.struct(F.lit(True).alias("flag"), F.col("count").alias("count"))))
    return (counted.select("seq", "id", F.explode(changes).alias("c"))
            .select("seq", F.col("c.flag").alias("flag"), "id", F.col("c.count").alias("count")))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every single-space token over the whole input (empty token included)."""
    return (lines.select(F.explode(space_tokens(line_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def running_token_counts(tokens: DataFrame, chunk_lines: int) -> DataFrame:
    """Per token ``(line_id, position, word)``, the running count of its word."""
    chunk = F.floor(F.col("line_id") / F.lit(chunk_lines))
    out = keyed.running_aggregates(tokens, "word", ["line_id", "position"], chunk, {"count": ("count", None)})
    return out.select("line_id", "position", "word", "count")


def running_space_word_count(lines: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Per non-empty single-space token, the running count of that exact word."""
    tokens = (lines.select("line_id", F.filter(space_tokens("line"), lambda t: t != "").alias("t"))
              .select("line_id", F.posexplode("t").alias("pos", "word"))
              .select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "word"))
    return running_token_counts(tokens, chunk_lines)


def running_word_count(lines: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Lower-cased ``\\W+`` tokens with the running count of each word."""
    tokens = (lines.select("line_id", F.posexplode(word_tokens("line")).alias("pos", "word"))
              .select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "word"))
    return running_token_counts(tokens, chunk_lines)


def top2_changes(readings: DataFrame, held: DataFrame | None = None,
                 chunk_width: int = keyed.SEQ_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Every change of the two highest temperatures per id, in seq order, and the two at the end.

    A reading that changes what stands at a rank withdraws the old value (``flag`` false)
    and inserts the new one.  ``held`` has the two highest of earlier readings,
    ``(id, first, second)``; the second result has the same form.

    The second highest is the highest of all values that a higher or equal one before them
    kept down, or that a later one pushed down, so both ranks are running maxima and
    are carried from chunk to chunk.
    """
    def pushed(value, top):
        return F.when(F.col(top).isNotNull(), F.least(value, top))

    rows = readings.where(usable("temperature")).select("seq", "id", F.col("temperature").alias("x"))
    rows = rows.withColumn("_chunk", keyed.seq_chunk("seq", chunk_width))
    earlier = Window.partitionBy("id", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_top", F.max("x").over(earlier))
    chunks = rows.groupBy("id", "_chunk").agg(F.max("x").alias("m1"), F.max(pushed("x", "_top")).alias("m2"))
    if held is not None:
        chunks = chunks.unionByName(held.select("id", F.lit(-1 << 62).alias("_chunk"), F.col("first").alias("m1"),
                                                F.col("second").alias("m2")))
    before = Window.partitionBy("id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("c1", F.max("m1").over(before)).withColumn("m2", F.greatest("m2", pushed("m1", "c1")))
    carry = chunks.select("id", "_chunk", "c1", F.max("m2").over(before).alias("c2"))
    rows = (rows.join(carry, ["id", "_chunk"]).withColumn("old1", F.greatest("_top", "c1"))
            .withColumn("_pushed", pushed("x", "old1"))
            .withColumn("old2", F.greatest(F.max("_pushed").over(earlier), "c2"))
            .withColumn("new1", F.greatest("old1", "x")).withColumn("new2", F.greatest("old2", "_pushed")))
    logged = [F.when(~F.col(f"old{rank}").eqNullSafe(F.col(f"new{rank}")) & F.col(f"{kind}{rank}").isNotNull(),
                     F.struct(F.lit(kind == "new").alias("flag"), F.lit(rank).alias("rank"),
                              F.col(f"{kind}{rank}").alias("temperature")))
              for rank in (1, 2) for kind in ("old", "new")]
    changes = rows.select("seq", "id", F.explode(F.array_compact(F.array(*logged))).alias("c"))
    return (changes.select("seq", "c.flag", "id", "c.rank", "c.temperature"),
            chunks.groupBy("id").agg(F.max("m1").alias("first"), F.max("m2").alias("second")))
