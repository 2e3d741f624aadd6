"""Keyed state summaries, timers, ranked results and row frames (batch forms)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.numbers import beyond_exact, exact, nan_as_null, usable, with_mean
from eventloom.operators import keyed


def keyed_state_profile(readings: DataFrame, recent: int = 5) -> DataFrame:
    """Per id: number of rows, last temperature, the last ``recent`` usable
    temperatures (oldest first), minimum temperature and last arrival's timestamp."""
    d = readings.withColumn("_t", nan_as_null("temperature"))
    summary = d.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max_by("_t", "seq").alias("last_temperature"),
        F.min("_t").alias("min_temperature"),
        F.max_by("timestamp", "seq").alias("last_timestamp"))
    newest = Window.partitionBy("id").orderBy(F.col("seq").desc())
    tail = (d.where(F.col("_t").isNotNull())
            .withColumn("_rk", F.row_number().over(newest)).where(F.col("_rk") <= recent)
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("seq", "_t"))).alias("_tail")))
    return (summary.join(tail, "id", "left")
            .select("id", "readings", "last_temperature",
                    F.coalesce(F.transform("_tail", lambda s: s["_t"]), F.array().cast("array<double>"))
                    .alias("recent"),
                    "min_temperature", "last_timestamp"))


def event_time_followups(readings: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Every distinct per-id timer set at ``timestamp + delay``."""
    return (readings.select("id", (F.col("timestamp") + delay_seconds).alias("_due")).distinct()
            .select("id", F.timestamp_seconds("_due").alias("due_time")))


def top_k_per_key(readings: DataFrame, k: int = 2, key: str = "id", value: str = "temperature") -> DataFrame:
    """The ``k`` highest usable values per key, ranked 1..k; equal values fill
    several ranks.  The rank filter lets Spark limit each key before the shuffle."""
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    return (readings.where(usable(value))
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(key, F.col("rank").cast("int"), value))


def over_rows_count_avg(readings: DataFrame, preceding: int = 2,
                        chunk_rows: int = keyed.CHUNK_ROWS) -> DataFrame:
    """Per id in (timestamp, seq) order: count and exact average temperature over
    the current row and up to ``preceding`` rows before it.

    One window pass over ``(id, chunk)`` partitions of bounded size takes each row's
    position and the values of the rows before it inside the chunk; the first
    ``preceding`` rows of a chunk take the missing values from a small table of
    the last rows of the chunks before.
    """
    order = ["timestamp", "seq"]
    # A non-nullable chunk key keeps both uses of `d` identical, so its shuffle is reused.
    d = readings.select("id", "seq", "timestamp", "temperature", F.coalesce("timestamp", F.lit(0)).alias("_second"))
    d = (d.withColumn("_chunk", F.struct(keyed.time_chunk(d, "id", "_second", "seq", chunk_rows)))
         .withColumn("_x", F.struct(exact("temperature").alias("total"), beyond_exact("temperature").alias("rest")))
         .drop("_second"))
    w = Window.partitionBy("id", "_chunk").orderBy(*order)
    d = d.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    for i in range(1, preceding + 1):
        d = d.withColumn(f"_l{i}", F.lag("_x", i).over(w))
    # The last `preceding` rows of every chunk, oldest first (null values kept inside structs).
    tails = (d.where(F.col("_pos") > F.col("_n") - preceding)
             .groupBy("id", "_chunk").agg(F.sort_array(F.collect_list(F.struct("_pos", "_x"))).alias("_tail")))
    before = Window.partitionBy("id").orderBy("_chunk").rowsBetween(-preceding, -1)
    carry = (tails.select("id", "_chunk", F.flatten(F.collect_list("_tail").over(before)).alias("_all"))
             .select("id", "_chunk",
                     F.slice("_all", F.greatest(F.size("_all") - preceding + 1, F.lit(1)), F.lit(preceding))
                     .alias("_carry")))
    rows = d.join(carry, ["id", "_chunk"])
    m = F.size("_carry")
    values = [F.col("_x")]
    for i in range(1, preceding + 1):
        # Row i back: inside the chunk if the position allows, else from the carried rows.
        idx = m - (F.lit(i) - F.col("_pos")) - 1
        from_carry = F.when(idx >= 0, F.get(F.col("_carry"), idx).getField("_x"))
        values.append(F.when(F.col("_pos") > i, F.col(f"_l{i}")).otherwise(from_carry))
    def added(part: str, kind: str) -> Column:
        total = F.lit(0).cast(kind)
        for v in values:
            total = total + F.coalesce(v.getField(part), F.lit(0).cast(kind))
        return total.cast(kind)

    present = sum((F.when(F.coalesce(v.getField("total").isNotNull() | v.getField("rest").isNotNull(), F.lit(False)), 1)
                   .otherwise(0) for v in values), F.lit(0))
    cnt = F.least(F.col("_pos") + m, F.lit(preceding + 1)).cast("bigint")
    framed = rows.select("id", "seq", "timestamp", cnt.alias("cnt"), added("total", "decimal(38,0)").alias("_total"),
                         added("rest", "double").alias("_rest"), present.alias("_present"))
    return with_mean(framed, "avg_temp", "_total", "_rest", "_present").select("id", "seq", "timestamp", "cnt", "avg_temp")
