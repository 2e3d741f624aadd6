"""Ordered scans within a key that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task; a sensor holding a third of all rows would then run on one core.  The
helpers here split each key's ordered rows into *chunks* (consecutive ranges
of the order, e.g. ``floor(seq / width)``), do the row-level work inside
``(key, chunk)`` partitions, and carry what a chunk needs from the chunks
before it through a small per-chunk summary table:

1. summarise each ``(key, chunk)`` with a grouped aggregate (map-side combined),
2. scan the summary per key in chunk order (one row per chunk, not per row),
3. join the carried state back on ``(key, chunk)`` and finish inside chunks.

Keys used here must not be null.  The chunk column must not decrease along
the order within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk width over arrival sequence numbers: about a million
# consecutive arrivals form one chunk.
SEQ_CHUNK = 1 << 20
# Default chunk width over epoch seconds: one hour of event time.
TIME_CHUNK_SECONDS = 3600

# Most rows of a key in a chunk of event time (see ``time_chunk``).
CHUNK_ROWS = 1 << 16
# About the most rows that a task sorts at once (see ``spread_chunks``).
TASK_ROWS = 1 << 19

_CHUNK = "_chunk"


def seq_chunk(order_col: str, width: int = SEQ_CHUNK) -> Column:
    return F.floor(F.col(order_col) / F.lit(width))


def fullest_second(df: DataFrame, keys: Sequence[str], seconds: Column) -> int:
    """The most rows that one key has in one second (runs a small aggregate)."""
    counts = df.groupBy(*keys, seconds.alias("_second")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.max("_n")).first()[0] or 1


def time_chunk(df: DataFrame, key: str, seconds: str, order: str, rows: int = CHUNK_ROWS) -> Column:
    """Chunks along (``seconds``, ``order``) with at most ``rows`` rows of a key each.

    The fullest second of any key tells how many seconds fit into a chunk.  If a
    second alone holds too many rows, seconds are split by ``order``, whole
    numbers that are unique within a key.
    """
    fullest = fullest_second(df, [key], F.col(seconds))
    if fullest <= rows:
        return F.floor(F.col(seconds) / F.lit(rows // fullest))
    return F.when(F.col(seconds).isNotNull(),
                  F.struct(F.col(seconds).alias("second"), seq_chunk(order, rows).alias("part")))


def spread_chunks(df: DataFrame, key: str, rows: int = TASK_ROWS) -> DataFrame:
    """Deal the chunks ``(key, _chunk)`` to so many tasks that each gets about ``rows`` rows at most.

    Shuffled rows are small and rows being sorted are not, so partitions that are
    merged by their shuffled size could need gigabytes in one task.
    """
    tasks = -(-df.count() // rows)
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if tasks <= 1 else df.repartition(max(tasks, least), key, _CHUNK)


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def running_aggregates(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str] | str,
                       chunk: Column, aggs: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Add running (prefix) aggregates per key in ``order``, current row included.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of
    ``count`` (non-null values of column, or rows when column is None),
    ``sum``, ``min`` or ``max``.  Sums should be given exact (decimal) columns.
    """
    keys, order = _names(keys), _names(order)
    d = df.withColumn(_CHUNK, chunk)
    summary_aggs, carry_cols = [], []
    for name, (kind, c) in aggs.items():
        src = F.lit(1) if c is None else F.col(c)
        part = {"count": F.count(src), "sum": F.sum(src), "min": F.min(src), "max": F.max(src)}[kind]
        summary_aggs.append(part.alias(f"_s_{name}"))
    summary = d.groupBy(*keys, _CHUNK).agg(*summary_aggs)
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    for name, (kind, _c) in aggs.items():
        roll = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}[kind]
        summary = summary.withColumn(f"_c_{name}", roll(f"_s_{name}").over(before))
        carry_cols.append(f"_c_{name}")
    carry = summary.select(*keys, _CHUNK, *carry_cols)

    joined = d.join(carry, [*keys, _CHUNK])
    inner = Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for name, (kind, c) in aggs.items():
        src = F.lit(1) if c is None else F.col(c)
        carried = F.col(f"_c_{name}")
        if kind == "count":
            value = F.coalesce(carried, F.lit(0)) + F.count(src).over(inner)
        elif kind == "sum":
            here = F.sum(src).over(inner)
            value = F.when(carried.isNull(), here).when(here.isNull(), carried).otherwise(carried + here)
        elif kind == "min":
            value = F.least(carried, F.min(src).over(inner))
        else:
            value = F.greatest(carried, F.max(src).over(inner))
        joined = joined.withColumn(name, value)
    return joined.drop(_CHUNK, *carry_cols)


def with_preceding_rows(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str] | str,
                        chunk: Column, k: int, ghost_flag: str = "_ghost") -> DataFrame:
    """Copy into every chunk the last ``k`` rows of its key that precede it.

    The copies carry ``ghost_flag = true`` and the chunk they were copied into,
    so that any frame reaching at most ``k`` rows back can be evaluated with a
    ``Window.partitionBy(*keys, "_chunk")``; drop the copies afterwards.
    Returns all columns of ``df`` plus ``_chunk`` and the flag.
    """
    keys, order = _names(keys), _names(order)
    cols = df.columns
    d = df.withColumn(_CHUNK, chunk)
    row = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in cols]).alias("r"))
    last_k = Window.partitionBy(*keys, _CHUNK).orderBy(*[F.col(c).desc() for c in order])
    tails = (d.withColumn("_rk", F.row_number().over(last_k)).where(F.col("_rk") <= k)
             .groupBy(*keys, _CHUNK).agg(F.sort_array(F.collect_list(row)).alias("_tail")))
    # Every non-empty chunk holds at least one row, so the last k rows before a
    # chunk lie in the tails of the k non-empty chunks before it.
    prior = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(-k, -1)
    ghosts = (tails
              .select(*keys, _CHUNK, F.flatten(F.collect_list("_tail").over(prior)).alias("_before"))
              .withColumn("_before", F.sort_array("_before"))
              .select(*keys, _CHUNK,
                      F.slice("_before", F.greatest(F.size("_before") - k + 1, F.lit(1)), F.lit(k))
                      .alias("_rows"))
              .where(F.size("_rows") > 0)
              .select(*keys, _CHUNK, F.explode("_rows").alias("_g"))
              .select(*[F.col(f"_g.r.{c}").alias(c) for c in cols], _CHUNK)
              .withColumn(ghost_flag, F.lit(True)))
    return d.withColumn(ghost_flag, F.lit(False)).unionByName(ghosts)


def with_previous(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str] | str,
                  chunk: Column, values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the values of the previous row of the same key (null for the first)."""
    keys, order = _names(keys), _names(order)
    g = with_preceding_rows(df, keys, order, chunk, 1)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    for v in values:
        g = g.withColumn(prefix + v, F.lag(v).over(w))
    g = g.withColumn("_has_prev", F.lag(F.lit(True)).over(w))
    return (g.where(~F.col("_ghost"))
            .withColumn(prefix + "exists", F.coalesce(F.col("_has_prev"), F.lit(False)))
            .drop("_ghost", "_has_prev", _CHUNK))


def row_numbers(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str] | str,
                chunk: Column, name: str = "row_no") -> DataFrame:
    """1-based position of each row within its key in ``order``."""
    return running_aggregates(df, keys, order, chunk, {name: ("count", None)})


def global_positions(df: DataFrame, order: Sequence, bucket: Column, name: str) -> DataFrame:
    """1-based position of every row in one total order over the whole table.

    ``bucket`` must not decrease along ``order``.  Rows are numbered inside
    their bucket and offset by the number of rows in all earlier buckets, so
    no single task sees the whole table.
    """
    d = df.withColumn("_bucket", bucket)
    counts = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).drop("_n")
    inner = Window.partitionBy("_bucket").orderBy(*order)
    return (d.join(offsets, "_bucket")
            .withColumn(name, F.col("_offset") + F.row_number().over(inner))
            .drop("_bucket", "_offset"))
