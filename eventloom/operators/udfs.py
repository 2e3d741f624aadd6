"""User-defined functions: scalar, table, aggregate, table-aggregate and
per-task lifecycle mappers.

Each user function has a Python form (Arrow-batched pandas UDF, Python UDTF,
grouped ``applyInPandas`` or ``mapInPandas``) that can be registered by name
for SQL, and, where Spark can express the same computation natively, a
native Column form that is the default in jobs and the cross-check for the
Python form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.functions.hashing import scaled_hash
from eventloom.functions.numbers import exact_avg, register_exact_sql


# --- scalar function: scaled 32-bit string hash -----------------------------

def _to_int32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >= (1 << 31) else v


def jvm_hash_scaled_py(s: str, factor: int = 23, offset: int = 10000) -> int:
    """``hashCode * factor - offset`` with 32-bit wrap-around, in plain Python."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
    return _to_int32(_to_int32(h) * factor - offset)


def hash_udf(factor: int = 23):
    """The scaled hash as an Arrow-batched pandas UDF.

    Each distinct string of a batch is hashed once; ids repeat heavily, so
    this is much cheaper than folding every row's characters.
    """
    @F.pandas_udf(T.IntegerType())
    def scaled_hash_udf(s: pd.Series) -> pd.Series:
        hashes = {v: jvm_hash_scaled_py(v, factor) for v in s.dropna().unique()}
        return s.map(hashes).astype("Int32")
    return scaled_hash_udf


def register_hash_udf(spark: SparkSession, name: str = "hash_code", factor: int = 23):
    """Offer the pandas form of the scaled hash to SQL under ``name``; returns it for the table API."""
    return spark.udf.register(name, hash_udf(factor))


def register_hash_function(spark: SparkSession, name: str = "hash_code", factor: int = 23) -> None:
    """Offer the native scaled hash to SQL under ``name`` as a SQL function (no Python worker).

    Its per-character fold runs interpreted, row by row, so the pandas form
    (``register_hash_udf``) is faster when ids repeat.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN "
              f"{HASH_SQL.format(factor=factor, offset=10000)}")


# The native scaled hash as SQL text: fold 31 * h + unit over the UTF-16 units
# modulo 2^32, scale, and map the unsigned result to a signed 32-bit int.
HASH_SQL = """CAST(pmod(pmod(aggregate(
    CASE WHEN s = '' THEN CAST(array() AS ARRAY<BIGINT>)
         ELSE transform(sequence(1, length(hex(encode(s, 'UTF-16BE'))), 4),
                        i -> CAST(conv(substr(hex(encode(s, 'UTF-16BE')), i, 4), 16, 10) AS BIGINT)) END,
    CAST(0 AS BIGINT), (acc, u) -> pmod(acc * 31 + u, 4294967296)) * {factor} - {offset}, 4294967296)
    + 2147483648, 4294967296) - 2147483648 AS INT)"""


# --- table function: split an id into pieces -------------------------------

def split_pieces(readings: DataFrame, sep: str = "_") -> DataFrame:
    """Native lateral split: one row per piece of ``id`` split on ``sep``,
    trailing empty pieces dropped, with the piece's length in UTF-16 units."""
    pattern = "\\Q" + sep + "\\E"
    trimmed = F.regexp_replace("id", f"({pattern})+\\z", "")
    pieces = F.when(trimmed == "", F.when(F.col("id") == "", F.array(F.lit(""))).otherwise(
        F.array().cast("array<string>"))).otherwise(F.split(trimmed, pattern, -1))
    return (readings.select("seq", "id", F.posexplode(pieces).alias("pos", "word"))
            .select("seq", "id", (F.col("pos") + 1).cast("int").alias("position"), "word",
                    (F.octet_length(F.encode("word", "UTF-16BE")) / 2).cast("int").alias("length")))


def split_udtf(sep: str = "_"):
    """The split as a Python table function, for ``LATERAL`` use in SQL."""
    @F.udtf(returnType="position: int, word: string, length: int")
    class SplitId:
        def eval(self, s: str):
            if s is None:
                return
            parts = s.split(sep)
            while len(parts) > 1 and parts[-1] == "":
                parts.pop()
            if parts == [""] and s != "":
                return
            for i, p in enumerate(parts):
                yield i + 1, p, len(p.encode("utf-16-be")) // 2
    return SplitId


def split_pieces_sql(spark: SparkSession, readings: DataFrame, view: str = "readings",
                     fn_name: str = "split_id") -> DataFrame:
    """The same split through a registered Python UDTF joined laterally in SQL."""
    spark.udtf.register(fn_name, split_udtf())
    readings.createOrReplaceTempView(view)
    return spark.sql(f"SELECT r.seq, r.id, t.position, t.word, t.length "
                     f"FROM {view} r, LATERAL {fn_name}(r.id) t")


# --- aggregate function: average with a (sum, count) accumulator -----------

def register_average(spark: SparkSession, name: str) -> None:
    """Offer the average to SQL in two functions, so that Spark combines its accumulators itself.

    ``<name>_state(x)`` is the accumulator of one value.  Accumulators merge by adding up
    their fields, in any order and as often as needed, and ``<name>(total, rest, n)``
    gives the average of what was added up.
    """
    register_exact_sql(spark)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_state(x DOUBLE) "
              "RETURNS STRUCT<total: DECIMAL(38,0), rest: DOUBLE, n: BIGINT> RETURN named_struct("
              "'total', exact_scaled(x), 'rest', beyond_exact(x), 'n', if(x IS NULL OR isnan(x), 0L, 1L))")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(total DECIMAL(38,0), rest DOUBLE, n BIGINT) "
              "RETURNS DOUBLE RETURN mean_of(total, rest, n)")


def average_by_key(readings: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """Average per key; partial sums and counts are combined before the shuffle."""
    return readings.groupBy(key).agg(exact_avg(value).alias("avg_temp"))


# --- table-aggregate function: many rows in, many rows out per group --------

def flat_aggregate(df: DataFrame, keys: list[str], partial: Callable[[pd.DataFrame], pd.DataFrame],
                   final: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: str, schema: str,
                   split_col: str | None = None, split_width: int = 1 << 20) -> DataFrame:
    """Apply a table-aggregate function per group in two steps.

    ``partial`` reduces each slice of a group (rows of one key in one
    ``split_col`` range) to a small accumulator table; ``final`` turns all
    accumulators of a key into the group's result rows.  A hot key thus never
    loads all its rows into one Python worker.
    """
    if split_col is not None:
        sliced = df.withColumn("_slice", F.floor(F.col(split_col) / F.lit(split_width)))
        acc = sliced.groupBy(*keys, "_slice").applyInPandas(partial, partial_schema)
    else:
        acc = df.groupBy(*keys).applyInPandas(partial, partial_schema)
    return acc.groupBy(*keys).applyInPandas(final, schema)


def top2_partial(pdf: pd.DataFrame) -> pd.DataFrame:
    """Accumulator of the top-2 table aggregate: the two highest usable values of a slice."""
    t = pdf["temperature"]
    t = t[t.notna() & (t == t)]
    best = t.nlargest(2)
    # Without a usable value the frame is empty, and an untyped id column would pass for numbers.
    return pd.DataFrame({"id": [pdf["id"].iloc[0]] * len(best), "temperature": best.to_numpy()}).astype({"id": object})


def top2_final(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge accumulators: rank the two highest values of the group."""
    best = pdf["temperature"].nlargest(2).to_numpy()
    return pd.DataFrame({"id": [pdf["id"].iloc[0]] * len(best),
                         "rank": list(range(1, len(best) + 1)),
                         "temperature": best}).astype({"rank": "int32"})


def top2_table_aggregate(readings: DataFrame) -> DataFrame:
    """The two highest temperatures per id through the table-aggregate path."""
    return flat_aggregate(readings.select("id", "seq", "temperature"), ["id"], top2_partial, top2_final,
                          "id string, temperature double", "id string, rank int, temperature double",
                          split_col="seq")


# --- per-task lifecycle: open / map / close ---------------------------------

class LabelResource:
    """A per-task resource: opened before the task's first row, closed after its last."""

    def __init__(self, suffix: str):
        self.suffix = suffix
        self.opened = False

    def open(self) -> None:
        self.opened = True

    def label(self, ids: pd.Series) -> pd.Series:
        if not self.opened:
            raise RuntimeError("resource used before open")
        return ids + self.suffix

    def close(self) -> None:
        self.opened = False


def label_batches(batches: Iterator[pd.DataFrame], resource: LabelResource) -> Iterator[pd.DataFrame]:
    """Open ``resource`` before the first batch, label every batch, close it after
    the last batch and also when the task fails or stops early."""
    resource.open()
    try:
        for pdf in batches:
            yield pd.DataFrame({"seq": pdf["seq"], "label": resource.label(pdf["id"])})
    finally:
        resource.close()


def map_with_lifecycle(readings: DataFrame, suffix: str = "temperature",
                       resource_factory: Callable[[str], LabelResource] = LabelResource) -> DataFrame:
    """Label each reading as ``id + suffix`` with a resource opened once per
    task and closed after the task's last batch, also when the task fails."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from label_batches(batches, resource_factory(suffix))
    return readings.select("seq", "id").mapInPandas(run, "seq long, label string")
