"""Numeric column helpers shared by the operators."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact sums add the binary values of the doubles exactly: every value is
# scaled by 2^70 (exact, a power of two), cut into three 32-bit limbs that are
# each exactly representable, and recombined as a decimal(38,0) integer.  The
# integer sum is independent of the order in which partitions are merged and
# is converted to double once.  This holds for values from 2^-18 (4e-6) to 2^24
# (17 million), of which 2^32 add up within decimal(38,0).  Values outside,
# infinite ones among them, are added up as doubles beside the exact sum, so
# that one of them costs the others nothing.  Means divide the exact integer sum
# and round once (``exact_mean``).
SCALE_BITS = 70
SMALLEST, LARGEST = 2.0 ** -18, 2.0 ** 24
EXACT_INT = "decimal(38,0)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c) -> Column:
    """NaN counts as a missing value."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def usable(c) -> Column:
    """True for a value that is neither null nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def _ordinary(c) -> Column:
    """True for values that the scaled integers hold in full (false for NaN)."""
    size = F.abs(col_of(c))
    return (size < LARGEST) & ((size >= SMALLEST) | (size == 0))


def exact(c) -> Column:
    """The value times 2^70 as an exact decimal(38,0) integer; null if it is not ordinary."""
    v = F.when(_ordinary(c), col_of(c).cast("double"))
    scaled = F.abs(v) * F.lit(float(2 ** SCALE_BITS))
    high, low = F.lit(float(2 ** 64)), F.lit(float(2 ** 32))
    limbs = (F.floor(scaled / high).cast("decimal(20,0)") * F.lit(Decimal(2 ** 64))
             + F.floor(scaled % high / low).cast("decimal(10,0)") * F.lit(Decimal(2 ** 32))
             + F.floor(scaled % low).cast("decimal(10,0)"))
    return (limbs * F.when(col_of(c) < 0, -1).otherwise(1).cast("decimal(1,0)")).cast(EXACT_INT)


def beyond_exact(c) -> Column:
    """The value if it is infinite, very large or very small, else null; these are added up as doubles."""
    return F.when(~_ordinary(c) & ~F.isnan(col_of(c)), col_of(c).cast("double"))


# The same two conversions as SQL functions, for queries written in SQL.
EXACT_SQL_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION exact_hi(x DOUBLE) RETURNS DOUBLE "
    "RETURN floor(abs(x) * power(2, 6))",
    "CREATE OR REPLACE TEMPORARY FUNCTION exact_rest(x DOUBLE) RETURNS DOUBLE "
    "RETURN abs(x) * power(2, 70) - exact_hi(x) * power(2, 64)",
    "CREATE OR REPLACE TEMPORARY FUNCTION exact_mid(x DOUBLE) RETURNS DOUBLE "
    "RETURN floor(exact_rest(x) / power(2, 32))",
    "CREATE OR REPLACE TEMPORARY FUNCTION exact_scaled(x DOUBLE) RETURNS DECIMAL(38,0) RETURN "
    "CASE WHEN isnan(x) OR abs(x) >= power(2, 24) OR (abs(x) < power(2, -18) AND x <> 0) THEN NULL ELSE CAST((CASE WHEN x < 0 THEN -1 ELSE 1 END) * ("
    "CAST(exact_hi(x) AS DECIMAL(20,0)) * 18446744073709551616BD "
    "+ CAST(exact_mid(x) AS DECIMAL(10,0)) * 4294967296BD "
    "+ CAST(floor(exact_rest(x) - exact_mid(x) * power(2, 32)) AS DECIMAL(10,0))) AS DECIMAL(38,0)) END",
    "CREATE OR REPLACE TEMPORARY FUNCTION from_exact(d DECIMAL(38,0)) RETURNS DOUBLE "
    "RETURN CAST(d AS DOUBLE) * power(2, -70)",
    "CREATE OR REPLACE TEMPORARY FUNCTION exact_k(d DECIMAL(38,0), n BIGINT) RETURNS INT "
    "RETURN 61 - CAST(CASE WHEN d = 0 THEN 0 ELSE floor(log2(CAST(abs(d) AS DOUBLE) / n)) END AS INT)",
    "CREATE OR REPLACE TEMPORARY FUNCTION exact_over(d DECIMAL(38,0), n BIGINT) RETURNS DECIMAL(38,0) RETURN "
    "CAST(abs(d) * CAST(shiftleft(CAST(1 AS BIGINT), least(greatest(exact_k(d, n), 0), 62)) AS DECIMAL(20,0)) "
    "* CAST(shiftleft(CAST(1 AS BIGINT), greatest(exact_k(d, n) - 62, 0)) AS DECIMAL(20,0)) AS DECIMAL(38,0))",
    "CREATE OR REPLACE TEMPORARY FUNCTION exact_under(d DECIMAL(38,0), n BIGINT) RETURNS DECIMAL(38,0) RETURN "
    "CAST(CAST(n AS DECIMAL(20,0)) * CAST(shiftleft(CAST(1 AS BIGINT), greatest(-exact_k(d, n), 0)) "
    "AS DECIMAL(20,0)) AS DECIMAL(38,0))",
    "CREATE OR REPLACE TEMPORARY FUNCTION exact_quotient(a DECIMAL(38,0), b DECIMAL(38,0)) RETURNS BIGINT RETURN "
    "CAST((a - a % b) / b AS BIGINT) | CASE WHEN a % b = 0 THEN 0L ELSE 1L END",
    "CREATE OR REPLACE TEMPORARY FUNCTION exact_mean(d DECIMAL(38,0), n BIGINT) RETURNS DOUBLE RETURN "
    "CASE WHEN n > 0 THEN signum(CAST(d AS DOUBLE)) * CAST(exact_quotient(exact_over(d, n), exact_under(d, n)) "
    "AS DOUBLE) * power(2, -(exact_k(d, n) + 70)) END",
    "CREATE OR REPLACE TEMPORARY FUNCTION beyond_exact(x DOUBLE) RETURNS DOUBLE RETURN "
    "CASE WHEN isnan(x) OR exact_scaled(x) IS NOT NULL THEN NULL ELSE x END",
    "CREATE OR REPLACE TEMPORARY FUNCTION mean_of(d DECIMAL(38,0), rest DOUBLE, n BIGINT) RETURNS DOUBLE RETURN "
    "CASE WHEN n > 0 THEN coalesce(exact_mean(d, n) + rest / n, exact_mean(d, n), rest / n) END",
]


def register_exact_sql(spark) -> None:
    """Register ``exact_scaled(x)``, ``beyond_exact(x)``, ``mean_of(total, rest, n)`` and their parts for SQL text."""
    for statement in EXACT_SQL_FUNCTIONS:
        spark.sql(statement)


def from_exact(total) -> Column:
    """A sum of ``exact`` values back to double, rounded once."""
    return col_of(total).cast("double") * F.lit(2.0 ** -SCALE_BITS)


def _together(exact_part: Column, rest: Column) -> Column:
    return F.when(rest.isNull(), exact_part).when(exact_part.isNull(), rest).otherwise(exact_part + rest)


def exact_sum(c) -> Column:
    """Sum of non-null values (null if none): exact and rounded once, but for those ``beyond_exact``."""
    return _together(from_exact(F.sum(exact(c))), F.sum(beyond_exact(c)))


def exact_mean(total, count) -> Column:
    """``total / count`` for a sum of ``exact`` values, rounded once to double.

    The quotient is taken as an integer with 60 to 63 significant bits
    (``|total| * 2^k / count`` for a suitable k), converted to double
    once and scaled back by a power of two, so even means that nearly cancel
    to zero keep full precision.
    """
    total, count = col_of(total), col_of(count)
    shift = _quotient_shift(total, count)
    scaled, divisor = _quotient_parts(total, count, shift)
    return F.when(count > 0, _quotient(total, scaled, divisor, scaled % divisor, shift))


def _quotient_shift(total: Column, count: Column) -> Column:
    a = F.abs(total)
    return F.lit(61) - F.when(a == 0, F.lit(0)).otherwise(F.floor(F.log2(a.cast("double") / count))).cast("int")


def _quotient_parts(total: Column, count: Column, k: Column) -> tuple[Column, Column]:
    one = F.lit(1).cast("bigint")
    up_lo = F.call_function("shiftleft", one, F.least(F.greatest(k, F.lit(0)), F.lit(62)))
    up_hi = F.call_function("shiftleft", one, F.greatest(k - 62, F.lit(0)))
    down = F.call_function("shiftleft", one, F.greatest(-k, F.lit(0)))
    scaled = (F.abs(total) * up_lo.cast("decimal(20,0)") * up_hi.cast("decimal(20,0)")).cast(EXACT_INT)
    return scaled, (count.cast("decimal(20,0)") * down.cast("decimal(20,0)")).cast(EXACT_INT)


def _quotient(total: Column, scaled: Column, divisor: Column, rest: Column, k: Column) -> Column:
    # A remainder sets the lowest bit, so that the conversion to double rounds the true quotient.
    q = ((scaled - rest) / divisor).cast("bigint").bitwiseOR(F.when(rest == 0, 0).otherwise(1).cast("bigint"))
    return F.signum(total.cast("double")) * q.cast("double") * F.pow(F.lit(2.0), -(k + SCALE_BITS))


def mean_of(total, rest, count) -> Column:
    """Mean of ``count`` values from the sum of their ``exact`` and of their ``beyond_exact`` parts."""
    return _together(exact_mean(total, count), F.when(col_of(count) > 0, col_of(rest) / col_of(count)))


def with_mean(df: DataFrame, name: str, total: str, rest: str, count: str) -> DataFrame:
    """Add ``mean_of(total, rest, count)`` to every row, for tables with many rows.

    As one expression the mean repeats its decimal steps dozens of times; here each step is a column.
    """
    steps = ["_some", "_shift", "_scaled", "_divisor", "_left"]
    some, shift, scaled, divisor, left = map(F.col, steps)
    df = df.withColumn("_some", F.when(F.col(count) > 0, F.col(count)))
    df = df.withColumn("_shift", _quotient_shift(F.col(total), some))
    parts = _quotient_parts(F.col(total), some, shift)
    df = df.withColumns({"_scaled": parts[0], "_divisor": parts[1]}).withColumn("_left", scaled % divisor)
    df = df.withColumn("_exact", _quotient(F.col(total), scaled, divisor, left, shift))
    return df.withColumn(name, _together(F.when(some.isNotNull(), F.col("_exact")), F.col(rest) / some)).drop(*steps, "_exact")


def exact_avg(c) -> Column:
    """Mean of non-null values (null if none): exact and rounded once, but for those ``beyond_exact``."""
    return mean_of(F.sum(exact(c)), F.sum(beyond_exact(c)), F.count(nan_as_null(c)))
