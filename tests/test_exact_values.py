"""Exact means and tokenizers on values that plain forms get wrong."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from eventloom.functions.numbers import beyond_exact, exact, exact_avg, exact_sum, register_exact_sql, with_mean


def test_means_round_the_true_quotient_once(spark):
    rng = random.Random(4)
    groups = {g: [round(rng.uniform(-20, 45), 1) for _ in range(rng.randint(300, 1500))] for g in range(300)}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v double")
    expected = {g: float(sum(map(Fraction, values)) / len(values)) for g, values in groups.items()}
    assert {r.g: r.m for r in df.groupBy("g").agg(exact_avg("v").alias("m")).collect()} == expected
    register_exact_sql(spark)
    df.createOrReplaceTempView("exact_values")
    found = spark.sql("SELECT g, exact_mean(SUM(exact_scaled(v)), COUNT(v)) AS m FROM exact_values GROUP BY g")
    assert {r.g: r.m for r in found.collect()} == expected


@pytest.mark.parametrize("values, total, mean", [
    ([1e-7, 1e-7], 2e-7, 1e-7), ([1e18, 1.0], 1e18, 5e17), ([float("inf"), 1.0], float("inf"), float("inf")),
    ([1e300, None, 1e300], 2e300, 1e300), ([float("nan"), 2.5], 2.5, 2.5), ([None], None, None), ([0.0, -0.5], -0.5, -0.25)])
def test_sums_of_any_size(spark, values, total, mean):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert tuple(df.agg(exact_sum("v"), exact_avg("v")).first()) == (total, mean)


def test_mean_by_columns_equals_the_rounded_fraction(spark):
    sums = [(0.1, 3), (35.4, 3), (-7.25, 2), (0.0, 1), (1e-5, 3), (None, 0)]
    rows = spark.createDataFrame(sums, "x double, n long").withColumns(
        {"total": exact("x"), "rest": beyond_exact("x")})
    found = {r.x: r.mean for r in with_mean(rows, "mean", "total", "rest", "n").collect()}
    assert found == {x: None if x is None else float(Fraction(x) / n) for x, n in sums}
