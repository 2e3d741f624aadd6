"""Order-insensitive comparison of Spark results with DuckDB queries or Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["sensor_readings", "sensor_lines", "taxi_rides", "taxi_fares", "text_lines",
          "timed_words", "geo_points"]


def duck_query(base_dir: str, sql: str) -> list[dict]:
    """Run DuckDB SQL with the tables of ``base_dir`` registered as views; rows as dicts."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.execute(sql).to_arrow_table()
    return _rows(table)


def _rows(table) -> list[dict]:
    return table.to_pylist()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    return v


def spark_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def normalized(rows: list[dict], columns: list[str]) -> list[tuple]:
    return sorted((tuple(norm(r[c]) for c in columns) for r in rows), key=repr)


def assert_same_rows(spark_df, expected: list[dict], columns: list[str] | None = None):
    got = spark_rows(spark_df)
    cols = list(spark_df.columns) if columns is None else columns
    if expected:
        assert list(expected[0].keys()) == list(spark_df.columns), (list(spark_df.columns),
                                                                   list(expected[0].keys()))
    g, e = normalized(got, cols), normalized(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if a != b]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
