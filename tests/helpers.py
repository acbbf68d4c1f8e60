"""Comparison helpers: run expected-result SQL on DuckDB and compare rows as bags."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["sales_ops", "kpi_targets", "user_region", "sales_drops"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.timestamp()
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_bag(spark_df, expected_rows, columns: list[str] | None = None, rel: float = 0.0,
                    absolute: float = 1e-12):
    """The DataFrame's rows equal ``expected_rows`` as a bag (order ignored)."""
    got = normalized(spark_df.collect())
    want = normalized(expected_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if rel == 0.0:
        if got != want:
            for g, w in zip(got, want):
                if g != w:
                    raise AssertionError(f"first differing row:\n got  {g}\n want {w}")
        return
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=absolute), (g, w)
            else:
                assert a == b, (g, w)


def assert_matches_sql(spark_df, name: str, tables_dir: str, rel: float = 0.0, absolute: float = 1e-12):
    from metricgate.plans.expected import expected_sql

    columns, rows = duckdb_rows(expected_sql(name), tables_dir)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    assert_same_bag(spark_df, rows, rel=rel, absolute=absolute)
