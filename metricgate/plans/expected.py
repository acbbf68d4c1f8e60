"""Expected-result SQL for the batch queries, runnable on DuckDB over the same tables.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and states what
the query returns in plain SQL; the tests run it on DuckDB with the input
tables registered as views and compare the rows with the Spark result. The
shared definitions (staged rows, the monthly fact, the quality checks) are in
``sql/common_ctes.sql`` and are prepended as common table expressions.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()


def available() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR)
                  if f.endswith(".sql") and f != "common_ctes.sql")


def expected_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``.

    A query file either is a plain SELECT over the shared definitions or
    starts with ``,`` to add definitions of its own before its SELECT.
    """
    return "WITH " + _read("common_ctes").strip() + "\n" + _read(name).strip()
