"""Staging: standardize, validate, quarantine and deduplicate raw sales rows.

Validity is a list of ordered (reason, predicate) rules. A row is rejected
with the first rule it matches; it is valid only when it passes the keep
predicate. The two are kept separate on purpose: a row whose only fault is a
NULL Revenue or NULL Orders matches no rejection rule and fails the keep
predicate, and is reported as null-dropped rather than silently lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricgate.functions.text import trim_spaces
from metricgate.sources.tables import SALES_COLUMNS, SALES_NAMES

# Rejection reasons in the order they are tested; a row gets the first match.
# Predicates are built on demand so importing needs no Spark session.
REJECTION_RULES: list[tuple[str, Callable[[], Column]]] = [
    ("missing OrderDate", lambda: F.col("OrderDate").isNull()),
    ("negative Revenue", lambda: F.col("Revenue") < 0),
    ("negative Orders", lambda: F.col("Orders") < 0),
]

# Columns trimmed of surrounding Unicode spaces during staging. DataSource is a
# code from the source system and is kept exactly as delivered.
TRIMMED_COLUMNS = ["Region", "Department"]


def keep_rule() -> Column:
    """A date, Revenue >= 0 and Orders >= 0 (NULL when Revenue or Orders is NULL; NaN passes).

    Used as a filter, NULL drops the row like false, and the three plain
    comparisons are pushed down into the Parquet scan.
    """
    return F.col("OrderDate").isNotNull() & (F.col("Revenue") >= 0) & (F.col("Orders") >= 0)


def keep_predicate() -> Column:
    """``keep_rule`` with NULL turned into false, for use as a value."""
    return F.coalesce(keep_rule(), F.lit(False))


def rejection_reason(rules: list[tuple[str, Callable[[], Column]]] = REJECTION_RULES) -> Column:
    """The first matching rejection reason, or NULL when no rule matches."""
    reason = None
    for label, predicate in rules:
        reason = (F.when(predicate(), F.lit(label)) if reason is None
                  else reason.when(predicate(), F.lit(label)))
    return reason


def standardized_columns() -> list[Column]:
    """The seven typed staging columns as expressions over a raw row."""
    return [(trim_spaces(F.col(name)) if name in TRIMMED_COLUMNS else F.col(name)).cast(kind).alias(name)
            for name, kind in SALES_COLUMNS]


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Project to the seven typed sales columns, trimming Region and Department."""
    return raw.select(*standardized_columns())


def filter_valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that pass the keep predicate, unchanged, repeats kept."""
    return raw.filter(keep_rule())


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Invalid raw rows, unchanged, with the first matching ``Reason``."""
    return raw.withColumn("Reason", rejection_reason()).filter(F.col("Reason").isNotNull())


def null_dropped_rows(raw: DataFrame) -> DataFrame:
    """Rows neither kept nor rejected: their only fault is a NULL Revenue or Orders."""
    return raw.filter(~keep_predicate() & rejection_reason().isNull())


def stage_deduplicate(raw: DataFrame, keep_together: list[str] | None = None) -> DataFrame:
    """Valid rows, standardized, with rows equal in all seven columns removed.

    Rows that share a day, territory and unit but differ in any value are all
    kept (the duplicate-grain check then blocks the refresh). The distinct is a
    hash aggregate on all seven columns, combined map-side first, so copies
    collapse before the shuffle and no single key concentrates the rows.

    ``keep_together`` names columns whose values each stay in one partition, for
    rows that are stored and grouped by them later: each task then sums up its
    own groups, and few rows are left to shuffle. Copies are dropped after the
    one shuffle instead of before it.
    """
    rows = standardize_columns(filter_valid_rows(raw))
    return (rows.repartition(*keep_together) if keep_together else rows).distinct()


def stage_with_arrival(raw: DataFrame) -> DataFrame:
    """Staged rows with how they arrived: copies, first and last LoadedAt.

    One row per staged row; ``copies`` counts the raw rows that stage to it
    (exact copies, re-deliveries with a later LoadedAt, padded copies). The
    earliest LoadedAt is the staged row's arrival.
    """
    return (filter_valid_rows(raw)
            .select(*standardized_columns(), F.col("LoadedAt"))
            .groupBy(*SALES_NAMES)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("LoadedAt").alias("first_loaded"),
                 F.max("LoadedAt").alias("last_loaded")))
