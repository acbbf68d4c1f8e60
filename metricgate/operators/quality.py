"""Data-quality checks, the publication gate, reconciliation and row accounting.

The eight checks come in four kinds: a row predicate counted on the raw or the
staged rows, surplus copies among raw rows, keys held by more than one staged
row, and staged cells without a target. All predicate checks on one table are
counted in a single aggregate (one scan), each kind that needs a shuffle gets
exactly one, and the one-row results are unpivoted into an ordered report.
Only the report's few failing rows ever reach the Spark driver, to raise the
gate error.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricgate.functions.numeric import exact_sum, is_finite, round_half_away
from metricgate.functions.text import month_key
from metricgate.operators.measures import repeated_target_cells
from metricgate.operators.single_rows import side_by_side
from metricgate.operators.staging import keep_predicate, rejection_reason
from metricgate.sources.tables import CELL_KEYS, DAY_KEYS

WARNING = "WARNING"
BLOCKING = "BLOCKING"


class QualityGateError(RuntimeError):
    """Raised when a gate stops a refresh; the message names every failed gate."""


@dataclass(frozen=True)
class Check:
    """One data-quality check.

    ``kind`` is ``predicate`` (rows of ``table`` matching ``predicate``),
    ``surplus_copies`` (rows minus distinct rows of ``table``),
    ``repeated_key`` (keys of ``table`` held by more than one row) or
    ``coverage`` (staged cells with no target row).
    """

    name: str
    severity: str
    kind: str
    table: str = "staged"
    predicate: Callable[[], Column] | None = None
    keys: tuple[str, ...] = ()


# The quality checks in report order. Names are matched on by consumers.
QUALITY_CHECKS = [
    Check("raw: missing OrderDate", WARNING, "predicate", "raw",
          lambda: F.col("OrderDate").isNull()),
    Check("raw: negative Revenue", WARNING, "predicate", "raw", lambda: F.col("Revenue") < 0),
    Check("raw: duplicate rows", WARNING, "surplus_copies", "raw"),
    Check("staging: null keys", BLOCKING, "predicate", "staged",
          lambda: F.col("OrderDate").isNull() | F.col("Region").isNull() | F.col("Department").isNull()),
    Check("staging: negative Revenue", BLOCKING, "predicate", "staged", lambda: F.col("Revenue") < 0),
    Check("staging: duplicate grain (Date+Region+Department)", BLOCKING, "repeated_key", "staged",
          keys=tuple(DAY_KEYS)),
    Check("staging: profit exceeds revenue", BLOCKING, "predicate", "staged",
          lambda: F.col("Profit") > F.col("Revenue")),
    Check("targets: region-month without a target", WARNING, "coverage", "staged"),
]

REPORT_COLUMNS = ["ordinal", "check", "severity", "failed_rows", "passed"]


def _count_where(predicate: Column) -> Column:
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def _table_counts(table: DataFrame, checks: list[tuple[int, Check]], group_keys: list[str],
                  extras: dict[str, Column], targets: DataFrame | None) -> DataFrame:
    """One row of counts for the checks on one table, from a single grouping.

    The table is grouped by ``group_keys`` with a row count per group (partial
    aggregation combines map-side first). Row predicates are counted per group
    and summed; ``surplus_copies`` is rows minus groups (the keys being every
    column); ``repeated_key`` counts groups of more than one row; ``coverage``
    takes the groups' cells, anti-joined with the targets.
    """
    per_row = [(i, c) for i, c in checks if c.kind == "predicate"]
    if len(per_row) == len(checks) and not extras:
        # Only failing rows count, so they are picked first: no grouping, and few rows to deduplicate.
        failing = reduce(or_, [F.coalesce(c.predicate(), F.lit(False)) for _, c in per_row])
        return table.where(failing).agg(*[_count_where(c.predicate()).alias(f"c{i}") for i, c in per_row])
    grouped = table.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[_count_where(c.predicate()).alias(f"_p{i}") for i, c in per_row],
        *[_count_where(expr).alias(f"_x_{name}") for name, expr in extras.items()])
    exprs = [F.sum(f"_p{i}").alias(f"c{i}") for i, _ in per_row]
    exprs += [F.sum(f"_x_{name}").alias(name) for name in extras]
    for i, c in checks:
        if c.kind == "surplus_copies":
            exprs.append((F.sum("_rows") - F.count(F.lit(1))).alias(f"c{i}"))
        elif c.kind == "repeated_key":
            exprs.append(F.count_if(F.col("_rows") > 1).alias(f"c{i}"))
    row = grouped.agg(*exprs) if exprs else None
    for i, c in checks:
        if c.kind == "coverage":
            cells = measures_cells(grouped)
            uncovered = cells.join(targets.select(*CELL_KEYS), CELL_KEYS, "left_anti") \
                .agg(F.count(F.lit(1)).alias(f"c{i}"))
            row = uncovered if row is None else side_by_side(row, uncovered)
    return row


def measures_cells(grouped: DataFrame) -> DataFrame:
    """Distinct (Month, Region, Department) cells of rows grouped by at least the day key."""
    return grouped.select(month_key("OrderDate").alias("Month"), "Region", "Department").distinct()


def check_counts(raw: DataFrame, staged: DataFrame, targets: DataFrame,
                 checks: list[Check] = QUALITY_CHECKS,
                 raw_extras: dict[str, Column] | None = None) -> DataFrame:
    """One row with a column ``c<ordinal>`` holding each check's failed-row count.

    Each table is read once: raw rows are grouped by all their columns (which
    also yields the surplus copies), staged rows by the day key (which also
    yields the repeated keys and the cells for the coverage check).
    ``raw_extras`` are further row predicates over the raw rows, counted in the
    same pass (for example the rows a refresh log reports).
    """
    numbered = list(enumerate(checks, 1))
    raw_checks = [(i, c) for i, c in numbered if c.table == "raw"]
    staged_checks = [(i, c) for i, c in numbered if c.table == "staged"]
    parts = []
    if raw_checks or raw_extras:
        parts.append(_table_counts(raw, raw_checks, raw.columns, raw_extras or {}, None))
    if staged_checks:
        keyed = next((c.keys for _, c in staged_checks if c.kind == "repeated_key"), tuple(DAY_KEYS))
        parts.append(_table_counts(staged, staged_checks, list(keyed), {}, targets))
    return side_by_side(*parts)


def quality_report(raw: DataFrame, staged: DataFrame, targets: DataFrame,
                   checks: list[Check] = QUALITY_CHECKS) -> DataFrame:
    """All checks as one ordered report: ordinal, check, severity, failed_rows, passed."""
    return report_from_counts(check_counts(raw, staged, targets, checks), checks)


def report_from_counts(counts: DataFrame, checks: list[Check] = QUALITY_CHECKS) -> DataFrame:
    """Unpivot a one-row table of counts ``c1``..``cN`` into the ordered report."""
    entries = [F.struct(F.lit(i).cast("int").alias("ordinal"), F.lit(c.name).alias("check"),
                        F.lit(c.severity).alias("severity"),
                        F.col(f"c{i}").cast("bigint").alias("failed_rows"))
               for i, c in enumerate(checks, 1)]
    report = counts.select(F.inline(F.array(*entries)))
    return report.withColumn("passed", F.col("failed_rows") == 0).select(*REPORT_COLUMNS)


def quality_gate(report: DataFrame) -> DataFrame:
    """The failed BLOCKING checks of a report; warnings never appear."""
    return report.filter((F.col("severity") == BLOCKING) & ~F.col("passed"))


def check_target_repeats(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """One row: staged cells matched by two or more target rows, and whether there are none."""
    cells = repeated_target_cells(staged, targets).agg(F.count(F.lit(1)).alias("cells"))
    return cells.withColumn("passed", F.col("cells") == 0)


def reconcile_revenue(staged: DataFrame, fact: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """One row comparing staged and published Revenue totals, each rounded to 2 decimals.

    Passes when the totals differ by strictly less than ``tolerance``, both
    exist and every staged Revenue is finite (NaN or infinity always fails).
    """
    staged_side = staged.agg(
        round_half_away(exact_sum("Revenue"), 2).alias("staged_revenue"),
        F.count_if(~F.coalesce(is_finite("Revenue"), F.lit(True))).alias("non_finite"))
    published = fact.agg(round_half_away(exact_sum("Revenue"), 2).alias("published_revenue"))
    both = side_by_side(staged_side, published)
    passed = F.coalesce(
        (F.abs(F.col("staged_revenue") - F.col("published_revenue")) < F.lit(tolerance))
        & (F.col("non_finite") == 0), F.lit(False))
    return both.select("staged_revenue", "published_revenue", passed.alias("passed"))


def row_accounting(raw: DataFrame, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts through the refresh; duplicates_removed = raw - staged - rejected.

    Raw rows are read once for all their counts.
    """
    rejected = rejection_reason().isNotNull()
    counts = side_by_side(
        raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(rejected).alias("rejected_rows"),
                F.count_if(~keep_predicate() & ~rejected).alias("null_dropped_rows")),
        staged.agg(F.count(F.lit(1)).alias("staged_rows")), fact.agg(F.count(F.lit(1)).alias("kpi_rows")))
    return counts.select("raw_rows", "staged_rows", "rejected_rows", "null_dropped_rows", "kpi_rows", (
        F.col("raw_rows") - F.col("staged_rows") - F.col("rejected_rows")).alias("duplicates_removed"))


def gate_failures(report: DataFrame, repeats: DataFrame | None = None,
                  reconciliation: DataFrame | None = None) -> list[str]:
    """Messages for every failed gate. Collects at most a handful of one-line rows."""
    messages = [f"{r['check']}: {r['failed_rows']} rows"
                for r in quality_gate(report).orderBy("ordinal").collect()]
    if repeats is not None:
        row = repeats.first()
        if not row["passed"]:
            messages.append(f"targets: repeated target keys: {row['cells']} cells")
    if reconciliation is not None:
        row = reconciliation.first()
        if not row["passed"]:
            messages.append("reconciliation: staged revenue "
                            f"{row['staged_revenue']} != published revenue {row['published_revenue']}")
    return messages


def enforce(messages: list[str]) -> None:
    """Stop the refresh with one error naming every failed gate."""
    if messages:
        raise QualityGateError("quality gate failed: " + "; ".join(messages))
