"""Report tables: the dashboard's figures, computed as DataFrames.

Reports read the published fact with its rounded values. They sum them
exactly, count a missing target as 0 (a cell without a target adds its
Revenue but no target, which raises attainment) and skip NULL Profit. Ratios
are NULL when their denominator is 0 or NULL. The status is ``good`` when
Revenue reaches the target, else ``bad``; quality checks are labelled
``PASS``/``FLAGGED`` with ``good``, ``bad`` (a failed blocking check) or
``warn``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricgate.functions.numeric import exact_sum, ratio
from metricgate.operators.ordering import with_position
from metricgate.operators.quality import BLOCKING


def _sums(grouped) -> DataFrame:
    return grouped.agg(
        exact_sum("Revenue").alias("Revenue"),
        exact_sum("Profit").alias("Profit"),
        exact_sum(F.coalesce(F.col("RevenueTarget"), F.lit(0.0))).alias("Target"),
    )


def _status():
    return F.when(F.col("Revenue") >= F.col("Target"), F.lit("good")).otherwise(F.lit("bad"))


def report_totals(fact: DataFrame) -> DataFrame:
    """One row: total Revenue, Profit, Target, margin, attainment and status."""
    return _sums(fact.groupBy()).select(
        "Revenue", "Profit", "Target",
        ratio("Profit", "Revenue").alias("ProfitMargin"),
        ratio("Revenue", "Target").alias("RevenueAttainment"),
        _status().alias("status"))


def report_monthly_vs_target(fact: DataFrame) -> DataFrame:
    """Revenue against target for each month, with status, in month order."""
    return (_sums(fact.groupBy("Month"))
            .select("Month", "Revenue", "Target", _status().alias("status"))
            .orderBy(F.asc_nulls_last("Month")))


def report_by_month_and_region(fact: DataFrame) -> DataFrame:
    """Revenue against target for each month of each territory, with status."""
    return _sums(fact.groupBy("Month", "Region")).select("Month", "Region", "Revenue", "Target", _status().alias("status"))


def report_by_region(fact: DataFrame) -> DataFrame:
    """Revenue, margin, attainment and status per territory."""
    return _by_region(fact).drop("first_month")


def _by_region(fact: DataFrame) -> DataFrame:
    sums = fact.groupBy("Region").agg(
        exact_sum("Revenue").alias("Revenue"),
        exact_sum("Profit").alias("Profit"),
        exact_sum(F.coalesce(F.col("RevenueTarget"), F.lit(0.0))).alias("Target"),
        F.min("Month").alias("first_month"))
    return sums.select(
        "Region", "Revenue", "Profit", "Target",
        ratio("Profit", "Revenue").alias("ProfitMargin"),
        ratio("Revenue", "Target").alias("RevenueAttainment"),
        _status().alias("status"), "first_month")


def regions_by_revenue(fact: DataFrame) -> DataFrame:
    """Every territory ranked by Revenue, highest first; ties by first month, then name."""
    regions = _by_region(fact)
    order = [F.desc_nulls_last("Revenue"), F.asc_nulls_last("first_month"), F.asc_nulls_last("Region")]
    ranked = with_position(regions, order)
    return ranked.select("position", "Region", "first_month", "Revenue", "Profit", "Target",
                         "ProfitMargin", "RevenueAttainment", "status")


def report_quality_status(report: DataFrame) -> DataFrame:
    """Each quality check labelled PASS or FLAGGED with a good, bad or warn status."""
    result = F.when(F.col("passed"), F.lit("PASS")).otherwise(F.lit("FLAGGED"))
    status = (F.when(F.col("passed"), F.lit("good"))
              .when(F.col("severity") == BLOCKING, F.lit("bad"))
              .otherwise(F.lit("warn")))
    return report.select("ordinal", "check", "severity", "failed_rows",
                         result.alias("result"), status.alias("status")).orderBy("ordinal")


def kpi_sorted(fact: DataFrame) -> DataFrame:
    """The fact in published order (Month, Region, Department ascending, NULLs last) with position."""
    order = [F.asc_nulls_last(c) for c in ["Month", "Region", "Department"]]
    return with_position(fact, order)


DASHBOARD_COLUMNS = [("section", "string"), ("label", "string"), ("revenue", "double"),
                     ("profit", "double"), ("target", "double"), ("margin", "double"),
                     ("attainment", "double"), ("failed_rows", "bigint"), ("status", "string")]


def _section(df: DataFrame, section: str, **columns) -> DataFrame:
    exprs = []
    for name, kind in DASHBOARD_COLUMNS:
        if name == "section":
            expr = F.lit(section)
        elif name in columns:
            expr = columns[name]
        else:
            expr = F.lit(None)
        exprs.append(expr.cast(kind).alias(name))
    return df.select(*exprs)


def executive_dashboard(fact: DataFrame, report: DataFrame) -> DataFrame:
    """The dashboard's figures in one table: totals, months, territories and checks.

    The three fact sections come from one aggregation over the grouping sets
    (Month), (Region) and (), so the fact is read and shuffled once;
    ``grouping_id`` tells a section's NULL key from a rolled-up one.
    """
    sums = fact.groupingSets([["Month"], ["Region"], []], "Month", "Region").agg(
        exact_sum("Revenue").alias("Revenue"),
        exact_sum("Profit").alias("Profit"),
        exact_sum(F.coalesce(F.col("RevenueTarget"), F.lit(0.0))).alias("Target"),
        F.grouping_id("Month", "Region").alias("_set"))
    c = F.col
    status = _status()
    by_month, by_region, total = c("_set") == 1, c("_set") == 2, c("_set") == 3
    section = F.when(total, F.lit("total")).when(by_month, F.lit("month")).otherwise(F.lit("region"))
    figures = sums.select(
        section.alias("section"),
        F.when(by_month, c("Month")).when(by_region, c("Region")).cast("string").alias("label"),
        c("Revenue").alias("revenue"),
        F.when(~by_month, c("Profit")).alias("profit"),
        c("Target").alias("target"),
        F.when(~by_month, ratio("Profit", "Revenue")).alias("margin"),
        ratio("Revenue", "Target").alias("attainment"),
        F.lit(None).cast("bigint").alias("failed_rows"),
        status.alias("status"))
    checks = report_quality_status(report)
    return figures.select(*[F.col(n).cast(k).alias(n) for n, k in DASHBOARD_COLUMNS]).unionByName(
        _section(checks, "check", label=c("check"), failed_rows=c("failed_rows"), status=c("status")))
