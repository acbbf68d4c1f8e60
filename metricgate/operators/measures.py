"""The governed measures and the tables built from them.

There are seven measures: three additive sums, the cell's target, and three
ratios. ``KPI_CATALOG`` states what the governed ones mean and who owns them. Ratios always divide the unrounded exact sums
and are rounded once, so a measure gives the same answer at any grain.

The monthly fact aggregates staged rows per (Month, Region, Department) first
and joins targets afterwards: the target side is reduced to one row per key
(its largest amount), so repeated target rows can never multiply sums. Both
sides are hash-partitioned on the same three keys, so the join reuses the
aggregation's shuffle; adaptive execution broadcasts the target side only when
its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricgate.functions.numeric import exact_sum, ratio, round_half_away
from metricgate.functions.text import month_key
from metricgate.operators.single_rows import side_by_side
from metricgate.sources.tables import CELL_KEYS, DAY_KEYS, SALES_NAMES


# The KPI catalog: each governed KPI's name, definition, owner, grain and column.
KPI_CATALOG = [
    ("Revenue", "Sum of recognized sales revenue", "Finance", "Date/Region/Department", "Revenue"),
    ("Profit", "Revenue minus recognized cost", "Finance", "Date/Region/Department", "Profit"),
    ("Profit Margin", "Profit divided by Revenue", "Finance", "Date/Region/Department", "ProfitMargin"),
    ("Orders", "Sum of valid orders", "Sales Ops", "Date/Region/Department", "Orders"),
    ("Revenue per Order", "Revenue divided by Orders", "Business Analytics", "Month/Region/Department",
     "RevenuePerOrder"),
    ("Revenue Attainment", "Actual revenue / target revenue", "Business Analytics", "Month/Region/Department",
     "RevenueAttainment"),
]

FACT_COLUMNS = [
    ("Month", "string"), ("Region", "string"), ("Department", "string"),
    ("Revenue", "double"), ("Profit", "double"), ("Orders", "bigint"),
    ("ProfitMargin", "double"), ("RevenuePerOrder", "double"),
    ("RevenueTarget", "double"), ("RevenueAttainment", "double"),
]
FACT_NAMES = [name for name, _ in FACT_COLUMNS]


def with_month(staged: DataFrame) -> DataFrame:
    return staged.withColumn("Month", month_key("OrderDate"))


def sales_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Exact, unrounded Revenue and Profit sums and the Orders sum per ``keys``."""
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(
        exact_sum("Revenue").alias("revenue_sum"),
        exact_sum("Profit").alias("profit_sum"),
        F.sum(F.col("Orders").cast("bigint")).alias("Orders"),
    )


def added_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Sums per ``keys`` from several ``sales_sums`` of different rows; still exact."""
    return sums.groupBy(*keys).agg(exact_sum("revenue_sum").alias("revenue_sum"),
                                   exact_sum("profit_sum").alias("profit_sum"), F.sum("Orders").alias("Orders"))


def cell_targets(targets: DataFrame) -> DataFrame:
    """One target per (Month, Region, Department): the largest non-NULL amount."""
    return targets.groupBy(*CELL_KEYS).agg(F.max("RevenueTarget").alias("RevenueTarget"))


def _rounded(sums_col: str, digits: int) -> Column:
    return round_half_away(F.col(sums_col), digits)


def finish_monthly(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Monthly fact rows from per-cell sums (``sales_sums`` on the cell keys) and targets."""
    joined = cells.join(cell_targets(targets), CELL_KEYS, "left")
    return joined.select(
        "Month", "Region", "Department",
        _rounded("revenue_sum", 2).alias("Revenue"),
        _rounded("profit_sum", 2).alias("Profit"),
        F.col("Orders"),
        round_half_away(ratio("profit_sum", "revenue_sum"), 4).alias("ProfitMargin"),
        round_half_away(ratio("revenue_sum", "Orders"), 2).alias("RevenuePerOrder"),
        F.col("RevenueTarget"),
        round_half_away(ratio("revenue_sum", "RevenueTarget"), 4).alias("RevenueAttainment"),
    )


def kpi_monthly(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """The monthly KPI fact: one row per (Month, Region, Department) of the staged rows."""
    return finish_monthly(sales_sums(with_month(staged), CELL_KEYS), targets)


def finish_daily(days: DataFrame) -> DataFrame:
    """Daily KPI rows from per-day sums (``sales_sums`` on the day keys)."""
    return days.select(
        *DAY_KEYS,
        _rounded("revenue_sum", 2).alias("Revenue"),
        _rounded("profit_sum", 2).alias("Profit"),
        F.col("Orders"),
        round_half_away(ratio("profit_sum", "revenue_sum"), 4).alias("ProfitMargin"),
    )


def kpi_daily(staged: DataFrame) -> DataFrame:
    """Revenue, Profit, Orders and ProfitMargin per (OrderDate, Region, Department)."""
    return finish_daily(sales_sums(staged, DAY_KEYS))


# A reader's filter: for each column named, the values that are let through.
Selection = Mapping[str, Collection]


def selected(table: DataFrame, selection: Selection | None) -> DataFrame:
    """The rows of ``table`` that ``selection`` lets through; it ignores columns that the table lacks.

    NULL is never let through, and no values at all let nothing through.
    """
    for name, values in (selection or {}).items():
        if name in table.columns:
            table = table.where(F.col(name).isin(list(values)))
    return table


def target_sums(targets: DataFrame, dims: list[str]) -> DataFrame:
    """The exact sum of all target amounts per ``dims``."""
    return targets.groupBy(*dims).agg(exact_sum("RevenueTarget").alias("Target"))


def _finish_measures(sales: DataFrame, planned: DataFrame, dims: list[str]) -> DataFrame:
    """Sales sums beside target sums, with the ratios; a key found on one side only is kept."""
    if dims:
        condition = None
        for d in dims:
            same = sales[d].eqNullSafe(planned[d])
            condition = same if condition is None else condition & same
        joined = sales.join(planned, condition, "full_outer").select(
            *[F.coalesce(sales[d], planned[d]).alias(d) for d in dims],
            "revenue_sum", "profit_sum", "Orders", "Target")
    else:
        joined = side_by_side(sales, planned)
    return joined.select(
        *dims,
        F.col("revenue_sum").alias("Revenue"),
        F.col("profit_sum").alias("Profit"),
        F.col("Orders"),
        F.col("Target"),
        ratio("profit_sum", "revenue_sum").alias("ProfitMargin"),
        ratio("revenue_sum", "Orders").alias("RevenuePerOrder"),
        ratio("revenue_sum", "Target").alias("RevenueAttainment"),
    )


def measures_by(staged: DataFrame, targets: DataFrame, dims: list[str],
                selection: Selection | None = None) -> DataFrame:
    """The seven measures under any grouping, with targets summed from their own table.

    ``dims`` are any of Month, Region and Department (shared by sales and
    targets). Each side is aggregated on its own and the two are joined with a
    full outer join, NULL matching NULL, so targets without sales still count.
    With no dimensions the result is one grand-total row. Nothing is rounded.

    ``selection`` filters both tables where they share the column, and sales
    alone otherwise (``{"DataSource": ["POS"]}`` leaves all targets in).
    """
    sales = sales_sums(selected(with_month(staged), selection), dims)
    return _finish_measures(sales, target_sums(selected(targets, selection), dims), dims)


def measures_for_selection(staged: DataFrame, targets: DataFrame, selection: Selection | None = None) -> DataFrame:
    """The seven measures under a filter per unit, per territory and in total, told apart by ``level``.

    Subtotals are added up from the units' exact sums, so each table is read and
    grouped once. The total is there even if the filter lets nothing through.
    """
    units = ["Region", "Department"]
    sales = sales_sums(selected(with_month(staged), selection), units)
    planned = target_sums(selected(targets, selection), units)
    levels = []
    for level, dims in [("unit", units), ("territory", ["Region"]), ("total", [])]:
        sums, amounts = sales, planned
        if dims != units:
            sums = added_sums(sales, dims)
            amounts = planned.groupBy(*dims).agg(exact_sum("Target").alias("Target"))
        rows = _finish_measures(sums, amounts, dims)
        levels.append(rows.select(
            F.lit(level).alias("level"), *[(F.col(u) if u in dims else F.lit(None).cast("string")).alias(u) for u in units],
            *[c for c in rows.columns if c not in dims]))
    return reduce(DataFrame.unionByName, levels)


def join_targets_left(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """Each staged row with Month and the amount of every exactly matching target row."""
    return with_month(staged).join(targets, CELL_KEYS, "left").select(
        *SALES_NAMES, "Month", "RevenueTarget")


def staged_cells(staged: DataFrame) -> DataFrame:
    """Distinct (Month, Region, Department) cells of the staged rows."""
    return with_month(staged).select(*CELL_KEYS).distinct()


def cells_without_target(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """Staged cells with no target row of exactly equal keys (a NULL amount counts as present)."""
    return staged_cells(staged).join(targets.select(*CELL_KEYS), CELL_KEYS, "left_anti")


def targets_without_sales(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """Target rows, repeats kept, that no staged cell matches; NULL keys never match."""
    return targets.join(staged_cells(staged), CELL_KEYS, "left_anti")


def repeated_target_cells(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """Staged cells matched by two or more target rows, with how many match."""
    counts = targets.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("target_rows")) \
        .filter(F.col("target_rows") > 1)
    return staged_cells(staged).join(counts, CELL_KEYS, "inner")


def kpi_catalog(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """The KPI catalog with how many values of each KPI are present and missing at its grain.

    Each fact is counted in one pass; six rows come out, also for empty facts.
    """
    def counted(fact: DataFrame, grain: str) -> DataFrame:
        entries = [entry for entry in KPI_CATALOG if entry[3] == grain]
        counts = fact.agg(F.array(*[F.struct(
            *[F.lit(text).alias(name) for name, text in zip(["kpi", "definition", "owner", "grain"], entry)],
            F.count(entry[4]).alias("filled"), F.count_if(F.col(entry[4]).isNull()).alias("missing"))
            for entry in entries]).alias("entries"))
        return counts.select(F.inline("entries"))

    return counted(daily, "Date/Region/Department").union(counted(monthly, "Month/Region/Department"))
