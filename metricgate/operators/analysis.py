"""Analyses over the staged rows and the monthly fact.

Time series work (year to date, month over month, business-unit mix) uses
windows partitioned by territory and business unit, or by month and
territory; each partition holds one row per month or per unit, so no window
partition grows with the number of sales rows. Arrival analyses use each
staged row's earliest LoadedAt, computed in the same aggregate that
deduplicates the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricgate.functions.numeric import exact_sum, ratio, round_half_away
from metricgate.functions.text import month_close, month_key, next_month, previous_month
from metricgate.operators import measures, staging
from metricgate.operators.single_rows import with_each_row
from metricgate.sources.tables import CELL_KEYS, SALES_NAMES

UNIT_KEYS = ["Region", "Department"]


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the keys appear once, from ``left``.

    The right side's keys are renamed first, so joining two tables derived
    from the same input is unambiguous.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    condition = None
    for k in keys:
        same = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        condition = same if condition is None else condition & same
    return left.join(renamed, condition, how).drop(*[f"_r_{k}" for k in keys])


def kpi_ytd(fact: DataFrame) -> DataFrame:
    """Year-to-date Revenue, target and attainment per unit for each fact month."""
    year = F.substring("Month", 1, 4)
    to_date = (Window.partitionBy("Region", "Department", year).orderBy("Month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ytd = fact.select(
        *CELL_KEYS,
        exact_sum("Revenue", to_date).alias("YtdRevenue"),
        exact_sum("RevenueTarget", to_date).alias("YtdTarget"))
    return ytd.withColumn("YtdAttainment",
                          round_half_away(ratio("YtdRevenue", "YtdTarget"), 4))


def kpi_month_over_month(fact: DataFrame) -> DataFrame:
    """Revenue change and growth against the same unit's previous calendar month."""
    series = Window.partitionBy("Region", "Department").orderBy("Month")
    lagged = fact.select(*CELL_KEYS, "Revenue",
                         F.lag("Month").over(series).alias("_prev_month"),
                         F.lag("Revenue").over(series).alias("_prev_revenue"))
    prev = F.when(F.col("_prev_month") == previous_month("Month"), F.col("_prev_revenue"))
    with_prev = lagged.withColumn("PrevRevenue", prev)
    change = round_half_away(F.col("Revenue") - F.col("PrevRevenue"), 2)
    return with_prev.select(
        *CELL_KEYS, "Revenue", "PrevRevenue", change.alias("RevenueChange"),
        round_half_away(ratio(change, "PrevRevenue"), 4).alias("RevenueGrowth"))


def department_mix(fact: DataFrame) -> DataFrame:
    """Each unit's share of its territory's monthly Revenue (unrounded)."""
    territory_month = Window.partitionBy("Month", "Region")
    total = exact_sum("Revenue", territory_month)
    return fact.select(*CELL_KEYS, "Revenue", ratio("Revenue", total).alias("Share"))


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Quarantined rows and their Revenue by reason, month and source system."""
    return (rejected.withColumn("Month", month_key("OrderDate"))
            .groupBy("Reason", "Month", "DataSource")
            .agg(F.count(F.lit(1)).alias("rejected_rows"),
                 round_half_away(exact_sum("Revenue"), 2).alias("Revenue")))


def source_system_totals(raw: DataFrame) -> DataFrame:
    """Raw, rejected, null-dropped and staged rows and staged Revenue per source system."""
    per_source = raw.groupBy("DataSource").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(staging.rejection_reason().isNotNull()).alias("rejected_rows"),
        F.count_if(~staging.keep_predicate() & staging.rejection_reason().isNull()).alias("null_dropped"))
    staged = staging.stage_deduplicate(raw).groupBy("DataSource").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        round_half_away(exact_sum("Revenue"), 2).alias("staged_revenue"))
    joined = join_null_safe(per_source, staged, ["DataSource"], "left")
    return joined.select(
        "DataSource", "raw_rows", "rejected_rows", "null_dropped",
        F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
        F.coalesce(F.col("staged_revenue"), F.lit(0.0)).alias("staged_revenue"))


def staged_arrivals(raw: DataFrame) -> DataFrame:
    """Staged rows with Month, arrival (earliest LoadedAt) and their month's close."""
    return (staging.stage_with_arrival(raw)
            .withColumn("Month", month_key("OrderDate"))
            .withColumn("arrival", F.col("first_loaded"))
            .withColumn("close", month_close("Month")))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per month: staged rows, those that arrived after the month closed, and their Revenue."""
    late = F.col("arrival") >= F.col("close")
    return staged_arrivals(raw).groupBy("Month").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(round_half_away(exact_sum(F.when(late, F.col("Revenue"))), 2),
                   F.lit(0.0)).alias("late_revenue"))


def redelivered_rows(raw: DataFrame) -> DataFrame:
    """Staged rows produced by two or more raw rows, with copies and arrival span."""
    return staging.stage_with_arrival(raw).filter(F.col("copies") >= 2)


def kpi_monthly_as_of(raw: DataFrame, targets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The monthly fact from only the rows landed before ``as_of`` (a timezone-aware instant)."""
    landed = raw.filter(F.col("LoadedAt") < F.lit(as_of))
    return measures.kpi_monthly(staging.stage_deduplicate(landed), targets)


def restatement_report(raw: DataFrame) -> DataFrame:
    """Fact cells whose Revenue changed after their month closed: closed against final."""
    on_time = F.when(F.col("arrival") < F.col("close"), F.col("Revenue"))
    cells = staged_arrivals(raw).groupBy(*CELL_KEYS).agg(
        F.coalesce(round_half_away(exact_sum(on_time), 2), F.lit(0.0)).alias("closed_revenue"),
        round_half_away(exact_sum("Revenue"), 2).alias("final_revenue"))
    return cells.select(
        *CELL_KEYS, "closed_revenue", "final_revenue",
        round_half_away(F.col("final_revenue") - F.col("closed_revenue"), 2).alias("change"),
    ).filter(F.col("closed_revenue") != F.col("final_revenue"))


def daily_revenue_anomalies(daily: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Days whose Revenue lies more than ``threshold`` MADs from their unit's median.

    A window holds one territory and unit's days, so its size is bounded by the calendar.
    """
    unit = Window.partitionBy(*UNIT_KEYS)
    deviation = F.abs(F.col("Revenue") - F.col("median"))
    return (daily.filter(F.col("Revenue").isNotNull()).select("OrderDate", *UNIT_KEYS, "Revenue")
            .withColumn("median", F.median("Revenue").over(unit))
            .withColumn("mad", F.median(deviation).over(unit))
            .filter((F.col("mad") > 0) & (deviation > F.lit(threshold) * F.col("mad"))))


def approx_daily_revenue_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily Revenue per business unit.

    ``percentile_approx`` is a mergeable sketch: partial sketches are built
    map-side and merged, so a unit holding a large share of the days costs no
    more than others. Rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("Revenue", [0.5, 0.9, 0.99], accuracy)
    return (daily.filter(F.col("Revenue").isNotNull()).groupBy("Department")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("Department", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_units(valid: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate count of distinct (Region, Department) pairs per month (HyperLogLog++).

    Copies don't change the estimate, so ``valid`` may be standardized rows before deduplication.
    """
    return (measures.with_month(valid).groupBy("Month")
            .agg(F.approx_count_distinct(F.struct("Region", "Department"), rsd)
                 .cast("double").alias("units_estimate")))


def revenue_forecast(fact: DataFrame) -> DataFrame:
    """Revenue of the month after the fact's last one, per territory and unit.

    The forecast is the least-squares line through all of a unit's months (month
    number as x, Revenue as y), read at the forecast month and never below 0. A
    single month gives a level line. Every unit is forecast for the same month,
    also one whose sales ended earlier.
    """
    first = F.to_date(F.concat("Month", F.lit("-01")))
    points = fact.filter(F.col("Revenue").isNotNull()).select(
        *UNIT_KEYS, "Month", "Revenue", (F.year(first) * 12 + F.month(first)).alias("x"))
    fit = points.groupBy(*UNIT_KEYS).agg(
        F.count(F.lit(1)).alias("history_months"), F.max("Month").alias("last_month"),
        F.avg("x").alias("mean_x"), F.avg("Revenue").alias("mean_y"),
        F.coalesce(F.try_divide(F.covar_pop("x", "Revenue"), F.var_pop("x")), F.lit(0.0)).alias("slope"))
    upcoming = fact.agg(F.add_months(F.max(first), 1).alias("next"))
    forecast = F.col("mean_y") + F.col("slope") * (F.year("next") * 12 + F.month("next") - F.col("mean_x"))
    return with_each_row(fit, upcoming).select(
        *UNIT_KEYS, "last_month", F.date_format("next", "yyyy-MM").alias("forecast_month"), "history_months",
        round_half_away(F.greatest(forecast, F.lit(0.0)), 2).alias("forecast_revenue"))


def forecast_errors(fact: DataFrame) -> DataFrame:
    """What a straight line through a unit's earlier months would have forecast for each of its months.

    Every fact month with at least two earlier ones is tested, and its forecast
    uses those alone, so later months never change it. Months are counted from
    the unit's first one, which keeps the sums behind the line small and exact.
    """
    first = F.to_date(F.concat("Month", F.lit("-01")))
    months = Window.partitionBy(*UNIT_KEYS).orderBy("Month")
    earlier = months.rowsBetween(Window.unboundedPreceding, -1)
    numbered = fact.select(*CELL_KEYS, "Revenue", (F.year(first) * 12 + F.month(first)).alias("_month")).withColumn(
        "_x", (F.col("_month") - F.first("_month").over(months)).cast("double"))
    tested = numbered.select(
        *CELL_KEYS, "Revenue", F.count(F.lit(1)).over(earlier).alias("_history"),
        (F.avg("Revenue").over(earlier) + F.regr_slope("Revenue", "_x").over(earlier)
         * (F.col("_x") - F.avg("_x").over(earlier))).alias("forecast"))
    return tested.where("_history >= 2").select(
        *CELL_KEYS, "forecast", "Revenue", (F.col("forecast") - F.col("Revenue")).alias("error"))


def forecast_accuracy(errors: DataFrame) -> DataFrame:
    """The forecast's mean error, mean absolute error and error as a share of Revenue, per unit."""
    return errors.groupBy(*UNIT_KEYS).agg(
        F.count(F.lit(1)).alias("months"), F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.try_divide(F.sum(F.abs("error")), F.sum("Revenue")).alias("error_share"))


def target_proposal(fact: DataFrame, uplift: float = 0.05, step: float = 100.0) -> DataFrame:
    """Next year's monthly target per cell: this year's Revenue plus ``uplift``, in ``step`` units.

    The base is the cell's actual Revenue of its latest year in the fact, so a
    missed target is reset to what was achieved and an exceeded one is raised.
    Proposals are rounded up to a multiple of ``step`` (targets are whole
    hundreds), and never fall below 0.
    """
    year = F.substring("Month", 1, 4).cast("int")
    latest = Window.partitionBy(*UNIT_KEYS)
    base = (fact.withColumn("_year", year)
            .withColumn("_last_year", F.max("_year").over(latest))
            .filter(F.col("_year") == F.col("_last_year")))
    proposed = F.greatest(F.ceil(F.col("Revenue") * F.lit(1.0 + uplift) / F.lit(step)) * F.lit(step),
                          F.lit(0.0)).cast("double")
    next_month = F.concat((F.col("_year") + 1).cast("string"), F.lit("-"), F.substring("Month", 6, 2))
    return base.select(
        next_month.alias("Month"), *UNIT_KEYS,
        F.col("Month").alias("BaseMonth"), F.col("Revenue").alias("BaseRevenue"),
        F.col("RevenueTarget").alias("BaseTarget"), F.col("RevenueAttainment").alias("BaseAttainment"),
        proposed.alias("ProposedTarget"))


def revenue_bridge(fact: DataFrame) -> DataFrame:
    """Each territory's revenue change from the month before, split by what caused it.

    A unit with orders in both months gives ``volume_effect``, what the change in
    orders alone would have made of the earlier revenue, and ``value_effect``, the
    rest. A unit with orders in the earlier month only counts as ``lost``, any
    other as ``gained``. Months without one just before them have no row. Each
    fact row is laid beside the next month's by grouping, so NULL keys match.
    """
    def side(month, now: bool):
        return F.struct(month.alias("Month"), F.lit(now).alias("now"), F.col("Revenue"), F.col("Orders"))

    def value(name: str, now: bool):
        return F.coalesce(F.max(F.when(F.col("now") == now, F.col(name))), F.lit(0))

    sides = fact.select(*UNIT_KEYS, F.inline(F.array(side(F.col("Month"), True), side(next_month("Month"), False))))
    units = sides.groupBy(*CELL_KEYS).agg(
        F.max("now").alias("here"), F.max(~F.col("now")).alias("before"),
        (value("Revenue", True) - value("Revenue", False)).alias("change"), value("Revenue", False).alias("earlier_revenue"),
        value("Orders", True).alias("orders"), value("Orders", False).alias("earlier_orders"))
    had, stayed = F.col("earlier_orders") > 0, (F.col("earlier_orders") > 0) & (F.col("orders") > 0)
    volume = ratio((F.col("orders") - F.col("earlier_orders")) * F.col("earlier_revenue"), "earlier_orders")

    def total(condition):
        return F.coalesce(exact_sum(F.when(condition, F.col("change"))), F.lit(0.0))

    sums = units.groupBy("Month", "Region").agg(
        F.max("here").alias("here"), F.max("before").alias("before"), exact_sum("change").alias("change"),
        F.coalesce(F.sum(F.when(stayed, volume)), F.lit(0.0)).alias("volume_effect"),
        total(stayed).alias("stayed"), total(~had).alias("gained"), total(had & ~stayed).alias("lost"))
    return sums.where("here AND before").select(
        "Month", "Region", "change", "volume_effect", (F.col("stayed") - F.col("volume_effect")).alias("value_effect"),
        "gained", "lost")
