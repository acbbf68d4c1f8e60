"""Which figure was published when: every version of every fact cell.

A refresh publishes the rows that landed before it. A staged row therefore
enters the fact at the first scheduled refresh after its earliest arrival, and
stays. Sums per cell and refresh, added up over time, give the figures of every
refresh at once; no refresh is computed on its own, so the work does not grow
with their number. Only refreshes that changed a cell are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricgate.functions.numeric import exact_sum, round_half_away
from metricgate.operators import measures, staging
from metricgate.sources.tables import CELL_KEYS

_DAY = 86_400_000_000
FIGURES = ["Revenue", "Profit", "Orders"]


def next_refresh(landed: Column | str, hour: int = 11) -> Column:
    """The first refresh after ``landed``: Monday to Friday at ``hour`` o'clock UTC.

    A row that lands exactly at a refresh belongs to the next one. Computed on
    whole microseconds since 1970, so the session's time zone plays no part.
    """
    landed = F.col(landed) if isinstance(landed, str) else landed
    shift = hour * 3_600_000_000
    day = F.floor((F.unix_micros(landed) - F.lit(shift)) / F.lit(_DAY)) + 1
    # 1970-01-01 was a Thursday, so this is 0 on Mondays.
    weekday = F.pmod(day + 3, F.lit(7))
    working = day + F.when(weekday == 5, 2).when(weekday == 6, 1).otherwise(0)
    return F.timestamp_micros((working * F.lit(_DAY) + F.lit(shift)).cast("bigint"))


def fact_history(raw: DataFrame, hour: int = 11) -> DataFrame:
    """Every version of every fact cell's Revenue, Profit and Orders, with its time of validity.

    A version holds from ``published_at`` until ``replaced_at``, which is NULL
    for a cell's current version. A re-delivered copy changes nothing; a late
    row changes the cell of its own month. A window holds one cell's refreshes,
    so its size is bounded by the calendar.
    """
    arrivals = measures.with_month(staging.stage_with_arrival(raw)).withColumn(
        "published_at", next_refresh("first_loaded", hour))
    added = measures.sales_sums(arrivals, [*CELL_KEYS, "published_at"])
    in_time = Window.partitionBy(*CELL_KEYS).orderBy("published_at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    published = added.select(
        *CELL_KEYS, "published_at",
        round_half_away(exact_sum("revenue_sum", so_far), 2).alias("Revenue"),
        round_half_away(exact_sum("profit_sum", so_far), 2).alias("Profit"),
        F.sum("Orders").over(so_far).alias("Orders"))
    figures = F.struct(*FIGURES)
    changed = published.withColumn("_before", F.lag(figures).over(in_time)).where(
        F.col("_before").isNull() | ~figures.eqNullSafe(F.col("_before")))
    return changed.select(
        *CELL_KEYS, "published_at", F.lead("published_at").over(in_time).alias("replaced_at"), *FIGURES)


def fact_as_published(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The cells and figures that readers saw at ``at`` (a timezone-aware instant)."""
    shown = (F.col("published_at") <= F.lit(at)) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.lit(at)))
    return history.where(shown).select(*CELL_KEYS, *FIGURES)
