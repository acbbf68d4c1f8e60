"""Manual corrections of received exports: a corrected record takes the place of the exported ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricgate.functions.numeric import exact_sum
from metricgate.sources.tables import DAY_KEYS, SALES_NAMES

ADJUSTMENT_SOURCE = "MANUAL"


def match_adjustments(staged: DataFrame, source: str = ADJUSTMENT_SOURCE) -> DataFrame:
    """Staged rows with ``replaced``, and for adjustments how many rows and what Revenue they replace.

    Rows whose DataSource is exactly ``source`` are adjustments. One replaces all
    other rows of its day, territory and unit; NULL keys match nothing. Several
    adjustments of one key stay beside each other, each with the same rows
    replaced, and are left to the quality checks. Keys are summed up before they
    are joined back, so one with very many rows is no single task's work.
    """
    adjusts = F.col("DataSource").eqNullSafe(F.lit(source))
    keys = staged.groupBy(*DAY_KEYS).agg(
        F.max(adjusts).alias("_adjusted"), F.count_if(~adjusts).alias("_rows"),
        exact_sum(F.when(~adjusts, F.col("Revenue"))).alias("_revenue")).where("_adjusted AND _rows > 0")
    return staged.join(keys, DAY_KEYS, "left").select(
        *SALES_NAMES, F.when(adjusts, F.coalesce("_rows", F.lit(0))).otherwise(0).cast("bigint").alias("replaced_rows"),
        F.when(adjusts, F.col("_revenue")).alias("replaced_revenue"),
        (~adjusts & F.col("_rows").isNotNull()).alias("replaced"))
