"""Monthly targets under governance: repairing them, and explaining what they do to attainment.

Targets are typed by hand. Some keys are padded or lack a zero, some rows occur
twice, and some can't serve as a target at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricgate.functions.numeric import exact_sum, is_finite
from metricgate.functions.text import trim_spaces
from metricgate.operators import measures, reports
from metricgate.sources.tables import CELL_KEYS

_SHORT_MONTH = r"^([0-9]{4})-([0-9])\z"
_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def judged_targets(targets: DataFrame) -> DataFrame:
    """Target rows as delivered, with their repaired key in ``key`` and ``reasons``, why they can't be used.

    A row without a reason is usable. Every reason that applies is listed.
    """
    month = F.regexp_replace(trim_spaces("Month"), _SHORT_MONTH, "$1-0$2")
    key = F.struct(month.alias("Month"), *[trim_spaces(name).alias(name) for name in CELL_KEYS[1:]])
    tests = [
        ("Month is no calendar month", ~F.coalesce(F.col("key.Month").rlike(_MONTH), F.lit(False))),
        ("missing Region", F.col("key.Region").isNull()),
        ("missing Department", F.col("key.Department").isNull()),
        ("RevenueTarget is no finite amount above 0",
         ~F.coalesce(is_finite("RevenueTarget") & (F.col("RevenueTarget") > 0), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(test, F.lit(reason)) for reason, test in tests]))
    return targets.select(*CELL_KEYS, "RevenueTarget", key.alias("key")).withColumn("reasons", reasons)


def usable_targets(judged: DataFrame, uncovered: DataFrame) -> DataFrame:
    """One target per repaired key of the usable rows, the largest amount; repeats are counted in ``source_rows``.

    ``uncovered`` holds the fact cells without a target. ``closes_gap`` is true
    for the keys among them: only the repair gives those cells their target.
    """
    loaded = judged.where(F.size("reasons") == 0).select("key.*", "RevenueTarget").groupBy(*CELL_KEYS).agg(
        F.max("RevenueTarget").alias("RevenueTarget"), F.count(F.lit(1)).alias("source_rows"))
    gaps = uncovered.select(*CELL_KEYS, F.lit(True).alias("_gap"))
    return loaded.join(gaps, CELL_KEYS, "left").select(
        *CELL_KEYS, "RevenueTarget", "source_rows", F.coalesce("_gap", F.lit(False)).alias("closes_gap"))


def uncounted_targets(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """Target rows that the semantic model adds up and the monthly fact leaves out, with the ``cause``.

    A row is ``unsold`` if no staged cell has its key. Of the rows that share a
    sold key the fact takes one with the largest amount; the others are
    ``repeated``. Equal rows are one row here, with their number in ``rows``.
    """
    sold = measures.staged_cells(staged).select(*CELL_KEYS, F.lit(True).alias("_sold"))
    counted = measures.cell_targets(targets).withColumnRenamed("RevenueTarget", "_counted").join(sold, CELL_KEYS)
    rows = targets.groupBy(*CELL_KEYS, "RevenueTarget").agg(F.count(F.lit(1)).alias("rows"))
    taken = F.when(F.col("RevenueTarget").eqNullSafe(F.col("_counted")), 1).otherwise(0)
    known = F.coalesce("_sold", F.lit(False))
    return rows.join(counted, CELL_KEYS, "left").select(
        *CELL_KEYS, "RevenueTarget", F.when(known, F.col("rows") - taken).otherwise(F.col("rows")).alias("rows"),
        F.when(known, "repeated").otherwise("unsold").alias("cause")).where("rows > 0")


def attainment_reconciliation(staged: DataFrame, targets: DataFrame, uncounted: DataFrame) -> DataFrame:
    """Per territory, attainment and target of the report and of the semantic model, and what sets them apart.

    ``model_target = report_target + unsold_target + repeated_target``. The parts
    are put together by one grouping, in which NULL is a territory of its own.
    """
    model = measures.measures_by(staged, targets, ["Region"]).select(
        "Region", F.col("RevenueAttainment").alias("model_attainment"), F.col("Target").alias("model_target"))
    report = reports.report_by_region(measures.kpi_monthly(staged, targets)).select(
        "Region", F.col("RevenueAttainment").alias("report_attainment"), F.col("Target").alias("report_target"))
    amount = F.col("RevenueTarget") * F.col("rows")
    causes = uncounted.groupBy("Region").agg(*[
        exact_sum(F.when(F.col("cause") == cause, amount)).alias(f"{cause}_target") for cause in ("unsold", "repeated")])
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [model, report, causes])
    return parts.groupBy("Region").agg(
        *[F.max(name).alias(name) for name in ("report_attainment", "model_attainment")],
        *[F.coalesce(F.max(name), F.lit(0.0)).alias(name)
          for name in ("report_target", "model_target", "unsold_target", "repeated_target")])
