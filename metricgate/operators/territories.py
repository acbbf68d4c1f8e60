"""The figures that a territory's own report page states."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricgate.functions.numeric import exact_sum
from metricgate.functions.text import trim_spaces
from metricgate.operators import reports

DATASET = "fact_kpi_monthly"
OWNER = "Business Analytics"
FIGURES = ["Region", "dataset", "owner", "Revenue", "Target", "ProfitMargin", "RevenueAttainment", "status",
           "validated_rows", "rejected_rows"]


def territory_figures(fact: DataFrame, staged: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per territory of the fact: its figures, validated and rejected rows, staged Revenue, and its ``page``.

    NULL is a territory of its own. Rejected rows of a territory without fact
    rows appear nowhere. ``page`` names the page's folder: a hash of the
    territory, since a name may hold characters that no folder can.
    """
    figures = reports.report_by_region(fact).drop("Profit").withColumn("published", F.lit(True))
    validated = staged.groupBy("Region").agg(F.count(F.lit(1)).alias("validated_rows"),
                                             exact_sum("Revenue").alias("staged_revenue"))
    faulty = rejected.groupBy(trim_spaces("Region").alias("Region")).agg(F.count(F.lit(1)).alias("rejected_rows"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [figures, validated, faulty])
    rows = parts.groupBy("Region").agg(*[F.max(name).alias(name) for name in parts.columns if name != "Region"])
    return rows.where("published").withColumns({
        "dataset": F.lit(DATASET), "owner": F.lit(OWNER), "rejected_rows": F.coalesce("rejected_rows", F.lit(0).cast("bigint")),
        "page": F.coalesce(F.concat(F.lit("territory-"), F.sha2("Region", 256)), F.lit("no-territory")),
    }).select(*FIGURES, "staged_revenue", "page")
