"""Work lists for the people who keep the data right.

Three questions that the quality checks leave open: on which days did a feed
deliver nothing, which faulty deliveries still wait for a valid row, and who
must provide the targets that are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricgate.functions.numeric import exact_sum, round_half_away
from metricgate.functions.text import trim_spaces
from metricgate.operators import measures, staging
from metricgate.operators.single_rows import with_each_row
from metricgate.sources.tables import CELL_KEYS, DAY_KEYS, UNIT_KEYS

# Who must resolve a faulty delivery, by its reason. The last two reasons are of rows that
# are neither staged nor quarantined.
ISSUE_OWNERS = {
    "missing OrderDate": "Data Engineering",
    "negative Revenue": "Finance",
    "negative Orders": "Sales Operations",
    "missing Revenue": "Finance",
    "missing Orders": "Sales Operations",
}
MANAGER_PREFIX = "mgr."


def feed_gaps(raw: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a territory's business unit delivered no valid sales.

    Sales are expected on every day from the unit's first one to the latest day
    of all units, so a unit that fell silent shows too. Each delivered day is
    compared with the unit's next one; no calendar is built, so a long silence
    costs no more than a short one.
    """
    days = staging.standardize_columns(staging.filter_valid_rows(raw)).select(*DAY_KEYS).distinct()
    end = days.agg(F.date_add(F.max("OrderDate"), 1).alias("_end"))
    following = F.lead("OrderDate").over(Window.partitionBy(*UNIT_KEYS).orderBy("OrderDate"))
    gaps = with_each_row(days.withColumn("_next", following), end).withColumn(
        "_next", F.coalesce("_next", "_end")).withColumn("days", F.datediff("_next", "OrderDate") - 1)
    return gaps.where("days > 0").select(
        *UNIT_KEYS, F.date_add("OrderDate", 1).alias("first_day"), F.date_sub("_next", 1).alias("last_day"),
        F.col("days").cast("bigint").alias("days"))


def issue_log(raw: DataFrame) -> DataFrame:
    """Faulty deliveries by day, territory, unit and reason, with their owner and their resolution.

    ``resolved_at`` is the earliest arrival of a valid row for the same day,
    territory and unit; deliveries that lack one of the three stay open, since
    no row can be said to replace them. Faulty rows are few, so their keys pick
    the valid rows to be summed up: a task keeps the faulty keys in memory,
    while the valid rows stream past them.
    """
    reason = F.coalesce(staging.rejection_reason(), F.when(F.col("Revenue").isNull(), "missing Revenue")
                        .when(F.col("Orders").isNull(), "missing Orders"))
    keys = ["OrderDate", *[trim_spaces(name).alias(name) for name in UNIT_KEYS]]
    issues = raw.select(*keys, "LoadedAt", reason.alias("Reason")).where("Reason IS NOT NULL").groupBy(*DAY_KEYS, "Reason").agg(
        F.count(F.lit(1)).alias("faulty_rows"), F.min("LoadedAt").alias("opened_at"))
    faulty_keys = issues.select(*DAY_KEYS).distinct().hint("shuffle_hash")
    resolved = staging.filter_valid_rows(raw).select(*keys, "LoadedAt").join(faulty_keys, DAY_KEYS, "left_semi").groupBy(
        *DAY_KEYS).agg(F.min("LoadedAt").alias("resolved_at"))
    owners = F.create_map(*[F.lit(text) for pair in ISSUE_OWNERS.items() for text in pair])
    return issues.join(resolved, DAY_KEYS, "left").select(
        *DAY_KEYS, "Reason", owners[F.col("Reason")].alias("owner"), "faulty_rows", "opened_at", "resolved_at")


def managed_territories(access: DataFrame) -> DataFrame:
    """Each (manager, Region) mapping once; a manager is known by an email in lower case without outer spaces."""
    email = F.lower(trim_spaces("UserEmail"))
    return access.select(email.alias("manager"), "Region").where(
        F.col("manager").startswith(MANAGER_PREFIX) & F.col("Region").isNotNull()).distinct()


def uncovered_cells_by_owner(staged: DataFrame, targets: DataFrame, access: DataFrame) -> DataFrame:
    """Fact cells without a target, once for each manager of their territory; ``manager`` is NULL for the rest."""
    sums = measures.sales_sums(measures.with_month(staged), CELL_KEYS)
    cells = sums.join(targets.select(*CELL_KEYS), CELL_KEYS, "left_anti")
    return cells.join(managed_territories(access), "Region", "left").select(
        "manager", *CELL_KEYS, round_half_away("revenue_sum", 2).alias("Revenue"))


def coverage_by_owner(owned_cells: DataFrame) -> DataFrame:
    """Territories, cells and Revenue without a target for each manager, from ``uncovered_cells_by_owner``."""
    territories = owned_cells.groupBy("manager", "Region").agg(
        F.count(F.lit(1)).alias("cells"), exact_sum("Revenue").alias("Revenue"))
    return territories.groupBy("manager").agg(
        F.count(F.lit(1)).alias("territories"), F.sum("cells").alias("cells"),
        round_half_away(exact_sum("Revenue"), 2).alias("Revenue"))
