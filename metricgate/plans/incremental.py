"""Incremental refresh: publish the fact from early rows, then merge later arrivals.

Tables are append-only and versioned by month. A publication or merge writes
the months it produces under ``staged/v=<version>`` and ``fact/v=<version>``
(partitioned by Month) and then appends ``(v, Month)`` rows to the
``manifest``; readers take, for every month, its newest version listed there.
A merge that stops part-way leaves only an unlisted folder, so readers keep
the previous months whole, and running the merge again produces the same
fact. Nothing already written is overwritten or removed.

A merge stages the later rows, keeps those not already staged (NULLs compare
equal, so a copy delivered on both sides counts once), and recomputes only
the months those new rows fall in, from that month's current staged rows
plus the new ones, which it first stores under ``new/v=<version>``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricgate.functions.text import month_key
from metricgate.operators import measures, staging
from metricgate.sources.tables import CELL_KEYS, SALES_COLUMNS, SALES_NAMES, store_table

VERSION_STAGED_SCHEMA = ", ".join(f"{n} {t}" for n, t in SALES_COLUMNS) + ", Month string"
STAGED_SCHEMA = VERSION_STAGED_SCHEMA + ", v string"
FACT_SCHEMA = ", ".join(f"{n} {t}" for n, t in measures.FACT_COLUMNS) + ", v string"
MANIFEST_SCHEMA = "v string, Month string"


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The manifest of listed versions, or None before the first publication."""
    try:
        frame = spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(root, "manifest"))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise
    return frame


def _current(spark: SparkSession, root: str) -> DataFrame:
    """(v, Month) of the newest listed version of every month: one row per month."""
    listed = _manifest(spark, root)
    if listed is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return listed.groupBy("Month").agg(F.max("v").alias("v"))


def _next_version(spark: SparkSession, root: str) -> str:
    """A new version id that sorts after every listed one."""
    listed = _manifest(spark, root)
    count = 0 if listed is None else listed.select("v").distinct().count()
    return f"{count:08d}-{uuid.uuid4().hex[:8]}"


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The current fact: every month from its newest listed version."""
    fact = spark.read.schema(FACT_SCHEMA).parquet(os.path.join(root, "fact"))
    return fact.join(_current(spark, root), ["v", "Month"], "left_semi").select(*measures.FACT_NAMES)


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    """The current staged rows (with Month), from each month's newest listed version."""
    staged = spark.read.schema(STAGED_SCHEMA).parquet(os.path.join(root, "staged"))
    return staged.join(_current(spark, root), ["v", "Month"], "left_semi").drop("v")


def _publish_version(staged: DataFrame, targets: DataFrame, root: str, version: str) -> None:
    """Write staged rows and their fact as ``version``, then list it in the manifest."""
    spark = staged.sparkSession
    folder = f"v={version}"
    # Rows of a month and territory meet in one task, so a month has few files; adaptive execution splits large ones.
    (staged.hint("rebalance", *CELL_KEYS).write.partitionBy("Month")
     .parquet(os.path.join(root, "staged", folder)))
    stored = spark.read.schema(VERSION_STAGED_SCHEMA).parquet(os.path.join(root, "staged", folder))
    fact = measures.kpi_monthly(stored.select(*SALES_NAMES), targets)
    fact.write.partitionBy("Month").parquet(os.path.join(root, "fact", folder))
    (stored.select(F.lit(version).alias("v"), "Month").distinct()
     .write.mode("append").parquet(os.path.join(root, "manifest")))


def publish(raw: DataFrame, targets: DataFrame, root: str) -> str:
    """Publish the staged rows and the fact computed from ``raw`` (a full build)."""
    version = _next_version(raw.sparkSession, root)
    _publish_version(measures.with_month(staging.stage_deduplicate(raw)), targets, root, version)
    return version


def merge(later: DataFrame, targets: DataFrame, root: str) -> list[str]:
    """Merge later raw rows into a published fact; returns the months rewritten."""
    spark = later.sparkSession
    version = _next_version(spark, root)
    arriving = measures.with_month(staging.stage_deduplicate(later))
    # The months later rows fall in: one row per month, a small list, from one column of the input.
    candidate = [r["Month"] for r in later.select(month_key("OrderDate").alias("Month")).distinct().collect()]
    existing = read_staged(spark, root).filter(F.col("Month").isin(candidate))
    condition = None
    for c in SALES_NAMES:
        same = arriving[c].eqNullSafe(existing[c])
        condition = same if condition is None else condition & same
    # Stored once, for the list of months and the merged rows.
    new_rows = store_table(arriving.join(existing, condition, "left_anti"), os.path.join(root, "new", f"v={version}"))
    months = [r["Month"] for r in new_rows.select("Month").distinct().collect()]
    if not months:
        return []
    merged = read_staged(spark, root).filter(F.col("Month").isin(months)).unionByName(new_rows)
    _publish_version(merged, targets, root, version)
    return sorted(months)
