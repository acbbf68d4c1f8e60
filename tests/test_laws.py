"""Laws: results do not depend on partitioning, reruns repeat, positions are exact."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from metricgate.operators import measures, staging
from metricgate.operators.ordering import with_position
from metricgate.plans import incremental
from metricgate.plans.refresh import run_refresh
from metricgate.sources.tables import read_sales, read_targets
from tests.helpers import normalized


def test_fact_does_not_depend_on_partitioning(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = read_sales(spark, tables)
    targets = read_targets(spark, tables)
    results = [normalized(measures.kpi_monthly(staging.stage_deduplicate(raw.repartition(n)), targets)
                          .collect()) for n in (1, 5, 13)]
    assert results[0] == results[1] == results[2]


def test_positions_are_contiguous_across_partitions(spark):
    rng = random.Random(11)
    keys = rng.sample(range(100000), 2500)
    df = spark.createDataFrame([(k, f"r{k % 7}") for k in keys], "k int, g string")
    ranked = with_position(df, [F.asc("g"), F.desc("k")], partitions=7).collect()
    expected = sorted(((f"r{k % 7}", -k) for k in keys))
    assert [r["position"] for r in ranked] == list(range(1, len(keys) + 1))
    assert [(r["g"], -r["k"]) for r in ranked] == expected


def test_merge_equals_full_build_and_reruns_the_same(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    raw = read_sales(spark, tables)
    targets = read_targets(spark, tables)
    cutoff = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    root = os.path.join(scratch, "published")
    incremental.publish(raw.filter(F.col("LoadedAt") < F.lit(cutoff)), targets, root)
    later = raw.filter(F.col("LoadedAt") >= F.lit(cutoff))
    before = normalized(incremental.read_fact(spark, root).collect())
    months = incremental.merge(later, targets, root)
    full = normalized(measures.kpi_monthly(staging.stage_deduplicate(raw), targets).collect())
    assert months and normalized(incremental.read_fact(spark, root).collect()) == full
    assert incremental.merge(later, targets, root) == []
    assert normalized(incremental.read_fact(spark, root).collect()) == full
    # Untouched months keep their published cells.
    untouched = [r for r in before if r[0] not in months]
    assert set(untouched) <= set(full)


def test_refresh_rerun_gives_the_same_publication(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "published")
    first = run_refresh(spark, tables, root)
    second = run_refresh(spark, tables, root)
    assert first != second
    for table in ["fact", "staged", "quarantine", "quality"]:
        a = spark.read.parquet(first.path(table)).collect()
        b = spark.read.parquet(second.path(table)).collect()
        assert normalized(a) == normalized(b), table
