"""Random small tables with awkward values: Spark queries against the expected SQL."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from metricgate.operators import reports
from metricgate.plans import jobs
from metricgate.sources.tables import RAW_SALES_COLUMNS, TARGET_COLUMNS, ACCESS_COLUMNS, ddl
from tests.helpers import assert_matches_sql

QUERIES = ["kpi_monthly", "quality_report", "stage_deduplicate", "null_dropped_rows",
           "measures_by_region", "report_by_region", "kpi_daily",
           "cells_without_target", "targets_without_sales", "check_target_repeats", "reconcile_revenue",
           "kpi_ytd", "restatement_report", "late_arrivals", "kpis_visible_per_user"]


def _random_tables(seed: int):
    rng = random.Random(seed)
    # Made-up territories and units, with padded, non-breaking-space and tab variants.
    regions = ["West", "East", " West", "West ", "West\t", "  ", None, "north"]
    units = ["Retail", "Cards, Co-brand", "Trésorerie", "Retail ", None]
    sources = ["POS", "ERP", " ERP", None]
    sales = []
    for _ in range(400):
        day = None if rng.random() < 0.05 else dt.date(2026, rng.randint(1, 4), rng.randint(1, 28))
        revenue = rng.choice([None, 0.0, -12.5, round(rng.uniform(0, 5000), 2), round(rng.uniform(0, 50), 2)])
        profit = rng.choice([None, 0.0, round(rng.uniform(-50, 900), 2), revenue])
        orders = rng.choice([None, 0, -1, rng.randint(1, 40)])
        loaded = dt.datetime(2026, rng.randint(1, 6), rng.randint(1, 28), rng.randint(0, 23),
                             tzinfo=dt.timezone.utc)
        row = (day, rng.choice(regions), rng.choice(units), revenue, profit, orders,
               rng.choice(sources), loaded)
        sales.append(row)
        if rng.random() < 0.15:
            sales.append(row)
        if rng.random() < 0.1:
            sales.append(row[:7] + (loaded + dt.timedelta(days=rng.randint(1, 60)),))
    targets = []
    for month in ["2026-01", "2026-02", "2026-3", "2026-04", None]:
        for region in ["West", "East", "West ", None]:
            for unit in ["Retail", "Cards, Co-brand", "Trésorerie"]:
                if rng.random() < 0.8:
                    targets.append((month, region, unit, rng.choice([None, 0.0, float(rng.randint(1, 90) * 100)])))
                    if rng.random() < 0.1:
                        targets.append(targets[-1])
    access = [("cfo@corp.example", r) for r in ["West", "East", "north"]]
    access += [("a@corp.example", "West"), ("a@corp.example", "West"), ("A@corp.example", "East"),
               ("b@corp.example", " West"), (None, "East")]
    return sales, targets, access


@pytest.fixture(scope="module", params=[1, 2, 3])
def tables(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(f"random{request.param}"))
    sales, targets, access = _random_tables(request.param)
    spark.createDataFrame(sales, ddl(RAW_SALES_COLUMNS)).write.parquet(os.path.join(folder, "sales_ops.parquet"))
    spark.createDataFrame(targets, ddl(TARGET_COLUMNS)).write.parquet(os.path.join(folder, "kpi_targets.parquet"))
    spark.createDataFrame(access, ddl(ACCESS_COLUMNS)).write.parquet(os.path.join(folder, "user_region.parquet"))
    return folder


def test_random_dashboard_figures(spark, tables):
    """The figures themselves; the job that publishes them stops at such tables."""
    figures = reports.executive_dashboard(jobs.kpi_monthly(spark, tables), jobs.quality_report(spark, tables))
    assert_matches_sql(figures, "executive_dashboard", tables)
