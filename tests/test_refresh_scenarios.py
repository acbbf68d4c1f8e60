"""End-to-end refresh scenarios on the sf0.01 tables."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from metricgate.operators.quality import BLOCKING, QualityGateError
from metricgate.plans import jobs
from metricgate.plans.refresh import (latest_publication, read_log, run_refresh,
                                      )
from metricgate.sources.sinks import write_csv_extract
from metricgate.sources.tables import read_sales, read_targets


@pytest.fixture(scope="module")
def refreshed(spark, data_root):
    import tempfile

    publish = tempfile.mkdtemp(prefix="metricgate-scenario-")
    tables = os.path.join(data_root, "sf0.01")
    run = run_refresh(spark, tables, publish)
    return tables, publish, run


def test_outputs_exist_and_fact_has_one_row_per_cell(spark, refreshed):
    _, _, run = refreshed
    for table in ["fact", "extract", "log", "dashboard", "quarantine", "staged", "quality"]:
        assert os.path.exists(os.path.join(run.path(table), "_SUCCESS")), table
    fact = spark.read.parquet(run.path("fact"))
    assert fact.count() == fact.select("Month", "Region", "Department").distinct().count() > 0
    page = "".join(open(os.path.join(run.path("dashboard"), f)).read()
                   for f in os.listdir(run.path("dashboard")) if f.startswith("part-"))
    assert page.startswith("<!DOCTYPE html>") and page.rstrip().endswith("</html>")
    log = read_log(spark, run).first()
    for line in [f"Refreshed: {log['refreshed_at']:%Y-%m-%d %H:%M} UTC", f"Validated rows: {log['staged_rows']}",
                 f"Rejected rows: {log['rejected_rows']}", "Source: ", "Owners: Business Analytics, Finance, Sales Ops",
                 f"Revenue reconciled: yes, published {log['published_revenue']:,.2f} of {log['staged_revenue']:,.2f}"]:
        assert page.index("<h1>") < page.index(f"<p>{line}") < page.index("<table>")


def test_row_accounting_and_checks(spark, refreshed):
    _, _, run = refreshed
    log = read_log(spark, run).first()
    assert log["rejected_rows"] == spark.read.parquet(run.path("quarantine")).count() > 0
    assert log["raw_rows"] - log["rejected_rows"] - log["staged_rows"] == log["duplicates_removed"]
    assert log["duplicates_removed"] >= log["null_dropped_rows"]
    checks = {c["check"]: c for c in log["quality_checks"]}
    assert len(checks) == 8
    assert all(c["passed"] for c in checks.values() if c["severity"] == BLOCKING)
    flagged = [c for c in log["quality_checks"] if not c["passed"]]
    assert flagged and all(c["severity"] == "WARNING" and c["failed_rows"] > 0 for c in flagged)
    assert log["reconciled"] and abs(log["staged_revenue"] - log["published_revenue"]) < 0.05


def test_ratios_divide_the_staged_sums(spark, refreshed):
    _, _, run = refreshed
    sums = defaultdict(lambda: [Decimal(0), Decimal(0), 0])
    for r in spark.read.parquet(run.path("staged")).collect():
        cell = sums[r["OrderDate"].strftime("%Y-%m"), r["Region"], r["Department"]]
        cell[0] += Decimal(str(r["Revenue"]))
        cell[1] += Decimal(str(r["Profit"] or 0))
        cell[2] += r["Orders"]
    for row in spark.read.parquet(run.path("fact")).collect():
        revenue, profit, orders = sums[row["Month"], row["Region"], row["Department"]]
        assert (row["RevenuePerOrder"] is None) == (orders == 0) and (row["Revenue"], row["Orders"]) == (float(revenue), orders)
        if orders:
            assert abs(row["RevenuePerOrder"] - float(revenue / orders)) <= 0.005001
        if row["ProfitMargin"] is not None:
            assert abs(row["ProfitMargin"] - float(profit / revenue)) <= 0.0000501


def test_profit_above_revenue_blocks_and_publishes_nothing(spark, refreshed, scratch):
    tables, publish, run = refreshed
    broken = os.path.join(scratch, "tables")
    # A staged row whose Profit is raised one cent above its Revenue; the row itself is taken out.
    sales, key = read_sales(spark, tables), ["OrderDate", "Region", "Department"]
    victim = spark.read.parquet(run.path("staged")).where("Revenue > 0").orderBy(*key).limit(1)
    extra = victim.selectExpr(*[c for c in victim.columns if c != "Profit"], "Revenue + 0.01 AS Profit",
                              "timestamp'2026-12-01 00:00:00' AS LoadedAt").select(*sales.columns)
    sales.join(victim.select(*key), key, "left_anti").select(*sales.columns).unionByName(extra).write.parquet(os.path.join(broken, "sales_ops.parquet"))
    for name in ["kpi_targets", "user_region"]:
        spark.read.parquet(os.path.join(tables, f"{name}.parquet")) \
            .write.parquet(os.path.join(broken, f"{name}.parquet"))
    with pytest.raises(QualityGateError, match="profit exceeds revenue"):
        run_refresh(spark, broken, publish)
    assert latest_publication(spark, publish) == run
    runs = os.path.join(publish, "runs")
    assert [r for r in os.listdir(runs) if os.path.exists(os.path.join(runs, r, "log"))] == [os.path.basename(run.run_dir)]


def test_catalog_counts_every_value(spark, refreshed):
    tables, _, run = refreshed
    rows = {r["kpi"]: r for r in jobs.kpi_catalog(spark, tables).collect()}
    assert len(rows) == 6 and rows["Revenue per Order"]["owner"] == "Business Analytics"
    fact = spark.read.parquet(run.path("fact"))
    assert rows["Revenue Attainment"]["missing"] == fact.where("RevenueAttainment IS NULL").count()
    assert rows["Revenue Attainment"]["filled"] + rows["Revenue Attainment"]["missing"] == fact.count()
