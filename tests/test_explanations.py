"""Lineage, adjustments, target care, revenue bridge and territory pages beyond what SQL states."""

from __future__ import annotations

import datetime as dt
import glob
import html
import os
import re

import pytest
from pyspark.sql import functions as F

from metricgate.operators import adjustments, analysis, staging, target_care
from metricgate.operators.quality import QualityGateError
from metricgate.plans import jobs
from metricgate.plans.refresh import refresh_inputs
from metricgate.sources import territory_pages
from metricgate.sources.tables import (ACCESS_COLUMNS, RAW_SALES_COLUMNS, SALES_COLUMNS, SALES_NAMES, TARGET_COLUMNS,
                                       UNIT_KEYS, ddl, read_drops, read_targets)
from tests.helpers import normalized

DAY, LANDED = dt.date(2026, 3, 2), dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_adjustments_replace_exported_rows(spark, odd):
    """Compared with plain Python over the same staged export records."""
    raw = jobs.parse_drops(read_drops(spark, odd)).filter("parsed").select(*SALES_NAMES)
    staged = [tuple(r) for r in staging.stage_deduplicate(raw).collect()]
    manual = {r[:3] for r in staged if r[6] == "MANUAL" and None not in r[:3]}
    others = {}
    for r in staged:
        if r[6] != "MANUAL" and r[:3] in manual:
            others.setdefault(r[:3], []).append(r[3])
    want = []
    for r in staged:
        found = others.get(r[:3], []) if r[6] == "MANUAL" else []
        if r[6] == "MANUAL" or r[:3] not in manual:
            want.append((*r, len(found), round(sum(found), 2) if found else None))
    assert others and normalized(jobs.apply_adjustments(spark, odd).collect()) == normalized(want)


def test_adjustments_with_missing_keys_and_several_per_key(spark):
    # Made-up records: two corrections of one day, and one without a territory.
    rows = [(DAY, "West", "Retail", 10.0, None, 1, "POS"), (DAY, "West", "Retail", 5.5, None, 1, None),
            (DAY, "West", "Retail", 9.0, None, 1, "MANUAL"), (DAY, "West", "Retail", 8.0, None, 1, "MANUAL"),
            (DAY, None, "Retail", 7.0, None, 1, "MANUAL"), (DAY, None, "Retail", 6.0, None, 1, "POS"),
            (DAY, "East", "Retail", 4.0, None, 1, "manual")]
    got = adjustments.match_adjustments(spark.createDataFrame(rows, ddl(SALES_COLUMNS))).collect()
    assert {(r["Revenue"], r["replaced"], r["replaced_rows"], r["replaced_revenue"]) for r in got} == {
        (10.0, True, 0, None), (5.5, True, 0, None), (9.0, False, 2, 15.5), (8.0, False, 2, 15.5),
        (7.0, False, 0, None), (6.0, False, 0, None), (4.0, False, 0, None)}


def test_loading_loaded_targets_changes_nothing(spark, odd):
    targets = read_targets(spark, odd)
    once = jobs.load_targets(spark, odd)
    unusable = target_care.judged_targets(targets).where("size(reasons) > 0").count()
    assert sum(r["source_rows"] for r in once.collect()) + unusable == targets.count() and unusable
    nothing = spark.createDataFrame([], "Month string, Region string, Department string")
    keys = ["Month", "Region", "Department", "RevenueTarget"]
    again = target_care.usable_targets(target_care.judged_targets(once), nothing)
    assert normalized(again.select(keys).collect()) == normalized(once.select(keys).collect())


def test_unusable_targets_name_every_reason(spark):
    # Made-up targets.
    rows = [("2026-3", " West ", "Retail", 100.0), ("2026-13", None, "Retail", 0.0), ("2026-03\n", "West", None, float("inf")),
            (None, "West", "Retail", None)]
    got = target_care.judged_targets(spark.createDataFrame(rows, ddl(TARGET_COLUMNS))).collect()
    assert got[0]["key"][:] == ("2026-03", "West", "Retail")
    assert [len(r["reasons"]) for r in got] == [0, 3, 3, 2]


def test_every_difference_between_the_attainments_is_explained(spark, odd):
    for r in jobs.attainment_reconciliation(spark, odd).collect():
        assert r["model_target"] == pytest.approx(r["report_target"] + r["unsold_target"] + r["repeated_target"], abs=0.005)


def test_lineage_keeps_every_delivery(spark, odd):
    rows = jobs.kpi_lineage(spark, odd).collect()
    assert sum(r["delivered_rows"] for r in rows) == jobs.read_sales(spark, odd).count()
    assert all(r["delivered_rows"] == r["staged_rows"] + r["repeated_rows"] + r["rejected_rows"] + r["null_dropped_rows"]
               for r in rows)


def test_bridge_by_hand(spark):
    # A made-up territory without a name: one unit stays, one is lost, one comes; February follows January only.
    rows = [("2025-12", None, "Retail", 100.0, 10), ("2026-01", None, "Retail", 180.0, 12), ("2025-12", None, "Online", 50.0, 5),
            ("2026-01", None, None, 30.0, 3), ("2026-03", None, "Retail", 1.0, 1)]
    fact = spark.createDataFrame(rows, "Month string, Region string, Department string, Revenue double, Orders bigint")
    assert [tuple(r) for r in analysis.revenue_bridge(fact).collect()] == [("2026-01", None, 60.0, 20.0, 60.0, 30.0, -50.0)]


# Made-up territory names that a page must show as they are.
NAMES = ["West", "west", "a/b:c", "<b>&\"East\"</b>", "two  spaces\tand\r\nlines", "", "Süd", None]


def _refresh_inputs(spark, names):
    sales = [(dt.date(2026, month, 2), name, "Retail", 10.0 * month, 1.0, 2, "POS", LANDED) for name in names for month in (1, 2)]
    sales.append((None, "West", "Retail", 1.0, 0.0, 1, "POS", LANDED))
    return (spark.createDataFrame(sales, ddl(RAW_SALES_COLUMNS)),
            spark.createDataFrame([("2026-01", "West", "Retail", 100.0)], ddl(TARGET_COLUMNS)),
            spark.createDataFrame([], ddl(ACCESS_COLUMNS)))


def test_each_territory_has_a_page_that_shows_its_name(spark, scratch):
    names = [name for name in NAMES if name is not None]
    run = refresh_inputs(*_refresh_inputs(spark, names), scratch, pages_per_territory=True)
    pages = {}
    for path in glob.glob(os.path.join(run.path("territory_pages"), "page=*", "*.txt")):
        with open(path, encoding="utf-8", newline="") as page:
            text = page.read()
        pages[html.unescape(re.search("<h1>(.*?)</h1>", text, re.DOTALL)[1])] = text
    assert sorted(pages) == sorted(names)
    assert all(text.count("PASS") + text.count("FLAGGED") == 8 for text in pages.values())
    west = pages["West"]
    for part in ["Validated rows: 2<", "Rejected rows: 1<", "staged revenue: yes, 30.00 of 30.00", "<td>2026-02</td><td>20.00</td>",
                 "Dataset: fact_kpi_monthly", "Owner: Business Analytics", "Revenue attainment: 30.0%"]:
        assert part in west, part


def test_pages_are_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(territory_pages, "PAGES_PER_TASK", 2)
    names = [f"Area {n}" for n in range(12)]
    run = refresh_inputs(*_refresh_inputs(spark, names), scratch, pages_per_territory=True)
    # The refresh's made-up row without a date belongs to a territory without fact rows, so it has no page.
    files = glob.glob(os.path.join(run.path("territory_pages"), "page=*", "*.txt"))
    assert len(files) == len(names) and len({os.path.basename(f) for f in files}) > 1


def test_a_stopped_refresh_writes_no_pages(spark, scratch):
    with pytest.raises(QualityGateError):
        refresh_inputs(*_refresh_inputs(spark, NAMES), scratch, pages_per_territory=True)
    assert not glob.glob(os.path.join(scratch, "runs", "*", "territory_pages"))


def test_a_refresh_stores_the_rows_of_a_unit_together(spark, scratch):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        run = refresh_inputs(*_refresh_inputs(spark, [f"Area {n}" for n in range(12)]), scratch)
    finally:
        spark.conf.set(merging, "true")
    files = spark.read.parquet(run.path("staged")).withColumn("file", F.input_file_name())
    assert files.select("file").distinct().count() > 1
    assert files.groupBy(*UNIT_KEYS).agg(F.count_distinct("file").alias("files")).where("files > 1").isEmpty()
