"""Streams over landed files give the same final tables as the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from metricgate.sources.tables import ddl, RAW_SALES_COLUMNS
from tests.helpers import normalized

UTC = dt.timezone.utc


def _row(day, region, dept, revenue, profit, orders, source, loaded):
    return (day, region, dept, revenue, profit, orders, source, loaded)


D = dt.date
T = dt.datetime
# Made-up landed sales in three arrival batches: copies across batches, a padded
# re-delivery, a late row for an old month, invalid and NULL rows.
BATCHES = [
    [_row(D(2026, 1, 5), "West", "Retail", 100.0, 20.0, 4, "POS", T(2026, 1, 6, tzinfo=UTC)),
     _row(D(2026, 1, 5), "West", "Retail", 100.0, 20.0, 4, "POS", T(2026, 1, 6, tzinfo=UTC)),
     _row(D(2026, 1, 6), "East", "Wealth", 50.5, -3.0, 2, "ERP", T(2026, 1, 7, tzinfo=UTC)),
     _row(None, "West", "Retail", 10.0, 1.0, 1, "POS", T(2026, 1, 7, tzinfo=UTC)),
     _row(D(2026, 1, 7), "West", "Retail", -5.0, 1.0, 1, "POS", T(2026, 1, 8, tzinfo=UTC))],
    [_row(D(2026, 1, 5), " West ", "Retail ", 100.0, 20.0, 4, "POS", T(2026, 2, 2, tzinfo=UTC)),
     _row(D(2026, 2, 3), "West", "Retail", 70.25, 7.0, 3, "POS", T(2026, 2, 4, tzinfo=UTC)),
     _row(D(2026, 2, 3), "West", "Retail", None, 7.0, 3, "POS", T(2026, 2, 4, tzinfo=UTC)),
     _row(D(2026, 2, 3), "West", "Retail", 71.0, 9.0, 3, "ERP", T(2026, 2, 5, tzinfo=UTC))],
    [_row(D(2026, 1, 20), "East", "Wealth", 12.0, 1.0, 1, "ERP", T(2026, 3, 1, tzinfo=UTC)),
     _row(D(2026, 2, 3), "West", "Retail", 70.25, 7.0, 3, "POS", T(2026, 3, 2, tzinfo=UTC)),
     _row(D(2026, 3, 1), "West", None, 5.0, 9.0, 1, "POS", T(2026, 3, 2, tzinfo=UTC))],
]
TARGETS = [("2026-01", "West", "Retail", 150.0), ("2026-02", "West", "Retail", 100.0),
           ("2026-01", "East", "Wealth", None)]


@pytest.fixture()
def landed(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for rows in BATCHES:
        spark.createDataFrame(rows, ddl(RAW_SALES_COLUMNS)).coalesce(1) \
            .write.mode("append").parquet(landing)
    raw = spark.createDataFrame([r for b in BATCHES for r in b], ddl(RAW_SALES_COLUMNS))
    targets = spark.createDataFrame(TARGETS, "Month string, Region string, Department string, "
                                             "RevenueTarget double")
    return landing, raw, targets


def test_drop_files_stream_parses_each_file_once(spark, scratch):
    from metricgate.sources.drops import parse_sales_drops
    from metricgate.streaming import drops_stream as ds

    # Made-up received files: one good, one with a bad header, one with a bad line.
    files = {
        "in/a.csv": ["OrderDate,Region,Department,Revenue,Profit,Orders,DataSource",
                     "2026-01-05,West,Retail,100.00,20.00,4,POS", ""],
        "in/b.csv": ["OrderDate,Region,Dept,Revenue,Profit,Orders,DataSource",
                     "2026-01-05,West,Retail,1,1,1,POS"],
        "in/c.csv": ["Revenue,Orders,Department,Region,DataSource,OrderDate,Profit",
                     '7.5,2,"Cards, Co-brand",East,ERP,2026-02-01,1', "junk"],
    }
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    landing = os.path.join(scratch, "drops")
    for name in files:
        part = [r for r in rows if r[0] == name]
        spark.createDataFrame(part, "file_name string, line_no bigint, line string").coalesce(1) \
            .write.mode("append").parquet(landing)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for _ in range(2):
        ds.start_drops_file_stream(ds.drop_files_stream(spark, landing, files_per_batch=1),
                                   out, cp).awaitTermination()
    expected = parse_sales_drops(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert normalized(ds.read_parsed_drops(spark, out).collect()) == normalized(expected.collect())
    landed = ds.read_landed_sales(spark, out).collect()
    assert sorted(r["Revenue"] for r in landed) == [7.5, 100.0]
    rejected = {(r["file_name"], r["line_no"]) for r in ds.read_rejected_lines(spark, out).collect()}
    assert rejected == {("in/b.csv", 2), ("in/c.csv", 3)}


def test_no_publication_is_a_clear_error(spark, scratch):
    from metricgate.plans.refresh import latest_publication

    with pytest.raises(FileNotFoundError):
        latest_publication(spark, os.path.join(scratch, "empty"))
