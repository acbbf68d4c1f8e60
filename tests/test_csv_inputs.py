"""Headed CSV inputs are read by name with strict types."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from metricgate.sources.csv_files import scan_access_csv, scan_sales_csv, scan_targets_csv
from metricgate.sources.sinks import write_csv_extract
from metricgate.sources.tables import read_sales, read_targets
from tests.helpers import normalized

ERRORS = (PySparkException, Py4JJavaError)


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_reordered_header_reads_by_name(spark, scratch):
    # Made-up CSV files: the same two records with two header orders.
    plain = _write(scratch, "plain", "OrderDate,Region,Department,Revenue,Profit,Orders,DataSource\n"
                                     '2026-01-05,West,"Cards, Co-brand",100.5,20,4,POS\n'
                                     "2026-01-06, East ,Retail,,1.25,2,\n")
    swapped = _write(scratch, "swapped", "OrderDate,Region,Department,Profit,Revenue,Orders,DataSource\n"
                                         '2026-01-05,West,"Cards, Co-brand",20,100.5,4,POS\n'
                                         "2026-01-06, East ,Retail,1.25,,2,\n")
    a = scan_sales_csv(spark, plain).collect()
    b = scan_sales_csv(spark, swapped).collect()
    assert normalized(a) == normalized(b)
    first = sorted(a, key=lambda r: r["OrderDate"])[0]
    assert first["Revenue"] == 100.5 and first["Department"] == "Cards, Co-brand"
    second = sorted(a, key=lambda r: r["OrderDate"])[1]
    assert second["Region"] == " East " and second["Revenue"] is None and second["DataSource"] is None


@pytest.mark.parametrize("bad", ["2026-01-05,West,Retail,abc,1,1,POS", "2026-01,West,Retail,1,1,1,POS",
                                 "2026-01-05,West,Retail,1,1,2.7,POS", "2026-01-05,West,Retail,12d,1,1,POS",
                                 "2026-01-05,West,Retail,1,0x1p3,1,POS", "2026-01-05,West,Retail,5f,1,1,POS"])
def test_bad_values_are_errors_not_nulls(spark, scratch, bad):
    # Deliberately broken made-up lines: a word for Revenue, a month for a date, a decimal count, type suffixes.
    path = _write(scratch, "bad", "OrderDate,Region,Department,Revenue,Profit,Orders,DataSource\n" + bad + "\n")
    with pytest.raises(ERRORS):
        scan_sales_csv(spark, path).collect()


def test_ways_to_write_a_number(spark, scratch):
    # Made-up amounts.
    path = _write(scratch, "numbers", "OrderDate,Region,Department,Revenue,Profit,Orders,DataSource\n"
                                      "2026-01-05,West,Retail,+1.5e3,-.5,+7,POS\n2026-01-05,West,Retail,NaN,-Infinity,,POS\n")
    first, second = sorted(scan_sales_csv(spark, path).collect(), key=lambda r: r["Orders"] is None)
    assert (first["Revenue"], first["Profit"], first["Orders"]) == (1500.0, -0.5, 7)
    assert second["Revenue"] != second["Revenue"] and second["Profit"] == float("-inf")


def test_files_with_different_orders_are_an_error(spark, scratch):
    # Two made-up files whose headers disagree on the column order.
    path = os.path.join(scratch, "mixed")
    _write(path, "a", "OrderDate,Region,Department,Revenue,Profit,Orders,DataSource\n"
                      "2026-01-05,West,Retail,1,1,1,POS\n")
    _write(path, "b", "OrderDate,Region,Department,Profit,Revenue,Orders,DataSource\n"
                      "2026-01-05,West,Retail,1,2,1,POS\n")
    with pytest.raises(ERRORS):
        scan_sales_csv(spark, os.path.join(path, "*")).collect()


def test_quoted_line_break_with_multi_line(spark, scratch):
    from metricgate.sources.csv_files import read_csv_table
    from metricgate.sources.tables import SALES_COLUMNS

    path = _write(scratch, "multi", "OrderDate,Region,Department,Revenue,Profit,Orders,DataSource\n"
                                    '2026-01-05,"West\nSide",Retail,1,1,1,POS\n')
    rows = read_csv_table(spark, path, SALES_COLUMNS, multi_line=True).collect()
    assert len(rows) == 1 and rows[0]["Region"] == "West\nSide"


def test_tables_round_trip_through_csv(spark, scratch, data_root):
    tables = os.path.join(data_root, "odd")
    sales = read_sales(spark, tables).drop("LoadedAt")
    write_csv_extract(sales, os.path.join(scratch, "sales"))
    assert normalized(scan_sales_csv(spark, os.path.join(scratch, "sales")).collect()) == \
        normalized(sales.collect())
    targets = read_targets(spark, tables)
    write_csv_extract(targets, os.path.join(scratch, "targets"))
    back = scan_targets_csv(spark, os.path.join(scratch, "targets"))
    assert normalized(back.collect()) == normalized(targets.collect())
    assert dict(back.dtypes)["Month"] == "string"
    access = spark.createDataFrame([("a@example.com", " West")], "UserEmail string, Region string")
    write_csv_extract(access, os.path.join(scratch, "access"))
    assert scan_access_csv(spark, os.path.join(scratch, "access")).collect()[0]["Region"] == " West"
    assert dt.date(2026, 1, 1) <= min(r["OrderDate"] for r in sales.collect() if r["OrderDate"])
