"""Values that must not be lost or cut: long fields, odd line ends, NaN amounts, empty emails, stopped ingests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from metricgate.operators import analysis, staging
from metricgate.plans import ingest, jobs
from metricgate.sources.drops import parse_sales_drops

HEADER = "OrderDate,Region,Department,Revenue,Profit,Orders,DataSource"
FACT = "Month string, Region string, Department string, Revenue double, RevenueTarget double"


def drops(spark, lines):
    rows = [("made-up.csv", i, line) for i, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("field,value", [
    ('"' + "x, " * 70_000 + '"', "x, " * 70_000), ('"' + '""' * 50_000 + '"', '"' * 50_000)])
def test_a_quoted_field_may_have_any_length(spark, field, value):
    row = parse_sales_drops(drops(spark, [f"2026-01-02,{field},Retail,1.5,1,2,POS"])).first()
    assert row["parsed"] and row["Region"] == value


def test_a_carriage_return_is_content(spark):
    rows = parse_sales_drops(drops(spark, ["\r", "2026-01-02,West,Retail,1\r,1,2,POS"])).collect()
    assert len(rows) == 2 and not any(r["parsed"] for r in rows)


def test_a_unit_that_stopped_selling_is_forecast_for_the_same_month(spark):
    fact = spark.createDataFrame([("2026-01", "West", "Retail", 10.0, 1.0), ("2026-02", "West", "Retail", 20.0, 1.0),
                                  ("2026-05", "West", "Cards", 7.0, 1.0)], FACT)
    got = {r["Department"]: (r["forecast_month"], r["forecast_revenue"]) for r in analysis.revenue_forecast(fact).collect()}
    assert got == {"Retail": ("2026-06", 60.0), "Cards": ("2026-06", 7.0)}


def test_an_ingest_stopped_while_listing_its_files_lands_them_once(spark, scratch, monkeypatch):
    lines = drops(spark, ["2026-01-02,West,Retail,1,1,2,POS"])
    create = type(spark).createDataFrame

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    # The files are listed, but the attempt isn't committed.
    monkeypatch.setattr(type(spark), "createDataFrame", stop)
    with pytest.raises(RuntimeError):
        ingest.ingest_sales_drops(spark, lines, scratch)
    monkeypatch.setattr(type(spark), "createDataFrame", create)
    for _ in range(2):
        ingest.ingest_sales_drops(spark, lines, scratch)
        assert ingest.landed_sales(spark, scratch).count() == 1
    assert os.path.exists(os.path.join(scratch, "commits"))


def test_quarantine_keeps_rows_whole_with_their_first_reason(spark):
    day, now = dt.date(2026, 1, 2), dt.datetime(2026, 1, 3)
    given = {(None, -1.0, 1): "missing OrderDate", (day, -1.0, -1): "negative Revenue", (day, 1.0, -1): "negative Orders",
             (day, None, -1): "negative Orders", (day, None, 1): None, (day, 1.0, 1): None}
    raw = spark.createDataFrame(
        [(d, " West", "Retail", r, 0.0, o, "POS", now) for d, r, o in given],
        "OrderDate date, Region string, Department string, Revenue double, Profit double, Orders int, "
        "DataSource string, LoadedAt timestamp")
    rejected = staging.quarantine_rows(raw)
    assert {(r["OrderDate"], r["Revenue"], r["Orders"]): r["Reason"] for r in rejected.collect()} == {
        k: v for k, v in given.items() if v}
    assert {r["Region"] for r in rejected.collect()} == {" West"}
    summary = {r["Reason"]: (r["rejected_rows"], r["Revenue"]) for r in analysis.quarantine_summary(
        rejected.where("OrderDate IS NOT NULL")).groupBy("Reason").agg(
            {"rejected_rows": "sum", "Revenue": "sum"}).toDF("Reason", "Revenue", "rejected_rows").collect()}
    assert set(summary) == {"negative Revenue", "negative Orders"}


def test_an_empty_email_stays_empty(spark, scratch):
    day, now = dt.date(2026, 1, 2), dt.datetime(2026, 1, 3)
    spark.createDataFrame([(day, "West", "Retail", 1.0, 0.0, 1, "POS", now)],
                          "OrderDate date, Region string, Department string, Revenue double, Profit double, Orders int, "
                          "DataSource string, LoadedAt timestamp").write.parquet(f"{scratch}/sales_ops.parquet")
    spark.createDataFrame([("2026-01", "West", "Retail", 100.0)], "Month string, Region string, Department string, "
                          "RevenueTarget double").write.parquet(f"{scratch}/kpi_targets.parquet")
    spark.createDataFrame([("", "West"), ("a@corp.example", "West")], "UserEmail string, Region string") \
        .write.parquet(f"{scratch}/user_region.parquet")
    assert {r["UserEmail"] for r in jobs.user_fact_entitlements(spark, scratch).collect()} == {"", "a@corp.example"}
