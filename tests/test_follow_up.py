"""Feed gaps, issues, owners, forecasts and filtered measures against plain Python."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from metricgate.operators import analysis, follow_up, measures
from metricgate.plans import jobs
from metricgate.sources.tables import RAW_SALES_COLUMNS, ddl
from tests.helpers import normalized

LANDED = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_gaps_run_across_months_and_up_to_the_last_day(spark):
    # Made-up deliveries of two units; the second has no territory and falls silent.
    days = [("West", dt.date(2026, 1, 30)), ("West", dt.date(2026, 2, 3)), ("West", dt.date(2026, 2, 4)), (None, dt.date(2026, 1, 31))]
    rows = [(day, region, "Retail", 0.0, None, 0, "POS", LANDED) for region, day in days]
    rows.append((dt.date(2026, 3, 1), "West", "Retail", -1.0, None, 0, "POS", LANDED))
    got = follow_up.feed_gaps(spark.createDataFrame(rows, ddl(RAW_SALES_COLUMNS))).collect()
    assert {(r["Region"], r["first_day"], r["last_day"], r["days"]) for r in got} == {
        ("West", dt.date(2026, 1, 31), dt.date(2026, 2, 2), 3), (None, dt.date(2026, 2, 1), dt.date(2026, 2, 4), 4)}


def test_missing_and_delivered_days_add_up(spark, odd):
    gaps, end = {}, None
    for r in jobs.sales_feed_gaps(spark, odd).collect():
        gaps[r["Region"], r["Department"]] = gaps.get((r["Region"], r["Department"]), 0) + r["days"]
    days = {}
    for r in jobs.stage_deduplicate(spark, odd).collect():
        days.setdefault((r["Region"], r["Department"]), set()).add(r["OrderDate"])
    end = max(max(d) for d in days.values())
    for unit, delivered in days.items():
        assert gaps.get(unit, 0) + len(delivered) == (end - min(delivered)).days + 1


def test_every_faulty_row_is_in_one_issue(spark, odd):
    rows = jobs.data_issue_log(spark, odd).collect()
    assert sum(r["faulty_rows"] for r in rows) == jobs.quarantine_rows(spark, odd).count() + jobs.null_dropped_rows(spark, odd).count()
    assert all(r["resolved_at"] is None for r in rows if None in (r["OrderDate"], r["Region"], r["Department"]))


def test_only_valid_rows_of_faulty_days_are_summed_up(spark):
    # Made-up deliveries: a day with two faults and two later valid rows, one without a unit, and one without faults.
    first, later, last = (LANDED + dt.timedelta(days=n) for n in range(3))
    day = dt.date(2026, 4, 1)
    rows = [(day, " West", "Retail", -1.0, None, 1, "POS", later), (day, "West", "Retail", None, None, 1, "POS", first),
            (day, "West ", "Retail", 5.0, None, 1, "POS", last), (day, "West", "Retail", 6.0, None, 1, "POS", later),
            (day, "West", None, 1.0, None, -1, "POS", first), (day, "West", None, 1.0, None, 1, "POS", first),
            (day, "East", "Retail", 1.0, None, 1, "POS", first)]
    log = follow_up.issue_log(spark.createDataFrame(rows, ddl(RAW_SALES_COLUMNS)))
    got = normalized(log.select("Region", "Department", "Reason", "owner", "faulty_rows", "opened_at", "resolved_at").collect())
    assert got == normalized([("West", "Retail", "negative Revenue", "Finance", 1, later, later),
                              ("West", "Retail", "missing Revenue", "Finance", 1, first, later),
                              ("West", None, "negative Orders", "Sales Operations", 1, first, None)])
    # The join that picks the valid rows keeps the faulty keys in memory and comes before the grouping.
    assert "ShuffledHashJoin" in log._jdf.queryExecution().executedPlan().toString()


def test_forecasts_see_earlier_months_only(spark):
    # A made-up series with a missing month and large amounts.
    months, revenue = [1, 2, 4, 5, 9, 12], [9.1e9, 1.2e3, 7.7e9, 0.0, 5e9, 3.3e9]
    fact = spark.createDataFrame([(f"2026-{m:02}", None, "Retail", r) for m, r in zip(months, revenue)],
                                 "Month string, Region string, Department string, Revenue double")
    got = {r["Month"]: r["forecast"] for r in analysis.forecast_errors(fact).collect()}
    want = {f"2026-{months[i]:02}": np.polyval(np.polyfit(months[:i], revenue[:i], 1), months[i]) for i in range(2, 6)}
    assert got == pytest.approx(want, rel=1e-9)
    shorter = {r["Month"]: r["forecast"] for r in analysis.forecast_errors(fact.where("Month < '2026-09'")).collect()}
    assert shorter.items() <= got.items()


def test_levels_without_a_filter_equal_the_plain_measures(spark, odd):
    rows = measures.measures_for_selection(jobs.stage_deduplicate(spark, odd), jobs.read_targets(spark, odd)).cache()
    for level, plain in [("territory", jobs.measures_by_region), ("total", jobs.measures_grand_total)]:
        want = plain(spark, odd)
        assert normalized(rows.where(rows["level"] == level).select(*want.columns).collect()) == normalized(want.collect())


def test_a_filter_that_lets_nothing_through(spark, odd):
    nothing = jobs.measures_for_selection(spark, odd, {"Month": [], "DataSource": ["POS"]}).collect()
    assert [(r["level"], r["Revenue"], r["Target"]) for r in nothing] == [("total", None, None)]
    # A filter on a column that targets lack leaves them all in.
    only_sales = measures.measures_by(jobs.stage_deduplicate(spark, odd), jobs.read_targets(spark, odd), [], {"DataSource": ["none"]})
    assert only_sales.first()["Revenue"] is None and only_sales.first()["Target"] == jobs.measures_grand_total(spark, odd).first()["Target"]
