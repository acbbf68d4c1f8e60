"""Analyses without expected-result SQL, checked against brute-force pandas versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from metricgate.plans import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_quantiles_are_within_rank_bound(spark, tables):
    daily = jobs.kpi_daily(spark, tables).toPandas()
    got = jobs.approx_daily_revenue_quantiles(spark, tables).toPandas().set_index("Department")
    for dept, group in daily[daily["Revenue"].notna()].groupby("Department", dropna=False):
        values = np.sort(group["Revenue"].to_numpy())
        n = len(values)
        row = got.loc[dept]
        assert row["rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = np.nonzero(values == row[col])[0] + 1
            assert any(abs(r - target) <= 0.01 * n for r in ranks), (dept, col, row[col])


def test_approx_distinct_units_error_bound(spark, tables):
    fact = jobs.kpi_monthly(spark, tables).toPandas()
    exact = fact.groupby("Month").size()
    got = jobs.approx_distinct_units(spark, tables).toPandas().set_index("Month")["units_estimate"]
    errors = [abs(got[m] - exact[m]) / exact[m] for m in exact.index]
    assert len(got) == len(exact)
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_revenue_forecast_matches_least_squares(spark, tables):
    fact = jobs.kpi_monthly(spark, tables).toPandas()
    got = jobs.revenue_forecast(spark, tables).toPandas()
    assert len(got) == len(fact.groupby(["Region", "Department"], dropna=False))
    number = lambda month: int(month[:4]) * 12 + int(month[5:])
    upcoming = number(fact["Month"].max()) + 1
    for _, row in got.head(60).iterrows():
        series = fact[(fact["Region"] == row["Region"]) & (fact["Department"] == row["Department"])]
        x, y = np.array([number(m) for m in series["Month"]], dtype=float), series["Revenue"].to_numpy()
        line = np.polyfit(x, y, 1) if len(x) > 1 else [0.0, y[0]]
        want = max(np.polyval(line, upcoming), 0.0)
        assert number(row["forecast_month"]) == upcoming
        assert row["forecast_revenue"] == pytest.approx(round(want, 2), abs=0.011)
        assert row["last_month"] == series["Month"].max()


def test_target_proposal_rule(spark, tables):
    fact = jobs.kpi_monthly(spark, tables).toPandas()
    got = jobs.target_proposal(spark, tables).toPandas()
    assert len(got) == len(fact)
    merged = got.merge(fact, left_on=["BaseMonth", "Region", "Department"],
                       right_on=["Month", "Region", "Department"], suffixes=("", "_fact"))
    want = np.ceil(merged["Revenue"] * 1.05 / 100) * 100
    assert (merged["ProposedTarget"] == want).all()
    assert (merged["ProposedTarget"] % 100 == 0).all()
    assert all(m[:4] == str(int(b[:4]) + 1) and m[5:] == b[5:]
               for m, b in zip(merged["Month"], merged["BaseMonth"]))


def test_monthly_report_is_in_month_order(spark, tables):
    months = [r["Month"] for r in jobs.report_monthly_vs_target(spark, tables).collect()]
    assert months == sorted(months)


def test_kpis_for_user_is_ordered_subset(spark, tables):
    fact = {tuple(r) for r in jobs.kpi_monthly(spark, tables).collect()}
    rows = jobs.kpis_for_user(spark, tables, email="director.west@corp.example").collect()
    assert rows and all(tuple(r) in fact for r in rows)
    keys = [(r["Month"], r["Region"], r["Department"]) for r in rows]
    assert keys == sorted(keys)
    assert jobs.kpis_for_user(spark, tables, email="nobody@corp.example").count() == 0
    assert jobs.kpis_for_user(spark, tables, email="Mgr.0000001@corp.example").count() == 0


def test_entitlements_restricted_to_one_user_equal_secured_read(spark, tables):
    pairs = jobs.user_fact_entitlements(spark, tables)
    email = "director.west@corp.example"
    one = pairs.filter(pairs.UserEmail == email).drop("UserEmail")
    secured = jobs.kpis_for_user(spark, tables, email=email)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, secured.collect()), key=str)
    assert pairs.count() == pairs.dropDuplicates(["UserEmail", "Month", "Region", "Department"]).count()
