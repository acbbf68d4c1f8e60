"""The fact's history against refreshes computed one by one."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from metricgate.operators import history, measures, staging
from metricgate.sources.tables import CELL_KEYS, RAW_SALES_COLUMNS, ddl, read_sales, read_targets
from tests.helpers import normalized

UTC = dt.timezone.utc


def test_refreshes_run_on_working_days_at_eleven(spark):
    # 2026-03-06 was a Friday.
    expected = {
        dt.datetime(2026, 3, 5, 10, 59, 59, tzinfo=UTC): dt.datetime(2026, 3, 5, 11, tzinfo=UTC),
        dt.datetime(2026, 3, 5, 11, tzinfo=UTC): dt.datetime(2026, 3, 6, 11, tzinfo=UTC),
        dt.datetime(2026, 3, 6, 11, 0, 0, 1, tzinfo=UTC): dt.datetime(2026, 3, 9, 11, tzinfo=UTC),
        dt.datetime(2026, 3, 7, 3, tzinfo=UTC): dt.datetime(2026, 3, 9, 11, tzinfo=UTC),
        dt.datetime(2026, 3, 8, 23, tzinfo=UTC): dt.datetime(2026, 3, 9, 11, tzinfo=UTC),
        dt.datetime(1969, 12, 31, 12, tzinfo=UTC): dt.datetime(1970, 1, 1, 11, tzinfo=UTC),
    }
    rows = spark.createDataFrame([(k,) for k in expected], "landed timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        got = rows.select(history.F.unix_micros("landed"), history.F.unix_micros(history.next_refresh("landed"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {tuple(r) for r in got} == {(round(k.timestamp() * 1e6), round(v.timestamp() * 1e6)) for k, v in expected.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_history_equals_the_fact_of_each_refresh(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    raw, targets = read_sales(spark, tables), read_targets(spark, tables)
    versions = history.fact_history(raw).cache()
    columns = [*CELL_KEYS, *history.FIGURES]
    for at in [dt.datetime(2026, 1, 5, 11, tzinfo=UTC), dt.datetime(2026, 4, 1, 11, tzinfo=UTC),
               dt.datetime(2026, 8, 28, 11, tzinfo=UTC), dt.datetime(2027, 6, 1, 11, tzinfo=UTC)]:
        landed = staging.stage_deduplicate(raw.where(raw["LoadedAt"] < history.F.lit(at)))
        fact = measures.kpi_monthly(landed, targets).select(*columns)
        assert normalized(history.fact_as_published(versions, at).collect()) == normalized(fact.collect()), at
    assert normalized(versions.where("replaced_at IS NULL").select(*columns).collect()) == normalized(fact.collect())


def test_only_changes_are_kept(spark):
    # Made-up deliveries: a copy, and a late row that adds nothing.
    def row(day, revenue, orders, loaded, source="POS"):
        return (dt.date(2026, 3, day), "West", None, revenue, None, orders, source, loaded)

    first, copy = dt.datetime(2026, 3, 3, 9, tzinfo=UTC), dt.datetime(2026, 3, 4, 9, tzinfo=UTC)
    rows = [row(2, 10.0, 1, first), row(2, 10.0, 1, copy), row(3, 0.0, 0, copy), row(4, float("nan"), 1, dt.datetime(2026, 3, 5, 9, tzinfo=UTC)),
            row(5, 5.0, 0, dt.datetime(2026, 3, 6, 12, tzinfo=UTC))]
    raw = spark.createDataFrame(rows, ddl(RAW_SALES_COLUMNS))
    got = history.fact_history(raw).orderBy("published_at").collect()
    assert [(r["published_at"].day, r["Orders"]) for r in got] == [(3, 1), (5, 2)]
    assert got[0]["Revenue"] == 10.0 and got[1]["Revenue"] != got[1]["Revenue"]
    assert got[0]["replaced_at"] == got[1]["published_at"] and got[1]["replaced_at"] is None
