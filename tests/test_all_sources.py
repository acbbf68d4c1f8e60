"""The refresh over landed sales and received exports, against the same rules in plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from metricgate.operators import staging
from metricgate.operators.quality import QualityGateError
from metricgate.plans import all_sources, jobs
from metricgate.sources.drops import parse_sales_drops
from metricgate.sources.tables import (DAY_KEYS, SALES_COLUMNS, SALES_NAMES, ddl, read_drops, read_published_table,
                                       read_sales, read_targets)
from tests.helpers import normalized


def reasons_of(rows) -> dict:
    """Why each row is held back, by comparing it with all the others' keys."""
    keys = Counter(tuple(r[k] for k in DAY_KEYS) for r in rows)
    out = {}
    for r in rows:
        key, found = tuple(r[k] for k in DAY_KEYS), []
        revenue, profit = r["Revenue"], r["Profit"]
        if None in key:
            found.append("missing key")
        if not math.isfinite(revenue) or profit is not None and not math.isfinite(profit):
            found.append("amount is no finite number")
        # Spark orders NaN above every number.
        if profit is not None and (profit > revenue or math.isnan(profit) and not math.isnan(revenue)):
            found.append("Profit above Revenue")
        if None not in key and keys[key] > 1:
            found.append("repeated day, territory and unit")
        out[tuple(map(str, r))] = found
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_faulty_rows_are_held_back_and_the_rest_is_published(spark, data_root, scratch, folder):
    tables, root = os.path.join(data_root, folder), os.path.join(scratch, "tables")
    sales, drops, targets = read_sales(spark, tables), read_drops(spark, tables), read_targets(spark, tables)
    run = all_sources.refresh_all_sources(sales, drops, targets, os.path.join(scratch, "work"), root)
    parsed = parse_sales_drops(drops)
    raw = sales.select(*SALES_NAMES).unionByName(parsed.where("parsed").select(*SALES_NAMES))
    staged = staging.stage_deduplicate(raw).collect()
    expected = reasons_of(staged)
    held = spark.read.parquet(run.path("held")).collect()
    assert {tuple(map(str, r[:7])): r["reasons"] for r in held} == {k: v for k, v in expected.items() if v} and held
    assert spark.read.parquet(run.path("unparsed")).count() == parsed.where("NOT parsed").count() > 0
    assert spark.read.parquet(run.path("quarantine")).count() == staging.quarantine_rows(raw).count()
    cells = defaultdict(Decimal)
    for r in staged:
        if not expected[tuple(map(str, r))]:
            cells[r["OrderDate"].strftime("%Y-%m"), r["Region"], r["Department"]] += Decimal(str(r["Revenue"]))
    fact = read_published_table(spark, root, "fact_kpi_monthly", jobs.FACT_SCHEMA)
    assert {tuple(r[:3]): r["Revenue"] for r in fact.collect()} == {k: float(v) for k, v in cells.items()}
    # A file received twice changes nothing.
    again = drops.unionByName(drops.selectExpr("concat('copy of ', file_name) AS file_name", "line_no", "line"))
    all_sources.refresh_all_sources(sales, again, targets, os.path.join(scratch, "again"), root)
    assert normalized(read_published_table(spark, root, "fact_kpi_monthly", jobs.FACT_SCHEMA).collect()) == normalized(
        fact.collect())


def test_a_fault_that_no_rule_holds_back_still_stops_the_refresh(spark, data_root, scratch, monkeypatch):
    tables, root = os.path.join(data_root, "odd"), os.path.join(scratch, "tables")
    inputs = [read(spark, tables) for read in (read_sales, read_drops, read_targets)]
    monkeypatch.setattr(all_sources, "hold_reasons", lambda staged: staged.selectExpr("*", "array() AS reasons"))
    with pytest.raises(QualityGateError, match="null keys"):
        all_sources.refresh_all_sources(*inputs, os.path.join(scratch, "work"), root)
    assert not os.path.exists(root)


def test_no_rows_at_all(spark, scratch):
    nothing = spark.createDataFrame([], ddl(SALES_COLUMNS))
    assert all_sources.hold_reasons(nothing).count() == 0
