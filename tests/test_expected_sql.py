"""Every batch query with expected-result SQL returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from metricgate.operators import reports
from metricgate.operators.quality import QualityGateError
from metricgate.plans import jobs
from metricgate.plans.expected import available, expected_sql
from metricgate.plans.refresh import FACT_SCHEMA
from metricgate.sources.sinks import read_csv_extract, write_csv_extract
from tests.helpers import assert_matches_sql, duckdb_rows

# Queries whose rows are compared at sf0.01 as well as on the odd tables.
MEDIUM = {"kpi_monthly", "quality_report", "stage_deduplicate", "kpi_refresh", "restatement_report",
          "late_arrivals", "kpis_visible_per_user", "regions_by_revenue", "kpi_ytd", "kpi_extract", "executive_dashboard",
          "kpi_lineage", "load_targets", "attainment_reconciliation", "revenue_bridge", "territory_pages"}
# Queries that publish, and so must stop when a gate fails.
GATED = {"kpi_refresh", "refresh_pipeline", "kpi_extract", "sink_kpi_csv", "executive_dashboard",
         "territory_pages"}
# Medians and fitted lines are computed in doubles; engines may differ in the last bits.
TOLERANCE = {"daily_revenue_anomalies": 1e-12, "forecast_accuracy": 1e-9, "revenue_bridge": 1e-12}
# The parts of a change are differences of large amounts, whose last bits depend on the order of adding up.
ABSOLUTE = {"revenue_bridge": 1e-5}


def _gates_fail(tables: str) -> bool:
    _, failed = duckdb_rows(expected_sql("quality_gate"), tables)
    _, repeats = duckdb_rows(expected_sql("check_target_repeats"), tables)
    _, reconciled = duckdb_rows(expected_sql("reconcile_revenue"), tables)
    return bool(failed) or not repeats[0][1] or not reconciled[0][2]


def _check(spark, name, tables):
    if name in GATED and _gates_fail(tables):
        with pytest.raises(QualityGateError):
            getattr(jobs, name)(spark, tables)
        return
    assert_matches_sql(getattr(jobs, name)(spark, tables), name, tables,
                       rel=TOLERANCE.get(name, 0.0), absolute=ABSOLUTE.get(name, 1e-12))


@pytest.mark.parametrize("name", available())
def test_odd_tables_match_expected_sql(spark, data_root, name):
    _check(spark, name, os.path.join(data_root, "odd"))


def test_odd_dashboard_and_extract_without_gates(spark, data_root, scratch):
    """Awkward values pass through the figures and the CSV extract, though no refresh would publish them."""
    tables, path = os.path.join(data_root, "odd"), os.path.join(scratch, "extract")
    fact = jobs.kpi_monthly(spark, tables)
    assert_matches_sql(reports.executive_dashboard(fact, jobs.quality_report(spark, tables)), "executive_dashboard", tables)
    write_csv_extract(fact, path)
    assert_matches_sql(read_csv_extract(spark, path, FACT_SCHEMA), "kpi_extract", tables)


@pytest.mark.parametrize("name", sorted(MEDIUM & set(available())))
def test_medium_tables_match_expected_sql(spark, medium_dir, name):
    _check(spark, name, medium_dir)
