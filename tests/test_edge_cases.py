"""Edge cases and laws on small literal tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import subprocess
import sys
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from metricgate.functions.numeric import exact_sum, round_half_away
from metricgate.functions.text import trim_spaces
from metricgate.operators import measures, quality, reports, staging
from metricgate.operators.quality import QualityGateError
from metricgate.plans.refresh import latest_publication, read_extract, read_log, run_refresh
from metricgate.sources.sinks import read_csv_extract, write_csv_extract
from metricgate.sources.tables import RAW_SALES_COLUMNS, ddl
from tests.helpers import normalized

D = dt.date
UTC = dt.timezone.utc
LOADED = dt.datetime(2026, 1, 6, tzinfo=UTC)
RAW = ddl(RAW_SALES_COLUMNS)
TARGETS = "Month string, Region string, Department string, RevenueTarget double"


def base(**changes):
    """The base row: 2026-01-05, West, Retail, 100.0, 20.0, 4, POS."""
    row = dict(OrderDate=D(2026, 1, 5), Region="West", Department="Retail", Revenue=100.0,
               Profit=20.0, Orders=4, DataSource="POS", LoadedAt=LOADED)
    row.update(changes)
    return tuple(row[n] for n, _ in RAW_SALES_COLUMNS)


def raw_df(spark, *rows):
    return spark.createDataFrame(list(rows), RAW)


def targets_df(spark, *rows):
    return spark.createDataFrame(list(rows) or [], TARGETS)


T = ("2026-01", "West", "Retail", 200.0)


def fact_of(spark, rows, targets=(T,)):
    raw = raw_df(spark, *rows)
    return measures.kpi_monthly(staging.stage_deduplicate(raw), targets_df(spark, *targets))


def report_of(spark, rows, targets=(T,)):
    raw = raw_df(spark, *rows)
    report = quality.quality_report(raw, staging.stage_deduplicate(raw), targets_df(spark, *targets))
    return {r["check"]: r["failed_rows"] for r in report.collect()}


def test_round_half_away_is_exact_on_binary_values(spark):
    rng = random.Random(7)
    values = [2.01 / 2, 33019.35 / 10, 1.005, -1.005, 0.285, -0.00003, 2.675, 1e-9, 123456.785, 0.0]
    values += [rng.randint(-10 ** 7, 10 ** 7) / 100 / rng.randint(1, 97) for _ in range(3000)]
    values += [rng.uniform(-1000, 1000) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_half_away("x", 2).alias("r2"), round_half_away("x", 4).alias("r4")).collect()
    for row in got:
        for digits, name in [(2, "r2"), (4, "r4")]:
            want = float(Decimal(row["x"]).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))
            assert row[name] == want + 0.0, (row["x"], digits, row[name], want)
    assert str(df.filter("x = -0.00003").select(round_half_away("x", 4)).first()[0]) == "0.0"


def test_exact_sum_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    values = [(rng.randint(-10 ** 6, 10 ** 6) / 100,) for _ in range(5000)] + [(None,)]
    df = spark.createDataFrame(values, "v double")
    sums = {df.repartition(n).agg(exact_sum("v")).first()[0] for n in (1, 3, 17)}
    assert sums == {float(sum(Decimal(str(v)) for (v,) in values if v is not None))}
    assert spark.createDataFrame([(None,)], "v double").agg(exact_sum("v")).first()[0] is None


def test_trim_removes_unicode_spaces_but_keeps_tabs(spark):
    df = spark.createDataFrame([("  West　",), ("West\t",), ("  ",), (None,), ("a  b",)], "s string")
    got = [r[0] for r in df.select(trim_spaces("s")).collect()]
    assert got == ["West", "West\t", "", None, "a  b"]
    twice = df.select(trim_spaces(trim_spaces("s"))).collect()
    assert [r[0] for r in twice] == got


def test_base_row_measures(spark):
    row = fact_of(spark, [base()]).first()
    assert (row["Revenue"], row["Profit"], row["Orders"]) == (100.0, 20.0, 4)
    assert (row["ProfitMargin"], row["RevenuePerOrder"], row["RevenueTarget"], row["RevenueAttainment"]) == \
        (0.2, 25.0, 200.0, 0.5)


def test_null_revenue_or_orders_is_dropped_not_rejected(spark):
    raw = raw_df(spark, base(Revenue=None), base(Orders=None))
    assert staging.stage_deduplicate(raw).count() == 0
    assert staging.quarantine_rows(raw).count() == 0
    assert staging.null_dropped_rows(raw).count() == 2


def test_first_reason_wins_and_checks_count_independently(spark):
    bad = base(OrderDate=None, Revenue=-1.0, Orders=-1)
    raw = raw_df(spark, bad, bad)
    assert [r["Reason"] for r in staging.quarantine_rows(raw).collect()] == ["missing OrderDate"] * 2
    counts = report_of(spark, [bad, bad])
    assert counts["raw: missing OrderDate"] == 2
    assert counts["raw: negative Revenue"] == 2
    assert counts["raw: duplicate rows"] == 1


def test_copies_and_conflicts(spark):
    copies = report_of(spark, [base(), base(), base(), base(Region=" West ")])
    assert copies["raw: duplicate rows"] == 2
    assert copies["staging: duplicate grain (Date+Region+Department)"] == 0
    conflicts = report_of(spark, [base(Revenue=100.0), base(Revenue=101.0), base(Revenue=102.0)])
    assert conflicts["raw: duplicate rows"] == 0
    assert conflicts["staging: duplicate grain (Date+Region+Department)"] == 1
    sources = report_of(spark, [base(), base(DataSource="ERP")])
    assert sources["staging: duplicate grain (Date+Region+Department)"] == 1


def test_blank_key_is_empty_not_null(spark):
    counts = report_of(spark, [base(Region="  ")])
    assert counts["staging: null keys"] == 0
    assert counts["targets: region-month without a target"] == 1
    assert fact_of(spark, [base(Region="  ")]).first()["Region"] == ""


def test_target_amount_null_and_padded_keys(spark):
    null_amount = fact_of(spark, [base()], [("2026-01", "West", "Retail", None)]).first()
    assert null_amount["RevenueTarget"] is None and null_amount["RevenueAttainment"] is None
    assert report_of(spark, [base()], [("2026-01", "West", "Retail", None)])[
        "targets: region-month without a target"] == 0
    padded = fact_of(spark, [base()], [("2026-01", "West ", "Retail", 200.0)]).first()
    assert padded["RevenueTarget"] is None
    assert report_of(spark, [base()], [("2026-01", "West ", "Retail", 200.0)])[
        "targets: region-month without a target"] == 1


def test_repeated_target_never_inflates_and_is_flagged(spark):
    raw = raw_df(spark, base())
    targets = targets_df(spark, T, T)
    fact = measures.kpi_monthly(staging.stage_deduplicate(raw), targets)
    assert fact.count() == 1 and fact.first()["Revenue"] == 100.0
    repeats = quality.check_target_repeats(staging.stage_deduplicate(raw), targets).first()
    assert repeats["cells"] == 1 and not repeats["passed"]


def test_measures_at_other_grains_sum_targets_from_their_table(spark):
    raw = raw_df(spark, base())
    targets = targets_df(spark, T, ("2026-02", "West", "Retail", 300.0))
    staged = staging.stage_deduplicate(raw)
    total = measures.measures_by(staged, targets, []).first()
    assert (total["Target"], total["RevenueAttainment"]) == (500.0, 0.2)
    fact = measures.kpi_monthly(staged, targets)
    totals = reports.report_totals(fact).first()
    assert (totals["Target"], totals["RevenueAttainment"]) == (200.0, 0.5)


def test_null_profit_is_skipped_by_reports(spark):
    fact = fact_of(spark, [base(Profit=None)])
    row = fact.first()
    assert row["Profit"] is None and row["ProfitMargin"] is None
    assert report_of(spark, [base(Profit=None)])["staging: profit exceeds revenue"] == 0
    totals = reports.report_totals(fact).first()
    assert totals["Profit"] is None and totals["Revenue"] == 100.0


def test_region_without_target_is_good_with_null_attainment(spark):
    fact = fact_of(spark, [base(), base(Region="East")])
    by_region = {r["Region"]: r for r in reports.report_by_region(fact).collect()}
    assert by_region["East"]["Target"] == 0.0 and by_region["East"]["status"] == "good"
    assert by_region["East"]["RevenueAttainment"] is None
    totals = reports.report_totals(fact).first()
    assert totals["RevenueAttainment"] == 1.0 and totals["status"] == "good"


def test_regions_by_revenue_ties_follow_first_month(spark):
    fact = fact_of(spark, [base(), base(Region="East", OrderDate=D(2026, 2, 5))], [T])
    ranked = reports.regions_by_revenue(fact).collect()
    assert [(r["position"], r["Region"]) for r in ranked] == [(1, "West"), (2, "East")]


def test_kpi_sorted_positions_follow_code_point_order(spark):
    rows = [base(Region=r) for r in ["b", "B", "a", "West\t", "West ", "West"]]
    rows += [base(OrderDate=D(2026, 3, 1)), base(OrderDate=D(2026, 2, 1), Region=None)]
    fact = fact_of(spark, rows)
    got = [(r["position"], r["Month"], r["Region"]) for r in reports.kpi_sorted(fact).collect()]
    keys = sorted(((r["Month"], r["Region"]) for r in fact.collect()),
                  key=lambda k: (k[0], k[1] is None, k[1] or ""))
    assert [(p, m, r) for p, m, r in got] == [(i + 1, m, r) for i, (m, r) in enumerate(keys)]


def test_reconciliation_tolerance_and_non_finite(spark):
    staged = staging.stage_deduplicate(raw_df(spark, base(Revenue=0.0, Profit=0.0)))
    for published, passed in [(0.04, True), (0.05, False)]:
        fact = spark.createDataFrame([(published,)], "Revenue double")
        assert quality.reconcile_revenue(staged, fact).first()["passed"] is passed
    nan_rows = staging.stage_deduplicate(raw_df(spark, base(), base(OrderDate=D(2026, 1, 6),
                                                                    Revenue=float("nan"))))
    assert nan_rows.count() == 2
    fact = measures.kpi_monthly(nan_rows, targets_df(spark, T))
    assert quality.reconcile_revenue(nan_rows, fact).first()["passed"] is False
    empty = staging.stage_deduplicate(raw_df(spark))
    row = quality.reconcile_revenue(empty, spark.createDataFrame([], "Revenue double")).first()
    assert row["staged_revenue"] is None and row["passed"] is False


def test_staging_laws_hold_on_odd_tables(spark, data_root):
    from metricgate.sources.tables import read_sales

    raw = read_sales(spark, os.path.join(data_root, "odd"))
    staged = staging.stage_deduplicate(raw)
    restaged = staging.stage_deduplicate(staged.withColumn("LoadedAt", F.lit(None).cast("timestamp")))
    assert normalized(restaged.collect()) == normalized(staged.collect())
    total = raw.count()
    parts = (staging.filter_valid_rows(raw).count() + staging.quarantine_rows(raw).count()
             + staging.null_dropped_rows(raw).count())
    assert parts == total
    assert staged.count() == staged.distinct().count()
    fact = measures.kpi_monthly(staged, raw.sparkSession.read.parquet(
        os.path.join(data_root, "odd", "kpi_targets.parquet")))
    assert fact.count() == fact.select("Month", "Region", "Department").distinct().count()


def test_extract_round_trips_awkward_text_and_numbers(spark, scratch):
    # Made-up cells with commas, quotes, tabs, spaces, non-ASCII text and large numbers.
    rows = [("2026-01", ' West ', 'a,"b"', 12345678.9, -0.03, 2, 0.0001, 1e-7, None, None),
            ("2026-02", "West\t", "Trésorerie", 1.0e15, 0.0, None, None, 0.5, 200.0, 1.2345),
            ("2026-03", "", None, 0.1, 2.675, 0, None, None, 0.0, None)]
    fact = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in measures.FACT_COLUMNS))
    path = os.path.join(scratch, "extract")
    write_csv_extract(fact, path, single_file=True)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "E" not in text.split("\n", 1)[1]
    back = read_csv_extract(spark, path, fact.schema)
    assert normalized(back.collect()) == normalized(fact.collect())


def test_refresh_publishes_whole_or_nothing(spark, scratch):
    tables = os.path.join(scratch, "tables")
    good = raw_df(spark, base(), base(OrderDate=D(2026, 1, 6)))
    good.write.parquet(os.path.join(tables, "sales_ops.parquet"))
    targets_df(spark, T).write.parquet(os.path.join(tables, "kpi_targets.parquet"))
    spark.createDataFrame([("a@example.com", "West")], "UserEmail string, Region string") \
        .write.parquet(os.path.join(tables, "user_region.parquet"))
    publish = os.path.join(scratch, "published")
    first = run_refresh(spark, tables, publish)
    log = read_log(spark, first).first()
    assert (log["raw_rows"], log["staged_rows"], log["kpi_rows"], log["reconciled"]) == (2, 2, 1, True)
    assert [c["check"] for c in log["quality_checks"]][0] == "raw: missing OrderDate"
    assert read_extract(spark, first).first()["Revenue"] == 200.0
    # A conflicting second source for one key blocks the next refresh.
    raw_df(spark, base(), base(DataSource="ERP")).write.mode("overwrite") \
        .parquet(os.path.join(tables, "sales_ops.parquet"))
    with pytest.raises(QualityGateError, match="duplicate grain"):
        run_refresh(spark, tables, publish)
    assert latest_publication(spark, publish) == first
    env = dict(os.environ, PYTHONPATH=os.pathsep.join(sys.path))
    code = subprocess.run([sys.executable, "-m", "metricgate", "refresh", "--tables", tables,
                           "--publish", publish], env=env, capture_output=True, timeout=600).returncode
    assert code == 2
