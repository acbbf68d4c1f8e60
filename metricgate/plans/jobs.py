"""Batch jobs: each reads the input tables from a folder and returns one DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
``sales_ops``, ``kpi_targets``, ``user_region`` and ``sales_drops`` Parquet
tables, and composes the operators of this package. Jobs that must leave a
table behind (staging, quarantine, extracts) write it under the session's
shared checkpoint folder and return the rows read back from it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricgate.operators import (adjustments, analysis, follow_up, history, lineage, measures, quality, reports, security,
                                  staging, target_care, territories)
from metricgate.operators.quality import QualityGateError
from metricgate.plans import incremental
from metricgate.plans.all_sources import refresh_all_sources
from metricgate.plans.ingest import ingest_sales_drops as land_drops
from metricgate.plans.refresh import (FACT_SCHEMA, read_log, read_published_for_user, refresh_inputs, run_refresh)
from metricgate.session import work_dir
from metricgate.sources.drops import parse_sales_drops as parse_drops
from metricgate.sources.sinks import read_csv_extract
from metricgate.sources.tables import (SALES_NAMES, publish_table, read_access, read_drops,
                                       read_published_table, read_sales, read_targets, store_table)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_deduplicate(read_sales(spark, tables_dir))


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_monthly(_staged(spark, tables_dir), read_targets(spark, tables_dir))


# --- staging -----------------------------------------------------------------

def standardize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales projected to the seven staging columns, Region and Department trimmed."""
    return staging.standardize_columns(read_sales(spark, tables_dir))


def filter_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales rows with a date, non-negative Revenue and non-negative Orders."""
    return staging.filter_valid_rows(read_sales(spark, tables_dir))


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid raw rows with their first rejection reason, written as the quarantine table."""
    rejected = staging.quarantine_rows(read_sales(spark, tables_dir))
    return store_table(rejected, work_dir(spark, "quarantine"))


def null_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows neither valid nor quarantined because Revenue or Orders is NULL."""
    return staging.null_dropped_rows(read_sales(spark, tables_dir))


def stage_deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged sales table: valid, standardized, distinct rows, written and read back."""
    return store_table(_staged(spark, tables_dir), work_dir(spark, "staged"))


# --- measures ----------------------------------------------------------------

def kpi_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly KPI fact with its seven measures and targets."""
    return _fact(spark, tables_dir)


def kpi_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, profit, margin and orders per day, territory and business unit."""
    return measures.kpi_daily(_staged(spark, tables_dir))


def join_targets_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged row with every exactly matching monthly target, or NULL."""
    return measures.join_targets_left(_staged(spark, tables_dir), read_targets(spark, tables_dir))


def cells_without_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged month-territory-unit cells that have no target row."""
    return measures.cells_without_target(_staged(spark, tables_dir), read_targets(spark, tables_dir))


def targets_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows no staged cell matches."""
    return measures.targets_without_sales(_staged(spark, tables_dir), read_targets(spark, tables_dir))


def measures_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measures per territory, targets summed from the target table."""
    return measures.measures_by(_staged(spark, tables_dir), read_targets(spark, tables_dir), ["Region"])


def measures_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measures per month, targets summed from the target table."""
    return measures.measures_by(_staged(spark, tables_dir), read_targets(spark, tables_dir), ["Month"])


def measures_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measures per business unit, targets summed from the target table."""
    return measures.measures_by(_staged(spark, tables_dir), read_targets(spark, tables_dir),
                                ["Department"])


def measures_grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measures over everything, with the whole target table's total."""
    return measures.measures_by(_staged(spark, tables_dir), read_targets(spark, tables_dir), [])


# The filter of a reader who looks at one quarter of one source system.
DEFAULT_SELECTION = {"Month": ["2026-04", "2026-05", "2026-06"], "DataSource": ["POS"]}


def measures_for_selection(spark: SparkSession, tables_dir: str,
                           selection: measures.Selection = DEFAULT_SELECTION) -> DataFrame:
    """The seven measures under a reader's filter, per unit, per territory and in total."""
    return measures.measures_for_selection(_staged(spark, tables_dir), read_targets(spark, tables_dir), selection)


# --- quality -----------------------------------------------------------------

def _one_check(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    check = next(c for c in quality.QUALITY_CHECKS if c.name == name)
    raw = read_sales(spark, tables_dir)
    report = quality.quality_report(raw, staging.stage_deduplicate(raw),
                                    read_targets(spark, tables_dir), [check])
    return report.drop("ordinal")


def check_missing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning: raw rows without an order date."""
    return _one_check(spark, tables_dir, "raw: missing OrderDate")


def check_raw_negative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning: raw rows with negative Revenue."""
    return _one_check(spark, tables_dir, "raw: negative Revenue")


def check_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning: surplus exact copies among raw rows."""
    return _one_check(spark, tables_dir, "raw: duplicate rows")


def check_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocking: staged rows with a NULL date, territory or business unit."""
    return _one_check(spark, tables_dir, "staging: null keys")


def check_staged_negative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocking: staged rows with negative Revenue."""
    return _one_check(spark, tables_dir, "staging: negative Revenue")


def check_duplicate_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocking: day-territory-unit keys held by more than one staged row."""
    return _one_check(spark, tables_dir, "staging: duplicate grain (Date+Region+Department)")


def check_profit_exceeds_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocking: staged rows whose Profit is above their Revenue."""
    return _one_check(spark, tables_dir, "staging: profit exceeds revenue")


def check_target_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning: staged cells with no target row."""
    return _one_check(spark, tables_dir, "targets: region-month without a target")


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_sales(spark, tables_dir)
    return quality.quality_report(raw, staging.stage_deduplicate(raw), read_targets(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight quality checks as one ordered report with pass flags."""
    return _report(spark, tables_dir)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failed blocking checks (usually none)."""
    return quality.quality_gate(_report(spark, tables_dir))


def check_target_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged cells matched by more than one target row."""
    return quality.check_target_repeats(_staged(spark, tables_dir), read_targets(spark, tables_dir))


def reconcile_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged against published Revenue totals."""
    staged = _staged(spark, tables_dir)
    return quality.reconcile_revenue(staged, measures.kpi_monthly(staged, read_targets(spark, tables_dir)))


def row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, staged, rejected, null-dropped, fact and removed-duplicate row counts."""
    raw = read_sales(spark, tables_dir)
    staged = staging.stage_deduplicate(raw)
    fact = measures.kpi_monthly(staged, read_targets(spark, tables_dir))
    return quality.row_accounting(raw, staged, fact)


# --- reports -----------------------------------------------------------------

def kpi_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact in published order with its position."""
    return reports.kpi_sorted(_fact(spark, tables_dir))


def report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals with a good or bad status."""
    return reports.report_totals(_fact(spark, tables_dir))


def report_monthly_vs_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue against target per month, in month order."""
    return reports.report_monthly_vs_target(_fact(spark, tables_dir))


def report_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, margin and attainment per territory."""
    return reports.report_by_region(_fact(spark, tables_dir))


def report_quality_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality checks labelled for the report."""
    return reports.report_quality_status(_report(spark, tables_dir))


def regions_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territories ranked by Revenue, with a stable tie order."""
    return reports.regions_by_revenue(_fact(spark, tables_dir))


def executive_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh, which writes the report page, and return the page's figures in one table.

    A refresh that a gate stops writes no page and raises the gate's error.
    """
    run = run_refresh(spark, tables_dir, work_dir(spark, "refresh"))
    return reports.executive_dashboard(spark.read.parquet(run.path("fact")), spark.read.parquet(run.path("quality")))


# --- security ----------------------------------------------------------------

# The addresses used when a job is run without naming a user: the CFO, who is
# mapped to every territory, and one area director.
DEFAULT_USER = "cfo@corp.example"
DEFAULT_DIRECTOR = "director.west@corp.example"


def kpis_for_user(spark: SparkSession, tables_dir: str, email: str = DEFAULT_USER) -> DataFrame:
    """The fact rows one user may see, in published order."""
    return security.kpis_for_user(_fact(spark, tables_dir), read_access(spark, tables_dir), email)


def user_report_by_region(spark: SparkSession, tables_dir: str,
                          email: str = DEFAULT_DIRECTOR) -> DataFrame:
    """The per-territory report over what one user may see."""
    return security.user_report_by_region(_fact(spark, tables_dir), read_access(spark, tables_dir), email)


def kpis_visible_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user: territories, fact rows and Revenue they may see."""
    return security.kpis_visible_per_user(_fact(spark, tables_dir), read_access(spark, tables_dir))


def access_map_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access mappings that repeat or grant nothing."""
    return security.access_map_audit(read_access(spark, tables_dir), _fact(spark, tables_dir))


def user_fact_entitlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user paired with every fact row they may see, written as one extract per user."""
    pairs = security.user_fact_entitlements(_fact(spark, tables_dir), read_access(spark, tables_dir))
    # Grouping by user and territory before the per-user write gives each user
    # few files, while a user who sees everything is still spread over tasks.
    # A folder name can't be empty, so folders are named by a copy with a letter in front.
    named = pairs.repartition("UserEmail", "Region").withColumn("user_folder", F.concat(F.lit("u"), "UserEmail"))
    return store_table(named, work_dir(spark, "entitlements"), partition_by=["user_folder"]).drop("user_folder")


# --- publication ---------------------------------------------------------------

def kpi_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole governed refresh and return the published monthly fact."""
    run = run_refresh(spark, tables_dir, work_dir(spark, "refresh"))
    return spark.read.parquet(run.path("fact"))


def kpi_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh and return the rows of its headed CSV extract, read back.

    A refresh that a gate stops writes no extract and raises the gate's error.
    """
    run = run_refresh(spark, tables_dir, work_dir(spark, "refresh"))
    return read_csv_extract(spark, run.path("extract"), FACT_SCHEMA)


def refresh_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh and return its JSON log record read back."""
    return read_log(spark, run_refresh(spark, tables_dir, work_dir(spark, "refresh")))


def published_kpis_for_user(spark: SparkSession, tables_dir: str, email: str = "controller@corp.example",
                            cutoff: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """What ``email`` sees after two refreshes: one of the rows landed before ``cutoff``, then one of all rows.

    A refresh that a gate stops leaves the publication before it in place.
    """
    publish_root = work_dir(spark, "refresh")
    sales, targets, access = (read(spark, tables_dir) for read in (read_sales, read_targets, read_access))
    for landed in (sales.where(F.col("LoadedAt") < F.lit(cutoff)), sales):
        try:
            refresh_inputs(landed, targets, access, publish_root)
        except QualityGateError as error:
            logging.getLogger(__name__).warning("refresh stopped: %s", error)
    return read_published_for_user(spark, publish_root, email)


def territory_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh with a report page for every territory; returns the figures that the pages state.

    A refresh that a gate stops writes no page and raises the gate's error.
    """
    run = run_refresh(spark, tables_dir, work_dir(spark, "refresh"), pages_per_territory=True)
    return spark.read.parquet(run.path("territories")).select(*territories.FIGURES)


def kpi_refresh_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One published fact over landed sales and received exports; faulty rows are held back, not a reason to stop."""
    root = work_dir(spark, "tables")
    refresh_all_sources(read_sales(spark, tables_dir), read_drops(spark, tables_dir), read_targets(spark, tables_dir),
                        work_dir(spark, "refresh_all_sources"), root)
    return read_published_table(spark, root, "fact_kpi_monthly", FACT_SCHEMA)


def kpi_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI catalog: definition, owner and grain of each KPI, and how many of its values are missing."""
    staged = store_table(_staged(spark, tables_dir), work_dir(spark, "staged"))
    return measures.kpi_catalog(measures.kpi_daily(staged), measures.kpi_monthly(staged, read_targets(spark, tables_dir)))


# --- analyses ----------------------------------------------------------------

# Default instants for the as-of restatement and the incremental merge: the
# close of June's books and the start of the fourth quarter.
DEFAULT_AS_OF = dt.datetime(2026, 7, 6, tzinfo=dt.timezone.utc)
DEFAULT_CUTOFF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def kpi_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date revenue, target and attainment per unit and month."""
    return analysis.kpi_ytd(_fact(spark, tables_dir))


def kpi_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month revenue change and growth per fact cell."""
    return analysis.kpi_month_over_month(_fact(spark, tables_dir))


def department_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business unit's share of its territory's monthly revenue."""
    return analysis.department_mix(_fact(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows and revenue by reason, month and source system."""
    return analysis.quarantine_summary(staging.quarantine_rows(read_sales(spark, tables_dir)))


def source_system_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where rows are lost, per source system."""
    return analysis.source_system_totals(read_sales(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows and revenue that arrived after their month closed."""
    return analysis.late_arrivals(read_sales(spark, tables_dir))


def redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows delivered more than once, with copies and arrival span."""
    return analysis.redelivered_rows(read_sales(spark, tables_dir))


def kpi_monthly_as_of(spark: SparkSession, tables_dir: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The monthly fact as it stood at ``as_of``, from rows landed before it."""
    return analysis.kpi_monthly_as_of(read_sales(spark, tables_dir), read_targets(spark, tables_dir), as_of)


def restatement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact cells whose revenue changed after their month closed."""
    return analysis.restatement_report(read_sales(spark, tables_dir))


def daily_revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days far (in MADs) from their unit's median revenue."""
    return analysis.daily_revenue_anomalies(measures.kpi_daily(_staged(spark, tables_dir)))


def approx_daily_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily revenue quantiles per business unit."""
    return analysis.approx_daily_revenue_quantiles(measures.kpi_daily(_staged(spark, tables_dir)))


def approx_distinct_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate reporting units per month."""
    valid = staging.filter_valid_rows(read_sales(spark, tables_dir))
    return analysis.approx_distinct_units(staging.standardize_columns(valid))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's revenue forecast per territory and unit."""
    return analysis.revenue_forecast(_fact(spark, tables_dir))


def target_proposal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed monthly targets for next year per cell."""
    return analysis.target_proposal(_fact(spark, tables_dir))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the revenue forecast was off per unit; the forecast of every tested month is stored beside it."""
    errors = store_table(analysis.forecast_errors(_fact(spark, tables_dir)), work_dir(spark, "forecast_errors"))
    return analysis.forecast_accuracy(errors)


def kpi_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every fact cell across the scheduled refreshes."""
    return history.fact_history(read_sales(spark, tables_dir))


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each territory's monthly revenue change by order volume, revenue per order, and units gained or lost."""
    return analysis.revenue_bridge(_fact(spark, tables_dir))


def kpi_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deliveries behind every fact cell; each delivered row is stored with its cell and what became of it."""
    deliveries = store_table(lineage.numbered_deliveries(read_sales(spark, tables_dir)), work_dir(spark, "deliveries"))
    return lineage.cell_lineage(store_table(lineage.delivery_outcomes(deliveries), work_dir(spark, "lineage")))


# --- targets -------------------------------------------------------------------

def load_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly targets with repaired keys, published as table ``targets``; unusable rows are stored with their reasons."""
    targets, root = read_targets(spark, tables_dir), work_dir(spark, "tables")
    judged = target_care.judged_targets(targets)
    store_table(judged.where(F.size("reasons") > 0).drop("key"), work_dir(spark, "unusable_targets"))
    loaded = target_care.usable_targets(judged, measures.cells_without_target(_staged(spark, tables_dir), targets))
    publish_table(loaded, root, "targets")
    return read_published_table(spark, root, "targets", loaded.schema)


def attainment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why report and semantic model differ in attainment, per territory; the target rows behind it are stored."""
    staged, targets = store_table(_staged(spark, tables_dir), work_dir(spark, "staged")), read_targets(spark, tables_dir)
    uncounted = store_table(target_care.uncounted_targets(staged, targets), work_dir(spark, "uncounted_targets"))
    return target_care.attainment_reconciliation(staged, targets, uncounted)


# --- follow-up -----------------------------------------------------------------

def sales_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a territory's business unit delivered no valid sales."""
    return follow_up.feed_gaps(read_sales(spark, tables_dir))


def data_issue_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faulty deliveries with who must resolve them and when a valid row arrived."""
    return follow_up.issue_log(read_sales(spark, tables_dir))


def target_coverage_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What lacks a target, per territory manager; the list of cells behind it is stored."""
    cells = follow_up.uncovered_cells_by_owner(_staged(spark, tables_dir), read_targets(spark, tables_dir),
                                               read_access(spark, tables_dir))
    return follow_up.coverage_by_owner(store_table(cells, work_dir(spark, "uncovered_cells")))


# --- received CSV exports ------------------------------------------------------

def parse_sales_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received CSV lines parsed by their file's header into typed sales records."""
    return parse_drops(read_drops(spark, tables_dir))


def ingest_sales_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the received files once each; the per-file summary of the ledger."""
    return land_drops(spark, read_drops(spark, tables_dir), work_dir(spark, "landing"))


def drops_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight quality checks on the parsed CSV exports."""
    raw = parse_drops(read_drops(spark, tables_dir)).filter("parsed").select(*SALES_NAMES)
    return quality.quality_report(raw, staging.stage_deduplicate(raw), read_targets(spark, tables_dir))


def apply_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged export records after manual corrections; the replaced rows and a new quality report are stored."""
    raw = parse_drops(read_drops(spark, tables_dir)).filter("parsed").select(*SALES_NAMES)
    matched = store_table(adjustments.match_adjustments(staging.stage_deduplicate(raw)), work_dir(spark, "adjustments"))
    store_table(matched.where("replaced").select(*SALES_NAMES), work_dir(spark, "replaced_rows"))
    adjusted = matched.where("NOT replaced").drop("replaced")
    remaining = adjusted.select(*SALES_NAMES)
    store_table(quality.quality_report(remaining, remaining, read_targets(spark, tables_dir)),
                work_dir(spark, "adjusted_quality"))
    return adjusted


def kpi_monthly_merge(spark: SparkSession, tables_dir: str,
                      cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Publish the fact from rows landed before ``cutoff``, merge the rest, return the result."""
    raw = read_sales(spark, tables_dir)
    targets = read_targets(spark, tables_dir)
    root = work_dir(spark, "incremental")
    incremental.publish(raw.filter(F.col("LoadedAt") < F.lit(cutoff)), targets, root)
    incremental.merge(raw.filter(F.col("LoadedAt") >= F.lit(cutoff)), targets, root)
    return incremental.read_fact(spark, root)


# --- single measures -----------------------------------------------------------

def _measure(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _fact(spark, tables_dir).select("Month", "Region", "Department", name)


def measure_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per monthly cell: the exact sum, 2 decimals."""
    return _measure(spark, tables_dir, "Revenue")


def measure_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per monthly cell: the exact sum, 2 decimals; NULL when every input is NULL."""
    return _measure(spark, tables_dir, "Profit")


def measure_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per monthly cell: the sum of the Orders column."""
    return _measure(spark, tables_dir, "Orders")


def measure_profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit / Revenue per monthly cell, 4 decimals; NULL at zero Revenue."""
    return _measure(spark, tables_dir, "ProfitMargin")


def measure_revenue_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue / Orders per monthly cell, 2 decimals; NULL at zero Orders."""
    return _measure(spark, tables_dir, "RevenuePerOrder")


def measure_revenue_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly cell's target; NULL when it has none."""
    return _measure(spark, tables_dir, "RevenueTarget")


def measure_revenue_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue / RevenueTarget per monthly cell, 4 decimals; NULL without a target or at 0."""
    return _measure(spark, tables_dir, "RevenueAttainment")


def measures_by_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measures per (Month, Region, Department), targets summed from their own table.

    Unlike the monthly fact, cells that have targets but no sales are kept and
    nothing is rounded: the semantic model's view at its finest grain.
    """
    return measures.measures_by(_staged(spark, tables_dir), read_targets(spark, tables_dir),
                                ["Month", "Region", "Department"])


def row_level_security(spark: SparkSession, tables_dir: str, email: str = DEFAULT_USER) -> DataFrame:
    """The fact rows one user may see (the secured read), in published order."""
    return kpis_for_user(spark, tables_dir, email)


def refresh_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole governed refresh; returns the published fact."""
    return kpi_refresh(spark, tables_dir)


def replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the monthly fact as a named table, replacing the version before it.

    The fact from the rows landed before the merge cutoff is published first,
    then the fact from all rows replaces it; readers get the newest version.
    """
    raw = read_sales(spark, tables_dir)
    targets = read_targets(spark, tables_dir)
    root = work_dir(spark, "tables")
    early = staging.stage_deduplicate(raw.filter(F.col("LoadedAt") < F.lit(DEFAULT_CUTOFF)))
    publish_table(measures.kpi_monthly(early, targets), root, "fact_kpi_monthly")
    publish_table(_fact(spark, tables_dir), root, "fact_kpi_monthly")
    return read_published_table(spark, root, "fact_kpi_monthly", FACT_SCHEMA)


def sink_kpi_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV extract of the monthly fact, read back (the extract sink)."""
    return kpi_extract(spark, tables_dir)


def sink_refresh_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON refresh log of a refresh, read back (the log sink)."""
    return refresh_log(spark, tables_dir)
