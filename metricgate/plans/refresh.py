"""The governed refresh: load, quarantine, stage, check, gate, build, reconcile, publish.

A refresh writes everything of one run under ``<publish_root>/runs/<run_id>/``:
the quarantine, the staged rows, the quality report, the monthly fact, the
CSV extract, the report page and, last, the JSON log. The log is a single file
and marks the run as published; readers take the run whose log was written
last. A run that stops at a gate, or crashes part-way, has no log, so readers
keep seeing the previous publication whole, and a rerun on the same input
produces the same publication.

Snapshot consistency: the raw table is listed once, and every later stage
reads the stored staged rows and fact, so the rows checked are the rows
published. Gates are all evaluated before stopping, so the error names every
failed gate at once.

Steps that do not depend on each other (quarantine, staging and the access
snapshot; checks and the fact; extract and report page) are submitted to
Spark together from separate threads, so one step's short stages do not leave
the rest of the cluster idle.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricgate.operators import measures, quality, reports, security, staging, territories
from metricgate.operators.quality import QualityGateError
from metricgate.operators.single_rows import side_by_side
from metricgate.session import build_session, work_dir
from metricgate.sources import csv_files, sinks, territory_pages
from metricgate.sources.tables import (ACCESS_COLUMNS, SALES_COLUMNS, TARGET_COLUMNS, UNIT_KEYS, read_access, read_sales,
                                       read_targets, store_table)

LOG_SCHEMA = (
    "refreshed_at TIMESTAMP, raw_rows BIGINT, staged_rows BIGINT, rejected_rows BIGINT, "
    "null_dropped_rows BIGINT, duplicates_removed BIGINT, kpi_rows BIGINT, "
    "quality_checks ARRAY<STRUCT<check: STRING, severity: STRING, failed_rows: BIGINT, passed: BOOLEAN>>, "
    "staged_revenue DOUBLE, published_revenue DOUBLE, reconciled BOOLEAN, duration_s DOUBLE")

FACT_SCHEMA = ", ".join(f"{n} {t}" for n, t in measures.FACT_COLUMNS)


@dataclass(frozen=True)
class Publication:
    """Where one completed refresh keeps its tables."""

    run_dir: str

    def path(self, table: str) -> str:
        return os.path.join(self.run_dir, table)


def together(*steps):
    """Run independent Spark steps concurrently; results in order, first error raised."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [future.result() for future in futures]


def _run_id(started: dt.datetime) -> str:
    return started.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def build_log(started: dt.datetime, duration_s: float, accounting: DataFrame, report: DataFrame,
              reconciliation: DataFrame) -> DataFrame:
    """The refresh log as a one-row DataFrame in ``LOG_SCHEMA`` order."""
    checks = report.agg(F.sort_array(F.collect_list(F.struct(
        "ordinal", "check", "severity", "failed_rows", "passed"))).alias("checks"))
    checks = checks.select(F.transform("checks", lambda c: F.struct(
        c["check"].alias("check"), c["severity"].alias("severity"),
        c["failed_rows"].alias("failed_rows"), c["passed"].alias("passed"))).alias("quality_checks"))
    row = side_by_side(accounting, checks, reconciliation)
    return row.select(
        F.lit(started).cast("timestamp").alias("refreshed_at"),
        "raw_rows", "staged_rows", "rejected_rows", "null_dropped_rows", "duplicates_removed",
        "kpi_rows", "quality_checks", "staged_revenue", "published_revenue",
        F.col("passed").alias("reconciled"),
        F.lit(float(duration_s)).alias("duration_s"))


def about_page(started: dt.datetime, accounting: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """What a report page must say about its figures, as one row of texts."""
    owners = sorted({owner for _, _, owner, _, _ in measures.KPI_CATALOG})
    revenue = [F.format_number(name, 2) for name in ("published_revenue", "staged_revenue")]
    return side_by_side(accounting, reconciliation).select(
        F.lit(started.strftime("%Y-%m-%d %H:%M UTC")).alias("Refreshed"),
        F.lit("landed daily sales and monthly revenue targets").alias("Source"),
        F.lit(", ".join(owners)).alias("Owners"),
        F.col("staged_rows").alias("Validated rows"), F.col("rejected_rows").alias("Rejected rows"),
        F.concat(F.when(F.col("passed"), "yes").otherwise("no"), F.lit(", published "), revenue[0], F.lit(" of "),
                 revenue[1]).alias("Revenue reconciled"))


def run_refresh(spark: SparkSession, tables_dir: str, publish_root: str,
                tolerance: float = 0.05, single_file_extract: bool = False,
                pages_per_territory: bool = False) -> Publication:
    """Refresh from the Parquet tables in ``tables_dir``; see ``refresh_inputs``."""
    return refresh_inputs(read_sales(spark, tables_dir), read_targets(spark, tables_dir),
                          read_access(spark, tables_dir), publish_root, tolerance, single_file_extract, pages_per_territory)


def run_refresh_from_csv(spark: SparkSession, sales_csv: str, targets_csv: str, access_csv: str, publish_root: str,
                         tolerance: float = 0.05, single_file_extract: bool = False,
                         pages_per_territory: bool = False) -> Publication:
    """Refresh from three headed CSV inputs; see ``refresh_inputs``.

    Columns are found by name. The typed rows are stored before anything else, so each file is parsed
    once, and a value that does not convert stops the run.
    """
    loaded = work_dir(spark, "csv_load")
    sales, targets, access = together(*[
        lambda name=name, path=path, columns=columns: store_table(
            csv_files.read_csv_table(spark, path, columns, multi_line=True), os.path.join(loaded, name))
        for name, path, columns in [("sales", sales_csv, SALES_COLUMNS), ("targets", targets_csv, TARGET_COLUMNS),
                                    ("access", access_csv, ACCESS_COLUMNS)]])
    return refresh_inputs(sales, targets, access, publish_root, tolerance, single_file_extract, pages_per_territory)


def refresh_inputs(raw: DataFrame, targets: DataFrame, access: DataFrame, publish_root: str,
                   tolerance: float = 0.05, single_file_extract: bool = False,
                   pages_per_territory: bool = False) -> Publication:
    """Run one governed refresh and publish it, or raise ``QualityGateError``.

    Gates: no BLOCKING check fails, no fact cell matches repeated target rows,
    and Revenue reconciles. On any failure nothing is published.
    ``pages_per_territory`` adds a report page for each territory to the publication.
    """
    spark = raw.sparkSession
    started = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    clock = time.monotonic()
    run = Publication(os.path.join(publish_root, "runs", _run_id(started)))

    null_dropped = ~staging.keep_predicate() & staging.rejection_reason().isNull()

    # Secured reads of this publication use the access map as it was at refresh time.
    # The fact and the checks on its cells group the staged rows by unit, so those of a unit are stored together.
    _, rejected, staged = together(
        lambda: store_table(access, run.path("access")),
        lambda: store_table(staging.quarantine_rows(raw), run.path("quarantine")),
        lambda: store_table(staging.stage_deduplicate(raw, keep_together=UNIT_KEYS), run.path("staged")))
    counts, fact = together(
        lambda: store_table(quality.check_counts(raw, staged, targets,
                                                 raw_extras={"raw_rows": F.lit(True),
                                                             "null_dropped_rows": null_dropped}),
                            run.path("check_counts")),
        lambda: store_table(measures.kpi_monthly(staged, targets), run.path("fact")))
    report, reconciliation = together(
        lambda: store_table(quality.report_from_counts(counts), run.path("quality")),
        lambda: store_table(quality.reconcile_revenue(staged, fact, tolerance), run.path("reconciliation")))
    repeats = quality.check_target_repeats(staged, targets)

    quality.enforce(quality.gate_failures(report, repeats, reconciliation))

    raw_counts = counts.select("raw_rows", "null_dropped_rows")
    accounting = store_table(side_by_side(
        raw_counts,
        staged.agg(F.count(F.lit(1)).alias("staged_rows")),
        rejected.agg(F.count(F.lit(1)).alias("rejected_rows")),
        fact.agg(F.count(F.lit(1)).alias("kpi_rows")),
    ).withColumn("duplicates_removed", F.col("raw_rows") - F.col("staged_rows") - F.col("rejected_rows")),
        run.path("accounting"))
    if pages_per_territory:
        figures = store_table(territories.territory_figures(fact, staged, rejected), run.path("territories"))
        territory_pages.write_territory_pages(figures, fact, report, started, run.path("territory_pages"), tolerance)
    together(
        lambda: sinks.write_csv_extract(fact, run.path("extract"), single_file=single_file_extract),
        lambda: sinks.write_report_page(reports.executive_dashboard(fact, report), run.path("dashboard"),
                                        about_page(started, accounting, reconciliation)))
    log = build_log(started, time.monotonic() - clock, accounting, report, reconciliation)
    # The publication becomes visible only now, all at once.
    sinks.write_json_record(log, run.path("log"))
    return run


def latest_publication(spark: SparkSession, publish_root: str) -> Publication:
    """The refresh under ``publish_root`` that was published last."""
    try:
        logs = spark.read.schema("refreshed_at TIMESTAMP").json(os.path.join(publish_root, "runs", "*", "log"))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            raise FileNotFoundError(f"no publication under {publish_root}") from error
        raise
    run_id = F.element_at(F.split("_metadata.file_path", "/"), -3)
    newest = logs.select(run_id.alias("run_id"), F.col("_metadata.file_modification_time").alias("published")).agg(
        F.max_by("run_id", F.struct("published", "run_id")).alias("run_id")).first()["run_id"]
    if newest is None:
        raise FileNotFoundError(f"no publication under {publish_root}")
    return Publication(os.path.join(publish_root, "runs", newest))


def read_published(spark: SparkSession, publish_root: str, table: str = "fact") -> DataFrame:
    """A table of the newest publication (fact, staged, quarantine, quality, ...)."""
    return spark.read.parquet(latest_publication(spark, publish_root).path(table))


def read_published_for_user(spark: SparkSession, publish_root: str, email: str) -> DataFrame:
    """The rows of the newest published fact that ``email`` may see, by the access map published with it.

    Reads the stored tables only. Without any publication there are no rows.
    """
    try:
        run = latest_publication(spark, publish_root)
    except FileNotFoundError:
        return spark.createDataFrame([], FACT_SCHEMA)
    fact, access = (spark.read.parquet(run.path(table)) for table in ("fact", "access"))
    return security.kpis_for_user(fact, access, email)


def read_log(spark: SparkSession, publication: Publication) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).json(publication.path("log"))


def read_extract(spark: SparkSession, publication: Publication) -> DataFrame:
    return sinks.read_csv_extract(spark, publication.path("extract"), FACT_SCHEMA)


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m metricgate refresh --tables DIR --publish DIR``.

    Instead of ``--tables``, ``--csv SALES TARGETS ACCESS`` names three headed CSV inputs. Exits 0 after publishing, 2 when a gate stops the refresh.
    """
    parser = argparse.ArgumentParser(prog="metricgate refresh",
                                     description="Run the governed KPI refresh and publish it.")
    inputs = parser.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--tables", help="folder with the input Parquet tables")
    inputs.add_argument("--csv", nargs=3, metavar=("SALES", "TARGETS", "ACCESS"), help="headed CSV files or folders")
    parser.add_argument("--publish", required=True, help="shared folder for publications")
    parser.add_argument("--tolerance", type=float, default=0.05, help="reconciliation tolerance")
    parser.add_argument("--single-file-extract", action="store_true",
                        help="write the CSV extract as one file (small facts only)")
    parser.add_argument("--territory-pages", action="store_true", help="write a report page for each territory too")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="partitions of the largest shuffle (staging); adaptive execution "
                             "coalesces smaller ones (about staged bytes / 200 MB)")
    args = parser.parse_args(argv)

    spark = build_session("metricgate-refresh", shuffle_partitions=args.shuffle_partitions)
    try:
        options = args.publish, args.tolerance, args.single_file_extract, args.territory_pages
        run = run_refresh_from_csv(spark, *args.csv, *options) if args.csv else run_refresh(spark, args.tables, *options)
    except QualityGateError as error:
        print(f"refresh stopped: {error}", file=sys.stderr)
        return 2
    print(f"published {run.run_dir}")
    return 0
