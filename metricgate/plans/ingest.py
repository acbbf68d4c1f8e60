"""Land received CSV exports into the raw sales table, each file exactly once.

An ingest run takes the files not yet in the ledger, parses them once, and
writes in this order, each under ``batch=<id>/attempt=<attempt>``:

1. ``parsed``: every record line with its values, flag, error and text;
2. ``landed``: the parsed records' seven sales columns plus ``LoadedAt``;
3. ``rejected_lines``: lines that did not parse, with file, line number,
   text and error;
4. ``ledger``: one row per file of the batch with its counts, batch and
   attempt, written last.

Readers take only the attempts listed in the ledger. If a run stops before
its ledger rows are written, its files are never read; the rerun finds the
same unloaded files and lands them as a new attempt, so no record is landed
twice and nothing is overwritten. A file is
landed whole (its parsed rows) or not at all; a resent copy under another
name is another file and is landed again, to be counted by the quality checks.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricgate.sources.drops import file_headers, file_summary, parse_sales_drops
from metricgate.sources.tables import SALES_NAMES


def ledger(spark: SparkSession, landing_root: str) -> DataFrame | None:
    """The files of committed attempts, one row each; None before the first commit."""
    try:
        commits = spark.read.parquet(os.path.join(landing_root, "commits"))
        files = spark.read.parquet(os.path.join(landing_root, "ledger"))
        return files.join(commits, ["batch", "attempt"], "left_semi")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def _listed(spark: SparkSession, landing_root: str, table: str) -> DataFrame:
    rows = spark.read.parquet(os.path.join(landing_root, table))
    rows = rows.withColumn("batch", F.col("batch").cast("string")).withColumn("attempt", F.col("attempt").cast("string"))
    committed = ledger(spark, landing_root).select("batch", "attempt").distinct()
    return rows.join(committed, ["batch", "attempt"], "left_semi")


def landed_sales(spark: SparkSession, landing_root: str) -> DataFrame:
    """The landed raw sales rows of committed attempts (the seven columns and LoadedAt)."""
    return _listed(spark, landing_root, "landed").select(*SALES_NAMES, "LoadedAt")


def rejected_lines(spark: SparkSession, landing_root: str) -> DataFrame:
    """Lines of landed files that did not parse, with their text and error."""
    return _listed(spark, landing_root, "rejected_lines").select("file_name", "line_no", "line", "error")


def _summary(spark: SparkSession, landing_root: str) -> DataFrame:
    return ledger(spark, landing_root).select("file_name", "header_ok", "records", "loaded_rows", "bad_rows")


def ingest_sales_drops(spark: SparkSession, drops: DataFrame, landing_root: str,
                       loaded_at: dt.datetime | None = None) -> DataFrame:
    """Land every file of ``drops`` that is not yet in the ledger; return the per-file summary."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    done = ledger(spark, landing_root)
    pending = drops if done is None else drops.join(done.select("file_name"), "file_name", "left_anti")
    # A batch id from the set of pending files: the same files give the same id.
    # Hashes are reduced modulo 2^31 before summing, so the sums cannot overflow.
    bound = F.lit(2 ** 31)
    files = pending.select("file_name").distinct()
    batch = files.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.pmod(F.xxhash64("file_name"), bound)).alias("h1"),
                      F.sum(F.pmod(F.hash("file_name").cast("bigint"), bound)).alias("h2")).first()
    if batch["n"] == 0:
        return _summary(spark, landing_root)
    batch_id = f"{batch['n']}-{batch['h1']:x}-{batch['h2']:x}"
    attempt = "a" + uuid.uuid4().hex
    stamp = F.lit(loaded_at).cast("timestamp")

    def folder(table: str) -> str:
        return os.path.join(landing_root, table, f"batch={batch_id}", f"attempt={attempt}")

    # Parse once; landed rows, rejected lines and the summary all read the stored result.
    parse_sales_drops(pending, keep_line=True).write.parquet(folder("parsed"))
    parsed = spark.read.parquet(folder("parsed"))
    parsed.filter(F.col("parsed")).select(*SALES_NAMES, stamp.alias("LoadedAt")) \
        .write.parquet(folder("landed"))
    parsed.filter(~F.col("parsed")).select("file_name", "line_no", "line", "error") \
        .write.parquet(folder("rejected_lines"))
    summary = file_summary(file_headers(pending), parsed)
    (summary.select("file_name", "header_ok", "records", "loaded_rows", "bad_rows",
                    F.lit(batch_id).alias("batch"), F.lit(attempt).alias("attempt"),
                    stamp.alias("loaded_at"))
     .write.mode("append").parquet(os.path.join(landing_root, "ledger")))
    # One row in one file: the attempt becomes visible as a whole, or not at all.
    spark.createDataFrame([(batch_id, attempt)], "batch string, attempt string").coalesce(1) \
        .write.mode("append").parquet(os.path.join(landing_root, "commits"))
    return _summary(spark, landing_root)
