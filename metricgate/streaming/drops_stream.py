"""Parse received CSV exports as their files arrive, each file whole and once.

The source is a folder where each received export is landed as its own
Parquet file of ``(file_name, line_no, line)`` rows, so a micro-batch holds
whole files. Each batch is parsed once by the files' own headers and stored
in ``parsed``; the records that parse are appended to the landed sales table
``landed`` (the seven sales columns and ``LoadedAt``), and lines that do not
parse, with their text and error, to ``rejected``. Both are appended as one committed attempt
per batch (``metricgate.streaming.batches``), and the file source's
checkpoint makes each file part of exactly one batch across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricgate.sources.drops import PARSED_COLUMNS, parse_sales_drops
from metricgate.sources.tables import DROP_COLUMNS, SALES_NAMES, ddl
from metricgate.streaming.batches import (ATTEMPT, BATCH, commit_batch, new_attempt, read_batch_table,
                                          write_batch_table)



def drop_files_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 10) -> DataFrame:
    """Stream landed export files (one Parquet file per received export)."""
    return (spark.readStream.schema(ddl(DROP_COLUMNS))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def start_drops_file_stream(source: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Parse each arriving batch of files; append parsed rows and rejected lines."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = new_attempt()
        write_batch_table(parse_sales_drops(batch, keep_line=True), out_dir, "parsed", batch_id, attempt)
        stored = spark.read.parquet(os.path.join(out_dir, "parsed", f"{BATCH}={batch_id}",
                                                 f"{ATTEMPT}={attempt}"))
        write_batch_table(stored.filter(F.col("parsed"))
                          .select(*SALES_NAMES, F.current_timestamp().alias("LoadedAt")),
                          out_dir, "landed", batch_id, attempt)
        write_batch_table(stored.filter(~F.col("parsed")).select("file_name", "line_no", "line", "error"),
                          out_dir, "rejected", batch_id, attempt)
        commit_batch(spark, out_dir, batch_id, attempt)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    if interval:
        writer = writer.trigger(processingTime=interval)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_parsed_drops(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records parsed by committed batches."""
    return read_batch_table(spark, out_dir, "parsed").select(*PARSED_COLUMNS)


def read_landed_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Landed sales rows from the parsed records of committed batches."""
    return read_batch_table(spark, out_dir, "landed").drop(BATCH)


def read_rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batch_table(spark, out_dir, "rejected").drop(BATCH)
