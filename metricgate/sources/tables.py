"""The input tables of a refresh and how they are read and stored.

Inputs are Parquet tables named ``sales_ops``, ``kpi_targets``,
``user_region`` and ``sales_drops`` in one folder. Reading selects the pinned
columns by name and casts them, so a file with extra or reordered columns is
still read by meaning, and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The seven sales columns every stage keeps, in their published order, with
# their Spark types.
SALES_COLUMNS = [
    ("OrderDate", "date"),
    ("Region", "string"),
    ("Department", "string"),
    ("Revenue", "double"),
    ("Profit", "double"),
    ("Orders", "int"),
    ("DataSource", "string"),
]
SALES_NAMES = [name for name, _ in SALES_COLUMNS]
# Landed sales also carry their arrival time.
RAW_SALES_COLUMNS = SALES_COLUMNS + [("LoadedAt", "timestamp")]
TARGET_COLUMNS = [("Month", "string"), ("Region", "string"), ("Department", "string"),
                  ("RevenueTarget", "double")]
ACCESS_COLUMNS = [("UserEmail", "string"), ("Region", "string")]
DROP_COLUMNS = [("file_name", "string"), ("line_no", "bigint"), ("line", "string")]

CELL_KEYS = ["Month", "Region", "Department"]
DAY_KEYS = ["OrderDate", "Region", "Department"]
UNIT_KEYS = ["Region", "Department"]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A schema as DDL text, e.g. for ``spark.read.schema`` or ``readStream``."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` by name with their pinned types (ANSI casts fail on bad values)."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[tuple[str, str]]) -> DataFrame:
    return typed(spark.read.parquet(table_path(tables_dir, name)), columns)


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw sales: the seven sales columns plus LoadedAt."""
    return read_table(spark, tables_dir, "sales_ops", RAW_SALES_COLUMNS)


def read_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kpi_targets", TARGET_COLUMNS)


def read_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_region", ACCESS_COLUMNS)


def read_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received CSV exports, one row per physical line."""
    return read_table(spark, tables_dir, "sales_drops", DROP_COLUMNS)


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store a result as Parquet at a new ``path`` and read it back.

    Reading back cuts the lineage: later stages scan the stored rows instead of
    recomputing them, and every consumer sees the same snapshot. The path must
    not exist yet; a table is replaced by publishing a new one, never by
    deleting files in place.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Reading with the written schema keeps partition values as typed text
    # instead of letting Spark guess numbers or dates from folder names.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_table(df: DataFrame, root: str, name: str) -> str:
    """Replace table ``name`` under ``root`` with ``df``: a new version, then the index.

    The rows go to ``<root>/<name>/v=<version>``; only after they are written
    is the version appended to ``<root>/<name>_versions``. Readers take the
    newest listed version, so they see the old table or the new one whole,
    and nothing already written is deleted.
    """
    spark = df.sparkSession
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    df.write.mode("errorifexists").parquet(os.path.join(root, name, f"v={version}"))
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append") \
        .parquet(os.path.join(root, f"{name}_versions"))
    return version


def read_published_table(spark: SparkSession, root: str, name: str, schema: StructType | str) -> DataFrame:
    """The newest listed version of table ``name`` under ``root``."""
    newest = spark.read.parquet(os.path.join(root, f"{name}_versions")) \
        .agg(F.max("version").alias("version")).first()["version"]
    return spark.read.schema(schema).parquet(os.path.join(root, name, f"v={newest}"))
