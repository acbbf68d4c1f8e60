"""Headed CSV inputs: sales, targets and the access map, read by column name.

Files are read as text with their header naming the columns, so a file whose
columns come in another order is still read by meaning. Types are then pinned
by name with strict conversions: a date must be a real ``YYYY-MM-DD``, money
must be a decimal number, ``NaN`` or an infinity, a count must be whole digits,
and an empty field is NULL. Any other value stops the read: a cast alone would
take ``12d`` or ``0x1p3`` for numbers. Malformed lines stop the read (``FAILFAST``), and
several files whose headers disagree are an error instead of a silent column
swap (``enforceSchema`` off). Nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricgate.sources.tables import ACCESS_COLUMNS, SALES_COLUMNS, TARGET_COLUMNS

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# How a number of each type may be written; \z is the very end.
_NUMBERS = {
    "double": r"^(?i)[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\z",
    "int": r"^[+-]?[0-9]+\z",
}


def read_csv_table(spark: SparkSession, path: str, columns: list[tuple[str, str]],
                   date_format: str = "yyyy-MM-dd", multi_line: bool = False) -> DataFrame:
    """Read headed CSV files at ``path`` and pin ``columns`` by name.

    ``multi_line`` keeps quoted fields with line breaks whole, at the cost of
    reading each file in one task.
    """
    text = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    missing = [name for name, _ in columns if name not in text.columns]
    if missing:
        raise ValueError(f"{path}: header lacks column(s) {', '.join(missing)}")
    typed = []
    for name, kind in columns:
        value = F.col(name)
        if kind == "date":
            value = F.to_date(value, date_format)
        elif kind != "string":
            malformed = F.raise_error(F.concat(F.lit(f"{name}: not a number: "), value))
            value = F.when(value.isNull() | value.rlike(_NUMBERS[kind]), value).otherwise(malformed).cast(kind)
        typed.append(value.alias(name))
    return text.select(*typed)


def scan_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sales: OrderDate as a date, Revenue and Profit as doubles, Orders as an integer."""
    return read_csv_table(spark, path, SALES_COLUMNS)


def scan_targets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Targets: Month stays text ('2026-01' is not a date), RevenueTarget a double."""
    return read_csv_table(spark, path, TARGET_COLUMNS)


def scan_access_csv(spark: SparkSession, path: str) -> DataFrame:
    """The user-to-territory access map, all text."""
    return read_csv_table(spark, path, ACCESS_COLUMNS)
