"""Writers for the published outputs: CSV extract, JSON log and the report page.

The CSV extract must read back unchanged: texts keep surrounding spaces, tabs,
commas and quotes (quoted, with ``""`` for a quote), NULL is an empty field and
the empty text is ``""``. Numbers are written in plain decimal notation: a
double's shortest exact text is expanded out of exponent form through a
DECIMAL, so reading it back gives the same double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def plain_number(c: Column) -> Column:
    """A double as text without an exponent that parses back to the same double."""
    shortest = c.cast("string")
    expanded = shortest.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(expanded, r"0+$", ""), r"\.$", "")
    return F.when(expanded.isNull(), shortest).otherwise(trimmed)


def write_csv_extract(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV part files (one file when ``single_file``) to a new ``path``."""
    out = df.select(*[
        plain_number(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f.name)
        for f in df.schema
    ])
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


# What the reader returns for a quoted empty field, so that it is told apart
# from an empty field (NULL) and turned back into the empty text.
_QUOTED_EMPTY = "\u0000"


def read_csv_extract(spark, path: str, schema: StructType | str) -> DataFrame:
    """Read an extract written by ``write_csv_extract`` with its types."""
    options = dict(_CSV_OPTIONS, emptyValue=_QUOTED_EMPTY, multiLine="true", mode="FAILFAST")
    df = spark.read.options(**options).schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema
    ])


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON record, NULL fields included."""
    df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def escape_html(c: Column) -> Column:
    c = F.regexp_replace(c, "&", "&amp;")
    c = F.regexp_replace(c, "<", "&lt;")
    c = F.regexp_replace(c, ">", "&gt;")
    return F.regexp_replace(c, '"', "&quot;")


_PAGE_HEAD = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"><title>KPI dashboard</title>'
    "<style>body{font-family:sans-serif}table{border-collapse:collapse}"
    "td,th{border:1px solid #ccc;padding:2px 6px}.good{color:#1a7f37}.bad{color:#cf222e}"
    ".warn{color:#9a6700}</style></head><body><h1>KPI dashboard</h1>"
)
_PAGE_TAIL = "</table></body></html>"


def write_report_page(dashboard: DataFrame, path: str, about: DataFrame | None = None) -> None:
    """Write the dashboard table as one self-contained HTML page.

    ``about`` is one row whose columns say what the page shows; each becomes a line above the table.

    Rows become table rows on the executors; the page is bounded by the number
    of months, territories and checks, so it is assembled in one final task.
    """
    cells = [c for c in dashboard.columns]
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in cells) + "</tr>"
    section_order = (F.when(F.col("section") == "total", 0).when(F.col("section") == "month", 1)
                     .when(F.col("section") == "region", 2).otherwise(3))
    row = F.concat(
        F.lit('<tr class="'), F.coalesce(F.col("status"), F.lit("")), F.lit('">'),
        *[F.concat(F.lit("<td>"), escape_html(F.coalesce(F.col(c).cast("string"), F.lit(""))),
                   F.lit("</td>")) for c in cells],
        F.lit("</tr>"))
    body = dashboard.select(section_order.alias("_s"), F.col("label").alias("_l"), row.alias("value"))
    spark = dashboard.sparkSession
    frame = spark.createDataFrame([(-3, "", _PAGE_HEAD), (-1, "", "<table>" + header), (9, "", _PAGE_TAIL)],
                                  "_s int, _l string, value string")
    if about is not None:
        lines = [F.concat(F.lit(f"<p>{name}: "), escape_html(F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("none"))),
                          F.lit("</p>")) for name in about.columns]
        frame = frame.union(about.select(F.lit(-2), F.lit(""), F.concat(*lines)))
    page = (body.unionByName(frame).coalesce(1)
            .sortWithinPartitions(F.asc("_s"), F.asc_nulls_first("_l")).select("value"))
    page.write.mode("errorifexists").text(path)
