"""One self-contained HTML page per territory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricgate.operators import reports
from metricgate.operators.single_rows import with_each_row
from metricgate.sources.sinks import escape_html

_HEAD = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"><title>Territory report</title>'
    "<style>body{font-family:sans-serif}h1{white-space:pre-wrap}table{border-collapse:collapse}"
    "td,th{border:1px solid #ccc;padding:2px 6px}.good{color:#1a7f37}.bad{color:#cf222e}.warn{color:#9a6700}"
    "</style></head><body>"
)


# So many pages, at most on average, are written by one task: each is a file of its own, which takes longer than its text.
PAGES_PER_TASK = 200


def _literal(text: Column) -> Column:
    """Any text as HTML that shows it unchanged; a bare carriage return would be read as a line feed."""
    return F.replace(escape_html(text), F.lit("\r"), F.lit("&#13;"))


def _shown(value: Column) -> Column:
    return F.coalesce(value, F.lit("none"))


def _table_row(status: str, *cells: Column) -> Column:
    parts = [F.concat(F.lit("<td>"), cell, F.lit("</td>")) for cell in cells]
    return F.concat(F.lit('<tr class="'), F.col(status), F.lit('">'), *parts, F.lit("</tr>"))


def _table(heads: list[str], rows: Column) -> Column:
    """An HTML table from an array of structs with the order of a row and its ``html``."""
    head = "<table><tr>" + "".join(f"<th>{name}</th>" for name in heads) + "</tr>"
    return F.concat(F.lit(head), F.array_join(F.transform(F.sort_array(rows), lambda row: row["html"]), ""), F.lit("</table>"))


def territory_html(figures: DataFrame, fact: DataFrame, report: DataFrame, refreshed: dt.datetime,
                   tolerance: float = 0.05) -> DataFrame:
    """``page`` and its whole text in ``value``, one row per row of ``figures``.

    A page is built from its territory's months and the quality checks, so its size doesn't grow with the sales.
    """
    def money(name: str) -> Column:
        return _shown(F.format_number(name, 2))

    def percent(name: str) -> Column:
        return _shown(F.concat(F.format_number(F.col(name) * 100, 1), F.lit("%")))

    months = reports.report_by_month_and_region(fact).select(
        F.col("Region").alias("_region"), F.struct("Month", _table_row(
            "status", F.col("Month"), money("Revenue"), money("Target")).alias("html")).alias("row"))
    months = months.groupBy("_region").agg(_table(["Month", "Revenue", "Target"], F.collect_list("row")).alias("months"))
    checks = reports.report_quality_status(report).select(F.struct("ordinal", _table_row(
        "status", escape_html(F.col("check")), F.col("failed_rows").cast("string"), F.col("result")).alias("html")).alias("row"))
    checks = checks.agg(_table(["Quality check", "Rows", "Result"], F.collect_list("row")).alias("checks"))

    matches = F.coalesce(F.abs(F.col("Revenue") - F.col("staged_revenue")) < tolerance, F.lit(False))
    facts = [
        ("Refreshed", F.lit(refreshed.strftime("%Y-%m-%d %H:%M UTC"))),
        ("Dataset", F.col("dataset")), ("Owner", F.col("owner")),
        ("Validated rows", F.col("validated_rows").cast("string")), ("Rejected rows", F.col("rejected_rows").cast("string")),
        ("Published revenue matches staged revenue", F.concat(
            F.when(matches, "yes").otherwise("no"), F.lit(", "), money("Revenue"), F.lit(" of "), money("staged_revenue"))),
        ("Revenue", money("Revenue")), ("Target", money("Target")), ("Profit margin", percent("ProfitMargin")),
        ("Revenue attainment", percent("RevenueAttainment")), ("Status", F.col("status")),
    ]
    name = F.coalesce(_literal(F.col("Region")), F.lit("<em>no territory</em>"))
    lines = [F.concat(F.lit(f"<p>{label}: "), text, F.lit("</p>")) for label, text in facts]
    page = F.concat(F.lit(_HEAD + "<h1>"), name, F.lit("</h1>"), *lines, F.col("months"), F.col("checks"), F.lit("</body></html>"))
    joined = figures.join(months, F.col("Region").eqNullSafe(F.col("_region")))
    return with_each_row(joined, checks).select("page", page.alias("value"))


def write_territory_pages(figures: DataFrame, fact: DataFrame, report: DataFrame, refreshed: dt.datetime, path: str,
                          tolerance: float = 0.05) -> None:
    """Write each territory's page into the folder ``page=<its page>`` under a new ``path``.

    Tasks move their finished pages into place themselves, not one after another when all are done. A run
    that fails may leave some pages there, as it may leave other tables; readers see completed runs only.
    """
    pages = territory_html(figures, fact, report, refreshed, tolerance)
    tasks = 1 + figures.count() // PAGES_PER_TASK
    (pages.repartition(tasks, "page").write.mode("errorifexists").partitionBy("page")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").text(path))
