"""One refresh over landed sales and received CSV exports, which no faulty row can stop.

The exports hold manual records that repeat an exported day with other values,
and profits above revenue. A gate would stop the whole refresh for them. Here
such rows are held back instead, each with every reason that applies, and the
rest is published. The gates still run on what remains, so a fault that the
holding rules miss stops the refresh as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricgate.functions.numeric import is_finite
from metricgate.operators import measures, quality, staging
from metricgate.plans.refresh import Publication, together
from metricgate.sources.drops import parse_sales_drops
from metricgate.sources.tables import DAY_KEYS, SALES_NAMES, publish_table, store_table


def hold_reasons(staged: DataFrame) -> DataFrame:
    """Staged rows with ``reasons``, an array of why each must be held back; empty for rows to publish.

    A day, territory and unit held by several rows holds back all of them, since
    nothing tells which one is right. Every test looks at all rows. Repeated
    keys are counted first and joined back, so one that many rows share is
    no single task's work.
    """
    repeated = (staged.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
                .where("_rows > 1").select(*DAY_KEYS, F.lit(True).alias("_repeated")))
    odd = F.coalesce(~is_finite("Revenue"), F.lit(False)) | F.coalesce(~is_finite("Profit"), F.lit(False))
    tests = [
        ("missing key", F.col("OrderDate").isNull() | F.col("Region").isNull() | F.col("Department").isNull()),
        ("amount is no finite number", odd),
        ("Profit above Revenue", F.col("Profit") > F.col("Revenue")),
        ("repeated day, territory and unit", F.col("_repeated")),
    ]
    reasons = F.array_compact(F.array(*[F.when(test, F.lit(reason)) for reason, test in tests]))
    return staged.join(repeated, DAY_KEYS, "left").select(*SALES_NAMES, reasons.alias("reasons"))


def refresh_all_sources(sales: DataFrame, drops: DataFrame, targets: DataFrame, work: str, publish_root: str,
                        tolerance: float = 0.05) -> Publication:
    """Publish the monthly fact over ``sales`` and the records in ``drops`` as ``fact_kpi_monthly``.

    Under ``work``, a new folder, it writes ``unparsed`` (export lines that do
    not parse), ``quarantine`` (invalid rows of both sources with their Reason),
    ``held`` (rows held back with their reasons), ``staged`` (the remaining rows)
    and ``fact``. The new fact becomes visible whole, after the blocking checks and the
    reconciliation passed on the remaining rows; otherwise ``QualityGateError``
    is raised and the fact published before stays. Repeated target keys stop
    nothing: the largest amount counts.
    """
    run = Publication(work)
    parsed = store_table(parse_sales_drops(drops, keep_line=True), run.path("parsed"))
    raw = sales.select(*SALES_NAMES).unionByName(parsed.where("parsed").select(*SALES_NAMES))
    _, _, judged = together(
        lambda: store_table(parsed.where("NOT parsed").select("file_name", "line_no", "line", "error"),
                            run.path("unparsed")),
        lambda: store_table(staging.quarantine_rows(raw), run.path("quarantine")),
        lambda: store_table(hold_reasons(store_table(staging.stage_deduplicate(raw), run.path("all_staged"))),
                            run.path("judged")))
    _, staged = together(
        lambda: store_table(judged.where(F.size("reasons") > 0), run.path("held")),
        lambda: store_table(judged.where(F.size("reasons") == 0).select(*SALES_NAMES), run.path("staged")))
    fact = store_table(measures.kpi_monthly(staged, targets), run.path("fact"))
    blocking = [check for check in quality.QUALITY_CHECKS if check.severity == quality.BLOCKING]
    report = quality.quality_report(raw, staged, targets, blocking)
    quality.enforce(quality.gate_failures(report, reconciliation=quality.reconcile_revenue(staged, fact, tolerance)))
    publish_table(fact, publish_root, "fact_kpi_monthly")
    return run
