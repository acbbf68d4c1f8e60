"""Work left behind by a stopped run is never read, and reruns land each row once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from metricgate.plans.ingest import ingest_sales_drops, landed_sales
from metricgate.sources.drops import parse_sales_drops
from metricgate.sources.tables import SALES_NAMES, read_drops


def test_ingest_ignores_a_stopped_attempt(spark, data_root, scratch):
    drops = read_drops(spark, os.path.join(data_root, "odd"))
    # A stopped run: its landed rows were written but its ledger rows were not.
    stopped = os.path.join(scratch, "landed", "batch=stopped", "attempt=astopped")
    parse_sales_drops(drops).filter("parsed").select(*SALES_NAMES, F.current_timestamp().alias("LoadedAt")) \
        .write.parquet(stopped)
    ingest_sales_drops(spark, drops, scratch)
    expected = parse_sales_drops(drops).filter("parsed").count()
    assert landed_sales(spark, scratch).count() == expected
    ingest_sales_drops(spark, drops, scratch)
    assert landed_sales(spark, scratch).count() == expected
