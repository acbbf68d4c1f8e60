"""Which delivered rows stand behind a published figure, and what became of the others.

Every delivered row ends in one of four ways: it is staged, it repeats a staged
row, it is rejected, or it is dropped for a NULL Revenue or Orders. Following
each row makes a figure explainable from its deliveries, and a delivery from
its figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricgate.functions.numeric import exact_sum, round_half_away
from metricgate.functions.text import month_key
from metricgate.operators import staging
from metricgate.sources.tables import CELL_KEYS, SALES_NAMES

OUTCOMES = ["staged", "repeated", "rejected", "null_dropped"]


def numbered_deliveries(raw: DataFrame) -> DataFrame:
    """Raw rows in their staging form, with ``delivery``, a number for each, and ``fate`` as far as one row shows it.

    Numbers depend on how the table is read: store the result before using it twice.
    """
    fate = (F.when(staging.keep_predicate(), "valid")
            .when(staging.rejection_reason().isNotNull(), "rejected").otherwise("null_dropped"))
    return raw.select(F.monotonically_increasing_id().alias("delivery"), *staging.standardized_columns(),
                      "LoadedAt", fate.alias("fate"))


def delivery_outcomes(deliveries: DataFrame) -> DataFrame:
    """Each delivered row with the Month of its cell and its ``outcome``.

    Of valid rows equal in all seven columns the one that arrived first counts as
    staged. It is found with a minimum per distinct row and joined back by its
    number, so a row delivered very often is spread over all tasks.
    """
    arrival = F.struct(F.col("LoadedAt").isNull(), F.col("LoadedAt"), F.col("delivery"))
    first = (deliveries.where("fate = 'valid'").groupBy(*SALES_NAMES).agg(F.min(arrival).alias("first"))
             .select(F.col("first.delivery").alias("delivery"), F.lit(True).alias("_first")))
    outcome = F.when(F.col("_first"), "staged").when(F.col("fate") == "valid", "repeated").otherwise(F.col("fate"))
    return deliveries.join(first, "delivery", "left").select(
        month_key("OrderDate").alias("Month"), *SALES_NAMES, "LoadedAt", outcome.alias("outcome"))


def cell_lineage(outcomes: DataFrame) -> DataFrame:
    """Per month, territory and unit: delivered rows by outcome, their sources, latest arrival and published Revenue.

    Cells of which nothing was published are there too, with NULL Revenue.
    """
    staged = F.col("outcome") == "staged"
    valid = staged | (F.col("outcome") == "repeated")
    return outcomes.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        *[F.count_if(F.col("outcome") == name).alias(f"{name}_rows") for name in OUTCOMES],
        F.sort_array(F.collect_set(F.when(valid, F.col("DataSource")))).alias("sources"),
        F.max(F.when(valid, F.col("LoadedAt"))).alias("last_loaded"),
        round_half_away(exact_sum(F.when(staged, F.col("Revenue"))), 2).alias("Revenue"))
