"""Global ordering with a 1-based position, computed without a single-partition sort.

A window ``row_number()`` with no partitioning moves every row to one task.
Instead the rows are range-partitioned on the sort keys and sorted inside each
partition; each partition counts its rows, the (tiny) table of counts gives
every partition its starting offset, and each row's position is its offset
plus its index inside the partition. The tagged rows are checkpointed to the
shared checkpoint folder first, so counts and positions are taken from the
same stored rows even if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricgate.session import checkpoint_root

# monotonically_increasing_id keeps the partition index in its upper 31 bits
# and the record number inside the partition in its lower 33 bits.
_RECORD_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """``df`` plus a BIGINT column ``name`` numbering rows 1..n in ``order``.

    ``order`` must be a total order (unique keys); the result is ordered by it.
    """
    checkpoint_root(df.sparkSession)
    columns = df.columns
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    tagged = (ranged.sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_record", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    positioned = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name,
        F.col("_offset") + (F.col("_record") - F.shiftleft(F.col("_part").cast("bigint"), _RECORD_BITS))
        + F.lit(1))
    return positioned.select(name, *columns).orderBy(name)
