"""Combining one-row results.

Checks, totals and log counts are global aggregates: each is exactly one row.
``side_by_side`` puts such rows next to each other. The product of one-row
inputs is one row, so the join Spark plans for it (a broadcast of one row)
never multiplies data; callers pass only global aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """One row holding the columns of every one-row input."""
    return reduce(lambda left, right: left.crossJoin(right), one_row_frames)


def with_each_row(frame: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every row of ``frame`` with the columns of the one-row ``one_row`` added."""
    return frame.crossJoin(one_row)
