"""Merge integer or date intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.functions.rules import flag


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    *aggregates: Column,
) -> DataFrame:
    """Merge each key's intervals where one starts at most ``max_gap`` after an earlier one ends.

    Each key's intervals are sorted in a single task. Pass one row per key and start, so that the
    task size is bounded by the date range rather than by the key's number of fact rows.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens", flag(F.col(start_col) > prev_max_end + max_gap))
        .withColumn("_stretch", F.sum("_opens").over(window))
        .groupBy(*keys, "_stretch")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("_stretch")
    )
