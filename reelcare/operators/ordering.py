"""Global ordering and row numbering for tables too large to sort in a single task.

A distributed table has no inherent order, so every function takes sort columns. These must
uniquely identify each row, which makes the results independent of partitioning and retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.operators.joins import skew_join
from reelcare.operators.ranking import Order
from reelcare.workspace import checkpoint

# Up to this many rows, a table's head or tail is found with a top-k instead of a full sort.
_SHORT_EXCERPT = 10_000


def with_row_index(df: DataFrame, order: Order, name: str = "row_pos") -> DataFrame:
    """Add a consecutive, zero-based row index.

    The result is sorted both across and within partitions, so writing it produces files that
    preserve the row order.
    """
    sorted_df = _materialize_sorted_ranges(df, order)
    row_index = _partition_offset(sorted_df, F.lit(1)) + F.col("_offset")
    return sorted_df.withColumn(name, row_index).drop("_range", "_offset")


def with_group_row_number(
    df: DataFrame, groups: Sequence[str], order: Order
) -> DataFrame:
    """Add a one-based row number per group as ``place``. Large groups span multiple tasks."""
    indexed = with_row_index(df, [*groups, *order], "place")
    group_starts = indexed.groupBy(*groups).agg(F.min("place").alias("_start"))
    joined = skew_join(indexed, group_starts, groups, match_nulls=True)
    return joined.withColumn("place", F.expr("place - _start + 1")).drop("_start")


def with_running_total(
    df: DataFrame, order: Order, value_col: str, name: str
) -> DataFrame:
    """Add the cumulative sum of an integer column, including the current row."""
    return with_running_totals(df, order, {name: value_col})


def with_running_totals(
    df: DataFrame, order: Order, value_cols: Mapping[str, str]
) -> DataFrame:
    """Add several running totals in one sort. ``value_cols`` maps output names to input columns."""
    sorted_df = _materialize_sorted_ranges(df, order)
    window = (
        Window.partitionBy("_range")
        .orderBy("_offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: _partition_offset(sorted_df, F.col(value_col))
        + F.sum(value_col).over(window)
        for name, value_col in value_cols.items()
    }
    return sorted_df.withColumns(totals).drop("_range", "_offset")


def slice_rows(df: DataFrame, order: Sequence[str], start: int, stop: int) -> DataFrame:
    """Return the rows with ``start <= row_pos < stop``, including the ``row_pos`` column."""
    if stop <= _SHORT_EXCERPT:
        indexed = _index_small_frame(df.orderBy(*order).limit(stop), order, rising=True)
    else:
        indexed = with_row_index(df, order)
    return indexed.filter(f"row_pos >= {start} AND row_pos < {stop}")


def tail_rows(df: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the last ``count`` rows, with their ``row_pos`` in the whole table."""
    if count <= _SHORT_EXCERPT:
        tail_df = df.orderBy(*order, ascending=False).limit(count)
        desc_df = _index_small_frame(tail_df, order, rising=False)
    else:
        desc_df = with_row_index(df, [F.desc(name) for name in order])
    total = df.agg(F.count("*")).scalar()
    return desc_df.filter(f"row_pos < {count}").withColumn(
        "row_pos", total - 1 - F.col("row_pos")
    )


def _index_small_frame(df: DataFrame, order: Sequence[str], rising: bool) -> DataFrame:
    row = F.struct(*order, *(name for name in df.columns if name not in order))
    return (
        df.agg(F.sort_array(F.collect_list(row), rising).alias("_rows"))
        .selectExpr("posexplode(_rows) AS (_at, _row)")
        .selectExpr("_row.*", "bigint(_at) AS row_pos")
        .select(*df.columns, "row_pos")
    )


def _materialize_sorted_ranges(df: DataFrame, order: Order) -> DataFrame:
    """Sort and checkpoint, since range partition bounds are sampled and change if recomputed."""
    return checkpoint(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            # The lower 33 bits of this id are the row index within the partition.
            f"monotonically_increasing_id() & {2**33 - 1} AS _offset",
        )
    )


def _partition_offset(sorted_df: DataFrame, value: Column) -> Column:
    """Sum ``value`` over all preceding partitions. Only one total per partition is collected."""
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(value)).collect())
    preceding_totals = (totals.get(i) or 0 for i in range(max(totals, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_totals, initial=0)
    )
    return F.expr(f"array({offsets})[_range]")
