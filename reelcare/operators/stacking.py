"""Union multiple DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, prepending a column that labels each row's source."""
    return union_by_name(
        [df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()]
    )


def union_in_order(dfs: Sequence[DataFrame], index_col: str) -> DataFrame:
    """Union DataFrames by name, adding each source's index so rows can be sorted by source."""
    return union_with_labels(dict(enumerate(dfs)), index_col)
