"""Select the first, last or top-k rows per group.

Rows are first selected within each input partition, so even a skewed group that holds a third of
the table shuffles only a few rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.functions.sql import quoted

Order = Sequence[Column | str]


def nulls_last(*columns: str) -> list[Column | str]:
    """Build an ascending, nulls-last ordering of the columns for ``first_per_group``."""
    return [sort_key for name in columns for sort_key in (F.isnull(name), name)]


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return one row per key, with the smallest ``order_by`` values. Nulls sort lowest."""
    return _select_row_per_group(df, keys, order_by, F.min_by)


def last_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return one row per key, with the largest ``order_by`` values. Nulls sort lowest."""
    return _select_row_per_group(df, keys, order_by, F.max_by)


def top_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int = 1
) -> DataFrame:
    """Return the top ``k`` rows per key in the given sort order, including ties."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(f"_rank <= {k}").drop("_rank")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` distinct rows per key, ranked from 1.

    ``order_by`` must break all ties between distinct rows of a key. Spark applies the rank limit
    before the shuffle only up to ``windowGroupLimitThreshold``; for a larger ``k``, the rows are
    pre-filtered within salted groups instead.
    """

    def filter_top_k(
        input_df: DataFrame, partition_keys: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.dense_rank().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = filter_top_k(
            df, [*keys, F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))]
        )
    return filter_top_k(df, keys).distinct()


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, agg_func: Callable[..., Column]
) -> DataFrame:
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    row = agg_func(F.expr(f"struct({value_columns})"), F.struct(*order_by))
    # This is a sort-based aggregation, which is fastest when the keys' first eight bytes differ.
    selected = df.groupBy(F.xxhash64(*keys), *keys).agg(row.alias("_row"))
    return selected.selectExpr(*map(quoted, keys), "_row.*")
