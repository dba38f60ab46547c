"""Joins that keep partitions balanced when join keys are skewed.

None of them forces a broadcast. Spark broadcasts a side whose estimated or measured size is
under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcare.functions.sql import quoted
from reelcare.operators.stacking import union_by_name

_COPIES_PER_CHUNK = 10_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: str = "true",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join whose skewed partitions AQE can always split.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream reuses the join's partitioning. A side that was just aggregated on the join key,
    as lookup tables usually are, silently prevents this. Also joining on the key's hash forces
    a dedicated shuffle, and has no effect if a side is broadcast.

    ``condition`` is an additional SQL join predicate. The result has the left columns followed
    by the right non-key columns.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"join keys need the same type on both sides: {', '.join(mismatched)}"
        )
    quoted_keys = [quoted(key) for key in keys]
    key_aliases = [f"_key{i}" for i in range(len(keys))]
    key_hash = f"xxhash64({', '.join(quoted_keys)})"
    lookup = right.selectExpr(
        f"{key_hash} AS _right_hash",
        *(f"{name} AS {alias}" for name, alias in zip(quoted_keys, key_aliases)),
        *(quoted(name) for name in right.columns if name not in keys),
    )
    eq_op = "<=>" if match_nulls else "="
    key_conditions = (
        f"{name} {eq_op} {alias}" for name, alias in zip(quoted_keys, key_aliases)
    )
    on = F.expr(
        " AND ".join(["_hash = _right_hash", *key_conditions, f"({condition})"])
    )
    joined = left.selectExpr("*", f"{key_hash} AS _hash").join(lookup, on, how)
    return joined.drop("_hash", "_right_hash", *key_aliases)


def product_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_task: int = 1_000_000
) -> DataFrame:
    """Perform a many-to-many inner join of two materialized tables.

    AQE splits partitions by a join's input size, not its output size, so keys that produce too
    many pairs are salted. Their left rows, which must be distinct, are hashed to a salt value,
    and their right rows are replicated for every salt value.
    """
    sides = union_by_name(
        [left.selectExpr(key, "1D AS is_left"), right.selectExpr(key, "0D AS is_left")]
    )
    salts_needed = (
        f"least(sum(is_left), sum(is_left) * sum(1 - is_left) / {pairs_per_task})"
    )
    hot_keys = (
        sides.groupBy(key)
        .agg(F.expr(f"ceil({salts_needed}) AS _shares"))
        .filter("_shares > 1")
    )
    num_salts = F.coalesce("_shares", F.lit(1))
    salted = skew_join(left, hot_keys, [key], "left").select(
        *left.columns, F.pmod(F.xxhash64(*left.columns), num_salts).alias("_share")
    )
    replicated = skew_join(right, hot_keys, [key], "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_share")
    )
    # An explicit partition count stops AQE from coalescing the partitions, however small they are.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted, replicated = (
        side.repartition(num_partitions, key, "_share") for side in (salted, replicated)
    )
    return salted.join(replicated, [key, "_share"]).drop("_share")


def combine_lookups(lookups: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join the distinct rows of several tables in one shuffle, not one per table.

    Intended for low-cardinality columns such as bands and statuses: each key's distinct rows are
    collected into an array, and duplicates are removed before the shuffle.
    """
    parts = {}
    for i, lookup in enumerate(lookups):
        value_cols = ", ".join(quoted(name) for name in lookup.columns if name != key)
        parts[f"_part{i}"] = lookup.selectExpr(key, f"struct({value_cols}) AS _part{i}")
    aggregated = (
        union_by_name(list(parts.values()))
        .groupBy(key)
        .agg(*(F.expr(f"collect_set({part}) AS {part}") for part in parts))
    )
    return aggregated.selectExpr(key, *(f"inline_outer({part})" for part in parts))


def anti_join_null_aware(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Anti join with SQL ``NOT IN`` semantics: any null key on the right removes every row.

    Spark's built-in ``NOT IN`` always broadcasts the right side, regardless of its size.
    """
    counts = right.selectExpr(
        f"struct(count(*) AS rows, count(`{key}`) AS keys)"
    ).scalar()
    null_check = (counts["rows"] == 0) | (
        F.isnotnull(key) & (counts["rows"] == counts["keys"])
    )
    return skew_join(
        left.filter(null_check), right.select(key).distinct(), [key], "left_anti"
    )


def latest_snapshot(df: DataFrame, period_col: str) -> DataFrame:
    """Return the rows for the latest period in the whole table."""
    return df.filter(F.col(period_col) == df.agg(F.max(period_col)).scalar())


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    fact_date: str,
    history_date: str,
    max_age_days: int | None = None,
) -> DataFrame:
    """Left join each fact to the latest history row on or before its date.

    ``history`` must have one row per key and date. Each row is converted to a validity period,
    so facts are never sorted by date and match at most once. With ``max_age_days`` the periods
    are short, so the month is added to the join key to avoid most comparisons on a long history.
    """
    next_date = F.lead(history_date).over(
        Window.partitionBy(*keys).orderBy(history_date)
    )
    periods = history.filter(F.isnotnull(history_date)).withColumn("_until", next_date)
    if max_age_days is not None:
        expiry = F.date_add(history_date, max_age_days + 1)
        months = (
            f"sequence(trunc({history_date}, 'month'), _until - 1, INTERVAL 1 MONTH)"
        )
        periods = periods.withColumn("_until", F.least("_until", expiry))
        periods = periods.withColumn("_month", F.explode(F.expr(months)))
        facts = facts.withColumn("_month", F.trunc(fact_date, "month"))
        keys = [*keys, "_month"]
    in_period = (
        f"{fact_date} >= {history_date} AND (_until IS NULL OR {fact_date} < _until)"
    )
    return skew_join(facts, periods, keys, "left", condition=in_period).drop(
        "_until", "_month"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, which must be at least 1.

    This lets upstream joins represent duplicate rows as a count. Large counts are split into
    chunks that are rebalanced across the cluster before being exploded.
    """
    columns = [name for name in df.columns if name != count_col]
    chunk_starts = f"sequence(0, {count_col} - 1, {_COPIES_PER_CHUNK})"
    chunk = f"array_repeat(0, int(least({count_col} - _start, {_COPIES_PER_CHUNK})))"
    return (
        df.selectExpr("*", f"explode({chunk_starts}) AS _start")
        .hint("rebalance", *columns, "_start")
        .selectExpr("*", f"explode({chunk}) AS _copy")
        .selectExpr(*columns)
    )
