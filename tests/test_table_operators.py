"""Tests for the ordering, ranking, join and profiling operators."""

from __future__ import annotations

import datetime as dt
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcare.operators import ordering
from reelcare.operators.intervals import merge_intervals
from reelcare.operators.joins import (
    anti_join_null_aware,
    as_of_join,
    combine_lookups,
    product_join,
    repeat_rows,
    skew_join,
)
from reelcare.operators.mapping import map_rows, map_values, make_arrow_udf
from reelcare.operators.ordering import (
    slice_rows,
    tail_rows,
    with_group_row_number,
    with_row_index,
    with_running_total,
)
from reelcare.operators.profiling import describe_numeric
from reelcare.operators.ranking import (
    first_per_group,
    last_per_group,
    nulls_last,
    top_per_group,
)
from reelcare.operators.stacking import union_in_order
from tests.support import assert_same_rows, executed_plan, make_df, sort_rows, rows


@pytest.fixture(scope="module")
def numbers(shuffling_spark):
    values = random.Random(1).sample(range(0, 3000, 10), 300)
    return make_df(shuffling_spark, "n int", zip(values)).repartition(5)


def test_row_index_is_contiguous_and_output_is_sorted(numbers):
    indexed_df = with_row_index(numbers, [F.desc("n")])
    assert [tuple(row) for row in indexed_df.collect()] == [
        (2990 - 10 * i, i) for i in range(300)
    ]
    assert indexed_df.rdd.getNumPartitions() > 1


def test_row_numbers_restart_in_each_group(numbers):
    df = numbers.selectExpr("if(n < 20, NULL, 'large') AS size", "n")
    row_numbers = [
        num for _, num in rows(with_group_row_number(df, ["size"], ["n"]), "n", "place")
    ]
    assert row_numbers == [1, 2, *range(1, 299)]


def test_running_total_accumulates_across_partitions(numbers):
    values = range(0, 3000, 10)
    totals_df = with_running_total(numbers, ["n"], "n", "total")
    assert rows(totals_df) == list(zip(values, accumulate(values)))


@pytest.mark.parametrize("short_excerpt", [1000, 0])
def test_slice_and_tail_with_top_k_and_full_sort(numbers, monkeypatch, short_excerpt):
    monkeypatch.setattr(ordering, "_SHORT_EXCERPT", short_excerpt)
    assert rows(slice_rows(numbers, ["n"], 298, 305)) == [(2980, 298), (2990, 299)]
    assert rows(tail_rows(numbers, ["n"], 2)) == [(2980, 298), (2990, 299)]


def test_union_aligns_columns_by_name(spark):
    dfs = [
        make_df(spark, "a int, b int", [(1, 2)]),
        make_df(spark, "c int, a int", [(3, 4)]),
    ]
    assert rows(union_in_order(dfs, "rank")) == [(0, 1, 2, None), (1, 4, None, 3)]


def test_first_and_last_per_group_return_entire_rows(spark):
    df = make_df(
        spark,
        "k string, at int, v string",
        [(None, 1, "x"), (None, 2, None), (None, None, "y")],
    )
    assert rows(last_per_group(df, ["k"], ["at"])) == [(None, 2, None)]
    assert rows(first_per_group(df, ["k"], nulls_last("at"))) == [(None, 1, "x")]


def test_top_per_group_applies_limit_before_shuffle(numbers):
    top_df = top_per_group(
        numbers.union(numbers).selectExpr("n < 0 AS k", "n"), ["k"], ["n"], 2
    )
    assert rows(top_df) == [(False, 0, 1), (False, 10, 2)]
    assert "2, Partial" in executed_plan(top_df)


def test_top_per_group_handles_large_limits_with_salting(spark):
    top_df = top_per_group(
        spark.range(20_000).selectExpr("id < 0 AS k", "id"), ["k"], ["id"], 1500
    )
    assert rows(top_df) == [(False, n, n + 1) for n in range(1500)]


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    facts_df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    key_counts_df = facts_df.groupBy("key").agg(F.count("*").alias("size"))
    joined_df = skew_join(facts_df, key_counts_df, ["key"], "left")
    totals_df = joined_df.groupBy("key", "size").agg(F.expr("count_if(payload <> '')"))
    assert rows(totals_df)[0] == (0, 30_000, 30_000)
    assert "skew=true" in executed_plan(totals_df)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(
            make_df(spark, "k int", [(1,)]), make_df(spark, "k bigint", [(1,)]), ["k"]
        )


@pytest.mark.parametrize(
    ("right", "expected"), [([1, 1], [2]), ([1, None], []), ([], [None, 1, 2])]
)
def test_null_aware_anti_join_matches_sql_not_in(spark, right, expected):
    left_df = make_df(spark, "k int", zip([1, 2, None]))
    unmatched_df = anti_join_null_aware(
        left_df, make_df(spark, "k int", zip(right)), "k"
    )
    assert rows(unmatched_df) == list(zip(expected))


def test_combine_lookups_returns_all_distinct_combinations(spark):
    colours_df = make_df(
        spark, "k int, colour string", [(1, "red"), (1, "red"), (1, None), (2, "blue")]
    )
    sizes_df = make_df(spark, "k int, size int", [(1, 8), (1, 9), (3, 7)])
    matched_rows = [(1, colour, size) for colour in (None, "red") for size in (8, 9)]
    assert rows(combine_lookups([colours_df, sizes_df], "k")) == [
        *matched_rows,
        (2, "blue", None),
        (3, None, 7),
    ]


@pytest.mark.parametrize("max_age", [None, 0, 45])
def test_as_of_join_matches_brute_force_search(spark, max_age):
    dates = [dt.date(2023, 12, 1) + dt.timedelta(n) for n in range(400)]
    history = random.Random(2).sample(dates, 8)
    facts = [(key, date) for key in ("a", "b", None) for date in [*dates, None]]

    def find_latest_match(key, date):
        limit = 999 if max_age is None else max_age
        candidates = (
            d for d in history if key == "a" and date and 0 <= (date - d).days <= limit
        )
        return max(candidates, default=None)

    joined_df = as_of_join(
        make_df(spark, "k string, day date", facts),
        make_df(
            spark,
            "k string, since date",
            [(k, d) for k in ("a", None) for d in [*history, None]],
        ),
        ["k"],
        "day",
        "since",
        max_age,
    )
    assert rows(joined_df) == sort_rows(
        (*fact, find_latest_match(*fact)) for fact in facts
    )


def test_repeat_rows_distributes_large_counts_across_partitions(shuffling_spark):
    counts_df = make_df(
        shuffling_spark, "k string, copies bigint", [("a", 1), (None, 100_001)]
    )
    repeated_df = repeat_rows(counts_df, "copies").withColumn(
        "task", F.spark_partition_id()
    )
    key_stats = rows(
        repeated_df.groupBy("k").agg(F.count("*"), F.count_distinct("task") > 1)
    )
    assert key_stats == [(None, 100_001, True), ("a", 1, False)]


def test_merge_intervals_handles_nested_intervals(spark):
    df = make_df(
        spark, "k int, a int, b int", [(0, 1, 10), (0, 2, 3), (0, 11, 12), (0, 14, 15)]
    )
    assert rows(merge_intervals(df, ["k"], "a", "b", 1)) == [(0, 1, 12), (0, 14, 15)]


def test_describe_numeric_matches_numpy(shuffling_spark):
    values = np.random.default_rng(3).normal(1e6, 5, 502).round(1)
    sparse_values = [4.0, float("nan")] + [None] * 500
    df = make_df(
        shuffling_spark,
        "many double, one double, zero int",
        zip(values, sparse_values, [None] * 502),
    )
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert_same_rows(
        describe_numeric(df, df.columns).collect(),
        [
            ("many", 502, values.mean(), values.std(ddof=1), *quantiles),
            ("one", 1, 4.0, None, *[4.0] * 5),
            ("zero", 0, *[None] * 7),
        ],
    )


def test_arrow_udfs_map_values_and_rows(spark):
    df = make_df(spark, "word string, times int", [("ab", 2), (None, 3)])
    df = map_values(df, "word", make_arrow_udf(list, "array<string>"), into="letters")
    df = map_rows(
        df,
        "echo",
        make_arrow_udf(lambda row: (row["word"] or "?") * row["times"], "string"),
    )
    assert rows(df, "times", "letters", "echo") == [
        (2, ["a", "b"], "abab"),
        (3, None, "???"),
    ]


def test_product_join_distributes_many_to_many_key_across_partitions(spark):
    left_df = spark.range(300, numPartitions=1).selectExpr(
        "if(id < 200, 0, id) AS key", "id AS a"
    )
    pairs_df = product_join(
        left_df, left_df.toDF("key", "b"), "key", pairs_per_task=1000
    )
    assert pairs_df.count() == pairs_df.distinct().count() == 200 * 200 + 100
    assert (
        max(
            size
            for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 20_000
    )
