"""Exact column profiles, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.functions.rules import first_match
from reelcare.functions.sql import quoted
from reelcare.operators.joins import skew_join
from reelcare.operators.ordering import with_group_row_number, with_running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's position, row count, null or NaN count and blank string count."""

    def build_stats(position: int, name: str, dtype: str) -> Column:
        quoted_name = quoted(name)
        is_nan = f"isnan({quoted_name})" if dtype in ("float", "double") else "false"
        is_blank = f"ltrim({quoted_name}) = ''" if dtype == "string" else "false"
        return F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"{position} AS column_pos"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({quoted_name} IS NULL OR {is_nan}) AS missing_count"),
            F.expr(f"count_if({is_blank}) AS blank_count"),
        )

    column_stats = F.array(
        *(build_stats(i, *column) for i, column in enumerate(df.dtypes))
    )
    return (
        df.agg(column_stats.alias("columns"))
        .selectExpr("inline(columns)")
        .selectExpr("*", "try_divide(missing_count, row_count) AS missing_share")
    )


def count_rows_after_filters(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Count the rows remaining after each successive filter, starting with step 0, 'read'.

    Evaluation short-circuits at a row's first failing filter, so put expensive filters last.
    """
    failures = [(~cond.eqNullSafe(True), i) for i, cond in enumerate(filters.values())]
    filters_passed = df.select(first_match(failures, len(filters)).alias("passed"))
    steps = (
        F.struct(
            F.expr(f"{step} AS step_no"),
            F.lit(name).alias("step_name"),
            F.expr(
                f"coalesce(sum(count) FILTER (WHERE passed >= {step}), 0) AS rows_left"
            ),
            F.expr(
                f"coalesce(sum(count) FILTER (WHERE passed = {step - 1}), 0) AS rows_removed"
            ),
        )
        for step, name in enumerate(["read", *filters])
    )
    counts = filters_passed.groupBy("passed").count()
    return counts.agg(F.array(*steps).alias("steps")).selectExpr("inline(steps)")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values and rank them by descending frequency as ``place``."""
    counts = _count_frequencies(
        _unpivot_columns(df, columns).filter("cell_value IS NOT NULL")
    )
    return with_group_row_number(
        counts, ["column_name"], [F.desc("frequency"), "cell_value"]
    )


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode (smallest value on a tie)."""
    not_null = "FILTER (WHERE cell_value IS NOT NULL)"
    return (
        _count_frequencies(_unpivot_columns(df, columns))
        .groupBy("column_name")
        .agg(
            F.expr(f"coalesce(sum(frequency) {not_null}, 0) AS value_count"),
            F.expr("count(cell_value) AS distinct_count"),
            F.expr(
                f"min_by(cell_value, struct(-frequency, cell_value)) {not_null} AS top_value"
            ),
            F.expr(f"max(frequency) {not_null} AS top_frequency"),
        )
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample stddev, min, max and interpolated quartiles.

    Nulls and NaNs are excluded. Spark's exact percentile holds a column's distinct values in one
    task, so the quartiles are computed from distributed running totals instead.
    """
    numeric_df = df.select(*(F.col(quoted(name)).cast("double") for name in columns))
    long_df = _unpivot_columns(numeric_df, columns).withColumn(
        "cell_value", F.expr("nanvl(cell_value, NULL)")
    )
    counts = _count_frequencies(long_df).selectExpr(
        "column_name",
        "cell_value AS value",
        "nvl2(cell_value, frequency, 0) AS frequency",
    )
    cumulative = with_running_total(
        counts, ["column_name", "value"], "frequency", "reached"
    )
    totals = cumulative.groupBy("column_name").agg(
        F.expr("sum(frequency) AS n"),
        F.expr("min(reached - frequency) AS earlier"),
        F.expr("try_divide(sum(value * frequency), sum(frequency)) AS mean"),
    )

    def quantile(name: str, probability: float) -> Column:
        position = f"{probability}D * (n - 1)"
        lower, upper = (
            f"min(value) FILTER (WHERE reached - earlier > {round_func}({position}))"
            for round_func in ("floor", "ceil")
        )
        interpolated = (
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )
        return F.expr(f"if({lower} = {upper}, {lower}, {interpolated}) AS {name}")

    sum_of_squares = "sum(frequency * pow(value - mean, 2))"
    return (
        skew_join(cumulative, totals, ["column_name"])
        .groupBy("column_name", "n", "mean")
        .agg(
            F.expr(f"sqrt(try_divide({sum_of_squares}, n - 1)) AS std_value"),
            F.expr("min(value) AS min_value"),
            *(quantile(name, probability) for name, probability in QUARTILES.items()),
            F.expr("max(value) AS max_value"),
        )
        .withColumnsRenamed({"n": "value_count", "mean": "mean_value"})
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to long format, adding a null row per column so empty tables are still profiled."""
    long_df = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "cell_value"
    )
    column_names = F.explode(F.lit(list(columns))).alias("column_name")
    placeholders = df.sparkSession.range(1, numPartitions=1).select(column_names)
    return long_df.unionByName(placeholders, allowMissingColumns=True)


def _count_frequencies(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy("column_name", "cell_value").agg(
        F.expr("count(*) AS frequency")
    )
