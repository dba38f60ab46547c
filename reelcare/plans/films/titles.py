"""Reports on the values overwritten, films collapsed and matches missed when merging by title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.parsing import truncate_to_integer
from reelcare.functions.text import words
from reelcare.operators.ranking import first_per_group
from reelcare.operators.spelling import edit_distance_join
from reelcare.operators.stacking import union_with_labels
from reelcare.plans.films.catalog import build_final_rows, winning_source
from reelcare.plans.films.flat import flat_rows, read_flat
from reelcare.plans.films.nested import weighted_nested_rows, read_nested, release_year
from reelcare.plans.films.rules import (
    ABSENT,
    CATALOG_COLUMNS,
    DEFAULT_RULES,
    PLACEHOLDERS,
    UNKNOWN,
    CatalogRules,
)
from reelcare.plans.films.scraped import read_scraped
from reelcare.plans.films.updates import last_flat_per_title, last_nested_per_title
from reelcare.sources.tables import read_table
from reelcare.workspace import materialize_all


def film_source_conflicts(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Report per-title conflicts between the flat and nested sources, which the merge overwrites.

    Genre word order is ignored. ``loses_value`` flags a real flat value that is overwritten by the
    nested placeholder.
    """
    value_columns = [name for name in CATALOG_COLUMNS if name != "movie_title"]
    flat_df = last_flat_per_title(spark, data_dir, rules).alias("flat")
    nested_df = last_nested_per_title(spark, data_dir, rules).alias("nested")
    stack_args = ", ".join(
        f"'{name}', string(flat.{name}), string(nested.{name})"
        for name in value_columns
    )
    unpivoted_df = flat_df.join(nested_df, "movie_title").selectExpr(
        "movie_title",
        f"stack({len(value_columns)}, {stack_args}) AS (column_name, flat_value, nested_value)",
    )
    flat_words, nested_words = (
        F.sort_array(F.array_distinct(words(column)))
        for column in ("flat_value", "nested_value")
    )
    has_same_genres = (F.col("column_name") == "genres") & (flat_words == nested_words)
    loses_value = (F.col("nested_value") == ABSENT) & (F.col("flat_value") != UNKNOWN)
    conflicts_df = unpivoted_df.filter(
        F.expr("flat_value <> nested_value") & ~has_same_genres
    )
    return conflicts_df.withColumn("loses_value", loses_value)


def film_title_collisions(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Find titles with several directors or years, such as remakes, that the merge collapses."""
    sources = {
        "flat": flat_rows(read_flat(spark, data_dir), rules),
        "nested": weighted_nested_rows(*read_nested(spark, data_dir, rules), rules),
        "scraped": read_scraped(spark, data_dir, rules),
    }
    row_count_exprs = (
        F.expr(f"sum(if(origin = '{source}', coalesce(copies, 1), 0)) AS {source}_rows")
        for source in sources
    )
    return (
        union_with_labels(sources, "origin")
        .filter("movie_title <> ''")
        .groupBy("movie_title")
        .agg(
            F.expr(
                "count(DISTINCT struct(director_name, title_year)) AS version_count"
            ),
            *row_count_exprs,
            F.expr("min(title_year) AS first_year"),
            F.expr("max(title_year) AS last_year"),
        )
        .filter("version_count > 1")
    )


def catalog_source_mix(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Count published titles and their placeholder values by year and winning source.

    Years with a single source or poor source data get weak recommendations.
    """
    metric_columns = {
        "no_director": "director_name",
        "no_actor": "actor_1_name",
        "no_genre": "genres",
    }
    counts = (
        F.count_if(F.col(column).isin(*PLACEHOLDERS)).alias(metric)
        for metric, column in metric_columns.items()
    )
    catalog_df = build_final_rows(spark, data_dir, rules).rows
    return catalog_df.groupBy("title_year", winning_source().alias("origin")).agg(
        F.expr("count(*) AS title_count"), *counts
    )


def film_title_fuzzy_matches(
    spark: SparkSession,
    data_dir: str,
    max_distance: int = 2,
    max_years_apart: int = 1,
    min_length: int = 8,
) -> DataFrame:
    """Find the closest nested title by edit distance for each flat title with no exact match.

    Short titles are excluded because a few edits can turn any one into another. Ties are broken
    by smallest year difference, then lexicographic title order, then earliest year.
    """

    def read_titles(
        table: str, title_column: str, year: Column, prefix: str
    ) -> DataFrame:
        normalized_title = F.btrim(F.lower(title_column), F.lit(" \N{NO-BREAK SPACE}"))
        return (
            read_table(spark, data_dir, table)
            .select(
                normalized_title.alias(f"{prefix}_title"), year.alias(f"{prefix}_year")
            )
            .filter(
                f"length({prefix}_title) >= {min_length} AND {prefix}_year IS NOT NULL"
            )
            .distinct()
        )

    flat_df, nested_df = materialize_all(
        read_titles(
            "films_flat", "movie_title", truncate_to_integer("title_year"), "flat"
        ),
        read_titles("films_nested", "title", release_year(), "nested"),
    )
    unmatched_df = flat_df.join(
        nested_df, F.expr("flat_title = nested_title"), "left_anti"
    )
    year_range_sql = (
        f"sequence(nested_year - {max_years_apart}, nested_year + {max_years_apart})"
    )
    candidates_df = edit_distance_join(
        unmatched_df,
        nested_df.selectExpr("*", f"explode({year_range_sql}) AS flat_year"),
        "flat_title",
        "nested_title",
        max_distance,
        keys=["flat_year"],
    )
    years_apart = F.expr("abs(flat_year - nested_year)")
    order_by = ["edit_distance", years_apart, "nested_title", "nested_year"]
    return first_per_group(candidates_df, ["flat_title", "flat_year"], order_by)
