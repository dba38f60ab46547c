"""Data profiling reports for checking the quality of a new delivery of film files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcare.functions.parsing import truncate_to_integer
from reelcare.functions.text import split_tokens
from reelcare.operators import profiling
from reelcare.operators.ordering import with_group_row_number
from reelcare.operators.stacking import union_with_labels
from reelcare.plans.films.flat import FLAT_ORDER, flat_filters, flat_rows, read_flat
from reelcare.plans.films.nested import (
    NESTED_ORDER,
    weighted_nested_rows,
    nested_filters,
    read_nested,
    release_year,
)
from reelcare.plans.films.rules import ABSENT, DEFAULT_RULES, CatalogRules
from reelcare.plans.films.scraped import SCRAPED_ORDER, read_scraped
from reelcare.sources.tables import read_table
from reelcare.workspace import run_together

_KEY_COLUMNS = {
    "films_flat": ["movie_title"],
    "films_nested": ["film_id", "title"],
    "film_credits": ["film_id"],
}
_MEASURE_COLUMNS = {
    "films_flat": ["duration", "rating"],
    "films_nested": ["runtime", "vote_average"],
}


def film_filter_attrition(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows remaining in both film files after each catalog filter."""
    filters = {"films_flat": flat_filters(rules), "films_nested": nested_filters(rules)}
    row_counts = {
        name: profiling.count_rows_after_filters(
            read_table(spark, data_dir, name), predicates
        )
        for name, predicates in filters.items()
    }
    return union_with_labels(row_counts, "source_table")


def film_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape of the three film files and the missing values in every column."""
    profiles = {
        name: profiling.count_missing_values(read_table(spark, data_dir, name))
        for name in _KEY_COLUMNS
    }
    return union_with_labels(profiles, "source_table")


def film_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each language and raw production-country value, most frequent first."""
    columns = ["original_language", "production_countries"]
    return profiling.value_counts(
        read_table(spark, data_dir, "films_nested", columns), columns
    )


def films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per release year in both files, with a final bucket for unknown years."""
    years = {
        "films_flat": truncate_to_integer("title_year"),
        "films_nested": release_year(),
    }
    films = {
        name: read_table(spark, data_dir, name).select(year.alias("release_year"))
        for name, year in years.items()
    }
    year_window = Window.partitionBy("source_table").orderBy(
        F.asc_nulls_last("release_year")
    )
    return (
        union_with_labels(films, "source_table")
        .groupBy("source_table", "release_year")
        .agg(F.expr("count(*) AS film_count"))
        .withColumn("place", F.row_number().over(year_window))
    )


def film_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact mean, standard deviation, min, max and quartiles of runtimes and ratings."""

    def describe(name: str) -> DataFrame:
        columns = _MEASURE_COLUMNS[name]
        return profiling.describe_numeric(
            read_table(spark, data_dir, name, columns), columns
        )

    summaries = run_together(
        spark, *(partial(describe, name) for name in _MEASURE_COLUMNS)
    )
    return union_with_labels(dict(zip(_MEASURE_COLUMNS, summaries)), "source_table")


def film_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the join and merge key columns to detect duplicate keys."""
    summaries = {
        name: profiling.describe_text(
            read_table(spark, data_dir, name, columns), columns
        )
        for name, columns in _KEY_COLUMNS.items()
    }
    return union_with_labels(summaries, "source_table")


def genre_vocabulary(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """List each source's genre tokens in order of first appearance, to compare their spellings.

    Empty strings count as tokens, and a row without genres produces the token ' '.
    """
    unit_weight = F.lit(1)
    flat = flat_rows(read_flat(spark, data_dir), rules)
    nested = weighted_nested_rows(*read_nested(spark, data_dir, rules), rules)
    scraped = read_scraped(spark, data_dir, rules)
    sources = {
        "flat": (flat.withColumn("copies", unit_weight), FLAT_ORDER),
        "nested": (nested, NESTED_ORDER),
        "scraped": (scraped.withColumn("copies", unit_weight), SCRAPED_ORDER),
    }
    genres_by_source = {
        source: df.select(
            "genres", "copies", F.array(*order_columns).alias("row_order")
        )
        for source, (df, order_columns) in sources.items()
    }
    tokens = F.ifnull(split_tokens("genres"), F.array(F.lit(ABSENT)))
    vocabulary = (
        union_with_labels(genres_by_source, "origin")
        .select("*", F.posexplode(tokens).alias("piece", "token"))
        .groupBy("origin", "token")
        .agg(
            F.expr("min(struct(row_order, piece)) AS first"),
            F.expr("sum(copies) AS occurrences"),
        )
    )
    ranked = with_group_row_number(vocabulary, ["origin"], ["first"])
    return ranked.selectExpr("origin", "token", "int(place) AS place", "occurrences")
