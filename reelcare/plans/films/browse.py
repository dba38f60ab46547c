"""Sorted listings, row previews and feature text for the catalog and the film files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.text import words
from reelcare.operators.ordering import slice_rows, tail_rows, with_row_index
from reelcare.operators.stacking import union_with_labels
from reelcare.plans.films.catalog import build_final_rows
from reelcare.plans.films.rules import (
    ACTOR_COLUMNS,
    CATALOG_COLUMNS,
    DEFAULT_RULES,
    CatalogRules,
)
from reelcare.sources.csv import write_csv
from reelcare.sources.tables import read_table
from reelcare.workspace import resolve_output_folder


def catalog_by_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the catalog to CSV sorted by year descending, with file names in the same order.

    Films from the same year keep their catalog order.
    """
    catalog, sort_keys = build_final_rows(spark, data_dir, rules)
    indexed = with_row_index(catalog, [F.desc("title_year"), *sort_keys], "sorted_pos")
    sorted_catalog = indexed.select("sorted_pos", *CATALOG_COLUMNS)
    write_csv(
        sorted_catalog, f"{resolve_output_folder(spark, output_dir)}/catalog_by_year"
    )
    return sorted_catalog


def film_row_preview(
    spark: SparkSession,
    data_dir: str,
    head: int = 4,
    tail: int = 2,
    start: int = 10,
    stop: int = 15,
) -> DataFrame:
    """Return the head, tail and a slice of ``films_nested``, with their original row positions."""
    columns = ["row_no", "film_id", "title", "production_countries"]
    films = read_table(spark, data_dir, "films_nested", columns)
    previews = {
        "head": slice_rows(films, ["row_no"], 0, head),
        "tail": tail_rows(films, ["row_no"], tail),
        "slice": slice_rows(films, ["row_no"], start, stop),
    }
    return union_with_labels(previews, "excerpt").select("excerpt", "row_pos", *columns)


def film_feature_text(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Concatenate each catalog film's three actors and its genres into recommender feature text."""
    feature_text = F.concat_ws(" ", *ACTOR_COLUMNS, "genres").alias("feature_text")
    features = build_final_rows(spark, data_dir, rules).rows.select(
        "movie_title", feature_text
    )
    return features.withColumn("word_count", F.size(words("feature_text")))
