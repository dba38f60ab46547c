"""Build catalog rows from the flat film file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.parsing import truncate_to_integer
from reelcare.functions.rules import all_true
from reelcare.functions.text import drop_last_char, empty_to_null
from reelcare.operators.mapping import map_columns
from reelcare.plans.films.rules import (
    CATALOG_COLUMNS,
    DEFAULT_RULES,
    TEXT_COLUMNS,
    UNKNOWN,
    CatalogRules,
)
from reelcare.sources.tables import read_table

FLAT_ORDER = ("row_no",)


def read_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the columns required by the catalog from the flat file."""
    columns = [*FLAT_ORDER, *CATALOG_COLUMNS, "country", "duration"]
    return read_table(spark, data_dir, "films_flat", columns)


def flat_filters(rules: CatalogRules) -> dict[str, Column]:
    """Return the flat file's filters by name. The comparisons are pushed down to the file scan."""
    return {
        "country": F.col("country").isin(*rules.flat_countries),
        "year": (F.col("title_year") > rules.after_year) & ~F.isnan("title_year"),
        "duration": (F.col("duration") >= rules.flat_min_minutes)
        & ~F.isnan("duration"),
    }


def flat_rows(films: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Filter the films and convert them to lowercase catalog rows with their ``row_no``.

    Nearly every title in the file has a trailing non-breaking space. The last character is removed
    unconditionally, so a missing title becomes 'unknow'.
    """
    filtered = films.filter(all_true(flat_filters(rules).values()))
    normalized = map_columns(
        filtered,
        TEXT_COLUMNS,
        lambda text: F.lower(F.ifnull(empty_to_null(text), F.lit(UNKNOWN))),
    )
    return normalized.withColumns(
        {
            "movie_title": drop_last_char("movie_title"),
            "genres": F.translate("genres", "|", " "),
            "title_year": truncate_to_integer("title_year"),
        }
    ).select(*FLAT_ORDER, *CATALOG_COLUMNS)
