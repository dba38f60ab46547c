"""Accent-insensitive keys for matching films across sources that spell names differently."""

from __future__ import annotations

import sys
import unicodedata

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.text import split_tokens
from reelcare.operators.mapping import (
    ColumnFunction,
    map_columns,
    map_rows,
    map_values,
    make_arrow_udf,
)
from reelcare.plans.films.rules import PEOPLE_COLUMNS, UNKNOWN
from reelcare.sources.tables import read_table

# Pickle ``fold_text`` by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NAME_COLUMNS = ("movie_title", *PEOPLE_COLUMNS)


def fold_text(text: str) -> str | None:
    """Lowercase text and strip accents and extra spaces, returning None if the result is empty.

    Implemented in Python because Spark has no built-in Unicode decomposition.
    """
    if not text.isascii():
        decomposed = unicodedata.normalize("NFKD", text)
        text = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
    return " ".join(filter(None, text.lower().split(" "))) or None


def count_genres(genres: Column) -> Column:
    """Count the entries in a pipe-delimited genre list."""
    return F.array_size(split_tokens(genres, "|"))


def title_and_director(row: Column) -> Column:
    """Build a composite key from title and director to distinguish remakes."""
    parts = (
        F.ifnull(row[name], F.lit(UNKNOWN)) for name in ("movie_title", "director_name")
    )
    return F.concat_ws("|", *parts)


def film_user_functions(
    spark: SparkSession,
    data_dir: str,
    for_names: ColumnFunction | None = None,
    for_genres: ColumnFunction = count_genres,
    for_row: ColumnFunction = title_and_director,
) -> DataFrame:
    """Build match keys for the flat file by applying name, genre and row-level transformations.

    Each transformation can be overridden. Use ``make_arrow_udf`` to wrap a plain Python function.
    """
    films = read_table(spark, data_dir, "films_flat")
    films = map_columns(
        films, _NAME_COLUMNS, for_names or make_arrow_udf(fold_text, "string")
    )
    films = map_values(films, "genres", for_genres, into="genre_count")
    films = map_rows(films, "match_key", for_row)
    return films.select("row_no", *_NAME_COLUMNS, "genre_count", "match_key")
