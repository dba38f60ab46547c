"""Look up films in a stored catalog without a full scan or sort."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.text import split_tokens
from reelcare.operators.stacking import union_with_labels
from reelcare.plans.films.catalog import OrderedRows
from reelcare.plans.films.flat import FLAT_ORDER, flat_rows, read_flat
from reelcare.plans.films.rules import DEFAULT_RULES, CatalogRules
from reelcare.sources.releases import Published, Release
from reelcare.sources.sorted_table import (
    DEFAULT_LAYOUT,
    FileLayout,
    read_between,
    write_sorted,
)
from reelcare.sources.tables import fingerprint_inputs
from reelcare.workspace import resolve_output_folder, run_together

# Table name of each sorted copy of the catalog, keyed by sort column.
_INDEX_TABLES = {
    "row_pos": "films_by_position",
    "movie_title": "films_by_title",
    "genre_word": "films_by_genre",
}


class CatalogIndex:
    """Reader for the latest catalog index published to a folder by ``store_index``.

    Each lookup returns full catalog rows and skips row groups that cannot contain a match.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._published = Published(spark, folder)
        self.origin = self._published.origin(_INDEX_TABLES["row_pos"])

    def at(self, position: int, count: int = 1) -> DataFrame:
        """Return up to ``count`` rows starting at ``position``."""
        return self._between("row_pos", position, position + count - 1)

    def titled(self, title: str) -> DataFrame:
        """Return the rows that match ``title`` exactly."""
        return self._between("movie_title", title, title)

    def in_genre(self, token: str) -> DataFrame:
        """Return each row whose genres contain the exact token, once per row."""
        return self._between("genre_word", token, token).drop("genre_word")

    def _between(self, key: str, lower_bound: Any, upper_bound: Any) -> DataFrame:
        path = self._published.path(_INDEX_TABLES[key])
        schema = self._published.schema(_INDEX_TABLES[key])
        return read_between(self._spark, path, schema, key, lower_bound, upper_bound)


def store_index(
    catalog: DataFrame,
    folder: str,
    fingerprint: str | None = None,
    layout: FileLayout = DEFAULT_LAYOUT,
) -> CatalogIndex:
    """Publish three copies of the catalog, sorted by position, title and genre token.

    ``catalog`` should already be materialized and must include ``row_pos``.
    """
    spark = catalog.sparkSession
    by_genre = catalog.withColumn(
        "genre_word", F.explode(F.array_distinct(split_tokens("genres")))
    )
    with Release(spark, folder, fingerprint) as release:

        def write_index_table(key: str) -> None:
            rows = by_genre if key == "genre_word" else catalog
            path = release.new_path(_INDEX_TABLES[key], rows.schema)
            write_sorted(rows, path, [key, "row_pos"], layout)

        run_together(spark, *(partial(write_index_table, key) for key in _INDEX_TABLES))
    return CatalogIndex(spark, folder)


def catalog_lookup(
    spark: SparkSession,
    data_dir: str,
    position: int = 2,
    title: str = "untitled",
    genre: str = "musical",
    rules: CatalogRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Look up rows in the flat catalog by position, exact title and exact genre token.

    The first call builds the index. Later calls with the same ``output_dir`` reuse it until the
    flat file or the rules change.
    """
    folder = resolve_output_folder(spark, output_dir)
    fingerprint = fingerprint_inputs(spark, data_dir, ["films_flat"], rules)
    index = CatalogIndex(spark, folder)
    if index.origin != fingerprint:
        catalog = OrderedRows(
            flat_rows(read_flat(spark, data_dir), rules), FLAT_ORDER
        ).numbered()
        index = store_index(catalog, folder, fingerprint)
    results = {
        "position": index.at(position),
        "title": index.titled(title),
        "genre": index.in_genre(genre),
    }
    output_cols = ("row_pos", "movie_title", "genres", "title_year")
    return union_with_labels(results, "request").select("request", *output_cols)
