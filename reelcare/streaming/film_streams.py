"""Incrementally update the scraped part of the film catalog as pages are fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcare.operators.ranking import last_per_group
from reelcare.plans.films.rules import CATALOG_COLUMNS, DEFAULT_RULES, CatalogRules
from reelcare.plans.films.scraped import (
    SCRAPED_ORDER,
    quarterly_tables,
    scraped_rows,
    title_genre_lookup,
)
from reelcare.streaming.runner import (
    DEFAULT_STREAM,
    StreamJob,
    StreamSettings,
    merge_batch,
)
from reelcare.workspace import ScratchFolder


def stream_film_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CatalogRules = DEFAULT_RULES,
    settings: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Parse newly fetched list pages into complete catalog rows, deduplicated by title.

    The latest row by list year, page and position is kept, regardless of arrival order. A title
    that is missing from a newer version of a page is not deleted.
    """
    job = StreamJob(spark, "film_pages", output_dir, settings)
    table = job.table("catalog", ["movie_title"])

    def get_latest_per_title(df: DataFrame) -> DataFrame:
        return last_per_group(df, ["movie_title"], SCRAPED_ORDER)

    with ScratchFolder(spark) as scratch:
        genres = scratch.keep(title_genre_lookup(spark, data_dir, rules))

        def process_batch(pages: DataFrame, label: str) -> None:
            films = scraped_rows(quarterly_tables(pages, rules), genres)
            merge_batch(
                table, get_latest_per_title, films.dropna(subset=CATALOG_COLUMNS), label
            )

        catalog = job.maintain(job.source(data_dir, "film_pages"), table, process_batch)
    return catalog.select(*CATALOG_COLUMNS, "page_id")
