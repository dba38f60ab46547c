"""Three-stage pipeline that builds and publishes the film catalog.

Sources are unioned and deduplicated by title, keeping the last row. The nested file takes
precedence over the flat file, and both take precedence over the scraped pages. Remakes that share
a title are reduced to one row.

Each stage runs its upstream stage unless that stage's output is already complete. The intermediate
outputs are the CSV folders ``catalog_flat``, with an unnamed index column, and ``catalog_merged``.
The final stage publishes five tables in one release:

    catalog              CSV
    catalog_snapshot     Parquet copy of ``catalog``, with types and ``row_pos``
    catalog_row_counts   row counts after each step, observed during execution
    unreadable_cells     lists and ids in the nested files that could not be parsed
    page_gaps            pages missing a quarterly table or one of its headers
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import all_true, recode
from reelcare.functions.text import empty_to_null
from reelcare.operators.mapping import map_columns
from reelcare.operators.observing import RowCounts
from reelcare.operators.ordering import with_row_index
from reelcare.operators.ranking import last_per_group
from reelcare.operators.stacking import union_in_order
from reelcare.plans.films.flat import FLAT_ORDER, flat_filters, flat_rows, read_flat
from reelcare.plans.films.handoff import HANDOFF_ORDER, StageOutput, StageCounts
from reelcare.plans.films.nested import (
    NESTED_ORDER,
    NESTED_TABLES,
    UNPARSEABLE_CELLS_TABLE,
    last_nested_rows,
    read_nested,
    fail_on_unparseable,
    unreadable_cells,
)
from reelcare.plans.films.rules import (
    CATALOG_COLUMNS,
    DEFAULT_RULES,
    TEXT_COLUMNS,
    CatalogRules,
)
from reelcare.plans.films.scraped import (
    PAGE_GAPS_TABLE,
    SCRAPED_ORDER,
    page_gaps,
    read_quarterly_tables,
    read_scraped,
    scraped_rows,
    title_genre_lookup,
)
from reelcare.sources.csv import csv_writer
from reelcare.sources.releases import Release, publish_table
from reelcare.sources.tables import fingerprint_inputs
from reelcare.workspace import (
    materialize,
    materialize_all,
    resolve_output_folder,
    run_together,
    create_local_dataframe,
)

logger = logging.getLogger(__name__)

SNAPSHOT = "catalog_snapshot"
_STAGES = (
    "films_flat",
    "films_nested",
    "film_credits",
    "merged",
    "film_pages",
    "final",
)


class OrderedRows(NamedTuple):
    """Catalog rows and the additional columns that define their sort order."""

    rows: DataFrame
    order: Sequence[str]

    def numbered(self) -> DataFrame:
        """Return a consecutive ``row_pos`` index followed by the catalog columns."""
        return with_row_index(self.rows, self.order).select("row_pos", *CATALOG_COLUMNS)


def normalize_empty_text(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching a round trip through a stage's CSV output."""
    return map_columns(rows, TEXT_COLUMNS, empty_to_null)


def is_complete_row() -> Column:
    """Return a predicate that is true when all catalog columns are non-null."""
    return all_true(map(F.isnotnull, CATALOG_COLUMNS))


def merge_film_sources(flat: OrderedRows, nested: DataFrame) -> OrderedRows:
    """Append the nested rows to the flat rows and keep the last row per title."""
    order_cols = ["file_rank", *flat.order, *NESTED_ORDER]
    combined = union_in_order([flat.rows, nested], "file_rank")
    return OrderedRows(
        last_per_group(combined, ["movie_title"], order_cols), order_cols
    )


def merge_pages(
    scraped: DataFrame, merged: OrderedRows, page_order: Sequence[str] = SCRAPED_ORDER
) -> OrderedRows:
    """Append the merged rows to the scraped rows and keep the last complete row per title."""
    pages = scraped.select(*CATALOG_COLUMNS, F.struct(*page_order).alias("page_order"))
    order_cols = ["source_rank", "page_order", *merged.order]
    complete = union_in_order([pages, merged.rows], "source_rank").filter(
        is_complete_row()
    )
    return OrderedRows(
        last_per_group(complete, ["movie_title"], order_cols), order_cols
    )


def build_merged_rows(
    spark: SparkSession, data_dir: str, rules: CatalogRules
) -> OrderedRows:
    """Build the merged stage's output as a single query plan, without intermediate files."""
    flat = OrderedRows(
        normalize_empty_text(flat_rows(read_flat(spark, data_dir), rules)), FLAT_ORDER
    )
    merged = merge_film_sources(
        flat, last_nested_rows(*read_nested(spark, data_dir, rules), rules)
    )
    return OrderedRows(normalize_empty_text(merged.rows), merged.order)


def build_final_rows(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> OrderedRows:
    """Build the final catalog as a single query plan, for jobs that do not need its files."""
    return merge_pages(
        read_scraped(spark, data_dir, rules), build_merged_rows(spark, data_dir, rules)
    )


def winning_source() -> Column:
    """Return the source of a ``build_final_rows`` row: 'flat', 'nested' or 'scraped'."""
    return recode("file_rank", {0: "flat", 1: "nested"}, "scraped")


class CatalogBuild:
    """A single pipeline run that reads each source at most once.

    Each source is materialized on first use. Per-step row counts are collected while the sources
    are materialized and the stage outputs are written, and logged at the end of each stage.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str, rules: CatalogRules
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._folder = folder
        self._rules = rules
        self._counts: StageCounts = {}

    @cached_property
    def origin(self) -> str:
        """A fingerprint of all sources and the rules."""
        return self._fingerprint(
            "films_flat", *NESTED_TABLES, "film_pages", "film_lookups"
        )

    @cached_property
    def flat(self) -> DataFrame:
        """Catalog rows from the flat file."""
        counts = RowCounts()
        films = read_flat(self._spark, self._data_dir)
        films = counts.watch_filters(films, flat_filters(self._rules))
        return self._store("films_flat", flat_rows(films, self._rules), counts)

    @cached_property
    def parsed(self) -> list[DataFrame]:
        """Parsed films and credits from the nested files."""
        counts = RowCounts()
        parsed = materialize_all(
            *read_nested(self._spark, self._data_dir, self._rules, counts)
        )
        self._report("films_nested", counts)
        return parsed

    @cached_property
    def nested(self) -> DataFrame:
        """Nested film rows, each joined to its last valid credits row."""
        fail_on_unparseable(unreadable_cells(*self.parsed), self._folder, self._rules)
        counts = RowCounts()
        rows = last_nested_rows(*self.parsed, self._rules)
        return self._store("film_credits", counts.watch(rows, joined=True), counts)

    @cached_property
    def scraped(self) -> DataFrame:
        """Catalog rows from the scraped pages, including incomplete rows."""
        counts = RowCounts()
        genres = title_genre_lookup(self._spark, self._data_dir, self._rules)
        rows = scraped_rows(self._page_tables, genres)
        rows = counts.watch(rows, read=True, complete=is_complete_row())
        return self._store("film_pages", rows, counts)

    def hand_off_flat(self) -> DataFrame:
        """Write and commit the flat stage's output, and return its indexed rows."""
        stage_output = self._flat_handoff
        stage_output.write(catalog := OrderedRows(self.flat, FLAT_ORDER).numbered())
        stage_output.seal({stage: self._counts[stage] for stage in _STAGES[:1]})
        return catalog

    def merge(self) -> OrderedRows:
        """Append the nested rows to the flat stage's output and keep the last row per title."""

        def load_or_build_flat() -> OrderedRows:
            if not self._flat_handoff.is_complete():
                self.hand_off_flat()
            return self._take_over(self._flat_handoff)

        return merge_film_sources(
            *run_together(self._spark, load_or_build_flat, lambda: self.nested)
        )

    def hand_off_merged(self, catalog: DataFrame) -> None:
        """Write and commit the sorted result of ``merge`` as the merged stage's output."""
        counts = RowCounts()
        is_complete_on_read = is_complete_row() & ~F.lit("").isin(
            *map(F.col, TEXT_COLUMNS)
        )
        self._merged_handoff.write(
            counts.watch(catalog, titles=True, complete=is_complete_on_read)
        )
        self._report("merged", counts)
        self._merged_handoff.attach(
            UNPARSEABLE_CELLS_TABLE, unreadable_cells(*self.parsed)
        )
        self._merged_handoff.seal({stage: self._counts[stage] for stage in _STAGES[:4]})

    def add_to(self, release: Release) -> DataFrame:
        """Run pending stages, add the five tables to the release, and return the snapshot."""

        def load_or_build_merged() -> OrderedRows:
            if not self._merged_handoff.is_complete():
                rows, order_cols = self.merge()
                self.hand_off_merged(rows.orderBy(*order_cols).select(*CATALOG_COLUMNS))
            return self._take_over(self._merged_handoff)

        spark, counts = self._spark, RowCounts()
        catalog = merge_pages(
            *run_together(spark, lambda: self.scraped, load_or_build_merged)
        ).numbered()
        csv_rows = catalog.drop("row_pos")
        snapshot, *_ = run_together(
            spark,
            lambda: release.add(SNAPSHOT, counts.watch(catalog, titles=True)),
            lambda: csv_writer(csv_rows).save(
                release.new_path("catalog", csv_rows.schema)
            ),
            lambda: release.add(
                UNPARSEABLE_CELLS_TABLE,
                self._merged_handoff.attached(UNPARSEABLE_CELLS_TABLE),
            ),
            lambda: release.add(PAGE_GAPS_TABLE, page_gaps(self._page_tables)),
        )
        complete_count = sum(
            self._counts[stage]["complete"] for stage in ("merged", "film_pages")
        )
        self._report("final", counts, complete=complete_count)
        step_counts = [
            (stage, step_no, *step)
            for stage in _STAGES
            for step_no, step in enumerate(self._counts[stage].items())
        ]
        schema = "stage string, step_no int, step_name string, rows_left long"
        release.add(
            "catalog_row_counts", create_local_dataframe(spark, step_counts, schema)
        )
        return snapshot

    @cached_property
    def _page_tables(self) -> DataFrame:
        return materialize(
            read_quarterly_tables(self._spark, self._data_dir, self._rules)
        )

    @cached_property
    def _flat_handoff(self) -> StageOutput:
        fingerprint = self._fingerprint("films_flat")
        return StageOutput(
            self._spark, f"{self._folder}/catalog_flat", fingerprint, indexed=True
        )

    @cached_property
    def _merged_handoff(self) -> StageOutput:
        fingerprint = self._fingerprint("films_flat", *NESTED_TABLES)
        return StageOutput(self._spark, f"{self._folder}/catalog_merged", fingerprint)

    def _fingerprint(self, *tables: str) -> str:
        return fingerprint_inputs(self._spark, self._data_dir, tables, self._rules)

    def _take_over(self, stage_output: StageOutput) -> OrderedRows:
        self._counts.update(stage_output.counts())
        return OrderedRows(stage_output.read(), [HANDOFF_ORDER])

    def _store(self, stage: str, rows: DataFrame, counts: RowCounts) -> DataFrame:
        materialized = materialize(rows)
        self._report(stage, counts)
        return materialized

    def _report(self, stage: str, counts: RowCounts, **earlier: int) -> None:
        self._counts[stage] = earlier | counts.result()
        logger.info("rows left after each step of %s: %s", stage, self._counts[stage])


def film_catalog_flat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Convert the flat film file to the seven-column catalog and write it as an indexed CSV."""
    return CatalogBuild(
        spark, data_dir, resolve_output_folder(spark, output_dir), rules
    ).hand_off_flat()


def film_catalog_merged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Append the nested films to the stored flat catalog and keep the last row per title."""
    folder = resolve_output_folder(spark, output_dir)
    build = CatalogBuild(spark, data_dir, folder, rules)
    build.hand_off_merged(catalog := build.merge().numbered())
    publish_table(unreadable_cells(*build.parsed), folder, UNPARSEABLE_CELLS_TABLE)
    return catalog


def film_catalog_final(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Build and publish the catalog from all three sources, with one complete row per title.

    Rerunning an interrupted job with the same folders resumes from the last completed stage.
    """
    folder = resolve_output_folder(spark, output_dir)
    build = CatalogBuild(spark, data_dir, folder, rules)
    with Release(spark, folder, build.origin) as release:
        return build.add_to(release)
