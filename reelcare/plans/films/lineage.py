"""Row-level lineage for a catalog build: which rows were published and why others were dropped."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import first_match
from reelcare.operators.joins import skew_join
from reelcare.operators.mapping import compute_once
from reelcare.operators.stacking import union_by_name
from reelcare.plans.films.catalog import (
    CatalogBuild,
    OrderedRows,
    normalize_empty_text,
    is_complete_row,
    merge_film_sources,
    merge_pages,
)
from reelcare.plans.films.flat import FLAT_ORDER, flat_filters, read_flat
from reelcare.plans.films.nested import nested_filters, read_metadata
from reelcare.plans.films.rules import DEFAULT_RULES, CatalogRules
from reelcare.sources.releases import Release
from reelcare.workspace import materialize, resolve_output_folder

_SOURCE_COLUMNS = ("source_table", "source_row")


def film_catalog_lineage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the catalog and record the outcome of every source row.

    For a dropped row, ``fate`` is the name of the first filter it failed, or 'no_credits',
    'unusable' (an unparseable list or name), 'incomplete' (a null in the final stage) or 'replaced'
    (superseded by a later row with the same title). For published and replaced rows,
    ``catalog_pos`` is the title's position in the catalog. The ``catalog_lineage`` table is
    published in the same release as the catalog.
    """
    folder = resolve_output_folder(spark, output_dir)
    build = CatalogBuild(spark, data_dir, folder, rules)
    with Release(spark, folder, build.origin) as release:
        catalog = build.add_to(release)
        outcomes = [
            _find_rejected_rows(
                read_flat(spark, data_dir), "films_flat", flat_filters(rules)
            ),
            _find_dropped_nested_rows(read_metadata(spark, data_dir), build, rules),
            _trace_merge_outcomes(build, catalog),
        ]
        return release.add("catalog_lineage", union_by_name(outcomes))


def _lineage_columns(table: str, id_col: str) -> list[Column]:
    return [
        F.lit(table).alias(_SOURCE_COLUMNS[0]),
        F.col(id_col).cast("string").alias(_SOURCE_COLUMNS[1]),
    ]


def _page_row_id(prefix: str = "") -> Column:
    return F.concat_ws(
        "/", *(prefix + name for name in ("page_id", "table_idx", "row_idx"))
    )


def _with_first_failed_filter(
    df: DataFrame, filters: Mapping[str, Column]
) -> DataFrame:
    failed_filter = first_match(
        [(~predicate.eqNullSafe(True), name) for name, predicate in filters.items()]
    )
    return compute_once(df, fate=failed_filter)


def _find_rejected_rows(
    df: DataFrame, table: str, filters: Mapping[str, Column]
) -> DataFrame:
    rejected = _with_first_failed_filter(df, filters).filter("fate IS NOT NULL")
    return rejected.select(*_lineage_columns(table, "row_no"), "fate")


def _find_dropped_nested_rows(
    metadata: DataFrame, build: CatalogBuild, rules: CatalogRules
) -> DataFrame:
    """Return lineage for nested rows dropped by a filter or by the credits join."""
    films, credits = build.parsed
    credit_keys = credits.selectExpr("film_key", "'unusable' AS fate").distinct()
    unmatched = films.filter("is_domestic").join(build.nested, "film_row", "left_anti")
    unmatched = skew_join(unmatched, credit_keys, ["film_key"], "left").fillna(
        "no_credits", ["fate"]
    )
    rejected = _find_rejected_rows(metadata, "films_nested", nested_filters(rules))
    return rejected.union(
        unmatched.select(*_lineage_columns("films_nested", "film_row"), "fate")
    )


def _trace_merge_outcomes(build: CatalogBuild, catalog: DataFrame) -> DataFrame:
    """Replay both merges with lineage columns, which the stage outputs do not store."""
    flat = normalize_empty_text(build.flat).select(
        "*", *_lineage_columns("films_flat", "row_no")
    )
    nested = build.nested.select("*", *_lineage_columns("films_nested", "film_row"))
    merged, order_cols = merge_film_sources(OrderedRows(flat, FLAT_ORDER), nested)
    merged = materialize(normalize_empty_text(merged))
    final = merge_pages(build.scraped, OrderedRows(merged, order_cols)).rows
    pages = build.scraped.withColumns(
        dict(zip(_SOURCE_COLUMNS, [F.lit("film_pages"), _page_row_id()]))
    )
    published = final.fillna("film_pages", [_SOURCE_COLUMNS[0]]).withColumn(
        _SOURCE_COLUMNS[1], F.coalesce(_SOURCE_COLUMNS[1], _page_row_id("page_order."))
    )
    # Every row defaults to 'replaced'; later entries take precedence.
    rows_by_outcome = {
        "replaced": union_by_name([flat, nested, pages]),
        "incomplete": union_by_name([merged, pages]).filter(~is_complete_row()),
        "published": published,
    }
    ranked = [
        df.select(
            *_SOURCE_COLUMNS,
            F.coalesce("movie_title", F.lit("")).alias("title"),
            F.lit(rank),
        ).toDF(*_SOURCE_COLUMNS, "movie_title", "rank")
        for rank, df in enumerate(rows_by_outcome.values())
    ]
    outcome = F.lit(list(rows_by_outcome))[F.max("rank")].alias("fate")
    outcomes = (
        union_by_name(ranked).groupBy(*_SOURCE_COLUMNS, "movie_title").agg(outcome)
    )
    lineage = skew_join(
        outcomes, catalog.select("movie_title", "row_pos"), ["movie_title"], "left"
    )
    return lineage.selectExpr(
        *_SOURCE_COLUMNS, "fate", "if(fate = 'incomplete', NULL, row_pos) catalog_pos"
    )
