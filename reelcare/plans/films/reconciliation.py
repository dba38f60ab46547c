"""Reconcile the catalog against the legacy output to show what changes for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelcare.operators.stacking import union_in_order
from reelcare.plans.films.catalog import (
    build_final_rows,
    merge_pages,
    build_merged_rows,
)
from reelcare.plans.films.rules import (
    CATALOG_COLUMNS,
    DEFAULT_RULES,
    TEXT_COLUMNS,
    CatalogRules,
)
from reelcare.plans.films.scraped import SCRAPED_ORDER, read_scraped
from reelcare.sources.tables import replace_table
from reelcare.workspace import materialize, resolve_output_folder


class TableBlock(NamedTuple):
    """Table positions on one year's list pages, and the title year assigned to their films."""

    list_year: int
    positions: Sequence[int]
    title_year: int


# The legacy process did not lowercase the second actor, and its genre rename never matched.
LEGACY_RULES = CatalogRules(
    genre_renames={" Science Fiction": "Sci-Fi"},
    nested_lowercase=[name for name in TEXT_COLUMNS if name != "actor_2_name"],
)
# It also read only half of the 2019 and 2020 tables, and assigned the 2019 films to 2020.
LEGACY_BLOCKS = (
    TableBlock(2018, (2, 3, 4, 5), 2018),
    TableBlock(2020, (3, 6), 2020),
    TableBlock(2019, (5, 6), 2020),
)

_OUTCOMES = {
    "equal_titles": "old = new",
    "changed_titles": "old <> new",
    "added_titles": "old IS NULL",
    "removed_titles": "new IS NULL",
}


def film_catalog_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_blocks: Sequence[TableBlock] = LEGACY_BLOCKS,
    old_rules: CatalogRules = LEGACY_RULES,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a cell-level diff between the catalog and one built with older rules.

    Later entries in ``old_blocks`` take precedence. Neither catalog is published; the only table
    written is ``reconciliation_summary``, with counts of equal, changed, added and removed titles.
    """

    def read_block(
        list_year: int, positions: Sequence[int], title_year: int
    ) -> DataFrame:
        overrides = {
            "table_positions": {list_year: positions},
            "title_years": {list_year: title_year},
        }
        return read_scraped(spark, data_dir, replace(old_rules, **overrides))

    scraped = union_in_order([read_block(*block) for block in old_blocks], "block")
    old = merge_pages(
        scraped,
        build_merged_rows(spark, data_dir, old_rules),
        ["block", *SCRAPED_ORDER],
    )
    value_columns = [name for name in CATALOG_COLUMNS if name != "movie_title"]
    struct_expr = f"struct({', '.join(value_columns)})"
    new = build_final_rows(spark, data_dir, rules).rows.selectExpr(
        "movie_title", f"{struct_expr} AS new"
    )
    joined = materialize(
        old.rows.selectExpr("movie_title", f"{struct_expr} AS old").join(
            new, "movie_title", "full"
        )
    )
    summary = joined.selectExpr(
        *(f"count_if({predicate}) AS {name}" for name, predicate in _OUTCOMES.items())
    )
    replace_table(
        summary, resolve_output_folder(spark, output_dir), "reconciliation_summary"
    )
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in value_columns
    )
    return joined.selectExpr(
        "movie_title",
        f"stack({len(value_columns)}, {stack_args}) AS (column_name, old_value, new_value)",
    ).filter("old_value IS DISTINCT FROM new_value")
