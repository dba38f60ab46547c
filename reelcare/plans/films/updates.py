"""Incremental updates to the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.operators.ranking import last_per_group
from reelcare.plans.films.flat import FLAT_ORDER, flat_rows, read_flat
from reelcare.plans.films.nested import (
    NESTED_ORDER,
    NESTED_TABLES,
    last_nested_rows,
    read_nested,
)
from reelcare.plans.films.rules import CATALOG_COLUMNS, DEFAULT_RULES, CatalogRules
from reelcare.sources.keyed_table import KeyedTable
from reelcare.sources.tables import fingerprint_inputs
from reelcare.workspace import materialize, resolve_output_folder


def last_flat_per_title(
    spark: SparkSession, data_dir: str, rules: CatalogRules
) -> DataFrame:
    """Return the last catalog row for each title in the flat source."""
    flat_df = flat_rows(read_flat(spark, data_dir), rules)
    return last_per_group(flat_df, ["movie_title"], FLAT_ORDER).select(*CATALOG_COLUMNS)


def last_nested_per_title(
    spark: SparkSession, data_dir: str, rules: CatalogRules
) -> DataFrame:
    """Return the last catalog row for each title in the nested source."""
    nested_df = last_nested_rows(*read_nested(spark, data_dir, rules), rules)
    return last_per_group(nested_df, ["movie_title"], NESTED_ORDER).select(
        *CATALOG_COLUMNS
    )


def deliver(catalog: KeyedTable, batch_df: DataFrame, batch_label: str) -> DataFrame:
    """Upsert a batch with one row per title and return the catalog with each title's outcome.

    The outcome is 'inserted', 'updated' or 'unchanged' for titles in the batch, and 'kept' for all
    others. The upsert is a no-op if ``batch_label`` has already been applied.
    """
    row_struct = F.struct(*CATALOG_COLUMNS)
    if catalog.exists() and not catalog.has_applied(batch_label):
        batch_df = materialize(batch_df)
        existing_df = catalog.read(batch_df).select(
            "movie_title", row_struct.alias("stored")
        )
        outcome = (
            F.when(F.isnull("stored"), "inserted")
            .when(F.col("stored") == row_struct, "unchanged")
            .otherwise("updated")
        )
        batch_df = batch_df.join(existing_df, "movie_title", "left")
    else:
        outcome = F.lit("inserted")
    audit_columns = [outcome.alias("outcome"), F.lit(batch_label).alias("delivery")]
    catalog.upsert(batch_df.select(*CATALOG_COLUMNS, *audit_columns), batch_label)
    batch_outcome = F.when(
        F.col("delivery") == batch_label, F.col("outcome")
    ).otherwise("kept")
    return catalog.read().select(*CATALOG_COLUMNS, batch_outcome.alias("outcome"))


def film_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the nested films into ``stored_catalog`` by title and report each title's outcome.

    The first run initializes the table from the flat source.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/stored_catalog"
    catalog = KeyedTable(spark, path, ["movie_title"])
    if not catalog.exists():
        initial_df = last_flat_per_title(spark, data_dir, rules).filter(
            "movie_title <> ''"
        )
        deliver(catalog, initial_df, "start")
    batch_label = fingerprint_inputs(spark, data_dir, NESTED_TABLES, rules)
    return deliver(catalog, last_nested_per_title(spark, data_dir, rules), batch_label)
