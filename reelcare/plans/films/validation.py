"""Validate the nested metadata and credits before they are joined."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.literals import is_record_list
from reelcare.functions.parsing import parse_iso_date, parse_numeric_id
from reelcare.functions.rules import matching_labels
from reelcare.functions.text import empty_to_null
from reelcare.operators.joins import skew_join
from reelcare.operators.stacking import union_with_labels
from reelcare.plans.films.nested import NESTED_TABLES
from reelcare.sources.releases import Release
from reelcare.sources.tables import read_table
from reelcare.workspace import materialize, resolve_output_folder, run_together


def film_source_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all validation errors in the metadata and credits, and quarantine invalid rows.

    Each table is written once, unchanged except for an added ``faults`` column. Every row goes to
    exactly one of two partitions: ``checked_<table>/verdict=sound`` or
    ``checked_<table>/verdict=quarantine``.
    """
    release = Release(spark, resolve_output_folder(spark, output_dir))
    tables = {
        name: read_table(spark, data_dir, name, spread=True).withColumn(
            "film_key", parse_numeric_id("film_id")
        )
        for name in NESTED_TABLES
    }
    flagged_ids_df = materialize(_find_missing_or_duplicate_ids(tables))

    def validate_and_write(name: str) -> DataFrame:
        ids_df = flagged_ids_df.selectExpr(
            "film_key", "is_unmatched", f"first_in_{name} AS first_row"
        )
        validated_df = (
            skew_join(tables[name], ids_df, ["film_key"], "left")
            .withColumn("faults", matching_labels(_validation_checks(name)))
            .drop(*ids_df.columns)
            .withColumn(
                "verdict", F.expr("if(size(faults) = 0, 'sound', 'quarantine')")
            )
        )
        stored_df = release.add(
            f"checked_{name}", validated_df, partition_by=["verdict"]
        )
        quarantine_df = stored_df.filter("verdict = 'quarantine'")
        return quarantine_df.selectExpr("row_no", "explode(faults) AS fault")

    with release:
        error_dfs = run_together(
            spark, *(partial(validate_and_write, name) for name in NESTED_TABLES)
        )
    return union_with_labels(dict(zip(NESTED_TABLES, error_dfs)), "source_table")


def _find_missing_or_duplicate_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the IDs that do not appear exactly once in each table.

    The result is usually small enough to broadcast, which avoids shuffling the wide rows.
    """
    first_row_exprs = (
        F.expr(f"min(row_no) FILTER (WHERE source_table = '{name}') AS first_in_{name}")
        for name in tables
    )
    unmatched_sql = " OR ".join(f"first_in_{name} IS NULL" for name in tables)
    return (
        union_with_labels(tables, "source_table")
        .groupBy("film_key")
        .agg(F.expr("count(*) AS row_count"), *first_row_exprs)
        .withColumn("is_unmatched", F.expr(unmatched_sql))
        .filter(f"is_unmatched OR row_count > {len(tables)}")
    )


def _validation_checks(table: str) -> dict[str, Column]:
    id_checks = {
        "bad_id": F.isnull("film_key"),
        "repeated_id": F.expr("row_no > first_row"),
        "unmatched_id": F.col("is_unmatched"),
    }
    if table == "film_credits":
        return {
            **id_checks,
            "bad_list": ~(is_record_list("cast_list") & is_record_list("crew_list")),
        }
    return {
        **id_checks,
        "bad_list": ~(
            is_record_list("genres") & is_record_list("production_countries")
        ),
        "no_title": empty_to_null("title").isNull(),
        "bad_date": parse_iso_date("release_date").isNull(),
    }
