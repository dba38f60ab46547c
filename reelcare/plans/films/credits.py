"""Extract and analyse cast and crew from the credits file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.literals import (
    is_record_list,
    parse_literal_document,
    extract_record_values,
    records,
)
from reelcare.functions.parsing import parse_numeric_id
from reelcare.operators.mapping import compute_once
from reelcare.operators.ranking import last_per_group
from reelcare.plans.films.nested import director_names, release_year, viewer_rating
from reelcare.sources.releases import Release
from reelcare.sources.tables import read_table, replace_table
from reelcare.workspace import materialize, resolve_output_folder, run_together


def latest_per_film(df: DataFrame, **columns: Column) -> DataFrame:
    """Return ``film_key`` and the given columns from the last row for each valid film id."""
    rows = df.select(
        "row_no",
        parse_numeric_id("film_id").alias("film_key"),
        *(column.alias(name) for name, column in columns.items()),
    )
    latest = last_per_group(
        rows.filter("film_key IS NOT NULL"), ["film_key"], ["row_no"]
    )
    return latest.drop("row_no")


def cast_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct ``film_id``, ``actor_name`` pairs from the full cast of every credits row."""
    credits = read_table(spark, data_dir, "film_credits", spread=True)
    actor = F.explode(extract_record_values("cast_list", "name")).alias("actor_name")
    return credits.select("film_id", actor).dropna().distinct()


def convert_literals_to_json(
    df: DataFrame, column: str, output_dir: str | None = None
) -> DataFrame:
    """Convert literals with arbitrary keys and nesting to a JSON ``document`` per ``row_no``.

    Unparseable rows have ``readable`` set to false and null parsed fields. Their raw text is
    written to ``unreadable_literals``.
    """
    literals = df.select("row_no", F.col(column).alias("text"))
    converted = materialize(
        compute_once(literals, parsed=parse_literal_document("text")).selectExpr(
            "row_no",
            "isnotnull(parsed) AS readable",
            "parsed.*",
            "nvl2(parsed, NULL, text) text",
        )
    )
    unparseable = converted.filter("NOT readable").select("row_no", "text")
    replace_table(
        unparseable,
        resolve_output_folder(df.sparkSession, output_dir),
        "unreadable_literals",
    )
    return converted.drop("text")


def film_credit_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the cast and crew lists into the ``credit_members`` table, one row per entry.

    Unparseable lists produce no rows and are quarantined unchanged in ``unreadable_credit_lists``.
    """
    credit_lists = read_table(spark, data_dir, "film_credits", spread=True).selectExpr(
        "row_no",
        "film_id",
        "stack(2, 'cast', cast_list, 'crew', crew_list) AS (list_kind, text)",
    )
    people = records("text", "name", "character", "job", "credited")
    members = credit_lists.select(
        "*", F.posexplode(people).alias("list_pos", "person")
    ).selectExpr(
        "row_no",
        "list_kind",
        "list_pos",
        "film_id",
        "person.name AS person_name",
        "person.character AS character_name",
        "person.job",
        "try_cast(person.credited AS boolean) AS credited",
    )
    unparseable = credit_lists.filter(F.isnotnull("text") & ~is_record_list("text"))
    with Release(spark, resolve_output_folder(spark, output_dir)) as release:
        published_members, _ = run_together(
            spark,
            lambda: release.add("credit_members", members),
            lambda: release.add("unreadable_credit_lists", unparseable),
        )
    return published_members


def director_actor_pairs(
    spark: SparkSession, data_dir: str, min_films: int = 2
) -> DataFrame:
    """Find recurring director-actor pairs, with their film count, year range and mean rating."""
    credits = latest_per_film(
        read_table(spark, data_dir, "film_credits", spread=True),
        directors=director_names(),
        actors=extract_record_values("cast_list", "name"),
    )
    metadata = latest_per_film(
        read_table(spark, data_dir, "films_nested"),
        year=release_year(),
        rating=viewer_rating(),
    )
    return (
        credits.join(metadata, "film_key", "left")
        .selectExpr("*", "explode(array_distinct(directors)) AS director_name")
        .selectExpr("*", "explode(array_distinct(actors)) AS actor_name")
        .filter("director_name <> actor_name")
        .groupBy("director_name", "actor_name")
        .agg(
            F.expr("count(*) AS film_count"),
            F.expr("min(year) AS first_year"),
            F.expr("max(year) AS last_year"),
            F.expr("avg(rating) AS mean_rating"),
        )
        .filter(f"film_count >= {min_films}")
    )
