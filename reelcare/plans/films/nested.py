"""Build catalog rows from the nested metadata and credits files.

Both sides are reduced to a few extracted names before the join, so the long serialized lists are
parsed once and never shuffled by the join.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.literals import extract_record_values, records
from reelcare.functions.names import (
    edit_names,
    join_names,
    label_matches,
    names_where,
    nth_name,
)
from reelcare.functions.parsing import parse_iso_date, parse_numeric_id, nan_to_null
from reelcare.functions.rules import all_true, matching_labels
from reelcare.operators.joins import product_join, skew_join
from reelcare.operators.mapping import compute_once, map_columns
from reelcare.operators.observing import RowCounts
from reelcare.operators.ranking import last_per_group
from reelcare.operators.stacking import union_by_name
from reelcare.plans.films.rules import (
    ABSENT,
    ACTOR_COLUMNS,
    CATALOG_COLUMNS,
    DEFAULT_RULES,
    PEOPLE_COLUMNS,
    CatalogRules,
)
from reelcare.sources.releases import publish_table
from reelcare.sources.tables import read_table
from reelcare.workspace import materialize_all, resolve_output_folder

logger = logging.getLogger(__name__)

UNPARSEABLE_CELLS_TABLE = "unreadable_cells"
NESTED_TABLES = ("films_nested", "film_credits")
NESTED_ORDER = ("film_row", "credit_row")
_METADATA_COLUMNS = (
    "row_no",
    "film_id",
    "title",
    "original_language",
    "release_date",
    "runtime",
    "genres",
    "production_countries",
)


class UnreadableInputError(ValueError):
    """Raised in strict mode when a list or an ID cannot be parsed."""


def release_year() -> Column:
    """Return the release year, or null if the release date is missing or invalid."""
    return F.year(parse_iso_date("release_date"))


def viewer_rating() -> Column:
    """Return the average vote, or null for films without votes, which the source rates as 0."""
    return F.when(F.expr("vote_count > 0"), nan_to_null("vote_average"))


def genre_set() -> Column:
    """Return the sorted, distinct genre names, or null if the genre list is unparseable."""
    return F.sort_array(
        F.array_distinct(F.array_compact(extract_record_values("genres", "name")))
    )


def director_names() -> Column:
    """Return the director names of a credits row, or null if the crew list is unparseable."""
    return names_where(records("crew_list", "name", "job"), "job", "Director")


def country_label(rules: CatalogRules = DEFAULT_RULES) -> Column:
    """Return the label for the configured country, or null if the country list is unparseable."""
    countries = extract_record_values("production_countries", "name")
    target = rules.production_country
    return label_matches(countries, target, rules.country_label, rules.no_country_label)


def nested_filters(rules: CatalogRules) -> dict[str, Column]:
    """Return the predicates that a metadata row must satisfy, keyed by filter name."""
    return {
        "language": F.col("original_language") == rules.language,
        "year": release_year() > rules.after_year,
        "runtime": (F.col("runtime") >= rules.nested_min_minutes) & ~F.isnan("runtime"),
        "country": country_label(rules) == rules.country_label,
        "title": F.col("title") != "",
    }


def parse_films(
    metadata: DataFrame,
    rules: CatalogRules = DEFAULT_RULES,
    row_counts: RowCounts | None = None,
) -> DataFrame:
    """Parse title, year and genres for rows that pass all filters on scalar columns.

    ``is_domestic`` holds the country filter result, or null if the country list is unparseable.
    ``usable`` flags rows eligible for the catalog, and ``unreadable`` lists the columns that failed
    to parse. ``row_counts`` records the number of rows remaining after each filter.
    """
    filters = nested_filters(rules)
    is_domestic = filters.pop("country")
    has_title = filters.pop("title")
    if row_counts:
        metadata = row_counts.watch_filters(metadata, filters)
    parsed = compute_once(
        metadata.filter(all_true(filters.values())),
        film_key=parse_numeric_id("film_id"),
        genre_names=edit_names(
            extract_record_values("genres", "name"),
            rules.dropped_genres,
            rules.genre_renames,
        ),
        is_domestic=is_domestic,
    )
    if row_counts:
        domestic_col = F.col("is_domestic")
        parsed = row_counts.watch(
            parsed, country=domestic_col, title=domestic_col & has_title
        )
    parse_errors = {
        "film_id": F.isnull("film_key"),
        "genres": F.isnull("genre_names"),
        "production_countries": F.isnull("is_domestic"),
    }
    return (
        parsed.filter(has_title)
        .select(
            F.expr("row_no AS film_row"),
            "film_key",
            F.expr("title AS movie_title"),
            join_names("genre_names", ABSENT).alias("genres"),
            release_year().alias("title_year"),
            matching_labels(parse_errors).alias("unreadable"),
            "is_domestic",
            F.expr("is_domestic AND film_key IS NOT NULL AS usable"),
        )
        .withColumn("usable", F.expr("usable AND genres IS NOT NULL"))
    )


def parse_credits(credits: DataFrame) -> DataFrame:
    """Parse each row's directors and first three actors, flagging rows as in ``parse_films``."""
    parsed = compute_once(
        credits,
        film_key=parse_numeric_id("film_id"),
        actors=extract_record_values("cast_list", "name"),
        directors=director_names(),
    )
    parse_errors = {
        "film_id": F.isnull("film_key"),
        "cast_list": F.isnull("actors"),
        "crew_list": F.isnull("directors"),
    }
    return parsed.select(
        F.expr("row_no AS credit_row"),
        "film_key",
        join_names("directors", ABSENT).alias("director_name"),
        *(
            nth_name("actors", i, ABSENT).alias(name)
            for i, name in enumerate(ACTOR_COLUMNS)
        ),
        matching_labels(parse_errors).alias("unreadable"),
    ).withColumn("usable", all_true(map(F.isnotnull, ["film_key", *PEOPLE_COLUMNS])))


def read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested metadata columns required by the catalog."""
    return read_table(spark, data_dir, "films_nested", _METADATA_COLUMNS, spread=True)


def read_nested(
    spark: SparkSession,
    data_dir: str,
    rules: CatalogRules = DEFAULT_RULES,
    row_counts: RowCounts | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read and parse the films and credits in ``data_dir``."""
    credits = read_table(spark, data_dir, "film_credits", spread=True)
    return parse_films(
        read_metadata(spark, data_dir), rules, row_counts
    ), parse_credits(credits)


def select_usable_rows(
    parsed: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Filter parsed films or credits to usable rows and lowercase the configured columns."""
    lowercase_columns = [
        name for name in rules.nested_lowercase if name in parsed.columns
    ]
    usable_rows = parsed.filter("usable").drop("usable", "is_domestic", "unreadable")
    return map_columns(usable_rows, lowercase_columns, F.lower)


def nested_rows(
    films: DataFrame, credits: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Join materialized parsed films and credits on film ID, with one catalog row per match."""
    joined = product_join(
        select_usable_rows(films, rules), select_usable_rows(credits, rules), "film_key"
    )
    return joined.select(*NESTED_ORDER, *CATALOG_COLUMNS)


def last_nested_rows(
    films: DataFrame, credits: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``nested_rows``, but join each film only to its last usable credits row.

    A merge can only keep that row, and deduplicating first avoids join fan-out when an ID is
    duplicated in both files.
    """
    last_credits = last_per_group(
        credits.filter("usable"), ["film_key"], ["credit_row"]
    )
    joined = skew_join(
        select_usable_rows(films, rules),
        select_usable_rows(last_credits, rules),
        ["film_key"],
    )
    return joined.select(*NESTED_ORDER, *CATALOG_COLUMNS)


def weighted_nested_rows(
    films: DataFrame, credits: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``nested_rows``, but omit actors and count duplicate credits in ``copies``."""
    by_director = select_usable_rows(credits, rules).groupBy(
        "film_key", "director_name"
    )
    counts = by_director.agg(
        F.expr("min(credit_row) AS credit_row"), F.expr("count(*) AS copies")
    )
    return skew_join(select_usable_rows(films, rules), counts, ["film_key"])


def unreadable_cells(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Return ``source_table``, ``row_no`` and ``column_name`` for each unparseable list or ID."""
    column = "explode(unreadable) AS column_name"
    return union_by_name(
        [
            films.selectExpr(
                "'films_nested' AS source_table", "film_row AS row_no", column
            ),
            credits.selectExpr(
                "'film_credits' AS source_table", "credit_row AS row_no", column
            ),
        ]
    )


def fail_on_unparseable(cells: DataFrame, folder: str, rules: CatalogRules) -> None:
    """In strict mode, publish only ``unreadable_cells`` and raise if any cell is unparseable."""
    if rules.strict and (error := cells.first()):
        publish_table(cells, folder, UNPARSEABLE_CELLS_TABLE)
        raise UnreadableInputError(
            f"{error.column_name} of {error.source_table} row {error.row_no} cannot be read;"
            f" the table {UNPARSEABLE_CELLS_TABLE} of {folder} lists all such cells"
        )


def film_catalog_nested(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Filter the nested metadata, join its credits and extract genres, actors and directors.

    Film-credit pairs with an unparseable list or a missing required name are dropped.
    Unparseable lists and IDs are reported in ``unreadable_cells``, and the row count after each
    filter is logged.
    """
    row_counts = RowCounts()
    folder = resolve_output_folder(spark, output_dir)
    films, credits = materialize_all(*read_nested(spark, data_dir, rules, row_counts))
    logger.info("rows left after each step of films_nested: %s", row_counts.result())
    fail_on_unparseable(cells := unreadable_cells(films, credits), folder, rules)
    publish_table(cells, folder, UNPARSEABLE_CELLS_TABLE)
    return nested_rows(films, credits, rules)


def film_country_labels(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the country label that the catalog filters on for every nested row.

    A country listed twice produces a repeated label, so the row fails that filter.
    """
    columns = ["row_no", "production_countries"]
    films = read_table(spark, data_dir, "films_nested", columns, spread=True)
    return films.select("row_no", country_label(rules).alias("country_label"))


def film_unreadable_cells(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Report the unparseable lists and IDs that exclude a film or its credits from the catalog.

    Covers only films that no filter rejects, and their credits. Unparseable IDs in credits rows
    are always reported, because those rows cannot be matched to a film.
    """
    films, credits = materialize_all(*read_nested(spark, data_dir, rules))
    films = films.filter("is_domestic IS NOT FALSE")
    credits = credits.filter("size(unreadable) > 0")
    matched = skew_join(
        credits, films.select("film_key").distinct(), ["film_key"], "left_semi"
    )
    null_key_rows = credits.filter("film_key IS NULL").withColumn(
        "unreadable", F.lit(["film_id"])
    )
    return unreadable_cells(films, union_by_name([matched, null_key_rows]))
