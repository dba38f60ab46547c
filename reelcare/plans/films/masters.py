"""Entity resolution across all three sources, producing one master record per film.

Unlike the published catalog, which keeps one row per title, master records keep remakes separate
and fill missing values from other sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.operators.graph import connected_components
from reelcare.operators.joins import skew_join
from reelcare.operators.mapping import map_columns
from reelcare.operators.ordering import with_group_row_number, with_row_index
from reelcare.operators.stacking import union_in_order
from reelcare.plans.films.flat import FLAT_ORDER, flat_rows, read_flat
from reelcare.plans.films.nested import NESTED_ORDER, nested_rows, read_nested
from reelcare.plans.films.rules import (
    ACTOR_COLUMNS,
    CATALOG_COLUMNS,
    DEFAULT_RULES,
    PEOPLE_COLUMNS,
    PLACEHOLDERS,
    TEXT_COLUMNS,
    UNKNOWN,
    CatalogRules,
)
from reelcare.plans.films.scraped import read_scraped
from reelcare.sources.releases import Release
from reelcare.workspace import materialize, materialize_all, resolve_output_folder

_SOURCES = ["scraped", "flat", "nested"]
_SOURCE_KEYS = ("page_id", "table_idx", "row_idx", *FLAT_ORDER, *NESTED_ORDER)
# ``flat_rows`` drops the last character of every title, including the missing-title placeholder.
_TITLE_PLACEHOLDERS = (*PLACEHOLDERS, UNKNOWN[:-1])


def film_master_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Resolve source rows into master records, keeping remakes separate and filling missing values.

    Rows with the same title match if they are identical, or if they share a person and are at most
    one year apart. Matching is transitive, and later sources take precedence. The job overwrites
    ``film_masters`` and ``film_master_sources``, which maps each source row to its master record.
    """
    rows = _source_rows(spark, data_dir, rules)
    components = (
        connected_components(_assign_match_groups(rows))
        .select("node", "component")
        .distinct()
    )
    rows = materialize(
        map_columns(rows, TEXT_COLUMNS, _placeholder_to_null).join(components, "node")
    )

    def last_non_null(name: str) -> Column:
        return F.expr(
            f"max_by({name}, node) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )

    cast_size = F.size(F.array_compact(F.array(*ACTOR_COLUMNS)))
    films = rows.groupBy("movie_title", "component").agg(
        *map(last_non_null, ("title_year", "director_name", "genres")),
        F.max_by(F.struct(*ACTOR_COLUMNS), F.struct(cast_size, "node")).alias("actors"),
        F.expr("min(node) AS first_row"),
        F.expr("count(*) AS row_count"),
        F.expr("bit_count(bit_or(shiftleft(1, source))) AS source_count"),
    )
    films = with_group_row_number(films, ["movie_title"], ["first_row"])
    films = films.withColumn("version_no", F.expr("int(place)"))

    lineage = skew_join(
        rows, films.select("component", "version_no"), ["component"]
    ).select(
        F.lit(_SOURCES)[F.col("source")].alias("source"),
        *_SOURCE_KEYS,
        "movie_title",
        "version_no",
    )
    masters = films.select(
        *(
            "movie_title",
            "version_no",
            "title_year",
            "director_name",
            "actors.*",
            "genres",
        ),
        *("row_count", "source_count"),
    )
    with Release(spark, resolve_output_folder(spark, output_dir)) as release:
        release.add("film_master_sources", lineage)
        return release.add("film_masters", masters)


def _placeholder_to_null(value: Column) -> Column:
    return F.when(~value.isin(*PLACEHOLDERS), value)


def _source_rows(spark: SparkSession, data_dir: str, rules: CatalogRules) -> DataFrame:
    """Return all catalog rows with a known title, assigning ``node`` ids in source order."""
    sources = [
        read_scraped(spark, data_dir, rules),
        flat_rows(read_flat(spark, data_dir), rules),
        nested_rows(*materialize_all(*read_nested(spark, data_dir, rules)), rules),
    ]
    valid_rows = union_in_order(sources, "source").filter(
        ~F.col("movie_title").isin(*_TITLE_PLACEHOLDERS)
    )
    return with_row_index(materialize(valid_rows), ["source", *_SOURCE_KEYS], "node")


def _assign_match_groups(df: DataFrame) -> DataFrame:
    """Return an edge from each row (``node``) to each of its match keys (``hub``).

    A row gets one exact-duplicate key, plus a (title, year, person) key per person for both its
    release year and the next. Two rows share a key if and only if they match directly, which
    avoids generating row pairs.
    """
    people = F.array_compact(
        F.transform(F.array(*PEOPLE_COLUMNS), _placeholder_to_null)
    )
    people = F.filter(people, lambda _: F.isnotnull("title_year"))

    def build_person_keys(year_offset: int) -> Column:
        year = F.expr(f"string(bigint(title_year) + {year_offset})")
        return F.transform(
            people, lambda name: F.to_json(F.array("movie_title", year, name))
        )

    exact_key = F.array(F.to_json(F.struct(*CATALOG_COLUMNS)))
    return df.select(
        "node",
        F.explode(
            F.concat(exact_key, build_person_keys(0), build_person_keys(1))
        ).alias("hub"),
    )
