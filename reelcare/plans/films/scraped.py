"""Build catalog rows from scraped yearly film list pages and stored genre lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.names import edit_names, extract_json_names
from reelcare.functions.rules import matching_labels, recode
from reelcare.functions.text import item_after
from reelcare.operators.joins import skew_join
from reelcare.operators.mapping import map_columns
from reelcare.operators.ranking import first_per_group, nulls_last
from reelcare.plans.films.rules import (
    ABSENT,
    ACTOR_COLUMNS,
    CATALOG_COLUMNS,
    DEFAULT_RULES,
    TEXT_COLUMNS,
    CatalogRules,
)
from reelcare.sources.html import (
    MAX_COLSPAN,
    extract_page_tables,
    explode_html_tables,
    explode_table_cells,
)
from reelcare.sources.releases import publish_table
from reelcare.sources.tables import read_table, replace_table
from reelcare.workspace import materialize, resolve_output_folder

PAGE_GAPS_TABLE = "page_gaps"
SCRAPED_ORDER = ("title_year", "page_id", "table_idx", "row_idx")

# Credits usually have the format "A (director); B (screenplay); C, D, E".
_DIRECTOR_END = " (director"
_CAST_START = "screenplay); "
_CAST_SEPARATOR = ", "


def title_genres(lookups: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Return the ID and space-separated genres of the top hit for each searched title.

    Genres are null if that hit has none or is unparseable, and empty if it has only dropped genres.
    There is no fallback to lower-ranked hits. Only the top hits' response bodies are parsed.
    """
    top_hits = first_per_group(
        lookups, ["search_title"], ["hit_rank", "movie_id", *nulls_last("body")]
    )
    parsed = top_hits.withColumn("names", extract_json_names("body", "genres"))
    genres = F.array_join(edit_names("names", rules.dropped_genres), " ")
    return parsed.select(
        "search_title", "movie_id", F.when(F.size("names") > 0, genres).alias("genres")
    )


def quarterly_tables(
    pages: DataFrame, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per page and configured table position, even if the table is missing.

    ``title_at`` and ``credit_at`` are column indexes into each element of ``rows``, or -1 if the
    header is missing.
    """
    positions_by_year = {
        year: sorted(set(positions))
        for year, positions in rules.table_positions.items()
    }

    def find_column_index(header: str) -> Column:
        return (F.coalesce(F.array_position("header", header), F.lit(0)) - 1).cast(
            "int"
        )

    return (
        pages.filter(F.col("list_year").isin(*positions_by_year))
        .select(
            "page_id",
            "list_year",
            explode_html_tables("html", recode("list_year", positions_by_year)),
        )
        .select(
            *("page_id", "list_year", "table_idx"),
            recode("list_year", rules.title_years, F.col("list_year")).alias(
                "title_year"
            ),
            F.isnotnull("header").alias("is_present"),
            "invalid_span",
            "rows",
            find_column_index(rules.title_header).alias("title_at"),
            find_column_index(rules.credit_header).alias("credit_at"),
        )
    )


def scraped_rows(tables: DataFrame, genres: DataFrame) -> DataFrame:
    """Build one lowercased catalog row per data row of ``quarterly_tables``, even if incomplete."""
    films = tables.selectExpr("*", "posexplode(rows) AS (row_idx, cells)").selectExpr(
        "page_id",
        "table_idx",
        "row_idx",
        "title_year",
        "get(cells, title_at) AS movie_title",
        "get(cells, credit_at) AS credit",
    )
    people_columns = {"director_name": F.substring_index("credit", _DIRECTOR_END, 1)}
    for position, name in enumerate(ACTOR_COLUMNS):
        people_columns[name] = item_after(
            "credit", _CAST_START, _CAST_SEPARATOR, position, ABSENT
        )
    genre_lookup = genres.selectExpr("search_title AS movie_title", "genres")
    joined = skew_join(
        films.withColumns(people_columns), genre_lookup, ["movie_title"], "left"
    )
    return map_columns(joined, TEXT_COLUMNS, F.lower).select(
        "page_id", "table_idx", "row_idx", *CATALOG_COLUMNS
    )


def page_gaps(tables: DataFrame) -> DataFrame:
    """Report missing tables, missing headers and truncated header spans in ``quarterly_tables``."""
    gap_conditions = {
        "no_table": F.expr("NOT is_present"),
        "no_title_header": F.expr("is_present AND title_at < 0"),
        "no_credit_header": F.expr("is_present AND credit_at < 0"),
        "invalid_header_span": F.col("invalid_span"),
    }
    gap = F.explode(matching_labels(gap_conditions)).alias("gap")
    return tables.select("page_id", "list_year", "table_idx", gap)


def read_quarterly_tables(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Read the stored pages and extract their ``quarterly_tables``."""
    pages = read_table(
        spark, data_dir, "film_pages", ["page_id", "list_year", "html"], spread=True
    )
    return quarterly_tables(pages, rules)


def read_scraped(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Read the stored pages and genre lookups and build their ``scraped_rows``."""
    tables = read_quarterly_tables(spark, data_dir, rules)
    return scraped_rows(tables, title_genre_lookup(spark, data_dir, rules))


def film_page_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    widest_cell: int = MAX_COLSPAN,
) -> DataFrame:
    """Extract all table cells and their headers from the stored pages, with spans expanded.

    Tables with a header cell spanning more than ``widest_cell`` columns are reported in
    ``invalid_header_spans``.
    """
    pages = read_table(spark, data_dir, "film_pages", ["page_id", "html"], spread=True)
    tables = materialize(
        extract_page_tables(pages, widest_cell=widest_cell).drop("parent_idx")
    )
    invalid_spans = tables.filter("invalid_span").select("page_id", "table_idx")
    replace_table(
        invalid_spans, resolve_output_folder(spark, output_dir), "invalid_header_spans"
    )
    return explode_table_cells(tables)


def title_genre_lookup(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """Map each searched title to the genres of its top search hit."""
    return title_genres(read_table(spark, data_dir, "film_lookups"), rules)


def film_page_gaps(
    spark: SparkSession, data_dir: str, rules: CatalogRules = DEFAULT_RULES
) -> DataFrame:
    """List pages missing a quarterly table or one of its headers, so they can be refetched."""
    return page_gaps(read_quarterly_tables(spark, data_dir, rules))


def film_catalog_scraped(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Read the yearly film tables from the stored pages, look up genres and split the credits.

    Pages with a missing table or header are reported in ``page_gaps`` without failing the job.
    """
    tables = materialize(read_quarterly_tables(spark, data_dir, rules))
    publish_table(
        page_gaps(tables), resolve_output_folder(spark, output_dir), PAGE_GAPS_TABLE
    )
    return scraped_rows(tables, title_genre_lookup(spark, data_dir, rules))
