"""Tests for catalog row counts, lineage, extension and lookups. All films are synthetic."""

from __future__ import annotations

import logging

import pytest

from reelcare.definitions import build_duckdb_sql
from reelcare.plans.films import catalog, extension
from reelcare.plans.films.catalog import SNAPSHOT, CatalogBuild, film_catalog_final
from reelcare.plans.films.extension import NEIGHBOURS, film_catalog_extension
from reelcare.plans.films.lineage import film_catalog_lineage
from reelcare.plans.films.lookup import catalog_lookup, store_index
from reelcare.plans.films.nested import film_catalog_nested, film_country_labels
from reelcare.plans.films.rules import DEFAULT_RULES, CatalogRules
from reelcare.sources.releases import Published
from reelcare.sources.sorted_table import FileLayout
from reelcare.workspace import materialize
from tests.odd_rows import US
from tests.support import (
    Stopped,
    assert_matches_sql,
    executed_plan,
    query,
    rows,
    count_scanned_rows,
    count_shuffled_rows,
    stopping_at,
    write_table,
    write_tables,
)
from tests.test_film_jobs import SOURCES, make_credit, flat, names, nested


def test_catalog_row_counts_match_standalone_reports(
    spark, sample_dir, tmp_path, monkeypatch, caplog
):
    def count_rows(name, predicate="true"):
        return query(
            sample_dir,
            f"SELECT count(*) FROM ({build_duckdb_sql(name)}) WHERE {predicate}",
        )[0][0]

    with caplog.at_level(logging.INFO, "reelcare"):
        with stopping_at(monkeypatch, catalog, "merge_pages"), pytest.raises(Stopped):
            film_catalog_final(spark, sample_dir, str(tmp_path))
    assert "rows left after each step of films_nested: {'read':" in caplog.text

    film_catalog_final(spark, sample_dir, str(tmp_path))
    counts_df = Published(spark, str(tmp_path)).read("catalog_row_counts")
    filter_counts = sorted(
        row[:4] for row in query(sample_dir, build_duckdb_sql("film_filter_attrition"))
    )
    joined_count_sql = f"SELECT count(DISTINCT film_row) FROM ({build_duckdb_sql('film_catalog_nested')})"
    complete_scraped_count = count_rows(
        "film_catalog_scraped", "COLUMNS(*) IS NOT NULL"
    )
    complete_merged_count = count_rows(
        "film_catalog_merged", "COLUMNS(*)::VARCHAR <> ''"
    )
    assert rows(counts_df) == [
        ("film_credits", 0, "joined", *query(sample_dir, joined_count_sql)[0]),
        ("film_pages", 0, "read", count_rows("film_catalog_scraped")),
        ("film_pages", 1, "complete", complete_scraped_count),
        *filter_counts,
        ("final", 0, "complete", complete_scraped_count + complete_merged_count),
        ("final", 1, "titles", count_rows("film_catalog_final")),
        ("merged", 0, "titles", count_rows("film_catalog_merged")),
        ("merged", 1, "complete", complete_merged_count),
    ]


def test_data_quality_reports_match_published_catalog(spark, tmp_path, monkeypatch):
    def count_published_rows():
        published = Published(spark, output_dir)
        return [
            published.read(n).count()
            for n in (SNAPSHOT, "unreadable_cells", "page_gaps")
        ]

    output_dir = f"{tmp_path}/out"
    page = {"page_id": 1, "url": "list", "list_year": 2019, "html": ""}
    film_catalog_final(
        spark, write_tables(tmp_path / "sound", films_flat=[flat(1, "A")]), output_dir
    )
    malformed_films = [nested(1, "Cut", genres="[")]
    malformed_dir = write_tables(
        tmp_path / "faulty", films_nested=malformed_films, film_pages=[page]
    )
    with stopping_at(monkeypatch, catalog, "merge_pages"), pytest.raises(Stopped):
        film_catalog_final(spark, malformed_dir, output_dir)
    assert count_published_rows() == [1, 0, 0]
    with stopping_at(monkeypatch, catalog, "read_nested"):
        film_catalog_final(spark, malformed_dir, output_dir)
    assert count_published_rows() == [0, 1, 4]


def test_row_counting_scans_source_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, films_flat=[flat(n, "A", duration=float(n)) for n in range(99)]
    )
    build = CatalogBuild(spark, data_dir, f"{tmp_path}/out", DEFAULT_RULES)
    assert count_scanned_rows(spark, lambda: build.flat) == 99


def test_lineage_records_one_outcome_per_source_row(spark, tmp_path):
    sources = SOURCES | {
        "films_flat": [
            flat(1, "Everywhere"),
            flat(2, "Old", title_year=1950.0),
            flat(3, "x"),
        ],
        "films_nested": [
            nested(1, "Everywhere"),
            nested(2, None, production_countries="["),
            nested(3, "Uncredited", film_id="3"),
            nested(4, "Cut", genres="["),
            nested(5, ""),
        ],
    }
    sources["films_flat"][2]["movie_title"] = "x"
    lineage_df = film_catalog_lineage(
        spark, write_tables(tmp_path, **sources), f"{tmp_path}/out"
    )
    assert rows(lineage_df) == [
        ("film_pages", "1/3/0", "replaced", 2),
        ("film_pages", "1/3/1", "published", 0),
        ("film_pages", "1/3/2", "published", 1),
        ("film_pages", "1/3/3", "incomplete", None),
        ("film_pages", "1/3/4", "incomplete", None),
        ("film_pages", "2/3/0", "replaced", 1),
        ("films_flat", "1", "replaced", 2),
        ("films_flat", "2", "year", None),
        ("films_flat", "3", "incomplete", None),
        ("films_nested", "1", "published", 2),
        ("films_nested", "2", "country", None),
        ("films_nested", "3", "no_credits", None),
        ("films_nested", "4", "unusable", None),
        ("films_nested", "5", "title", None),
    ]
    published = Published(spark, f"{tmp_path}/out")
    assert published.number == 1 and rows(published.read("catalog_lineage")) == rows(
        lineage_df
    )


def test_extension_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def make_film(row_no, title, year, director):
        return flat(
            row_no, title, title_year=year, director_name=director, actor_1_name=None
        )

    def assert_published_matches_sql(**sql_params):
        published = Published(spark, output_dir)
        for table, definition in (
            (SNAPSHOT, "film_catalog_final"),
            (NEIGHBOURS, "similar_films_all"),
        ):
            assert_matches_sql(
                published.read(table),
                data_dir,
                build_duckdb_sql(definition, **sql_params),
            )
        return published.number

    films = [
        *(make_film(1, "Remade", 2000.0, "A"), make_film(2, "Left Alone", 2001.0, "A")),
        *(make_film(3, "Remade", 1916.0, "B"), make_film(4, "Joined", 1990.0, "B")),
        *(
            make_film(5, "Untouched", 1990.0, "C"),
            make_film(6, "Also Untouched", 1990.0, "C"),
        ),
        make_film(7, "Too Early", 1915.5, "C"),
    ]
    data_dir = write_tables(tmp_path, films_flat=films)
    output_dir = f"{tmp_path}/out"
    with stopping_at(monkeypatch, extension, "run_together", after=True), pytest.raises(
        Stopped
    ):
        film_catalog_extension(spark, data_dir, output_dir)
    assert_published_matches_sql()
    for _ in range(2):
        changes_df = film_catalog_extension(spark, data_dir, output_dir)
        assert rows(
            changes_df, "movie_title", "change_kind", "old_title", "new_title"
        ) == [
            ("joined", "insert", None, "remade"),
            ("left alone", "delete", "remade", None),
            ("remade", "update", "left alone", "joined"),
        ]
        assert assert_published_matches_sql(year_limit="extended_year_limit") == 2


def test_country_filter_uses_country_label(spark, tmp_path):
    country_lists = [
        names(US),
        names(US, None, US),
        "[]",
        names(US.lower(), "France"),
        "[{",
        None,
    ]
    films = [
        nested(i, "A", production_countries=text)
        for i, text in enumerate(country_lists)
    ]
    data_dir = write_tables(tmp_path, films_nested=films, film_credits=[make_credit(1)])
    labels = [label for _, label in rows(film_country_labels(spark, data_dir))]
    assert labels == ["USA", "USA USA", " ", " ", None, None]
    rules = CatalogRules(
        production_country="France", country_label="FR", no_country_label="-"
    )
    assert rows(film_country_labels(spark, data_dir, rules))[2:4] == [
        (2, "-"),
        (3, "FR"),
    ]
    assert rows(film_catalog_nested(spark, data_dir, rules=rules), "film_row") == [(3,)]


def test_lookup_avoids_exchange_and_prunes_row_groups(spark, tmp_path):
    films_df = spark.range(50_000).selectExpr(
        "id AS row_pos",
        "concat('film ', id * 7919 % 25000) AS movie_title",
        "concat('drama g', id % 500, ' g', id % 500) AS genres",
    )
    index = store_index(
        materialize(films_df), str(tmp_path), layout=FileLayout(2000, 100)
    )
    lookups = {
        "row_pos BETWEEN 31234 AND 31236": index.at(31_234, 3),
        "movie_title = 'film 777'": index.titled("film 777"),
        "genres LIKE '% g7'": index.in_genre("g7"),
        "false": index.titled("zzz"),
    }
    for condition, result_df in lookups.items():
        assert (
            count_scanned_rows(spark, result_df.collect) <= 300
            and len(result_df.inputFiles()) <= 2
        )
        assert rows(result_df) == rows(films_df.filter(condition))
        assert "Exchange" not in executed_plan(result_df)
    assert index.in_genre("drama").count() == 50_000


def test_stored_index_is_reused_until_flat_file_changes(spark, tmp_path):
    def run_lookup():
        return rows(
            catalog_lookup(spark, data_dir, 0, "b", "war", output_dir=f"{tmp_path}/out")
        )

    data_dir = write_tables(tmp_path, films_flat=[flat(1, "A")])
    assert len(run_lookup()) == 2 and count_shuffled_rows(spark, run_lookup) == 0
    write_table(tmp_path / "films_flat.parquet", "films_flat", [flat(1, "B")])
    assert len(run_lookup()) == 3
