"""Tests for the film jobs and their output files, using hand-computed expected results.

All films, people and malformed strings are synthetic.
"""

from __future__ import annotations

import csv
import json
import logging
import math
import random
import re
import unicodedata
from dataclasses import replace
from pathlib import Path

import pytest

from reelcare.plans.films import handoff
from reelcare.plans.films.browse import catalog_by_year
from reelcare.plans.films.catalog import (
    film_catalog_final,
    film_catalog_flat,
    film_catalog_merged,
)
from reelcare.plans.films.credits import film_credit_members
from reelcare.plans.films.match_keys import film_user_functions, fold_text
from reelcare.plans.films.nested import (
    UnreadableInputError,
    film_catalog_nested,
    film_unreadable_cells,
)
from reelcare.plans.films.recommend import Weights, recommend, similar_films
from reelcare.plans.films.rules import (
    CATALOG_COLUMNS,
    DEFAULT_RULES,
    TEXT_COLUMNS,
    CatalogRules,
)
from reelcare.plans.films.scraped import film_catalog_scraped
from reelcare.plans.films.updates import (
    deliver,
    film_catalog_upsert,
    last_nested_per_title,
)
from reelcare.plans.films.validation import film_source_validation
from reelcare.sources.keyed_table import KeyedTable
from reelcare.sources.releases import Published
from reelcare.sources.tables import read_table, replace_table
from tests.odd_rows import US
from tests.support import (
    Stopped,
    assert_same_rows,
    make_df,
    query,
    rows,
    count_shuffled_rows,
    stopping_at,
    write_table,
    write_tables,
)


def names(*values, **extra_fields):
    return repr([{"name": value, **extra_fields} for value in values])


def flat(row_no, title, **overrides):
    film = {
        "row_no": row_no,
        "movie_title": title and f"{title}\xa0",
        "director_name": "Flat Director",
        "actor_1_name": "Ann",
        "actor_2_name": " ",
        "actor_3_name": None,
        "genres": "Drama|War",
        "country": "USA",
        "title_year": 1971.0,
        "duration": 74.0,
    }
    return {**film, **overrides}


def nested(row_no, title, **overrides):
    film = {
        "row_no": row_no,
        "film_id": "1",
        "title": title,
        "original_language": "en",
        "release_date": "2001-02-03",
        "runtime": 84.0,
        "genres": names("Drama", "TV Movie", "Science Fiction"),
        "production_countries": names("France", US),
    }
    return {**film, **overrides}


def make_credit(row_no, **overrides):
    crew = [("Di", "Director"), ("Cy", "Assistant Director"), ("Ed", "Director")]
    row = {
        "row_no": row_no,
        "film_id": "001",
        "cast_list": names("Ann", "Bo Li"),
        "crew_list": repr([{"name": name, "job": job} for name, job in crew]),
    }
    return {**row, **overrides}


def make_page(page_id, year, *titles):
    credit_text = "Pat (director); Wes (screenplay); Ann, Max"
    html_rows = "".join(
        f"<tr><td>{title}</td><td>{credit_text}</td></tr>" for title in titles
    )
    table = f"<table><tr><th>Title</th><th>Cast and crew</th></tr>{html_rows}</table>"
    return {
        "page_id": page_id,
        "url": "",
        "list_year": year,
        "html": "<table></table>" * 3 + table,
    }


def make_lookup(title, *genres):
    body = json.dumps({"genres": [{"name": genre} for genre in genres]})
    return {"search_title": title, "hit_rank": 1, "movie_id": 1, "body": body}


SOURCES = {
    "films_flat": [
        flat(9, "Everywhere"),
        flat(5, 'Flat, "And" Page'),
        flat(7, "nan"),
        flat(8, ""),
    ],
    "films_nested": [nested(1, "Everywhere")],
    "film_credits": [make_credit(1)],
    "film_pages": [
        make_page(
            1,
            2020,
            "Everywhere",
            'Flat, "And" Page',
            "Page Only",
            "No Genres",
            "No Hit",
        ),
        make_page(2, 2019, "Page Only"),
    ],
    "film_lookups": [
        make_lookup("Everywhere", "War"),
        make_lookup('Flat, "And" Page', "War"),
        make_lookup("Page Only", "TV Movie"),
        make_lookup("No Genres"),
    ],
}
FLAT_VALUES = ("flat director", "ann", " ", "unknown", "drama war", 1971)
EXPECTED_PUBLISHED_ROWS = [
    (0, "page only", "pat", "ann", "max", " ", "", 2020),
    (1, 'flat, "and" page', *FLAT_VALUES),
    (2, "nan", *FLAT_VALUES),
    (3, "unknow", *FLAT_VALUES),
    (4, "everywhere", "di ed", "ann", "bo li", " ", "drama sci-fi", 2001),
]


@pytest.fixture
def sources(tmp_path):
    return write_tables(tmp_path / "in", **SOURCES)


def read_csv_rows(directory):
    """Return the header and data rows of a directory's CSV files, in filename order."""
    tables = []
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(newline="") as file:
            tables.append(list(csv.reader(file)))
    return tables[0][0], [row for table in tables for row in table[1:]]


def test_flat_catalog_filters_rows_and_normalizes_titles(spark, tmp_path):
    films = [
        flat(1, "Early", title_year=1970.0),
        flat(2, "Short", duration=73.0),
        flat(3, "Undated", title_year=float("nan")),
        flat(4, "Lower", country="usa"),
        flat(6, "İZ ΟΔΟΣ", country="UK", title_year=2009.7),
        flat(5, None, movie_title="Red Gear"),
    ]
    result = film_catalog_flat(
        spark, write_tables(tmp_path, films_flat=films), f"{tmp_path}/out"
    )
    expected = [(0, "red gea", 1971), (1, "İZ ΟΔΟΣ".lower(), 2009)]
    assert rows(result, "row_pos", "movie_title", "title_year") == expected
    header, csv_rows = read_csv_rows(tmp_path / "out/catalog_flat")
    assert header == ["", *CATALOG_COLUMNS]
    assert [row[:2] for row in csv_rows] == [
        [str(pos), title] for pos, title, _ in expected
    ]


def test_csv_sources_preserve_row_order(spark, tmp_path):
    tables = {
        "films_flat": [
            flat(0, "Zebra"),
            flat(0, "Twice"),
            flat(0, "Twice", director_name="Last"),
        ],
        "films_nested": [nested(0, "Two\nLines"), nested(0, "Aardvark")],
        "film_credits": [make_credit(0)],
    }
    for name, records in tables.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(
                file, list(records[0])[:0:-1], extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(records)
    merged_df = film_catalog_merged(spark, str(tmp_path))
    assert rows(merged_df, "row_pos", "movie_title", "director_name") == [
        (0, "zebra", "flat director"),
        (1, "twice", "last"),
        (2, "two\nlines", "di ed"),
        (3, "aardvark", "di ed"),
    ]


def test_nested_catalog_fans_out_on_duplicate_keys_and_reports_parse_errors(
    spark, tmp_path
):
    films = [
        nested(1, "A"),
        nested(2, "B"),
        nested(3, "Twice", production_countries=names(US, US)),
    ]
    films += [nested(4, "Cut", genres="[{'name'"), nested(5, "Junk", film_id="x1")]
    credits = [
        make_credit(1),
        make_credit(2),
        make_credit(3, cast_list=names(None)),
        make_credit(4, crew_list=None),
    ]
    data_dir = write_tables(tmp_path, films_nested=films, film_credits=credits)
    rules = CatalogRules(genre_renames={}, nested_lowercase=["movie_title"])
    result = film_catalog_nested(spark, data_dir, f"{tmp_path}/out", rules)
    assert rows(result, "film_row", "credit_row", "actor_2_name", "genres") == [
        (film, credit, "Bo Li", "Drama Science Fiction")
        for film in (1, 2)
        for credit in (1, 2)
    ]
    with pytest.raises(UnreadableInputError):
        film_catalog_nested(
            spark, data_dir, f"{tmp_path}/out", replace(rules, strict=True)
        )
    assert rows(Published(spark, f"{tmp_path}/out").read("unreadable_cells")) == [
        ("film_credits", 4, "crew_list"),
        ("films_nested", 4, "genres"),
        ("films_nested", 5, "film_id"),
    ]


def test_reports_only_unparseable_cells_that_could_affect_output(spark, tmp_path):
    films = [
        nested(1, "Admitted"),
        nested(
            2, "Foreign", film_id="2", production_countries=names("France"), genres="["
        ),
        nested(3, "Short", film_id="3", runtime=9.0),
        nested(4, "Unknown Country", film_id="4", production_countries="["),
    ]
    ids = ["1", "2", "3", "4", "404", "junk"]
    credits = [
        make_credit(row_no, film_id=key, cast_list="[")
        for row_no, key in enumerate(ids, 1)
    ]
    data_dir = write_tables(tmp_path, films_nested=films, film_credits=credits)
    assert rows(film_unreadable_cells(spark, data_dir)) == [
        ("film_credits", 1, "cast_list"),
        ("film_credits", 4, "cast_list"),
        ("film_credits", 6, "film_id"),
        ("films_nested", 4, "production_countries"),
    ]


def test_table_positions_are_configurable_and_page_gaps_are_reported(
    spark, sources, tmp_path
):
    rules = CatalogRules(table_positions={2019: (2, 3, 4)}, title_years={2019: 2020})
    result = film_catalog_scraped(spark, sources, f"{tmp_path}/out", rules)
    assert rows(result, "page_id", "movie_title", "title_year") == [
        (2, "page only", 2020)
    ]
    gaps = rows(
        Published(spark, f"{tmp_path}/out").read("page_gaps"), "table_idx", "gap"
    )
    assert gaps == [(2, "no_credit_header"), (2, "no_title_header"), (4, "no_table")]


def test_interrupted_build_resumes_from_last_completed_stage(
    spark, sources, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    with stopping_at(
        monkeypatch, handoff, "write_csv", call=2, after=True
    ), pytest.raises(Stopped):
        film_catalog_final(spark, sources, str(output_dir))
    flat_files = set((output_dir / "catalog_flat").iterdir())
    for part_file in (output_dir / "catalog_merged").glob("*.csv"):
        part_file.write_text(",".join(CATALOG_COLUMNS) + "\n")

    assert (
        rows(film_catalog_final(spark, sources, str(output_dir)))
        == EXPECTED_PUBLISHED_ROWS
    )
    assert set((output_dir / "catalog_flat").iterdir()) == flat_files
    published = Published(spark, str(output_dir))
    assert rows(published.read("catalog_snapshot")) == EXPECTED_PUBLISHED_ROWS
    expected_csv = [list(map(str, row[1:])) for row in EXPECTED_PUBLISHED_ROWS]
    assert read_csv_rows(Path(published.path("catalog"))) == (
        list(CATALOG_COLUMNS),
        expected_csv,
    )


def test_changed_inputs_invalidate_intermediate_output(spark, sources, tmp_path):
    film_catalog_flat(spark, sources, f"{tmp_path}/out")
    write_table(tmp_path / "in/films_flat.parquet", "films_flat", [flat(1, "New")])
    merged_df = film_catalog_merged(spark, sources, f"{tmp_path}/out")
    assert rows(merged_df, "row_pos", "movie_title") == [(0, "new"), (1, "everywhere")]
    assert len(read_csv_rows(tmp_path / "out/catalog_flat")[1]) == 1


def test_same_size_edit_in_source_directory_updates_catalog(spark, tmp_path):
    for name in SOURCES.keys() - {"films_flat"}:
        write_table(tmp_path / f"{name}.parquet", name, [])
    (tmp_path / "films_flat.csv").mkdir()
    for year in (1999, 2005):
        film = flat(1, "Edited", title_year=year)
        with open(tmp_path / "films_flat.csv/1.csv", "w", newline="") as file:
            csv.writer(file).writerows([film, film.values()])
        catalog_df = film_catalog_final(spark, str(tmp_path), f"{tmp_path}/out")
        assert rows(catalog_df, "title_year") == [(year,)]


def test_sort_order_is_preserved_across_part_files(shuffling_spark, odd_dir, tmp_path):
    sorted_df = catalog_by_year(shuffling_spark, odd_dir, str(tmp_path))
    assert len(list((tmp_path / "catalog_by_year").glob("*.csv"))) > 1
    assert read_csv_rows(tmp_path / "catalog_by_year")[1] == [
        list(map(str, r)) for r in rows(sorted_df)
    ]


def test_recommendations_from_published_catalog(spark, tmp_path, caplog):
    films = [
        ("seed", "di", "ann", "bo", " ", "war", 2000),
        ("close", "di", "bo", "ann", "unknown", "war war", 2003),
        ("far", "ann", "cy", " ", " ", "drama war", 2000),
        ("unrelated", "bo", "di", " ", "unknown", " ", 2000),
    ]
    schema = ", ".join(f"{name} string" for name in TEXT_COLUMNS) + ", title_year int"
    make_df(spark, schema, films).write.parquet(f"{tmp_path}/unfinished")
    with pytest.raises(FileNotFoundError, match="not a completely published"):
        similar_films(
            spark, str(tmp_path), ["seed"], catalog_path=f"{tmp_path}/unfinished"
        )
    replace_table(make_df(spark, schema, films), str(tmp_path), "snapshot")
    ratings = [
        nested(1, "SEED", vote_average=7.0, vote_count=1),
        nested(2, "Far", vote_average=6.0, vote_count=1),
    ]
    data_dir = write_tables(tmp_path, films_nested=ratings)
    paths = {"catalog_path": f"{tmp_path}/snapshot", "output_dir": f"{tmp_path}/out"}
    with caplog.at_level(logging.WARNING):
        result = similar_films(
            spark, data_dir, ["seed", "absent"], 5, Weights(2, 1, 1), **paths
        )
    assert_same_rows(
        result.collect(), [("seed", 1, "close", 2.25), ("seed", 2, "far", 2.0)]
    )
    assert "not in the catalog: 'absent'" in caplog.text
    assert rows(Published(spark, f"{tmp_path}/out").read("missing_titles")) == [
        ("absent",)
    ]
    similar_films(spark, data_dir, **paths)
    assert rows(Published(spark, f"{tmp_path}/out").read("missing_titles")) == []


@pytest.mark.parametrize("weights", [Weights(), Weights(0.5, 0.02, -0.3)])
def test_recommendations_match_brute_force(shuffling_spark, weights):
    rng, films = random.Random(1), []
    for i in range(400):
        actors = [f"actor:{rng.randrange(150)}" for _ in range(rng.randint(0, 2))]
        genres = [f"genre:{rng.randrange(5)}" for _ in range(rng.randint(0, 3))]
        year, rating = rng.choice([2000, 2001, 2009]), rng.choice([None, 5.0, 6.5])
        films.append((f"film {i}", year, sorted({*actors, *genres}), rating))

    def get_top_matches(title, year, features, rating):
        scores = []
        for other_title, other_year, other_features, other_rating in films:
            if other_title != title and (
                overlap := len({*features} & {*other_features})
            ):
                score = (
                    weights.features
                    * overlap
                    / math.sqrt(len(features) * len(other_features))
                )
                score += weights.year / (1 + abs(year - other_year))
                if rating and other_rating:
                    score += weights.rating / (1 + abs(rating - other_rating))
                scores.append((-round(score, 9), other_title, score))
        return [
            (title, rank, *entry[1:])
            for rank, entry in enumerate(sorted(scores)[:3], 1)
        ]

    schema = "movie_title string, title_year int, features array<string>, rating double"
    catalog_df = make_df(shuffling_spark, schema, films)
    result = recommend(catalog_df, catalog_df, 3, weights)
    assert_same_rows(
        result.collect(), [row for film in films for row in get_top_matches(*film)]
    )


def test_upsert_is_idempotent(spark, sources, tmp_path):
    first_run = rows(film_catalog_upsert(spark, sources, str(tmp_path)))
    assert [row[-1] for row in first_run] == ["updated", "kept", "kept", "kept"]
    target = KeyedTable(spark, f"{tmp_path}/stored_catalog", ["movie_title"])
    rerun = rows(
        deliver(target, last_nested_per_title(spark, sources, DEFAULT_RULES), "resent")
    )
    assert rerun == [(*first_run[0][:-1], "unchanged"), *first_run[1:]]


def test_upsert_does_not_shuffle_target_table(shuffling_spark, tmp_path):
    def make_films(count):
        text_exprs = (f"string(id) AS {name}" for name in TEXT_COLUMNS)
        return shuffling_spark.range(count).selectExpr(
            *text_exprs, f"{count} AS title_year"
        )

    target = KeyedTable(shuffling_spark, str(tmp_path), ["movie_title"])
    deliver(target, make_films(20_000), "start")

    def run_upsert():
        outcome_counts = (
            deliver(target, make_films(50), "next").groupBy("outcome").count()
        )
        assert rows(outcome_counts) == [("kept", 19_950), ("updated", 50)]

    assert count_shuffled_rows(shuffling_spark, run_upsert) < 1000


def test_every_row_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    errors = rows(
        film_source_validation(spark, odd_dir, str(tmp_path)), "source_table", "row_no"
    )
    for name in ("films_nested", "film_credits"):
        source_df = read_table(spark, odd_dir, name)
        validated_df = Published(spark, str(tmp_path)).read(f"checked_{name}")
        assert repr(rows(validated_df, *source_df.columns)) == repr(rows(source_df))
        quarantined = rows(validated_df.filter("verdict = 'quarantine'"), "row_no")
        assert set(quarantined) == {
            (row_no,) for table, row_no in errors if table == name
        }


def test_unparseable_credit_lists_are_quarantined(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, film_credits=[make_credit(4, crew_list="[{'name': 'Di'}, {")]
    )
    members_df = film_credit_members(spark, data_dir, f"{tmp_path}/out")
    assert rows(members_df, "list_kind", "person_name") == [
        ("cast", "Ann"),
        ("cast", "Bo Li"),
    ]
    quarantined_df = Published(spark, f"{tmp_path}/out").read("unreadable_credit_lists")
    assert rows(quarantined_df) == [(4, "001", "crew", "[{'name': 'Di'}, {")]


def test_match_keys_agree_with_python_reference(spark, odd_dir):
    def normalize(text):
        decomposed = unicodedata.normalize("NFKD", text or "")
        unaccented = "".join(
            ch for ch in decomposed if unicodedata.category(ch) != "Mn"
        ).lower()
        return re.sub(" +", " ", unaccented).strip(" ") or None

    expected = []
    films = query(odd_dir, f"SELECT row_no, {', '.join(TEXT_COLUMNS)} FROM films_flat")
    for row_no, *texts, genres in films:
        title, director, *actors = map(normalize, texts)
        genre_count = None if genres is None else genres.count("|") + 1
        match_key = f"{title or 'unknown'}|{director or 'unknown'}"
        expected.append((row_no, title, director, *actors, genre_count, match_key))
    assert_same_rows(film_user_functions(spark, odd_dir).collect(), expected)
    assert fold_text("  Ｃafé\xa0 ﬁN ") == "cafe fin"
