"""Tests for repairing CSV fields split by unquoted delimiters. All test data is synthetic."""

from __future__ import annotations

import random

import pytest

from reelcare.cli import main
from reelcare.plans.loading import load_csv
from reelcare.sources.csv_mending import repair_surplus_fields
from reelcare.sources.csv_records import Dialect, read_records
from reelcare.sources.releases import Published
from reelcare.sources.tables import read_table
from tests.support import (
    checking_stored_plans,
    executed_plan,
    rows,
    count_shuffled_rows,
)

FILMS_SCHEMA = {
    "id": "bigint",
    "title": "string",
    "language": "string",
    "year": "int",
    "plot": "string",
}
WORDS = ["tin", "kite", "über", "long", "winter", '12"']


def make_film_rows(count, first_id=1000):
    rng = random.Random(first_id)

    def make_text(max_words):
        return " ".join(["The", *rng.choices(WORDS, k=rng.randint(2, max_words))])

    return [
        [first_id + n, make_text(4), "en", 1990 + n % 30, make_text(9)]
        for n in range(count)
    ]


def write(directory, records, header=FILMS_SCHEMA, delimiter=","):
    """Write the records to a CSV file without quoting and return its path."""
    lines = (delimiter.join(map(str, record)) for record in [header, *records])
    (directory / "in.csv").write_text("\n".join(lines), encoding="utf-8")
    return f"{directory}/in.csv"


@pytest.mark.parametrize("delimiter", [",", "|"])
def test_detects_and_repairs_split_column(spark, tmp_path, delimiter):
    valid_rows = make_film_rows(400)
    malformed_rows = make_film_rows(40, 2000)
    for film in malformed_rows:
        col_idx = 1 if film[0] % 2 else 4
        film[col_idx] = film[col_idx].replace(
            " ", delimiter + " ", 1 + film[0] % 3 // 2
        )
    path = write(tmp_path, valid_rows + malformed_rows, delimiter=delimiter)
    options = {"schema": FILMS_SCHEMA, "dialect": Dialect(delimiter), "mend": True}
    with checking_stored_plans(spark):
        load_csv(spark, path, "films", f"{tmp_path}/out", **options)
    published = Published(spark, f"{tmp_path}/out")
    assert rows(published.read("films"), *FILMS_SCHEMA, "verdict", "mended_column") == [
        *((*film, "ok", None) for film in valid_rows),
        *(
            (*film, "mended", "title" if film[0] % 2 else "plot")
            for film in malformed_rows
        ),
    ]
    assert rows(published.read("films_quarantine")) == []
    status_counts = dict(
        rows(published.read("films_verdicts").filter("record_count > 0"))
    )
    assert status_counts == {"ok": 400, "mended": 40}


def test_repairs_only_unambiguous_records(spark, tmp_path):
    malformed_rows = [
        [2000, "The tin, kite", "en", 1999, '"The 12"" long,\nwinter"'],
        [2001, "The tin, kite", "en", 1999, "The long, winter"],
        [2002, "The tin, kite", "en", "soon", "The long winter"],
        [2003, "The tin kite", "en", "soon", "The long winter"],
        [2004, "The tin, kite", "en", 1999, "???"],
        [2005, "The tin kite", "en", 1999, "The long winter,"],
    ]
    path = write(tmp_path, make_film_rows(400) + malformed_rows)
    loaded_df = load_csv(
        spark, path, "films", f"{tmp_path}/out", schema=FILMS_SCHEMA, mend=True
    )
    assert rows(
        loaded_df.filter("id >= 2000"), "id", "verdict", "field_count", "title", "plot"
    ) == [
        (2000, "mended", 6, "The tin, kite", 'The 12" long,\nwinter'),
        (2001, "surplus", 7, None, None),
        (2002, "surplus", 6, None, None),
        (2003, "unfit", 5, "The tin kite", "The long winter"),
        (2004, "surplus", 6, None, None),
        (2005, "surplus", 6, None, None),
    ]
    quarantine_df = Published(spark, f"{tmp_path}/out").read("films_quarantine")
    assert rows(quarantine_df, "raw") == [
        (",".join(map(str, film)),) for film in malformed_rows[1:]
    ]


@pytest.mark.parametrize(
    "sound", [[], [["abc", "def"], ["abcdefgh", "ijklmnop"]] * 200]
)
def test_skips_repair_when_columns_are_indistinguishable(spark, tmp_path, sound):
    records = read_records(
        spark, write(tmp_path, [*sound, ["one", "two", "six"]], "ab")
    )
    assert rows(repair_surplus_fields(records.rows, records)) == []


def test_csv_repaired_via_cli_is_readable_downstream(spark, tmp_path):
    sheet_rows = [
        (name, "PLAN", "OPT-IN")
        for name in ["North Star Group"] * 50 + ["Oak; Elm and Ash"]
    ]
    path = write(tmp_path, sheet_rows, ["Plan name", "relation", "opt_in"], ";")
    options = ["--output", f"{tmp_path}/out", "--delimiter", "semicolon", "--mend"]
    main(["load", "opt_in_sheet", path, *options])
    assert rows(read_table(spark, f"{tmp_path}/out", "opt_in_sheet")) == sheet_rows


def test_repair_is_noop_for_valid_input(spark, tmp_path):
    loaded_df = load_csv(
        spark,
        write(tmp_path, make_film_rows(2)),
        "films",
        schema=FILMS_SCHEMA,
        mend=True,
    )
    assert rows(loaded_df, "verdict", "mended_column") == [("ok", None)] * 2


def test_repair_shuffles_only_counts_and_avoids_python_udfs(spark, tmp_path):
    malformed_row = [9000, "The tin, kite", "en", 1999, "The long winter"]
    records = read_records(
        spark, write(tmp_path, make_film_rows(6000) + [malformed_row] * 3000)
    )
    repaired_dfs = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: repaired_dfs.append(repair_surplus_fields(records.rows, records)),
        )
        < 50
    )
    assert len(repaired_dfs[0].collect()) == 3000
    assert not any(
        node in executed_plan(repaired_dfs[0])
        for node in ("Arrow", "Python", "Shuffle")
    )
