"""Tests for parallel CSV reads and malformed record handling. All files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from reelcare.plans.loading import load_csv
from reelcare.sources.csv import read_csv
from reelcare.sources.csv_records import Dialect, MalformedCsvError, read_records
from reelcare.sources.releases import Published
from reelcare.sources.tables import read_table
from tests.support import executed_plan, rows, count_scanned_rows, count_shuffled_rows

FILMS_SCHEMA = {"id": "bigint", "title": "string", "year": "int"}
MALFORMED_CSV = 'id,title,year\n1,"Me, Myself",1999\n2,Me, Myself,2000\n3,"Two\nLines"\n4,Odd,soon\n5,,\n'


def make_session_with_split_size(spark, split_bytes, batch_rows=10_000):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    return session


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(150, 10_000), (900, 2), (10**6, 7)]
)
def test_matches_stdlib_csv_reader_for_any_split_size(
    spark, tmp_path, split_bytes, batch_rows
):
    rng, expected = random.Random(split_bytes), []

    def make_field():
        if rng.random() < 0.4:
            return rng.choice(["", "plain", '12" single', 'a""b"'])
        parts = [
            "a",
            ",",
            '""',
            "\n",
            "\n\n",
            "\r\n",
            "é",
            "line\n" * rng.choice([1, 1, 1, 70]),
        ]
        return f'"{"".join(rng.choices(parts, k=rng.randint(0, 4)))}"'

    for name, line_end in (("a", "\n"), ("b", "\r\n"), ("c", "\n")):
        records = [
            rng.choice([f"{make_field()},{make_field()}"] * 9 + [""]) for _ in range(40)
        ]
        text = line_end.join(["x,y", *records]) + line_end * (name == "a")
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
        expected += filter(None, list(csv.reader(io.StringIO(text, newline="")))[1:])
    (tmp_path / "only header.csv").write_text("x,y\n")
    session = make_session_with_split_size(spark, split_bytes, batch_rows)
    df = read_csv(
        session, str(tmp_path), {"x": "string", "y": "string"}, missing=[], order="at"
    )
    assert rows(df, "at", "x", "y") == [
        (index, *record) for index, record in enumerate(expected)
    ]


@pytest.mark.parametrize("dialect", [Dialect(";", "\r"), Dialect("\t"), Dialect("|")])
def test_round_trips_custom_delimiters_and_line_endings(spark, tmp_path, dialect):
    rng = random.Random(1)
    parts = ["a", ",", ";", "\t", "|", '"', "\n", "\r", "\r\n", " ", "é"]
    values = ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(180)]
    expected = list(zip(range(90), values[::2], values[1::2]))
    with open(tmp_path / "in.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(
            file, delimiter=dialect.delimiter, lineterminator=dialect.line_end
        )
        writer.writerows(["xy", *(record[1:] for record in expected)])
    options = {"missing": [], "order": "at", "dialect": dialect}
    df = read_csv(
        make_session_with_split_size(spark, 150),
        str(tmp_path),
        dict.fromkeys("xy", "string"),
        **options,
    )
    assert rows(df, "at", "x", "y") == expected


@pytest.mark.parametrize(
    "settings", [{"delimiter": '"'}, {"delimiter": ", "}, {"line_end": ""}]
)
def test_rejects_unsupported_dialect(settings):
    with pytest.raises(ValueError, match="must be one of"):
        Dialect(**settings)


def test_preserves_windows_1252_typographic_characters(spark, tmp_path):
    title = "“Café” – 5 €, d’Œuvre…"
    (tmp_path / "in.csv").write_bytes(
        f"id;title;year\r\n1;{title};2\r\n".encode("cp1252")
    )
    df = read_csv(
        spark,
        str(tmp_path),
        FILMS_SCHEMA,
        encoding="windows-1252",
        dialect=Dialect(";"),
    )
    assert rows(df) == [(1, title, 2)]


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(45, 10_000), (250, 3), (10**6, 5)]
)
def test_oversized_multiline_record_is_not_reassembled_for_any_split_size(
    spark, tmp_path, split_bytes, batch_rows
):
    rng = random.Random(3)
    dialect = Dialect(longest_record=61)
    # Including its line ending, the record with 28 embedded newlines is exactly at the size limit.
    choices = [
        "1,a",
        "2," + "b" * 90,
        *('3,"' + "c\n" * line_count + '"' for line_count in (1, 28, 29, 50)),
    ]
    input_records = [choices[-1], *choices, *rng.choices(choices, k=8), choices[-1]]
    (tmp_path / "in.csv").write_text("\n".join(["x,y", *input_records]))
    expected = []
    for record in input_records:
        is_oversized = record in choices[-2:]
        expected += [
            (raw, is_oversized)
            for raw in (record.split("\n") if is_oversized else [record])
        ]

    session = make_session_with_split_size(spark, split_bytes, batch_rows)
    result = read_records(session, str(tmp_path), dialect=dialect, keep_unclosed=True)
    combined_df = result.rows.selectExpr("*", "false").union(
        result.unclosed.selectExpr("*", "true")
    )
    assert rows(combined_df.drop("file")) == [
        (index, *record) for index, record in enumerate(expected)
    ]
    with pytest.raises(MalformedCsvError, match="record 0 of .* quote within 61 bytes"):
        read_records(session, str(tmp_path), dialect=dialect)


def test_reads_multiline_file_in_parallel_with_minimal_shuffle(spark, tmp_path):
    lines = "".join(f'{number},"one\ntwo\nthree"\n' for number in range(20_000))
    (tmp_path / "in.csv").write_text(f"id,title\n{lines}")
    session = make_session_with_split_size(spark, 50_000)
    actual = []

    def read_and_collect():
        df = read_csv(session, f"{tmp_path}/in.csv", {"id": "bigint"}, order="at")
        # Simulate the change in split size that executor loss would cause.
        session.conf.set("spark.sql.files.maxPartitionBytes", 7_777)
        actual.extend(rows(df.select("at", "id", F.spark_partition_id())))

    assert 0 < count_shuffled_rows(session, read_and_collect) < 30
    assert [row[:2] for row in actual] == [(n, n) for n in range(20_000)]
    assert len({row[2] for row in actual}) >= 8


def test_reopening_table_does_not_rescan_csv(spark, tmp_path):
    (tmp_path / "patient_bmi.csv").write_text("patient_id,bmi_band\n1,a\n")
    read_table(spark, str(tmp_path), "patient_bmi")
    assert (
        count_scanned_rows(
            spark, lambda: read_table(spark, str(tmp_path), "patient_bmi")
        )
        == 0
    )


def test_small_table_can_be_broadcast(spark, tmp_path):
    (tmp_path / "patient_bmi.csv").write_text("patient_id,bmi_band\n1,a\n")
    patients_df = spark.range(10**9).selectExpr("string(id) AS patient_id")
    joined_df = patients_df.join(
        read_table(spark, str(tmp_path), "patient_bmi"), "patient_id"
    )
    assert "SortMergeJoin" not in executed_plan(joined_df)


def test_preserves_columns_with_duplicate_names(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,a,\n1,2,3\n")
    assert read_csv(spark, str(tmp_path)).first().asDict() == {
        "a": 1,
        "_c1": 2,
        "_c2": 3,
    }


def test_reads_gzip_compressed_file(spark, tmp_path):
    (tmp_path / "in.csv.gz").write_bytes(gzip.compress(b'id,title,year\n1,"a\nb",2\n'))
    assert rows(read_csv(spark, str(tmp_path), FILMS_SCHEMA)) == [(1, "a\nb", 2)]


@pytest.mark.parametrize(
    ("record", "count"), [("2,Me, Myself,2000", 4), ("2,Short", 2)]
)
def test_wrong_field_count_raises_even_when_record_is_filtered_out(
    spark, tmp_path, record, count
):
    (tmp_path / "in.csv").write_text(f"id,title,year\n1,A,1999\n{record}\n")
    df = read_csv(spark, str(tmp_path), {"id": "bigint"}, strict=False)
    with pytest.raises(
        Exception, match=f"record 1 of .*in.csv has {count} fields instead of 3"
    ):
        df.filter("id = 1").count()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('id,title,year\n1,A,2\n2,"cut off', "record 1 of .* never closes its quote"),
        ('id,"ti\ntle",year\n', "does not end on its first line"),
        ("", "has no header line"),
        ("id,title,year\r1,A,2\r2,B,3\r", "do not end in line feeds"),
    ],
)
def test_rejects_unparseable_file(spark, tmp_path, text, complaint):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(MalformedCsvError, match=complaint):
        read_csv(spark, f"{tmp_path}/in.csv", FILMS_SCHEMA)


def test_load_pads_short_records_and_quarantines_other_malformed_records(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text(MALFORMED_CSV)
    loaded_df = load_csv(
        spark, f"{tmp_path}/in.csv", "films", f"{tmp_path}/out", schema=FILMS_SCHEMA
    )
    expected = [
        (0, 3, "ok", 1, "Me, Myself", 1999),
        (1, 4, "surplus", 2, None, None),
        (2, 2, "short", 3, "Two\nLines", None),
        (3, 3, "unfit", 4, "Odd", None),
        (4, 3, "ok", 5, None, None),
    ]
    assert rows(loaded_df) == expected
    published = Published(spark, f"{tmp_path}/out")
    file_uri = f"file:{tmp_path}/in.csv"
    assert rows(published.read("films")) == expected[::2]
    assert rows(published.read("films_quarantine")) == [
        (file_uri, 1, "2,Me, Myself,2000", 4, "surplus", None),
        (file_uri, 3, "4,Odd,soon", 3, "unfit", None),
    ]
    expected_counts = dict(ok=2, short=1, surplus=1, unfit=1, undecodable=0, unclosed=0)
    assert dict(rows(published.read("films_verdicts"))) == expected_counts


@pytest.mark.parametrize("split_bytes", [40, 10**6])
def test_unclosed_quote_quarantines_only_trailing_lines(spark, tmp_path, split_bytes):
    unclosed_lines = [
        '2,"stray,2',
        "",
        *(f"{number},Lost,2" for number in range(3, 30)),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "\n".join(["id,title,year", '1,"A\nB",2', *unclosed_lines])
    )
    (tmp_path / "in/b.csv").write_text('id,title,year\n30,Next,2\n31,"cut')
    session = make_session_with_split_size(spark, split_bytes, batch_rows=3)
    load_csv(session, f"{tmp_path}/in", "films", f"{tmp_path}/out", schema=FILMS_SCHEMA)
    published = Published(spark, f"{tmp_path}/out")
    assert rows(published.read("films"), "record_no", "title") == [
        (0, "A\nB"),
        (30, "Next"),
    ]
    assert rows(published.read("films_quarantine"), "record_no", "raw", "verdict") == [
        (*line, "unclosed") for line in [*enumerate(unclosed_lines, 1), (31, '31,"cut')]
    ]


def test_undecodable_bytes_are_not_silently_replaced(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes("id,year,title\r\n1,2,Plain\r\n2,3,Café\r\n".encode("latin-1"))
    with pytest.raises(Exception, match="record 1 of .*in.csv is not utf-8"):
        read_csv(spark, str(path), FILMS_SCHEMA).count()
    load_csv(spark, str(path), "films", f"{tmp_path}/out", schema=FILMS_SCHEMA)
    quarantine_df = Published(spark, f"{tmp_path}/out").read("films_quarantine")
    assert rows(quarantine_df, "verdict", "raw", "raw_bytes") == [
        ("undecodable", "2,3,Caf\ufffd", b"2,3,Caf\xe9")
    ]
    decoded_df = read_csv(spark, str(path), FILMS_SCHEMA, encoding="iso-8859-1")
    assert rows(decoded_df) == [(1, "Plain", 2), (2, "Café", 3)]


def test_strict_load_reports_first_malformed_record_and_publishes_nothing(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text(MALFORMED_CSV)
    with pytest.raises(
        MalformedCsvError, match="record 1 of .* 4 fields: '2,Me, Myself,2000'"
    ):
        load_csv(
            spark, f"{tmp_path}/in.csv", "films", f"{tmp_path}/out", True, FILMS_SCHEMA
        )
    assert not (tmp_path / "out").exists()


def test_header_only_file_loads_as_empty_table(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,title,year")
    assert (
        rows(
            load_csv(
                spark, f"{tmp_path}/in.csv", "films", strict=True, schema=FILMS_SCHEMA
            )
        )
        == []
    )
