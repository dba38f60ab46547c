"""Tests for file and table I/O. All names and malformed inputs are synthetic."""

from __future__ import annotations

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelcare.plans.films.scraped import film_page_tables
from reelcare.sources import files
from reelcare.sources.csv import read_csv, write_csv
from reelcare.sources.html import extract_page_tables, explode_table_cells
from reelcare.sources.keyed_table import TOMBSTONE, KeyedTable
from reelcare.sources.schemas import MissingColumnsError
from reelcare.sources.tables import read_table, replace_table
from reelcare.workspace import ScratchFolder, shared_folder
from tests.plain_tables import reference_cells
from tests.support import (
    Stopped,
    assert_same_rows,
    executed_plan,
    make_df,
    sort_rows,
    query,
    rows,
    count_scanned_rows,
    count_shuffled_rows,
    stopping_at,
    write_tables,
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é",
        "🎬",
    ]
    tokens += ["\uffff", "\ufffe", "1"]
    values = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(2000)]
    values += [None, "007", 'long "field",\n' * 50_000]
    input_rows = list(zip(values, range(len(values)), reversed(values)))
    write_csv(
        make_df(spark, "a string, n int, b string", input_rows), str(tmp_path / "out")
    )
    df = read_csv(
        spark, str(tmp_path / "out"), {"a": "string", "n": "int", "b": "string"}
    )
    assert rows(df) == sort_rows(input_rows)


def test_csv_index_has_an_empty_header(spark, tmp_path):
    df = make_df(spark, "title string, at bigint", [(" ", 0), ("", 1)]).coalesce(1)
    write_csv(df, str(tmp_path / "out"), index="at")
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert list(csv.reader(part_file.read_text().splitlines())) == [
        ["", "title"],
        ["0", " "],
        ["1", ""],
    ]


def test_csv_handles_null_markers_and_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(
        '\ufeffn,extra,"title"\r\nNaN,x,"N/A"\r\n1.5,x,NA \r\n,x,null\r\n'.encode()
    )
    df = read_csv(spark, str(path), {"title": "string", "n": "double"})
    assert rows(df) == [(None, None), (None, None), ("NA ", 1.5)]


def test_csv_header_and_types_are_validated(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("id,title\nx7,A\n")
    with pytest.raises(MissingColumnsError, match="lacks the columns year"):
        read_csv(spark, str(path), {"id": "bigint", "year": "int"})
    with pytest.raises(Exception, match="needs bigint values but holds: x7"):
        read_csv(spark, str(path), {"id": "bigint"}).collect()
    assert rows(read_csv(spark, str(path), {"id": "bigint"}, strict=False)) == [(None,)]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_csv_type_inference_keeps_codes_as_strings(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("Whole No.,real,code,word,void\n1,1,007,1d,\nNA,2.5,12,2,\n")
    dtypes = [dtype for _, dtype in read_csv(spark, str(path)).dtypes]
    assert dtypes == ["bigint", "double", "string", "string", "string"]


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_rows_are_ordered_by_file_name_and_line(spark, tmp_path, multiline):
    values_by_file = {
        "first": range(5),
        "part-99999": range(5, 400),
        "part-100000": range(400, 450),
    }
    for name, values in values_by_file.items():
        lines = (f'{n},"two\nlines"\n' if multiline else f"{n},\n" for n in values)
        (tmp_path / f"{name}.csv").write_text("n,text\n" + "".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    df = read_csv(session, str(tmp_path), {"n": "int"}, order="at")
    assert rows(df) == [(n, n) for n in range(450)]
    assert ("MapInArrow" in executed_plan(df)) == multiline


def test_csv_int_columns_accept_whole_decimals_and_reject_fractions(spark, tmp_path):
    def parse_ages(*values):
        (tmp_path / "patient_ref.csv").write_text(
            "age,x\n" + "".join(f"{v},x\n" for v in values)
        )
        return rows(read_table(spark, str(tmp_path), "patient_ref", ["age"]))

    assert parse_ages("12.0", "", "-3.", "40") == [(None,), (-3,), (12,), (40,)]
    with pytest.raises(Exception, match="needs int values but holds: 12.5"):
        parse_ages("12.5")


@pytest.mark.parametrize("text", ["one line", "two\nlines"])
def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path, text):
    lines = "".join(f'{row_no},"{text}, ""quoted"""\n' for row_no in range(20_000))
    (tmp_path / "film_credits.csv").write_text("row_no,cast_list\n" + lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    columns = ["row_no", "cast_list"]
    df = read_table(session, str(tmp_path), "film_credits", columns)
    assert df.select(F.spark_partition_id()).distinct().count() > 3
    assert rows(df.groupBy("cast_list").count()) == [(f'{text}, "quoted"', 20_000)]


def test_read_table_accepts_spaces_in_column_names(spark, tmp_path):
    schema = "`opt in` string, `plan name` string, relation string"
    make_df(spark, schema, [("OPT-IN", "Acme", "PLAN")]).write.parquet(
        f"{tmp_path}/opt_in_sheet.parquet"
    )
    assert rows(read_table(spark, str(tmp_path), "opt_in_sheet")) == [
        ("Acme", "PLAN", "OPT-IN")
    ]


def test_catalog_tables_can_be_replaced_and_read(spark):
    spark.sql("CREATE DATABASE health")
    for band in ("old", "new"):
        df = make_df(spark, "`BMI band` string, patient_id int", [(band, 7)])
        replace_table(df, "catalog:health", "patient_bmi")
    assert rows(read_table(spark, "catalog:health", "patient_bmi")) == [("7", "new")]
    with pytest.raises(ValueError, match="needs a folder"):
        write_csv(df, "catalog:health/export")


def test_read_table_reports_missing_tables_and_columns(spark, tmp_path):
    make_df(spark, "patient_id string", [("1",)]).write.parquet(
        f"{tmp_path}/patient_bmi.parquet"
    )
    with pytest.raises(MissingColumnsError, match="lacks the columns bmi_band"):
        read_table(spark, str(tmp_path), "patient_bmi")
    with pytest.raises(FileNotFoundError, match="claims.parquet"):
        read_table(spark, str(tmp_path), "claims")


def test_replace_table_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for partition in "ab":
        df = make_df(spark, "n int, part string", [(1, partition)])
        stored_df = replace_table(df, str(tmp_path), "result", ["part"])
    assert rows(stored_df) == [(1, "b")]
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("in_catalog", [False, True])
def test_failed_write_preserves_existing_table(spark, tmp_path, in_catalog):
    location = "catalog:default" if in_catalog else str(tmp_path)
    for version in (1, 2):
        replace_table(
            spark.sql(f"SELECT {version} AS n, 'a' AS part"),
            location,
            "monthly",
            ["part"],
        )
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, 3, raise_error('broken')) AS n", "'b' AS part"
    )
    with pytest.raises(Exception, match="broken"):
        replace_table(failing_df, location, "monthly", ["part"])
    stored_df = (
        spark.table("monthly")
        if in_catalog
        else spark.read.parquet(f"{location}/monthly")
    )
    assert rows(stored_df) == [(2, "a")]


def test_replace_table_backs_up_previous_version(spark, tmp_path):
    for version in (1, 2):
        replace_table(spark.sql(f"SELECT {version} AS n"), str(tmp_path), "monthly")
    (backup_path,) = (tmp_path / files.SUPERSEDED).iterdir()
    assert rows(spark.read.parquet(str(backup_path))) == [(1,)]


@pytest.mark.parametrize("name", ["notes", "notes/todo.txt"])
def test_path_with_unrelated_files_is_not_overwritten(spark, tmp_path, name):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes/todo.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path), name)
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), f"{tmp_path}/{name}")
    assert (tmp_path / "notes/todo.txt").read_text() == "keep"


def parse_grids(spark, *pages):
    """Return one dict per page, mapping (table index, row index) to a list of (header, text)."""
    grids = [{} for _ in pages]
    cells_df = explode_table_cells(
        extract_page_tables(make_df(spark, "page int, html string", enumerate(pages)))
    )
    for page_idx, table_idx, row_idx, _, header, text in rows(
        cells_df.drop("parent_idx")
    ):
        grids[page_idx].setdefault((table_idx, row_idx), []).append((header, text))
    return grids


def test_html_rowspan_and_colspan_are_expanded(spark):
    page = """<table><thead><tr><th colspan=2>A</th><TH>B</TH></tr></thead><tbody>
        <tr><td>1</td><td ROWSPAN='9' colspan="2">wide</td><td>beyond</td></tr>
        <tr><td data-rowspan=2 title="colspan=3 >">2</td></tr><tr></tr></tbody></table>"""
    assert parse_grids(spark, page) == [
        {
            (0, row_idx): [("A", text), ("A", "wide"), ("B", "wide")]
            for row_idx, text in enumerate(["1", "2", None])
        }
    ]


def test_html_text_is_cleaned_and_comments_and_scripts_are_ignored(spark):
    page = """<!-- <table><tr><td>no</td></tr></table> --><script>x = "<table>"</script>
        <table></table><table><caption>c</caption><tr><th> T\n</th></tr>
        <tr><td> <a title="a > <td>">R&amp;D</a><BR/>&lt;br&gt; 1 < 2 &#x1F3AC;&nbsp;</td></tr>
        </table>"""
    assert parse_grids(spark, page) == [{(1, 0): [("T", "R&D <br> 1 < 2 🎬\xa0")]}]


def test_html_tables_match_reference_parser(spark, large_sample_dir):
    pages = query(large_sample_dir, "SELECT page_id, html FROM film_pages")
    expected = [(*cell[:4], *cell[5:]) for cell in reference_cells(pages)]
    assert_same_rows(film_page_tables(spark, large_sample_dir).collect(), expected)


def test_outer_table_keeps_rows_after_nested_table(spark):
    inner_table = (
        "<table><tr><th>In</th></tr><tr><td rowspan=5>x<br>y</td></tr></table>"
    )
    page = f"<table><tr><th>T<th>U<tr><td>a {inner_table}!<td>1<tr><td>b<td>2<tr><td>c</table>"
    assert parse_grids(spark, page) == [
        {
            (0, 0): [("T", "a Inx y!"), ("U", "1")],
            (0, 1): [("T", "b"), ("U", "2")],
            (0, 2): [("T", "c"), ("U", None)],
            (1, 0): [("In", "x y")],
        }
    ]


def test_randomly_nested_tables_match_reference_parser(spark):
    rng = random.Random(2)

    def make_cell(depth):
        tag = rng.choice(["td", "TH"])
        span = rng.choice(["", "", " rowspan=2", " rowspan='9'"])
        fragments = [
            "a",
            " ",
            "&amp;",
            "<br>",
            "<b>c</b>",
            "<!-- </table> -->",
            None,
            None,
        ]
        contents = rng.choices(
            fragments if depth else fragments[:-2], k=rng.randint(0, 3)
        )
        return f"<{tag}{span}>{''.join(fragment or make_table(depth - 1) for fragment in contents)}</{tag}>"

    def make_table(depth):
        row_widths = (rng.randint(0, 3) for _ in range(rng.randint(0, 4)))
        html_rows = (
            "".join(make_cell(depth) for _ in range(width)) for width in row_widths
        )
        return f"<table class='a>b'>{''.join(f'<tr>{row}</tr> ' for row in html_rows)}</table>"

    pages = [(page_id, f"{make_table(3)} and {make_table(2)}") for page_id in range(60)]
    cells_df = explode_table_cells(
        extract_page_tables(make_df(spark, "`page.id` int, html string", pages))
    )
    position_cols = ("`page.id`", "table_idx", "row_idx", "col_idx", "parent_idx")
    assert_same_rows(
        rows(cells_df, *position_cols, "header", "cell_text"), reference_cells(pages)
    )


def test_deeply_nested_unclosed_tables_are_parsed(spark):
    page = "</table>" + "<table><tr><th><tr><td>" * 20_000 + "core"
    cells_df = explode_table_cells(
        extract_page_tables(make_df(spark, "html string", [(page,)]))
    )
    assert rows(cells_df, "table_idx", "parent_idx", "cell_text") == [
        (i, i - 1 if i else None, "core") for i in range(20_000)
    ]


def test_malformed_html_does_not_raise(spark):
    unclosed = (
        "<table><tr><th>A<tr><td rowspan=x colspan=-1>1<tr><td colspan=99999999999>2"
    )
    nested = "<table><tr><td><table><tr><td>x</td></tr></table></td></tr></table>"
    grids = parse_grids(spark, None, "", "<p>error</p>", "<table <td", nested, unclosed)
    assert grids[:4] == [{}] * 4
    assert grids[5] == {(0, 0): [("A", "1")], (0, 1): [("A", "2")]}


def test_only_invalid_header_spans_are_truncated_and_reported(spark, tmp_path):
    data_row = f"<tr><td colspan={'9' * 5000}>x"
    headers = ["<th colspan=700>A<th colspan=700>B", "<th colspan=1200>A"]
    pages = [
        {"page_id": i, "html": f"<table>{h}{data_row}"} for i, h in enumerate(headers)
    ]
    cells_df = film_page_tables(
        spark, write_tables(tmp_path, film_pages=pages), f"{tmp_path}/out"
    )
    assert rows(cells_df.groupBy("page_id", "cell_text").count()) == [
        (0, "x", 1400),
        (1, "x", 1000),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/invalid_header_spans")) == [(1, 0)]
    assert film_page_tables(spark, str(tmp_path), widest_cell=1200).count() == 2600


def make_entries_df(spark, *entries):
    return make_df(spark, "key string, n int", entries)


def test_upserts_replace_all_rows_per_key_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_folders=2)
    table.upsert(
        make_entries_df(spark, ("a", 1), ("a", 2), ("b", 1), (None, 1), ("c", 1)), "one"
    )
    first_snapshot_df = table.read()
    table.upsert(
        make_entries_df(spark, ("b", 0)).withColumn(TOMBSTONE, F.lit(True)), "two"
    )
    table.upsert(make_entries_df(spark, ("a", 3)), "three")
    table.upsert(make_entries_df(spark, (None, 4)), "four", note="noted")
    table.upsert(make_entries_df(spark, ("a", 9)), "two")
    assert rows(table.read()) == [(None, 4), ("a", 3), ("c", 1)]
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 2
    assert table.note() == "noted"
    assert first_snapshot_df.count() == 5


def test_merge_combines_updates_with_existing_rows_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").cast("int").alias("n"))

    table.merge(
        make_entries_df(spark, ("a", 1), ("a", 1), (None, 1), ("b", 5)),
        sum_by_key,
        "one",
    )
    table.merge(make_entries_df(spark, ("a", 1), (None, 1)), sum_by_key, "two")
    table.merge(make_entries_df(spark, ("a", 1), (None, 1)), sum_by_key, "two")
    assert rows(table.read()) == [(None, 2), ("a", 3), ("b", 5)]


def test_merge_and_read_do_not_shuffle_base_data(shuffling_spark, tmp_path):
    table = KeyedTable(shuffling_spark, str(tmp_path), ["key"])
    base_df = shuffling_spark.range(50_000).selectExpr("string(id) AS key", "1 AS n")
    assert (
        count_shuffled_rows(shuffling_spark, lambda: table.upsert(base_df, "base"))
        >= 50_000
    )

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").cast("int").alias("n"))

    def merge_and_read():
        for label in ("one", "two"):
            table.merge(
                make_entries_df(shuffling_spark, ("7", 1), (None, 1)), sum_by_key, label
            )
        assert rows(table.read().groupBy("n").count()) == [(1, 49_999), (2, 1), (3, 1)]

    assert count_shuffled_rows(shuffling_spark, merge_and_read) < 100


def test_large_batches_are_not_reshuffled_by_later_merges(shuffling_spark, tmp_path):
    spark = shuffling_spark
    table = KeyedTable(spark, str(tmp_path), ["key"])

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").cast("int").alias("n"))

    def merge_batch(start, stop):
        batch_df = spark.range(start, stop).selectExpr(
            "nullif(string(id), '50') AS key", "1 AS n"
        )
        table.merge(batch_df, sum_by_key, f"{start}-{stop}")

    for key_range in ((0, 60), (40, 10_000), (50, 51), (9_990, 20_000)):
        merge_batch(*key_range)
    assert count_shuffled_rows(spark, lambda: merge_batch(50, 150)) < 1000
    assert rows(table.read().groupBy("n").count()) == [
        (1, 19_880),
        (2, 110),
        (3, 9),
        (4, 1),
    ]
    assert rows(table.read().filter("key IS NULL")) == [(None, 4)]


def test_single_key_merge_reads_only_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(spark.range(800).selectExpr("string(id) AS key", "1 AS n"), "base")
    part_files = list(tmp_path.glob("rows-*/part-*"))
    other_bucket_files = [
        path for path in part_files if "7" not in pq.read_table(path)["key"].to_pylist()
    ]
    assert (len(part_files), len(other_bucket_files)) == (8, 7)
    for path in other_bucket_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_text("no Parquet")
    table.merge(make_entries_df(spark, ("7", 5)), lambda df: df, "one")
    assert rows(table.read(make_entries_df(spark, ("7", 0)))) == [("7", 1), ("7", 5)]


def test_read_scans_base_data_once_and_pushes_down_filters(shuffling_spark, tmp_path):
    spark = shuffling_spark
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(
        spark.range(5000).selectExpr("nullif(string(id), '0') AS key", "1 AS n"), "base"
    )
    table.upsert(make_entries_df(spark, ("7", 5), (None, 6)), "two")
    assert (
        count_scanned_rows(spark, table.read().collect) < 5010
        and table.read().count() == 5000
    )
    assert count_scanned_rows(spark, table.read().filter("n > 1").collect) < 10
    assert rows(table.read().filter("n > 1")) == [(None, 6), ("7", 5)]


def test_storage_stays_bounded_across_many_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_folders=8)
    expected = {}
    for batch_id in range(50):
        updates = {
            str(key): batch_id for key in range(5000 if batch_id % 20 == 0 else 1)
        }
        table.upsert(
            make_entries_df(spark, *updates.items()).coalesce(1), f"write-{batch_id}"
        )
        expected |= updates
        assert len(list(tmp_path.glob("rows-*"))) <= 16
    assert rows(table.read()) == sort_rows(expected.items())


def test_uncommitted_write_is_not_visible(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_entries_df(spark, ("a", 1)), "one")
    with stopping_at(monkeypatch, files, "publish_text"), pytest.raises(Stopped):
        table.upsert(make_entries_df(spark, ("a", 2), ("b", 2)), "two")
    assert rows(table.read()) == [("a", 1)]
    table.upsert(make_entries_df(spark, ("a", 2)), "two")
    assert rows(table.read()) == [("a", 2)]


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with ScratchFolder(spark) as scratch:
        materialized_df = scratch.keep(make_entries_df(spark, ("a", 1)))
        path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert rows(materialized_df) == [("a", 1)]
    assert not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
