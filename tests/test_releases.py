"""Tests that a release publishes its tables atomically, wherever the job is interrupted."""

from __future__ import annotations

import itertools
from contextlib import suppress

import pytest
from pyspark.sql import SparkSession

from reelcare.plans.claims.evidence import eligibility_evidence
from reelcare.sources import files, releases
from reelcare.sources.releases import Published, Release, publish_table
from reelcare.sources.tables import replace_table
from tests.support import Stopped, make_claim, rows, stopping_at, write_tables

TABLE_NAMES = ("first", "second")


def publish(spark: SparkSession, location: str, version: int) -> None:
    with Release(spark, location, f"run {version}") as release:
        for name in TABLE_NAMES:
            release.add(name, spark.sql(f"SELECT {version} AS n"))


def read_published_rows(spark: SparkSession, location: str) -> list[list[tuple]]:
    published = Published(spark, location)
    return [rows(published.read(name), "n") for name in TABLE_NAMES]


@pytest.mark.parametrize(
    ("in_catalog", "owner", "step"),
    [
        (False, Release, "add"),
        (False, files, "publish_text"),
        (True, releases, "define_view"),
    ],
)
def test_release_is_atomic_when_interrupted_after_any_step(
    spark, tmp_path, monkeypatch, in_catalog, owner, step
):
    spark.sql("CREATE DATABASE IF NOT EXISTS released")
    location = "catalog:released" if in_catalog else str(tmp_path)
    publish(spark, location, current_version := 0)
    for attempt in itertools.count(1):
        with stopping_at(monkeypatch, owner, step, attempt, after=True), suppress(
            Stopped
        ):
            publish(spark, location, attempt)
            break
        actual = read_published_rows(spark, location)
        assert actual in ([[(current_version,)]] * 2, [[(attempt,)]] * 2)
        current_version = actual[0][0][0]
    assert attempt > 1 and read_published_rows(spark, location) == [[(attempt,)]] * 2


def test_failed_release_leaves_no_files(spark, tmp_path):
    with pytest.raises(Exception, match="broken"), Release(
        spark, str(tmp_path)
    ) as release:
        release.add("first", spark.range(1))
        release.add("second", spark.range(1).filter("raise_error('broken') IS NULL"))
    assert list((tmp_path / releases.RELEASES_DIR).iterdir()) == []


def test_publish_preserves_reader_snapshot_and_other_tables(spark, tmp_path):
    publish(spark, str(tmp_path), 1)
    reader = Published(spark, str(tmp_path))
    publish_table(spark.sql("SELECT 2 AS n"), str(tmp_path), "second")
    assert rows(reader.read("second")) == [(1,)] and reader.origin("first") == "run 1"
    assert read_published_rows(spark, str(tmp_path)) == [[(1,)], [(2,)]]


def test_later_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    with pytest.raises(FileExistsError, match="first"), Release(
        spark, str(tmp_path)
    ) as release:
        release.add("first", spark.sql("SELECT 9 AS n"))
        publish(spark, str(tmp_path), 1)
    assert read_published_rows(spark, str(tmp_path)) == [[(1,)]] * 2


def test_publish_replaces_catalog_table_with_different_schema(spark):
    spark.sql("SELECT 'old' AS label").write.saveAsTable("reshaped")
    publish_table(spark.sql("SELECT 1 AS n"), "catalog:default", "reshaped")
    assert rows(spark.table("reshaped")) == [(1,)]


def test_table_is_readable_when_replace_is_interrupted_between_renames(spark, tmp_path):
    for version in (1, 2):
        replace_table(spark.sql(f"SELECT {version} AS n"), str(tmp_path), "alone")
    (tmp_path / "alone").rename(
        tmp_path / files.SUPERSEDED / f"alone-{files.new_version_name()}"
    )
    assert rows(Published(spark, str(tmp_path)).read("alone")) == [(2,)]


def test_monthly_evidence_tables_are_published_atomically(spark, tmp_path, monkeypatch):
    def write_monthly_inputs(code):
        # One synthetic patient whose ID is the same as their only diagnosis code.
        code_lists = [{"code": code, "list_name": "diagnosis_list"}]
        claims = [make_claim(code, "2024-01-01", code=code)]
        return write_tables(tmp_path / code, claims=claims, code_lists=code_lists)

    def read_published_keys():
        published = Published(spark, output_dir)
        key_cols = {
            name: "code" if "code" in name else "patient_id"
            for name in published.tables
        }
        return [
            rows(published.read(name), key_col) for name, key_col in key_cols.items()
        ]

    output_dir = f"{tmp_path}/out"
    next_month_dir = write_monthly_inputs("E66.2")
    eligibility_evidence(spark, write_monthly_inputs("E66.01"), output_dir)
    with stopping_at(monkeypatch, files, "publish_text"), pytest.raises(Stopped):
        eligibility_evidence(spark, next_month_dir, output_dir)
    assert read_published_keys() == [[("E66.01",)]] * 4
    eligibility_evidence(spark, next_month_dir, output_dir)
    assert read_published_keys() == [[("E66.2",)]] * 4
