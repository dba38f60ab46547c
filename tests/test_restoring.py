"""Tests for reading and restoring earlier releases."""

from __future__ import annotations

import pytest

from reelcare.cli import main
from reelcare.sources.releases import Published, Release, restore_release
from tests.support import count_scanned_rows


def publish(spark, output_dir, **row_counts):
    with Release(spark, str(output_dir)) as release:
        for name, row_count in row_counts.items():
            release.add(name, spark.range(row_count).coalesce(1))


def get_row_counts(spark, output_dir, release_number=None):
    published = Published(spark, str(output_dir), release_number)
    return {name: published.read(name).count() for name in published.tables}


def test_restore_reverts_only_tables_in_release_and_is_reversible(
    spark, tmp_path, capsys
):
    publish(spark, tmp_path, other=1)
    publish(spark, tmp_path, patients=2, codes=2)
    publish(spark, tmp_path, patients=3, codes=3)
    publish(spark, tmp_path, other=4)
    assert get_row_counts(spark, tmp_path, 2) == {"other": 1, "patients": 2, "codes": 2}

    assert count_scanned_rows(spark, lambda: main(["restore", str(tmp_path), "2"])) == 0
    assert capsys.readouterr().out.split() == ["codes", "patients"]
    assert get_row_counts(spark, tmp_path) == {"other": 4, "patients": 2, "codes": 2}
    restore_release(spark, str(tmp_path), 3)
    assert get_row_counts(spark, tmp_path) == {"other": 4, "patients": 3, "codes": 3}


def test_restore_fails_on_unknown_release_or_missing_files(spark, tmp_path):
    with Release(spark, str(tmp_path)) as release:
        release.new_path("patients")
    publish(spark, tmp_path, patients=2)
    for release_number, expected_error in (
        (1, "no longer has the files of patients"),
        (9, "has no release 9"),
    ):
        with pytest.raises(FileNotFoundError, match=expected_error):
            restore_release(spark, str(tmp_path), release_number)
    assert Published(spark, str(tmp_path)).number == 2
