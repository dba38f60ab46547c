"""Tests for running an operator from the command line."""

from __future__ import annotations

from reelcare.llm.__main__ import main


def test_job_applies_settings_and_writes_output(spark, sample_dir, tmp_path):
    path_args = ["--input", sample_dir, "--output", str(tmp_path)]
    main(["document_token_counts", *path_args, "--set", "limit=100"])
    output_rows = spark.read.parquet(f"{tmp_path}/document_token_counts").collect()
    assert output_rows and all(
        row.over_limit == (row.n_tokens > 100) for row in output_rows
    )
