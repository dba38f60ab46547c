"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from reelcare.cli import parse_job_arguments, main
from reelcare.definitions import build_duckdb_sql
from reelcare.jobs import JOBS
from reelcare.sources.releases import Published
from tests.support import assert_matches_sql, parse_date, query, rows


def test_list_prints_all_jobs(capsys):
    main(["list"])
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert job_names == list(JOBS)


def test_settings_map_to_job_parameters_and_config_fields():
    settings = ["title=1984", "position=3", "flat_countries=['UK']"]
    kwargs = parse_job_arguments(JOBS["catalog_lookup"], settings)
    assert (kwargs["title"], kwargs["position"]) == ("1984", 3)
    assert kwargs["rules"].flat_countries == ["UK"]
    kwargs = parse_job_arguments(JOBS["best_guess_plan"], ["plans_since=2023-07-01"])
    assert kwargs["study"].plans_since == parse_date("2023-07-01")


@pytest.mark.parametrize(
    ("setting", "complaint"),
    [("colour=red", "has no setting"), ("position=two", "a value like 2")],
)
def test_invalid_setting_exits_with_descriptive_error(setting, complaint):
    with pytest.raises(SystemExit, match=complaint):
        parse_job_arguments(JOBS["catalog_lookup"], [setting])


def test_missing_input_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="^error: .* holds neither"):
        main(["run", "films_per_year", "--input", str(tmp_path)])


def test_run_writes_result_for_job_without_output_tables(spark, odd_dir, tmp_path):
    main(["run", "films_per_year", "--input", odd_dir, "--output", str(tmp_path)])
    stored_df = spark.read.parquet(f"{tmp_path}/films_per_year_rows")
    assert_matches_sql(stored_df, odd_dir, build_duckdb_sql("films_per_year"))


def test_run_with_save_writes_output_tables_and_result(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "cohort_code_sets",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
            "--save",
        ]
    )
    for table in ("cohort_code_sets", "cohort_code_sets_rows"):
        stored_df = Published(spark, str(tmp_path)).read(table)
        assert_matches_sql(stored_df, odd_dir, build_duckdb_sql("cohort_code_sets"))


def test_loaded_table_is_listed_and_queryable(spark, tmp_path, capsys):
    # Synthetic input with one malformed record.
    (tmp_path / "bands.csv").write_text("patient_id,bmi_band\n007,BMI 40+\n8,BMI,30\n")
    load_args = [
        "load",
        "patient_bmi",
        f"{tmp_path}/bands.csv",
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(SystemExit, match="^error: record 1 of .*bands.csv is surplus"):
        main([*load_args, "--strict"])
    main(load_args)
    main(["tables", f"{tmp_path}/out"])
    table_paths = dict(line.split() for line in capsys.readouterr().out.splitlines())
    assert rows(spark.read.parquet(table_paths["patient_bmi_quarantine"]), "raw") == [
        ("8,BMI,30",)
    ]
    main(
        [
            "sql",
            "FROM patient_bmi",
            "--input",
            f"{tmp_path}/out",
            "--output",
            str(tmp_path),
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/sql_rows")) == [("007", "BMI 40+")]


def test_cohort_claims_is_callable_from_sql(spark, odd_dir, tmp_path):
    end_date_sql = "(SELECT max(service_date) FROM claims WHERE feed = 'pharmacy_a')"
    call_sql = f"cohort_claims('dx_obesity', {end_date_sql} - 730, {end_date_sql}, 'cohort_code_sets')"
    main(
        [
            "sql",
            f"SELECT count(*) n FROM {call_sql}",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
        ]
    )
    expected = query(
        odd_dir,
        f"SELECT sum(dx_obesity) FROM ({build_duckdb_sql('claim_cohort_flags')})",
    )
    assert rows(spark.read.parquet(f"{tmp_path}/sql_rows")) == expected
