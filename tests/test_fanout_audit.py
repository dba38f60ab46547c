"""Tests for the profile fan-out audit's counts and shuffle volume. All patients are synthetic."""

from __future__ import annotations

from reelcare.definitions import build_duckdb_sql
from reelcare.plans.claims.reports import profile_fanout_audit
from tests.support import (
    assert_matches_sql,
    make_claim,
    parse_date,
    rows,
    count_shuffled_rows,
    write_tables,
)

OBESITY_LIST = [{"code": "E66", "list_name": "diagnosis_list"}]


def test_population_join_does_not_shuffle_claim_lines(shuffling_spark, tmp_path):
    claim_lines = [
        make_claim(
            str(patient), "2024-01-01", claim_id=patient, line_no=n, person_id=n % 2
        )
        for patient in range(10)
        for n in range(300)
    ]
    data_dir = write_tables(tmp_path, claims=claim_lines, code_lists=OBESITY_LIST)

    def run_audit():
        actual = rows(profile_fanout_audit(shuffling_spark, data_dir))
        assert actual == [
            (str(patient), 2, 2, 2, 1, 1, 1, 1, 1) for patient in range(10)
        ]

    # With broadcast joins disabled, the code and payment method lookups shuffle every line twice.
    assert count_shuffled_rows(shuffling_spark, run_audit) < 2.1 * len(claim_lines)


def test_profile_rows_are_not_shuffled_once_per_attribute(shuffling_spark, tmp_path):
    claims = [make_claim(str(patient), "2024-01-01") for patient in range(500)]
    data_dir = write_tables(tmp_path, claims=claims, code_lists=OBESITY_LIST)
    audit_df = profile_fanout_audit(shuffling_spark, data_dir)
    assert count_shuffled_rows(shuffling_spark, audit_df.collect) < 15 * len(claims)


def test_counts_nulls_and_duplicates_across_person_ids(shuffling_spark, tmp_path):
    claims = [
        make_claim(patient, "2024-01-01", person_id=person, plan_id="G")
        for patient in ("1", None)
        for person in (None, 7, 7, 8)
    ]
    formulary_row = {
        "plan_id": "G",
        "brand": "QUORVA",
        "snapshot_month": parse_date("2024-01-01"),
        "lives": 5,
    }
    patient_row = {"patient_id": "1", "age": 30, "frequent_plan_y0": "R"}
    data_dir = write_tables(
        tmp_path,
        claims=[*claims, make_claim("2", "2024-01-01"), make_claim("", "2024-01-01")],
        code_lists=OBESITY_LIST,
        patient_ref=[
            patient_row,
            patient_row,
            {"patient_id": "1"},
            *[{"patient_id": ""}] * 2,
        ],
        patient_bmi=[
            {"patient_id": "1", "bmi_band": band} for band in (None, "-", "BMI 40+")
        ],
        formulary=[
            {**formulary_row, "coverage_status": status}
            for status in ("COVERED", "PREFERRED")
        ],
    )
    audit_df = profile_fanout_audit(shuffling_spark, data_dir)
    assert rows(audit_df) == [
        ("", 2, 1, 1, 1, 1, 1, 1, 1),
        ("1", 72, 36, 3, 2, 3, 2, 1, 2),
    ]
    assert_matches_sql(audit_df, data_dir, build_duckdb_sql("profile_fanout_audit"))


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert rows(profile_fanout_audit(spark, empty_dir)) == []
