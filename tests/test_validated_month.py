"""Tests for the monthly job on validated claims. All claims and data errors are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from reelcare.definitions import build_duckdb_sql
from reelcare.plans.claims import validated
from reelcare.plans.claims.validated import DamagedFeedError, quarantine_impact
from reelcare.sources.releases import Published
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_claim,
    rows,
    stopping_at,
    write_tables,
)

CLAIMS = [
    make_claim("old", "2019-05-05"),
    make_claim("early", "2022-04-01"),
    make_claim("steady", "2024-03-10"),
    make_claim("mistyped", "2025-06-01"),
    make_claim("comorbid", "2024-02-01", feed="medical_a"),
    make_claim(
        "comorbid", "2024-02-02", feed="medical_a", code="I10", plan_id="unlisted"
    ),
]
CODES = [
    {"code": "E66", "list_name": "diagnosis_list"},
    {"code": "I10", "list_name": "comorbidity_codes", "code_group": "DX_CV"},
]
BMI_BANDS = [
    {"patient_id": "early", "bmi_band": "BMI 40+"},
    {"patient_id": "comorbid", "bmi_band": "BMI 27-29.9"},
]


@pytest.fixture
def raw(tmp_path):
    return write_tables(
        tmp_path / "raw", claims=CLAIMS, code_lists=CODES, patient_bmi=BMI_BANDS
    )


def test_quarantine_impact_reports_changes_from_rejected_claims_and_window_shift(
    spark, raw
):
    impact_df = quarantine_impact(spark, raw)
    assert rows(impact_df) == [
        ("comorbid", "eligible", "in_study", "unknown_plan"),
        ("early", "absent", "eligible", ""),
        ("mistyped", "in_study", "absent", "future_date"),
    ]
    assert_matches_sql(impact_df, raw, build_duckdb_sql("quarantine_impact"))


def test_monthly_job_prunes_old_claims_and_survives_failed_rerun(
    spark, raw, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/out"
    original_add_claims = validated.add_judged_claims

    def add_claims_and_corrupt_old_partition(*args):
        tables = original_add_claims(*args)
        (old_partition_file,) = Path(output_dir).glob("**/service_month=2019-*/part-*")
        # Corrupt the file so that any attempt to read it fails.
        old_partition_file.write_text("no Parquet")
        return tables

    with monkeypatch.context() as patch:
        patch.setattr(
            validated, "add_judged_claims", add_claims_and_corrupt_old_partition
        )
        validated.validated_eligibility(spark, raw, output_dir)
    first_release = Published(spark, output_dir)
    assert first_release.number == 1 and len(first_release.tables) == 5

    with pytest.raises(
        DamagedFeedError, match="50.0% of the rows of medical_a are unusable"
    ):
        validated.validated_eligibility(spark, raw, output_dir, most_rejected=0.4)
    with stopping_at(monkeypatch, validated, "add_monthly_tables"), pytest.raises(
        Stopped
    ):
        validated.validated_eligibility(spark, raw, output_dir, most_rejected=0.5)
    assert Published(spark, output_dir).tables == first_release.tables
    assert rows(first_release.read("quarantined_claims"), "patient_id") == [
        ("comorbid",),
        ("mistyped",),
    ]
    patients = rows(
        first_release.read("patient_eligibility"), "patient_id", "final_eligible"
    )
    assert patients == [("comorbid", 0), ("early", 1), ("steady", 0)]
