"""Tests for the claims jobs using hand-computed cases, including their persisted output.

All patients, plans and claims are synthetic.
"""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pytest

from reelcare.definitions import build_duckdb_sql
from reelcare.plans.claims import eligibility
from reelcare.plans.claims.audits import claims_window_coverage
from reelcare.plans.claims.code_sets import comorbidity_code_sets
from reelcare.plans.claims.cohorts import (
    COMORBIDITY_COHORTS,
    ClaimsWindow,
    claim_cohort_flags,
    patient_cohort_flags,
)
from reelcare.plans.claims.eligibility import (
    ELIGIBILITY_RULES,
    patient_eligibility,
    patient_profile,
    with_eligibility,
)
from reelcare.plans.claims.history import cohort_flags_monthly_merge
from reelcare.plans.claims.intake import (
    LINE_KEY,
    claims_load_validation,
    claims_upsert,
    upsert_delivery,
)
from reelcare.plans.claims.payers import best_guess_plan, plan_opt_in
from reelcare.plans.claims.study import StudyConfig
from reelcare.sources import files
from reelcare.sources.keyed_table import KeyedTable
from reelcare.sources.releases import Published
from reelcare.sources.schemas import SCHEMAS
from reelcare.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_claim,
    parse_date,
    make_df,
    rows,
    stopping_at,
    write_tables,
)

OBESITY_LIST = [{"code": "E66", "list_name": "diagnosis_list"}]


def make_plan(plan_id, method, source="plans_a"):
    return {"plan_id": plan_id, "plan_source": source, "payment_method": method}


def test_claims_window_bounds_are_inclusive(spark, tmp_path):
    dates = ["2022-03-10", "2022-03-11", "2024-03-10", "2024-03-11"]
    claims = [make_claim("1", date, feed="medical_b") for date in dates]
    claims.append(make_claim("2", "2024-03-10", code="E66.3"))
    data_dir = write_tables(tmp_path, claims=claims, code_lists=OBESITY_LIST)
    assert rows(claim_cohort_flags(spark, data_dir), "service_date") == [
        (parse_date(d),) for d in dates[1:3]
    ]

    custom_codes_df = make_df(
        spark, "cohort string, code string", [("my cohort", "E66.3"), ("other", "E66")]
    )
    flagged_df = claim_cohort_flags(
        spark,
        data_dir,
        custom_codes_df,
        ["my cohort"],
        ClaimsWindow(parse_date(dates[3]), 1),
    )
    assert rows(flagged_df, "patient_id", "my cohort") == [("2", 1)]


def test_claims_window_is_empty_without_anchor_feed(spark, tmp_path):
    claims = [make_claim("1", "2024-01-01", feed="medical_a")]
    data_dir = write_tables(tmp_path, claims=claims, code_lists=OBESITY_LIST)
    assert rows(patient_cohort_flags(spark, data_dir)) == []
    assert_matches_sql(
        claims_window_coverage(spark, data_dir),
        data_dir,
        build_duckdb_sql("claims_window_coverage"),
    )


@pytest.mark.parametrize(("listed", "expected"), [("O99.210", ["O99.845"]), (None, [])])
def test_null_obesity_code_empties_pregnancy_cohort(spark, tmp_path, listed, expected):
    diagnosis_codes = [
        {"code": code, "list_name": "diagnosis_dim"}
        for code in ("O99.210", "O99.845", "O99.846")
    ]
    data_dir = write_tables(
        tmp_path,
        code_lists=[*diagnosis_codes, {"code": listed, "list_name": "diagnosis_list"}],
    )
    assert rows(comorbidity_code_sets(spark, data_dir)) == [
        ("preg_bariatric", code) for code in expected
    ]


def test_best_guess_plan_with_separate_feeds(spark, tmp_path):
    def make_feed_df(*claims):
        lines = [(*values, parse_date("2023-01-01"), "E66") for values in claims]
        lines.append(("too early", 1, "P1", parse_date("2022-12-31"), "E66"))
        lines.append(("no cohort", 1, "P1", parse_date("2023-01-01"), "I10"))
        schema = "patient_id string, claim_id int, plan_id string, service_date date, code string"
        return make_df(spark, schema, lines)

    def make_plans_df(method):
        return make_df(spark, "plan_id string, payment_method string", [("P1", method)])

    pharmacy_df = make_feed_df(
        ("tied", 1, "P2"), ("tied", 2, "P1"), ("tied", 3, None), ("none", 4, None)
    )
    medical_df = make_feed_df(
        ("tied", 1, "P2"), ("none", 5, None), ("none", 6, "P1"), ("own", 7, "P1")
    )
    feeds = {
        "pharmacy_a": (pharmacy_df, make_plans_df("CASH")),
        "medical_a": (medical_df, make_plans_df("STATE")),
    }
    data_dir = write_tables(tmp_path, code_lists=OBESITY_LIST)
    assert rows(
        best_guess_plan(
            spark, data_dir, feeds, StudyConfig(plans_since=parse_date("2023-01-01"))
        )
    ) == [
        ("none", None, None, 2),
        ("own", "P1", "STATE", 1),
        ("tied", "P1", "CASH", 1),
    ]


def test_patient_profile_for_single_patient(spark, tmp_path):
    def make_formulary_row(brand, month, status):
        return {
            "plan_id": "R",
            "brand": brand,
            "snapshot_month": parse_date(month),
            "coverage_status": status,
            "lives": 5,
        }

    data_dir = write_tables(
        tmp_path,
        claims=[make_claim("42", "2024-01-01", plan_id="G")],
        code_lists=OBESITY_LIST,
        patient_ref=[{"patient_id": "0042", "age": 30, "frequent_plan_y1": "R"}] * 2,
        payer_plans=[make_plan("G", "CASH")],
        formulary=[
            make_formulary_row("QUORVA", "2024-02-01", "COVERED"),
            make_formulary_row("QUORVA", "2024-02-01", "PREFERRED"),
            make_formulary_row("WEMBRAL", "2024-01-01", "COVERED"),
        ],
    )
    columns = (
        "focus_status",
        "rival_status",
        "final_plan",
        "final_method",
        "age_band",
        "overweight",
    )
    assert rows(patient_profile(spark, data_dir), *columns) == [
        (focus_status, "-", "R", "CASH", "-", 1)
        for focus_status in ("COVERED", "COVERED", "PREFERRED", "PREFERRED")
    ]


def test_opt_in_override_requires_matching_plan_name(spark, tmp_path):
    bridge_plans = [
        {"plan_id": name, "plan_source": "bridge", "org_name": name}
        for name in ("Straße", "B")
    ]
    data_dir = write_tables(
        tmp_path,
        payer_plans=bridge_plans,
        opt_in_sheet=[{"plan_name": "STRASSE", "opt_in": "NO"}],
    )
    study = StudyConfig(forced_opt_ins={"Straße": "YES", "B": "YES"})
    assert rows(plan_opt_in(spark, data_dir, study)) == [("Straße", "YES")]
    assert rows(plan_opt_in(spark, data_dir, StudyConfig(forced_opt_ins={}))) == [
        ("Straße", "NO")
    ]


def test_eligibility_truth_table(spark):
    flags = ("dx_obesity", "rx_glp1", *COMORBIDITY_COHORTS)
    bands = [
        "-",
        "Other or unspecified obesity",
        "BMI 25-26.9",
        "BMI 27-29.9",
        "BMI 35-39.9",
    ]
    cases = list(product(bands, ["-", "13-17", "18-25"], *[(0, 1)] * len(flags)))
    schema = "bmi_band string, age_band string, " + ", ".join(
        f"{name} int" for name in flags
    )
    result = with_eligibility(make_df(spark, schema, cases)).collect()
    assert len(result) == len(cases)
    for row in result:
        unspecified = row.dx_obesity and row.bmi_band in bands[:2]
        criteria = [
            row.dx_obesity and row.bmi_band == "BMI 35-39.9",
            row.dx_obesity and row.bmi_band == "BMI 27-29.9" and row.comorbid,
            unspecified and row.comorbid and (row.overweight or row.induced),
            row.preg_bariatric and row.comorbid,
            unspecified and row.morbid,
        ]
        pediatric = unspecified and row.pediatric
        pediatric_only = pediatric and not (criteria[1] or criteria[2] or criteria[4])
        adult = any(criteria) and not pediatric_only and row.age_band != "13-17"
        working = adult and not row.rx_glp1
        final = any(criteria) and not pediatric
        expected = [*criteria, pediatric, pediatric_only, adult, working, final]
        assert [row[name] for name in ELIGIBILITY_RULES] == list(map(int, expected))


def test_interrupted_monthly_run_can_be_retried_without_orphaned_files(
    spark, odd_dir, tmp_path, monkeypatch
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.iterdir())
    with stopping_at(monkeypatch, eligibility, "with_eligibility"), pytest.raises(
        Stopped
    ):
        patient_eligibility(spark, odd_dir, str(tmp_path))
    patient_eligibility(spark, odd_dir, str(tmp_path))
    (releases_dir,) = tmp_path.iterdir()
    tables = sorted(path.name for path in releases_dir.glob("*/*"))
    assert tables == [
        "cohort_code_sets",
        "comorbidity_code_sets",
        "patient_eligibility",
    ]
    for name in tables:
        assert_matches_sql(
            Published(spark, str(tmp_path)).read(name), odd_dir, build_duckdb_sql(name)
        )
    assert set(checkpoint_dir.iterdir()) == initial_checkpoints


def test_eligibility_from_separate_feeds_matches_unioned_table(spark, odd_dir):
    claims_df, plans_df = (
        read_table(spark, odd_dir, name) for name in ("claims", "payer_plans")
    )
    feeds = {}
    for (feed,) in rows(claims_df.select("feed").distinct()):
        source = "plans_b" if feed == "medical_b" else "plans_a"
        feed_df = claims_df.filter(claims_df.feed == feed).drop("feed")
        feeds[feed] = feed_df, plans_df.filter(plans_df.plan_source == source)
    result_df = patient_eligibility(spark, odd_dir, feeds=feeds)
    assert_matches_sql(result_df, odd_dir, build_duckdb_sql("patient_eligibility"))


def test_monthly_run_reads_and_writes_catalog_tables(spark, odd_dir):
    spark.sql("CREATE DATABASE monthly")
    for name in SCHEMAS:
        spark.catalog.createTable(f"monthly.{name}", f"{odd_dir}/{name}.parquet")
    patient_eligibility(spark, "catalog:monthly", "catalog:monthly")
    stored_df = spark.table("monthly.patient_eligibility")
    assert_matches_sql(stored_df, odd_dir, build_duckdb_sql("patient_eligibility"))


def test_monthly_merge_is_idempotent_and_matches_latest_snapshot(
    spark, odd_dir, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, files, "publish_text", call=2), pytest.raises(
        Stopped
    ):
        cohort_flags_monthly_merge(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        changes_df = cohort_flags_monthly_merge(spark, odd_dir, str(tmp_path))
        assert_matches_sql(
            changes_df, odd_dir, build_duckdb_sql("cohort_flags_monthly_merge")
        )
    assert len(list((tmp_path / "patient_flags/commits").glob("0*"))) == 2
    snapshot_sql = f"""SELECT patient_id, max(COLUMNS('x_'))
        FROM ({build_duckdb_sql("patient_cohort_flags")})
        WHERE patient_id IS NOT NULL GROUP BY ALL"""
    stored_df = KeyedTable(spark, f"{tmp_path}/patient_flags", ["patient_id"]).read()
    assert_matches_sql(stored_df, odd_dir, snapshot_sql)


def test_claims_load_is_idempotent(spark, tmp_path):
    claims = [
        make_claim("007", "2024-01-05"),
        make_claim("1", "2024-02-05", feed=""),
        make_claim("", "2024-01-05"),
    ]
    data_dir = write_tables(tmp_path, claims=claims)
    for _ in range(2):
        counts_df = claims_load_validation(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(counts_df, data_dir, build_duckdb_sql("claims_load_validation"))
    published = Published(spark, f"{tmp_path}/out")
    january_partition = (
        f"{published.path('accepted_claims')}/feed=pharmacy_a/service_month=2024-01-01"
    )
    assert rows(spark.read.parquet(january_partition), "patient_id") == [("007",)]
    quarantine_df = published.read("quarantined_claims")
    assert rows(quarantine_df, "patient_id", "verdict") == [("", "no_patient")]


def test_upsert_handles_out_of_order_and_duplicate_deliveries(
    spark, odd_dir, tmp_path, monkeypatch
):
    table = KeyedTable(spark, f"{tmp_path}/current_claims", LINE_KEY)
    latest_df = read_table(spark, odd_dir, "claims").filter("year(loaded_at) = 2024")
    upsert_delivery(table, latest_df, "early")
    with stopping_at(monkeypatch, files, "publish_text", call=2), pytest.raises(
        Stopped
    ):
        claims_upsert(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        claims_upsert(spark, odd_dir, str(tmp_path)),
        odd_dir,
        build_duckdb_sql("claims_upsert"),
    )
    assert len(list((tmp_path / "current_claims/commits").glob("0*"))) == 4


def test_upserts_distinct_deliveries_with_same_size_and_load_time(spark, tmp_path):
    for feed in ("medical_a", "medical_b"):
        data_dir = write_tables(
            tmp_path / feed, claims=[make_claim("1", "2024-01-01", feed=feed)]
        )
        stored_df = claims_upsert(spark, data_dir, f"{tmp_path}/out")
    assert rows(stored_df, "feed") == [("medical_a",), ("medical_b",)]


def test_claims_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys
):
    patient_cohort_flags(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(service_date," in plan
        and "LessThanOrEqual(service_date," in plan
    )
    assert (
        "struct<patient_id:string,person_id:bigint,service_date:date,code:string>"
        in plan
    )
    assert "SortMergeJoin" not in plan
