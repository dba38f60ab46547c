"""Tests for querying claims by month, by population and from SQL. All claims are synthetic."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from reelcare.definitions import build_duckdb_sql
from reelcare.operators.bloom import build_bloom_predicate, semi_join
from reelcare.plans.claims.cohort_sql import cohort_sql_calls, register_cohort_function
from reelcare.plans.claims.cohorts import claim_cohort_flags
from reelcare.plans.claims.eligibility import patient_eligibility
from reelcare.plans.claims.evidence import eligibility_evidence
from reelcare.plans.claims.intake import claims_load_validation
from reelcare.plans.claims.payers import infer_plans, with_payment_methods
from reelcare.plans.claims.study import DEFAULT_STUDY
from reelcare.sources.partitions import date_condition, latest_date
from reelcare.sources.releases import Published
from reelcare.sources.tables import read_table
from reelcare.workspace import materialize
from tests.support import (
    assert_matches_sql,
    make_claim,
    parse_date,
    executed_plan,
    make_df,
    rows,
    count_shuffled_rows,
    write_table,
    write_tables,
)

CODES = [("a", "E66"), ("b", "E66"), ("b", "E66"), ("b", "I10"), ("c", None)]


def make_code_set_df(spark, entries=CODES):
    return make_df(spark, "cohort string, code string", entries)


def test_monthly_job_prunes_unneeded_month_partitions(spark, tmp_path):
    dates = ["2019-05-05", "2021-12-31", "2022-03-10", "2022-03-11", "2024-03-10"]
    claims = [make_claim(date, date) for date in dates] + [
        make_claim("9", "2024-05-01", feed="medical_a")
    ]
    code_lists = [{"code": "E66", "list_name": "diagnosis_list"}]
    raw_dir = write_tables(tmp_path / "raw", claims=claims, code_lists=code_lists)
    curated_dir = tmp_path / "out"
    for path in Path(raw_dir).iterdir():
        if path.stem != "claims":
            write_table(
                curated_dir / path.name,
                path.stem,
                code_lists if "code" in path.stem else [],
            )
    claims_load_validation(spark, raw_dir, str(curated_dir))
    accepted_dir = Path(Published(spark, str(curated_dir)).path("accepted_claims"))
    out_of_window_files = [
        *accepted_dir.glob("*/*=2019-*/part-*"),
        *accepted_dir.glob("*/*=2021-*/part-*"),
    ]
    assert len(out_of_window_files) == 2
    for part_file in out_of_window_files:
        # Corrupt the file so that any attempt to read it fails.
        part_file.write_text("no Parquet")

    for job in (claim_cohort_flags, patient_eligibility):
        assert_matches_sql(
            job(spark, str(curated_dir)), raw_dir, build_duckdb_sql(job.__name__)
        )
    partitioned_df = read_table(spark, str(curated_dir), "claims", months=True)
    register_cohort_function(partitioned_df, {"own": make_code_set_df(spark)}, "pruned")
    assert (
        spark.sql(
            "FROM pruned('a', DATE '2022-03-11', DATE '2024-03-10', 'own')"
        ).count()
        == 2
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(curated_dir), "claims").collect()


def test_rows_without_valid_month_fall_back_to_service_date(spark):
    records = [
        (parse_date("2024-01-31"), parse_date("2024-01-31")),
        (parse_date("2024-01-20"), None),
        (None, None),
    ]
    df = make_df(spark, "service_date date, service_month date", records)
    for claims_df in (df, df.withColumn("service_month", df[1].cast("string"))):
        in_range = date_condition(
            claims_df, "service_date", "DATE '2024-01-15'", "DATE '2024-01-31'"
        )
        assert claims_df.filter(in_range).count() == 2
        assert latest_date(claims_df, "service_date") == parse_date("2024-01-31")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 400_000, 10).selectExpr("string(id) AS `the key`")
    probe_df = spark.range(400_000).selectExpr(
        "string(id) AS `the key`", "id % 10 = 0 AS is_key"
    )
    match_counts = dict(
        rows(
            probe_df.filter(build_bloom_predicate(keys_df, "the key"))
            .groupBy("is_key")
            .count()
        )
    )
    assert match_counts[True] == 40_000 and match_counts[False] < 3_600


@pytest.mark.parametrize("wanted", [[], [None], [*range(0, 900, 3), 3, None]])
def test_semi_join_is_exact_with_saturated_or_empty_bloom_filter(
    shuffling_spark, wanted
):
    left_df = make_df(shuffling_spark, "key int", zip([*range(100), 3, None]))
    joined_df = semi_join(
        left_df, make_df(shuffling_spark, "key int", zip(wanted)), "key", most_bytes=16
    )
    assert rows(joined_df) == [row for row in rows(left_df)[1:] if row[0] in wanted]


def test_small_population_limits_shuffled_claims_without_broadcast(
    spark, shuffling_spark
):
    def build_inferred_plans(session):
        claims_df = session.range(200_000).selectExpr(
            *(
                "id AS claim_id",
                "'pharmacy_a' AS feed",
                "DATE '2023-01-01' AS service_date",
            ),
            *("string(id % 20000) AS patient_id", "string(id % 3) AS plan_id"),
        )
        schema = "plan_source string, plan_id string, payment_method string"
        plans_df = make_df(session, schema, [("plans_a", "1", "CASH")])
        population_df = materialize(
            session.range(100).selectExpr("string(id * 7) AS patient_id")
        )
        enriched_df = with_payment_methods(claims_df, plans_df, DEFAULT_STUDY)
        return infer_plans(enriched_df, population_df, dt.date(2022, 1, 1))

    bloom_df = build_inferred_plans(shuffling_spark)
    broadcast_df = build_inferred_plans(spark)
    assert count_shuffled_rows(shuffling_spark, bloom_df.collect) < 10_000
    assert rows(bloom_df) == rows(broadcast_df) and broadcast_df.count() == 100
    assert "Broadcast" not in executed_plan(bloom_df) and "bit_or" not in executed_plan(
        broadcast_df
    )


def test_cohort_sql_function_matches_cohort_flags_without_python_udfs(
    spark, sample_dir
):
    calls_df = cohort_sql_calls(spark, sample_dir)
    flags_df = claim_cohort_flags(spark, sample_dir)
    assert rows(calls_df.filter("call_no = 1"), *flags_df.columns[:7]) == rows(
        flags_df, *flags_df.columns[:7]
    )
    assert not any(
        operator in executed_plan(calls_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_cohort_sql_function_applies_and_validates_arguments(spark, tmp_path, capsys):
    records = [
        ("1", "2024-01-01", "E66"),
        ("2", "2024-01-02", "I10"),
        ("3", "2024-01-03", "E66"),
    ]
    claims = [
        make_claim(patient_id, date, code=code)
        for patient_id, date, code in [*records, records[0]]
    ]
    claims_df = read_table(spark, write_tables(tmp_path, claims=claims), "claims")
    code_sets = {
        "own": make_code_set_df(spark),
        "it's other": make_code_set_df(spark, [("a", "I10")]),
    }
    register_cohort_function(claims_df, code_sets, "hits")

    def query_cohorts(cohorts, end_date, code_set_name):
        sql = "SELECT patient_id, cohorts FROM hits(?, DATE '2024-01-01', date(?), ?)"
        return spark.sql(sql, [cohorts, end_date, code_set_name])

    multi_cohort_df = query_cohorts("b, x,a,b", "2024-01-02", "own")
    assert rows(query_cohorts("a,b", "2024-01-09", "it's other")) == [("2", "a")]
    assert rows(multi_cohort_df) == [("1", "b,a"), ("1", "b,a"), ("2", "b")]
    assert (
        rows(query_cohorts("a", None, "own"))
        == rows(query_cohorts("c", "2024-01-09", "own"))
        == []
    )
    with pytest.raises(Exception, match="the code sets are own, it's other, not typo"):
        query_cohorts("a", "2024-01-09", "typo").collect()
    multi_cohort_df.explain("formatted")
    assert "LessThanOrEqual(service_date,2024-01-02)" in capsys.readouterr().out


def test_eligibility_lapses_at_first_gap_even_if_later_regained(spark, tmp_path):
    def make_claim_history(patient_id, **days_ago):
        codes = {
            "child": "Z68.54",
            "pregnant": "O99.210",
            "heart": "I10",
            "morbid": "E66.01",
        }
        dates = {
            name: parse_date("2024-06-30") - dt.timedelta(days)
            for name, days in days_ago.items()
        }
        return [
            make_claim(patient_id, str(date), code=codes[name])
            for name, date in dates.items()
        ]

    claims = [
        *make_claim_history("last day", morbid=730),
        *make_claim_history("full span", morbid=0),
        make_claim(
            "full span", "2024-06-30", code="E66.01", claim_id=2**63 - 1, person_id=2
        ),
        # The pediatric diagnosis does not apply to the second person ID, so the patient stays
        # eligible until that ID's only claim leaves the lookback window. The first ID is
        # eligible from day 131 onward.
        *make_claim_history("gap", child=600, pregnant=0, heart=10),
        make_claim("gap", "2022-08-01", code="PILL", person_id=2),
        *make_claim_history("bridged", child=720, pregnant=0, heart=10),
        make_claim("bridged", "2022-08-01", code="PILL", person_id=2),
        *make_claim_history("never", child=0, morbid=0),
    ]
    code_lists = [
        *(
            {"code": code, "list_name": "diagnosis_list"}
            for code in ("Z68.54", "E66.01")
        ),
        {"code": "O99.210", "list_name": "diagnosis_dim"},
        {"code": "I10", "list_name": "comorbidity_codes", "code_group": "DX_HYP"},
        {"code": "PILL", "list_name": "drugs_a"},
    ]
    evidence_df = eligibility_evidence(
        spark, write_tables(tmp_path, claims=claims, code_lists=code_lists)
    )
    days_to_lapse = "datediff(lapse_date, DATE '2024-06-30')"
    assert rows(
        evidence_df.selectExpr(
            "patient_id", "rule_names", "obesity_claim_id", days_to_lapse
        )
    ) == [
        ("bridged", "pregnancy_comorbid", 1, 721),
        ("full span", "unspecified_morbid", 2**63 - 1, 731),
        ("gap", "pregnancy_comorbid", 1, 32),
        ("last day", "unspecified_morbid", 1, 1),
    ]
    assert_matches_sql(
        evidence_df, str(tmp_path), build_duckdb_sql("eligibility_evidence")
    )
