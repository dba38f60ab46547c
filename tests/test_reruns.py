"""Check monthly job reruns against the reference SQL, run once per month and per excluded feed."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelcare.definitions import build_duckdb_sql
from reelcare.plans.claims.reruns import (
    effective_access_history,
    eligibility_feed_impact,
)
from reelcare.plans.claims.study import StudyConfig
from tests.support import (
    make_claim,
    connect_duckdb,
    query,
    rows,
    count_shuffled_rows,
    write_tables,
)

COLUMNS = "patient_id, final_eligible, final_plan, opt_in, focus_status, rival_status"
OBESITY_LIST = [{"code": "E66", "list_name": "diagnosis_list"}]


def run_monthly_sql(data, **view_overrides):
    connection = connect_duckdb(data)
    for name, clause in view_overrides.items():
        source = f"'{data}/{name}.parquet'"
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM {source} {clause}")
    sql = f"SELECT DISTINCT {COLUMNS} FROM ({build_duckdb_sql('patient_eligibility')})"
    return connection.execute(f"{sql} WHERE patient_id IS NOT NULL").fetchall()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_access_history_matches_sql_run_per_month(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    previous_access = defaultdict(set)
    months_sql = "SELECT DISTINCT date_trunc('month', snapshot_month)::DATE AS month FROM formulary"
    for (month,) in query(
        data_dir, f"{months_sql} WHERE month IS NOT NULL ORDER BY month"
    ):
        cutoff = f"< DATE '{month}' + INTERVAL 1 MONTH"
        views = {
            "claims": f"WHERE loaded_at {cutoff}",
            "formulary": f"WHERE snapshot_month {cutoff}",
        }
        eligible_rows = [row for row in run_monthly_sql(data_dir, **views) if row[1]]
        eligible = {row[0] for row in eligible_rows}
        for brand, status_idx in (("QUORVA", 4), ("WEMBRAL", 5)):
            current_access = {
                r[0]
                for r in eligible_rows
                if r[3] == "OPT-IN" and r[status_idx] in ("PREFERRED", "COVERED")
            }
            lost = previous_access[brand] - current_access
            groups = (
                eligible,
                current_access,
                current_access - previous_access[brand],
                lost,
                lost - eligible,
            )
            expected.append((month, brand, *map(len, groups)))
            previous_access[brand] = current_access
    assert rows(effective_access_history(spark, data_dir)) == expected


def test_unchanged_months_are_batched_to_limit_shuffle(spark, tmp_path):
    patients = [str(i) for i in range(300)]
    months = [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(70)]
    claim_fields = {"plan_id": "1", "loaded_at": dt.datetime(2022, 2, 1)}
    data_dir = write_tables(
        tmp_path,
        claims=[
            make_claim(patient, "2022-01-01", **claim_fields) for patient in patients
        ],
        patient_bmi=[
            {"patient_id": patient, "bmi_band": "BMI 40+"} for patient in patients
        ],
        code_lists=[
            {"code": "E66", "list_name": n} for n in ("diagnosis_list", "diagnosis_dim")
        ],
        formulary=[{"snapshot_month": month} for month in months],
    )

    def check_history():
        counts = rows(effective_access_history(spark, data_dir), "eligible_count")
        assert counts == [(0,)] * 2 + [(300,)] * 138

    assert count_shuffled_rows(spark, check_history) < 2 * len(patients) * len(months)


def test_single_month_rerun_overwrites_only_its_partition(
    shuffling_spark, odd_dir, tmp_path
):
    def list_part_files():
        return set(tmp_path.glob("access_history/run_month=*/part-*"))

    initial_rows = rows(
        effective_access_history(shuffling_spark, odd_dir, str(tmp_path))
    )
    initial_files = list_part_files()
    month = initial_rows[-1][0]
    rerun_df = effective_access_history(
        shuffling_spark, odd_dir, str(tmp_path), f"{month:%Y-%m}"
    )
    assert rows(rerun_df) == initial_rows
    assert {path.parent.name for path in initial_files ^ list_part_files()} == {
        f"run_month={month}"
    }


def test_rerun_drops_month_removed_from_source(spark, sample_dir, tmp_path):
    data_dir = shutil.copytree(
        sample_dir, tmp_path / "in", copy_function=shutil.copyfile
    )
    *expected, _, (last_month, *_) = rows(
        effective_access_history(spark, str(data_dir), f"{tmp_path}/out")
    )
    formulary = pq.read_table(data_dir / "formulary.parquet")
    pq.write_table(
        formulary.filter(pc.field("snapshot_month") < last_month),
        data_dir / "formulary.parquet",
    )
    assert (
        rows(effective_access_history(spark, str(data_dir), f"{tmp_path}/out"))
        == expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_feed_impact_matches_sql_run_per_excluded_feed(spark, request, folder):
    def get_plans_and_eligible_patients(**view_overrides):
        plans = defaultdict(set)
        sql_rows = run_monthly_sql(data_dir, **view_overrides)
        for patient, _, plan, *_ in sql_rows:
            plans[patient].add(plan)
        return plans, {row[0] for row in sql_rows if row[1]}

    data_dir = request.getfixturevalue(folder)
    expected = []
    baseline_plans, baseline_eligible = get_plans_and_eligible_patients()
    for (feed,) in query(data_dir, "SELECT DISTINCT feed FROM claims ORDER BY feed"):
        # Rows with a null patient_id count toward no patient but still set the window's end date.
        mask_feed_sql = (
            f"SELECT * REPLACE (if(feed = '{feed}', NULL, patient_id) AS patient_id)"
        )
        plans, eligible = get_plans_and_eligible_patients(claims=mask_feed_sql)
        changed = [
            patient for patient in plans if plans[patient] != baseline_plans[patient]
        ]
        lost = baseline_eligible - eligible
        gained = eligible - baseline_eligible
        groups = plans, eligible, baseline_plans.keys() - plans, lost, gained, changed
        expected.append((feed, *map(len, groups)))
    assert rows(eligibility_feed_impact(spark, data_dir)) == expected


def test_plan_counts_are_not_reshuffled_per_excluded_feed(shuffling_spark, tmp_path):
    # Synthetic claims: one per patient for each of 100 plans, spread across ten feeds.
    feeds = ["pharmacy_a", *(f"other_{i}" for i in range(9))]
    claims = [
        make_claim(
            str(patient),
            "2024-01-01",
            claim_id=n,
            plan_id=f"{n:03d}",
            feed=feeds[n % 10],
        )
        for patient in range(20)
        for n in range(100)
    ]
    data_dir = write_tables(tmp_path, claims=claims, code_lists=OBESITY_LIST)

    def check_feed_impact():
        impact = rows(eligibility_feed_impact(shuffling_spark, data_dir))
        assert impact == [
            (f, 20, 0, 0, 0, 0, 20 * (f == feeds[0])) for f in sorted(feeds)
        ]

    # Two non-broadcast lookup joins and three aggregations shuffle each claim five times.
    assert count_shuffled_rows(shuffling_spark, check_feed_impact) < 7 * len(claims)


@pytest.mark.parametrize("anchor", ["pharmacy_a", "unknown"])
def test_feed_impact_handles_nulls_duplicates_and_empty_population(
    spark, tmp_path, anchor
):
    # Synthetic claims. The medical claim matches no cohort but determines the inferred plan.
    claims = [
        make_claim("1", "2024-01-01", plan_id="B"),
        make_claim(
            "1", "2024-01-01", plan_id="A", claim_id=2, feed="medical_a", code=None
        ),
        make_claim("2", "2024-01-01", claim_id=3),
        make_claim(None, "2024-01-01", claim_id=4, feed=""),
    ]
    data_dir = write_tables(
        tmp_path,
        claims=claims * 2,
        code_lists=OBESITY_LIST,
        patient_bmi=[{"patient_id": "2", "bmi_band": "BMI 40+"}] * 2,
    )
    expected = [
        ("", 2, 1, 0, 0, 0, 0),
        ("medical_a", 2, 1, 0, 0, 0, 1),
        ("pharmacy_a", 0, 0, 2, 1, 0, 0),
    ]
    if anchor == "unknown":
        expected = [(feed, *[0] * 6) for feed, *_ in expected]
    assert (
        rows(
            eligibility_feed_impact(
                spark, data_dir, study=StudyConfig(anchor_feed=anchor)
            )
        )
        == expected
    )


def test_feed_impact_is_empty_without_claims(spark, empty_dir):
    assert rows(eligibility_feed_impact(spark, empty_dir)) == []
