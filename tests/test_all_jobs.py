"""Test every job against its reference SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelcare.definitions import list_definition_names, build_duckdb_sql
from reelcare.jobs import JOBS
from reelcare.workspace import checkpoint, materialize
from tests.support import assert_matches_sql, assert_scalable, checking_stored_plans

JOBS_WITH_SQL = [name for name in JOBS if name in list_definition_names()]
# Jobs that iterate, collect a boundary value to the driver, or must report even on empty input.
SENSITIVE_TO_EMPTY_INPUT = [
    *(name for name in JOBS if name not in JOBS_WITH_SQL),
    "film_catalog_final",
    "film_catalog_lineage",
    "film_catalog_extension",
    "catalog_lookup",
    "eligibility_evidence",
    "film_row_preview",
    "film_filter_attrition",
    "film_missing_values",
    "film_numeric_summary",
    "film_key_summary",
    "film_source_validation",
    "film_title_fuzzy_matches",
    "similar_films",
    "film_series_groups",
    "actor_separation",
    "approx_similar_casts",
    "eligibility_funnel_counts",
    "eligibility_segments",
    "cohort_overlap",
    "cohort_monthly_backfill",
    "cohort_flags_monthly_merge",
    "frequent_diagnosis_sets",
    "claims_load_validation",
    "validated_eligibility",
    "quarantine_impact",
    "claims_upsert",
    "stream_patient_cohorts",
    "stream_distinct_claims",
]
CASES = [
    *((name, data) for data in ("sample", "odd") for name in JOBS_WITH_SQL),
    *((name, "empty") for name in SENSITIVE_TO_EMPTY_INPUT),
]


def check_job(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result_df, data_dir, build_duckdb_sql(name))
    else:
        assert result_df.collect() == []
    assert_scalable(result_df)


@pytest.fixture(scope="module")
def outcomes(request, spark, shuffling_spark, sample_dir, odd_dir, empty_dir):
    """Yield futures for the selected cases, run concurrently as none saturates the cores alone."""
    setups = {
        "sample": (spark, sample_dir),
        "odd": (shuffling_spark, odd_dir),
        "empty": (spark, empty_dir),
    }
    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {}
    with checking_stored_plans(spark):
        for case in (item.callspec.params for item in selected_tests):
            session, data_dir = setups[case["data"]]
            futures[case["name"], case["data"]] = pool.submit(
                check_job, session, case["name"], data_dir
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(outcomes, name, data):
    outcomes[name, data].result()


@pytest.mark.parametrize("store", [materialize, checkpoint])
def test_plan_check_detects_cross_join_before_write(spark, store):
    cross_joined_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    with checking_stored_plans(spark), pytest.raises(
        AssertionError, match="the plan holds"
    ):
        store(cross_joined_df)
