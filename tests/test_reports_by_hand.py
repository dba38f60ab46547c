"""Check reports against manually computed results. All test data is synthetic."""

from __future__ import annotations

import pytest

from reelcare.jobs import JOBS
from reelcare.plans.claims.study import StudyConfig
from reelcare.sources.releases import Published
from tests.support import assert_same_rows, make_claim, parse_date, rows, write_tables
from tests.test_film_jobs import (
    SOURCES,
    make_credit,
    flat,
    make_lookup,
    names,
    nested,
    make_page,
)

CODES = [
    {"code": "E66", "list_name": "diagnosis_list"},
    {"code": "Q", "list_name": "drugs_a", "brand": "QUORVA"},
    {"code": "W", "list_name": "drugs_a", "brand": "WEMBRAL"},
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, settings=None, **tables):
        data_dir = write_tables(tmp_path, **{"code_lists": CODES, **tables})
        return JOBS[job_name](spark, data_dir, **settings or {})

    return run_job


def make_fills(patient_id, *dates, code="Q", **overrides):
    return [make_claim(patient_id, date, code=code, **overrides) for date in dates]


def make_coverage_row(month, status, lives=1, brand="QUORVA", plan_id="P"):
    return {
        "plan_id": plan_id,
        "brand": brand,
        "snapshot_month": parse_date(f"2024-{month:02d}-01"),
        "coverage_status": status,
        "lives": lives,
    }


def test_persistence_skips_placeholder_dates_and_has_no_gaps(run):
    claims = [
        *make_fills(
            "stays",
            "1900-01-01",
            "2024-09-01",
            "2024-10-01",
            "2024-11-01",
            "2024-12-01",
        ),
        *make_fills("tries once", "2024-01-01", "2024-11-20"),
        *make_fills("stops later", "2024-01-01", "2024-03-01"),
    ]
    assert_same_rows(
        rows(run("treatment_persistence", claims=claims).drop("brand")),
        [
            (0, 1, 0, 3, 2 / 3),
            (1, 0, 0, 2, 2 / 3),
            (2, 1, 0, 2, 1 / 3),
            (3, 0, 1, 1, 1 / 3),
        ],
    )


def test_access_requires_both_coverage_and_opt_in(run):
    plans = {"both": "A", "covered": "B", "opted in": "C", "not eligible": "A"}
    bridge_fields = {"plan_source": "bridge", "relationship": "ONE TO MANY"}
    result = run(
        "effective_access_summary",
        claims=[
            make_claim(patient, "2024-01-01", plan_id=plan)
            for patient, plan in plans.items()
        ],
        patient_bmi=[
            {"patient_id": patient, "bmi_band": "BMI 40+"}
            for patient in list(plans)[:3]
        ],
        payer_plans=[
            {"plan_id": plan, "plan_name": plan, **bridge_fields} for plan in "ABC"
        ],
        opt_in_sheet=[{"plan_name": plan, "opt_in": "OPT-IN"} for plan in "AC"],
        formulary=[
            make_coverage_row(1, "COVERED", plan_id="A"),
            make_coverage_row(1, "PREFERRED", plan_id="B"),
            make_coverage_row(1, "RESTRICTED", plan_id="C"),
            make_coverage_row(1, "COVERED", brand="WEMBRAL", plan_id="C"),
        ],
    )
    assert rows(result) == [(method, 3, 2, 2, 1, 1, 1 / 3) for method in (None, "-")]


def test_code_usage_reports_unused_codes_and_single_code_patients(run):
    codes = [{"code": code, "list_name": "procedure_list"} for code in "ABC"]
    claims = [
        *make_fills("1", "2024-01-01", "2024-02-01", code="A"),
        *make_fills("2", "2024-01-01", code="A"),
        *make_fills("2", "2024-01-01", code="B"),
        *make_fills("3", "2020-01-01", code="C"),
    ]
    result = run("code_set_usage", claims=claims, code_lists=codes)
    assert rows(result.drop("cohort")) == [
        ("A", 3, 2, 1),
        ("B", 1, 1, 0),
        ("C", 0, 0, 0),
    ]


def test_backfill_counts_entries_and_exits(run):
    claims = [
        make_claim("1", "2021-01-10"),
        make_claim("2", "2023-01-10"),
        make_claim("2", "2023-02-03"),
    ]
    result = run("cohort_monthly_backfill", claims=claims).filter(
        "cohort = 'dx_obesity'"
    )
    assert rows(result.drop("cohort")) == [
        (parse_date("2021-01-10"), 1, 1, 0),
        (parse_date("2023-01-10"), 2, 1, 0),
        (parse_date("2023-02-03"), 1, 0, 1),
    ]


def test_status_spell_ends_on_missing_month_or_status_change(run):
    formulary = [
        make_coverage_row(1, "A"),
        make_coverage_row(2, "A", 9),
        make_coverage_row(2, "B", 5),
        make_coverage_row(4, "A"),
        make_coverage_row(5, "B"),
    ]
    assert rows(
        run("formulary_status_spells", formulary=formulary).drop("plan_id", "brand")
    ) == [
        (parse_date("2024-01-01"), parse_date("2024-02-01"), "A", 2, False),
        (parse_date("2024-04-01"), parse_date("2024-04-01"), "A", 1, False),
        (parse_date("2024-05-01"), parse_date("2024-05-01"), "B", 1, True),
    ]


@pytest.mark.parametrize(("highest", "status"), [(False, "A"), (True, "B")])
def test_null_lives_ordering_is_configurable(run, highest, status):
    formulary = [
        make_coverage_row(1, "A", 9),
        make_coverage_row(1, "B", None),
        make_coverage_row(1, "B", 1),
    ]
    result = run(
        "formulary_status",
        {"study": StudyConfig(null_lives_highest=highest)},
        formulary=formulary,
    )
    assert rows(result, "coverage_status") == [(status,)]


def test_fills_get_coverage_status_as_of_service_date(run):
    claims = make_fills(
        "1", "2024-01-31", "2024-02-01", "2024-04-30", "2025-01-01", plan_id="P"
    )
    result = run(
        "fills_with_coverage",
        claims=claims,
        formulary=[make_coverage_row(2, "A"), make_coverage_row(5, "B")],
    )
    actual = rows(result, "service_date", "coverage_status")
    assert [status for _, status in actual] == [None, "A", "A", "B"]


def test_counts_fills_and_starts_before_and_after_coverage_change(run):
    claims = [
        *make_fills("old", "2024-01-31", "2024-02-01", "2024-05-01", plan_id="P"),
        *make_fills("new", "1900-01-01", "2024-07-31", "2024-08-01", plan_id="P"),
        *make_fills("rival", "2024-03-01", code="W", plan_id="P"),
    ]
    formulary = [
        make_coverage_row(4, "A"),
        make_coverage_row(5, "B"),
        make_coverage_row(7, "C"),
    ]
    result = run("coverage_change_impact", claims=claims, formulary=formulary)
    assert rows(result) == [
        ("P", "QUORVA", parse_date("2024-05-01"), "A", "B", 1, 2, 0, 1, 0.5, 1.0)
    ]


def test_plan_years_count_distinct_claims_not_claim_lines(run):
    claims = [
        *make_fills("1", "2021-01-01", plan_id="B", claim_id=1),
        *make_fills("1", "2021-02-01", plan_id="B", claim_id=2),
        *make_fills("1", *["2021-03-01"] * 3, plan_id="A", claim_id=3),
        *make_fills("1", "2022-01-01", "2024-01-01", plan_id="A", claim_id=4),
    ]
    assert rows(run("patient_plan_years", claims=claims).drop("patient_id")) == [
        (2021, "B", 2, "A", None),
        (2022, "A", 1, "A", True),
        (2024, "A", 1, "A", None),
    ]


def test_time_from_diagnosis_to_treatment(run):
    claims = [
        *(make_claim(patient, "2024-02-01") for patient in "12"),
        *make_fills("1", "2024-01-15"),
        *make_fills("1", "2024-03-01", "2024-04-01", code="W"),
        *make_fills("3", "2024-03-01"),
    ]
    assert rows(
        run("diagnosis_to_treatment", claims=claims).drop("diagnosis_date")
    ) == [
        ("1", parse_date("2024-03-01"), "WEMBRAL", 29, True),
        ("2", None, None, None, False),
    ]


def test_counts_starts_refills_and_brand_switches(run):
    claims = [
        *make_fills("1", "2024-01-01", "2024-01-01", "2024-01-10", "2024-01-20"),
        *make_fills("1", "2024-02-01", code="W"),
        *make_fills("2", "2024-01-05"),
    ]
    assert rows(run("brand_switches", claims=claims)) == [
        (parse_date("2024-01-01"), None, "QUORVA", 2, 2),
        (parse_date("2024-01-01"), "QUORVA", "QUORVA", 2, 1),
        (parse_date("2024-02-01"), "QUORVA", "WEMBRAL", 1, 1),
    ]


def test_agreement_between_inferred_and_recorded_plans(run):
    patient_ref = [
        {"patient_id": "001", "frequent_plan_y1": "A", "recent_plan_y0": "B"},
        {"patient_id": "2", "frequent_plan_y0": "B", "frequent_plan_y1": "A"},
    ]
    claims = [make_claim(patient, "2024-01-01", plan_id="A") for patient in "123"]
    result = run("plan_guess_agreement", claims=claims, patient_ref=patient_ref * 2)
    assert rows(result) == [(None, 3, 2, 1, 1, 0)]


def test_source_mix_counts_films_by_selected_source(run):
    assert rows(run("catalog_source_mix", **SOURCES)) == [
        (1971, "flat", 3, 0, 0, 0),
        (2001, "nested", 1, 0, 0, 0),
        (2020, "scraped", 1, 0, 0, 1),
    ]


def test_master_records_merge_transitive_matches_but_not_remakes(spark, run, tmp_path):
    null_credits = {"director_name": None, "actor_1_name": None}
    films = [
        flat(1, "Kite", title_year=1999.0, actor_1_name="Cy"),
        flat(2, "Kite", title_year=1980.0),
        flat(
            3,
            "Kite",
            title_year=2000.0,
            director_name="Cy",
            actor_2_name="X",
            actor_3_name="Y",
        ),
        flat(4, "Kite", **null_credits),
        flat(5, "Kite", **null_credits),
        flat(6, None),
    ]
    tables = {
        "films_nested": [nested(1, "Kite", genres="[]")],
        "film_credits": [make_credit(1)],
    }
    settings = {"output_dir": f"{tmp_path}/out"}
    assert rows(run("film_master_records", settings, films_flat=films, **tables)) == [
        ("kite", 1, 2001, "di ed", "ann", "x", "y", "drama war", 3, 2),
        ("kite", 2, 1980, "flat director", "ann", None, None, "drama war", 1, 1),
        ("kite", 3, 1971, None, None, None, None, "drama war", 2, 1),
    ]
    lineage_df = Published(spark, f"{tmp_path}/out").read("film_master_sources")
    actual = rows(lineage_df, "source", "row_no", "version_no")
    assert [version for *_, version in actual] == [1, 2, 1, 3, 3, 1]


def test_reconciliation_reports_legacy_discrepancies(spark, run, tmp_path):
    tables = {
        **SOURCES,
        "film_pages": [make_page(1, 2019, "Lost")],
        "film_lookups": [make_lookup("Lost", "War")],
    }
    result = run(
        "film_catalog_reconciliation", {"output_dir": f"{tmp_path}/out"}, **tables
    )
    assert rows(result) == [
        ("everywhere", "actor_2_name", "Bo Li", "bo li"),
        ("everywhere", "genres", "drama science fiction", "drama sci-fi"),
        ("lost", "actor_1_name", None, "ann"),
        ("lost", "actor_2_name", None, "max"),
        ("lost", "actor_3_name", None, " "),
        ("lost", "director_name", None, "pat"),
        ("lost", "genres", None, "war"),
        ("lost", "title_year", None, "2019"),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/reconciliation_summary")) == [
        (3, 1, 1, 0)
    ]


def test_director_actor_pairs_require_at_least_two_shared_films(run):
    crew = names("Di", job="Director")
    casts = {"1": names("Ann", "Di"), "2": names("Ann", "Bo", "Di"), "3": names("Ann")}
    credits = [
        make_credit(
            int(film_id), film_id=film_id, cast_list=casts[film_id], crew_list=crew
        )
        for film_id in casts
    ]
    films = [
        nested(1, "One", vote_average=6.0, vote_count=1),
        nested(
            2,
            "Two",
            film_id="2",
            release_date="2010-01-01",
            vote_average=0.0,
            vote_count=0,
        ),
    ]
    result = run("director_actor_pairs", film_credits=credits, films_nested=films)
    assert rows(result) == [("Di", "Ann", 3, 2001, 2010, 6.0)]


def test_genre_trends(run):
    war_genre = {"genres": names("War")}
    films = [
        nested(1, "A", vote_average=8.0, vote_count=3, **war_genre),
        nested(2, "B", film_id="2", vote_average=4.0, vote_count=1, **war_genre),
        nested(3, "C", film_id="3", genres="[]"),
        nested(4, "D", film_id="4", release_date="2002-01-01", **war_genre),
    ]
    assert_same_rows(
        rows(run("genre_year_trends", films_nested=films)),
        [(2001, "War", 2, 2 / 3, 7.0, 2), (2002, "War", 1, 1.0, None, -1)],
    )
