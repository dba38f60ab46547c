"""Monthly job that builds study patient profiles and evaluates treatment eligibility.

Conflicting source data fans a patient out into multiple rows: two person ids, tied coverage
statuses, several BMI bands or opt-in values. All combinations are kept, so count distinct
patients rather than rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import bucketize
from reelcare.operators.joins import combine_lookups, repeat_rows, skew_join
from reelcare.operators.mapping import add_chained_flags
from reelcare.plans.claims.code_sets import all_codes, code_set_tables
from reelcare.plans.claims.cohorts import (
    COMORBIDITY_COHORTS,
    IDENTITY_COLUMNS,
    STUDY_COHORTS,
    claims_window,
    aggregate_flags,
    flag_claims,
)
from reelcare.plans.claims.coverage import formulary_status
from reelcare.plans.claims.payers import (
    PLAN_COLUMNS,
    Feeds,
    infer_plans,
    plan_opt_in,
    read_claims,
    read_recorded_plans,
    resolve_plans,
)
from reelcare.plans.claims.study import DEFAULT_STUDY, NO_MATCH, StudyConfig
from reelcare.sources.releases import Release
from reelcare.sources.tables import read_table
from reelcare.workspace import ScratchFolder, resolve_output_folder, run_together

_TEXT_COLUMNS = (
    *PLAN_COLUMNS,
    "focus_status",
    "rival_status",
    "age_band",
    "gender",
    "opt_in",
    "bmi_band",
)
PROFILE_COLUMNS = (
    *IDENTITY_COLUMNS,
    *STUDY_COHORTS,
    *_TEXT_COLUMNS,
    *COMORBIDITY_COHORTS,
)
ALL_COHORTS = (*STUDY_COHORTS, *COMORBIDITY_COHORTS)
_IS_MEMBER = f"1 IN ({', '.join(STUDY_COHORTS)})"

# Inclusive lower bound of each age band. Despite its label, '65+' starts at 66.
AGE_BANDS = {
    "0-12": 0,
    "13-17": 13,
    "18-25": 18,
    "26-35": 26,
    "36-45": 36,
    "46-55": 46,
    "56-65": 56,
    "65+": 66,
}

_UNSPECIFIED = (
    f"dx_obesity = 1 AND bmi_band IN ('{NO_MATCH}', 'Other or unspecified obesity')"
)
# A patient can qualify under any one of these criteria.
QUALIFYING_CRITERIA = {
    "bmi_30_plus": "dx_obesity = 1 AND bmi_band IN ('BMI 30-34.9', 'BMI 35-39.9', 'BMI 40+')",
    "bmi_27_comorbid": "dx_obesity = 1 AND bmi_band = 'BMI 27-29.9' AND comorbid = 1",
    "unspecified_comorbid": f"{_UNSPECIFIED} AND comorbid = 1 AND 1 IN (overweight, induced)",
    "pregnancy_comorbid": "preg_bariatric = 1 AND comorbid = 1",
    "unspecified_morbid": f"{_UNSPECIFIED} AND morbid = 1",
}
_QUALIFIES = f"1 IN ({', '.join(QUALIFYING_CRITERIA)})"
# 'final_eligible' ignores age and drug use, so it is not a subset of 'pre_final_eligible'.
ELIGIBILITY_RULES = {
    **QUALIFYING_CRITERIA,
    "unspecified_pediatric": f"{_UNSPECIFIED} AND pediatric = 1",
    "pediatric_only": (
        "unspecified_pediatric = 1"
        " AND 1 NOT IN (bmi_27_comorbid, unspecified_comorbid, unspecified_morbid)"
    ),
    "pre_final_eligible": (
        f"{_QUALIFIES} AND pediatric_only = 0 AND age_band NOT IN ('0-12', '13-17')"
    ),
    "working_eligible": "pre_final_eligible = 1 AND rx_glp1 = 0",
    "final_eligible": f"{_QUALIFIES} AND unspecified_pediatric = 0",
}


def age_band() -> Column:
    """Bucket ``age`` into bands, returning '-' if it is unknown and null if it is negative."""
    return bucketize(F.col("age"), AGE_BANDS, NO_MATCH)


def build_weighted_profile(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig,
    scratch: ScratchFolder | None = None,
    feeds: Feeds | DataFrame | None = None,
    flags: DataFrame | None = None,
) -> DataFrame:
    """Return ``PROFILE_COLUMNS`` plus ``copies``, the number of profile rows each row represents.

    Claims, formulary and patient reference data are scanned concurrently. The results are
    materialized in ``scratch`` to prevent recomputation downstream. Pass ``flags`` to reuse
    per-identity flags that are already materialized.
    """
    checkpoint = (scratch or ScratchFolder(spark)).keep
    claims, payer_claims = read_claims(spark, data_dir, feeds, study)
    code_lists = read_table(spark, data_dir, "code_lists")
    flags, plan_attributes, recorded_plans, patient_attributes = run_together(
        spark,
        lambda: (
            checkpoint(_patient_flags(claims, code_lists, study))
            if flags is None
            else flags
        ),
        lambda: checkpoint(_read_plan_attributes(spark, data_dir, study)),
        lambda: checkpoint(read_recorded_plans(spark, data_dir, study)),
        lambda: checkpoint(read_patient_attributes(spark, data_dir)),
    )
    inferred_plans = infer_plans(
        payer_claims, flags.filter(_IS_MEMBER), study.plans_since
    )
    profile = build_member_rows(
        flags, inferred_plans, recorded_plans, patient_attributes, study
    )
    profile = skew_join(profile, plan_attributes, ["final_plan"], "left")
    return profile.fillna(NO_MATCH, _TEXT_COLUMNS).selectExpr(
        *PROFILE_COLUMNS, "copies"
    )


def build_member_rows(
    flags: DataFrame,
    inferred_plans: DataFrame,
    recorded_plans: DataFrame,
    patient_attributes: DataFrame,
    study: StudyConfig,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the profile without plan attributes. ``scope`` lists the columns identifying a run."""
    patient_key = [*scope, "patient_id"]
    # All three inputs have few rows per patient, so their joins can share one partitioning.
    patient_details = (
        aggregate_flags(flags, patient_key, COMORBIDITY_COHORTS)
        .join(inferred_plans, patient_key, "left")
        .join(patient_attributes, "patient_id", "left")
    )
    members = flags.filter(_IS_MEMBER).drop(*COMORBIDITY_COHORTS)
    profile = resolve_plans(
        skew_join(members, patient_details, patient_key, "left"), recorded_plans, study
    )
    return profile.fillna(NO_MATCH, ["age_band", "gender", "bmi_band"]).fillna(
        0, COMORBIDITY_COHORTS
    )


def with_eligibility(profile: DataFrame) -> DataFrame:
    """Add the ten eligibility flags to the profile without filtering any rows."""
    return add_chained_flags(profile, ELIGIBILITY_RULES)


def standings(
    flags: DataFrame, patient_attributes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Flag whether each study patient has any ``final_eligible`` row, regardless of plan."""
    patient_key = [*scope, "patient_id"]
    patient_details = aggregate_flags(flags, patient_key, COMORBIDITY_COHORTS).join(
        patient_attributes, "patient_id", "left"
    )
    members = flags.filter(_IS_MEMBER).select(*patient_key, *STUDY_COHORTS).distinct()
    profile = members.join(patient_details, patient_key).fillna(
        NO_MATCH, ["age_band", "bmi_band"]
    )
    return aggregate_flags(with_eligibility(profile), patient_key, ["final_eligible"])


def patient_profile(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Assemble each study patient's cohorts, plan, coverage, demographics and comorbidities."""
    return repeat_rows(build_weighted_profile(spark, data_dir, study), "copies")


def patient_eligibility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    feeds: Feeds | None = None,
) -> DataFrame:
    """Run the monthly job end to end, from raw claims to the patient table with eligibility flags.

    Publishes ``cohort_code_sets``, ``comorbidity_code_sets`` and ``patient_eligibility`` in one
    release and cleans up intermediate data. The job does not depend on previous output, so an
    interrupted run is safe to retry. ``feeds`` optionally maps each feed name to its claims and
    plan table, replacing the unioned claims.
    """
    with ScratchFolder(spark) as scratch, Release(
        spark, resolve_output_folder(spark, output_dir)
    ) as release:
        return add_monthly_tables(release, scratch, data_dir, study, feeds)


def add_monthly_tables(
    release: Release,
    scratch: ScratchFolder,
    data_dir: str,
    study: StudyConfig,
    feeds: Feeds | DataFrame | None = None,
    flags: DataFrame | None = None,
) -> DataFrame:
    """Add the monthly job's three tables to a release and return the stored patient table."""
    spark = release.spark

    def write_patient_eligibility() -> DataFrame:
        profile = build_weighted_profile(spark, data_dir, study, scratch, feeds, flags)
        return release.add(
            "patient_eligibility", with_eligibility(repeat_rows(profile, "copies"))
        )

    code_sets = code_set_tables(spark, data_dir, study).items()
    patients, *_ = run_together(
        spark,
        write_patient_eligibility,
        *(partial(release.add, *item) for item in code_sets),
    )
    return patients


def _patient_flags(
    claims: DataFrame, code_lists: DataFrame, study: StudyConfig
) -> DataFrame:
    """Compute study and comorbidity flags per identity in a single scan of the claims window."""
    flagged_claims = flag_claims(
        claims, all_codes(code_lists, study), ALL_COHORTS, claims_window(claims, study)
    )
    return aggregate_flags(flagged_claims, IDENTITY_COLUMNS, ALL_COHORTS)


def read_patient_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each patient's age bands and genders and combine them with their BMI bands."""
    patient_ref = read_table(spark, data_dir, "patient_ref").fillna(
        NO_MATCH, ["gender"]
    )
    demographics = patient_ref.select(
        "patient_id", age_band().alias("age_band"), "gender"
    )
    return combine_lookups(
        [demographics, read_table(spark, data_dir, "patient_bmi")], "patient_id"
    )


def _read_plan_attributes(
    spark: SparkSession, data_dir: str, study: StudyConfig
) -> DataFrame:
    """Build a lookup of coverage statuses and opt-in values, keyed by ``final_plan``."""
    statuses = formulary_status(spark, data_dir, study)
    brand_by_column = {
        "focus_status": study.focus_brand,
        "rival_status": study.rival_brand,
    }
    lookups = [
        statuses.filter(F.col("brand") == brand).selectExpr(
            "plan_id", f"coverage_status AS {name}"
        )
        for name, brand in brand_by_column.items()
    ]
    lookups.append(plan_opt_in(spark, data_dir, study))
    return combine_lookups(lookups, "plan_id").withColumnRenamed(
        "plan_id", "final_plan"
    )
