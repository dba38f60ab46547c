"""Patient count reports for the monthly job.

A patient may have several rows, so each report aggregates to one row per patient and group before
counting. This is exact, and cheaper than one distinct count per measure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import flag
from reelcare.plans.claims.cohorts import (
    COMORBIDITY_COHORTS,
    IDENTITY_COLUMNS,
    STUDY_COHORTS,
    claim_cohort_flags,
    aggregate_flags,
)
from reelcare.plans.claims.coverage import COVERED_STATUSES
from reelcare.plans.claims.eligibility import (
    ELIGIBILITY_RULES,
    PROFILE_COLUMNS,
    build_weighted_profile,
    with_eligibility,
)
from reelcare.plans.claims.study import DEFAULT_STUDY, OPTED_IN, StudyConfig

# Attributes, other than the person id, that can differ between a patient's rows.
_ATTRIBUTE_GROUPS = {
    "plans": "final_plan, final_method",
    "statuses": "focus_status, rival_status",
    "demographics": "age_band, gender",
    "opt_ins": "opt_in",
    "bmi_bands": "bmi_band",
}


def eligibility_funnel_counts(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Count the patients in each cohort and those meeting each eligibility rule.

    ``row_count`` shows how much summing a flag over all rows would overcount.
    """
    flags = (*STUDY_COHORTS, *COMORBIDITY_COHORTS, *ELIGIBILITY_RULES)
    measures = ("population", *flags)
    profiles = with_eligibility(_known_patients(spark, data_dir, study))
    patients = (
        profiles.withColumn("population", F.lit(1))
        .groupBy("patient_id")
        .agg(*(F.expr(f"sum({name} * copies) AS {name}") for name in measures))
    )
    totals_sql = ", ".join(
        f"""struct(
            '{name}' AS measure_name,
            count_if({name} > 0) AS patient_count,
            coalesce(sum({name}), 0) AS row_count,
            try_divide(count_if({name} > 0), count(*)) AS population_share)"""
        for name in measures
    )
    return patients.selectExpr(f"array({totals_sql}) AS totals").selectExpr(
        "inline(totals)"
    )


def plan_access_summary(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Count eligible and treated patients by plan, coverage status and opt-in status."""
    counts = _count_patients(
        with_eligibility(_known_patients(spark, data_dir, study)),
        [("final_plan", "focus_status", "rival_status", "opt_in")],
        {
            "eligible_count": "final_eligible",
            "treated_count": "final_eligible * rx_focus",
        },
    )
    return counts.withColumn(
        "treated_share", F.try_divide("treated_count", "eligible_count")
    )


def effective_access_summary(
    spark: SparkSession,
    data_dir: str,
    open_statuses: Sequence[str] = COVERED_STATUSES,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Count eligible patients with access to each brand by payment method; null marks the total.

    Effective access requires a plan that has opted in and whose status for the brand is in
    ``open_statuses``. A patient with conflicting rows counts if any single row gives access.
    """
    eligible = with_eligibility(_known_patients(spark, data_dir, study)).filter(
        "final_eligible = 1"
    )
    conditions = {
        "opted_in": F.col("opt_in") == OPTED_IN,
        "focus_open": F.col("focus_status").isin(*open_statuses),
        "rival_open": F.col("rival_status").isin(*open_statuses),
    }
    counts = _count_patients(
        eligible.withColumns(
            {name: flag(condition) for name, condition in conditions.items()}
        ),
        [("final_method",), ()],
        {
            "opted_in_count": "opted_in",
            "covered_count": "focus_open",
            "access_count": "focus_open * opted_in",
            "rival_access_count": "rival_open * opted_in",
        },
    )
    return counts.withColumn(
        "access_share", F.try_divide("access_count", "patient_count")
    )


def eligibility_segments(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Count eligible patients by payment method, age band and gender; null marks a subtotal.

    A patient in several segments counts once in a subtotal.
    """
    dimensions = ("final_method", "age_band", "gender")
    return _count_patients(
        with_eligibility(_known_patients(spark, data_dir, study)),
        [subset for size in (3, 2, 1, 0) for subset in combinations(dimensions, size)],
        {
            f"{stage}_count": f"{stage}_eligible"
            for stage in ("pre_final", "working", "final")
        },
    )


def cohort_overlap(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Count the patients shared by each pair of the seven study cohorts."""
    flagged_claims = claim_cohort_flags(spark, data_dir, study=study).filter(
        "patient_id IS NOT NULL"
    )
    overlaps_sql = ", ".join(
        f"""struct(
            '{a}' AS cohort_a,
            '{b}' AS cohort_b,
            coalesce(sum({a}), 0) AS patients_a,
            coalesce(sum({b}), 0) AS patients_b,
            coalesce(sum({a} * {b}), 0) AS patients_both)"""
        for a, b in combinations(sorted(STUDY_COHORTS), 2)
    )
    union_size = "patients_a + patients_b - patients_both"
    return (
        aggregate_flags(flagged_claims, ["patient_id"], STUDY_COHORTS)
        .selectExpr(f"array({overlaps_sql}) AS overlaps")
        .selectExpr("inline(overlaps)")
        .selectExpr("*", f"try_divide(patients_both, {union_size}) AS jaccard")
    )


def profile_fanout_audit(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """List patients with multiple profile rows and the distinct value count of each attribute.

    No lookup joins on the person id, so each of a patient's person ids has the same values.
    Counting them per person id spreads a skewed patient id across many tasks.
    """
    distinct_counts = (
        F.expr(f"bigint(size(collect_set(struct({columns})))) AS {name}")
        for name, columns in _ATTRIBUTE_GROUPS.items()
    )
    return (
        _known_patients(spark, data_dir, study)
        .repartition(*IDENTITY_COLUMNS)
        .groupBy(*PROFILE_COLUMNS)
        .agg(F.expr("sum(copies) AS copies"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(*) AS distinct_rows"),
            *distinct_counts,
        )
        .groupBy("patient_id")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(distinct_rows) AS distinct_rows"),
            F.expr("count(*) AS person_ids"),
            *(F.max(name).alias(name) for name in _ATTRIBUTE_GROUPS),
        )
        .filter("row_count > 1")
    )


def _known_patients(
    spark: SparkSession, data_dir: str, study: StudyConfig
) -> DataFrame:
    return build_weighted_profile(spark, data_dir, study).filter(
        "patient_id IS NOT NULL"
    )


def _count_patients(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], flag_exprs: Mapping[str, str]
) -> DataFrame:
    """Count total and flagged patients per group. The first grouping set must list all columns."""
    columns = grouping_sets[0]
    return (
        df.groupingSets(
            [[*keys, "patient_id"] for keys in grouping_sets], *columns, "patient_id"
        )
        .agg(*(F.expr(f"max({expr}) AS {name}") for name, expr in flag_exprs.items()))
        .groupBy(*columns)
        .agg(
            F.expr("count(*) AS patient_count"),
            *(F.expr(f"sum({n}) AS {n}") for n in flag_exprs),
        )
    )
