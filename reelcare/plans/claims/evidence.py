"""Supporting evidence for each patient's eligibility, and when it lapses without new claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import flag, matching_labels
from reelcare.operators.joins import skew_join
from reelcare.plans.claims.code_sets import all_codes
from reelcare.plans.claims.cohorts import (
    COMORBIDITY_COHORTS,
    IDENTITY_COLUMNS,
    STUDY_COHORTS,
    ClaimsWindow,
    claims_window,
    aggregate_flags,
    flag_claims,
)
from reelcare.plans.claims.eligibility import (
    ALL_COHORTS,
    QUALIFYING_CRITERIA,
    add_monthly_tables,
    with_eligibility,
)
from reelcare.plans.claims.payers import Feeds, read_claims
from reelcare.plans.claims.study import DEFAULT_STUDY, StudyConfig
from reelcare.sources.releases import Release
from reelcare.sources.tables import read_table
from reelcare.workspace import ScratchFolder, resolve_output_folder

# Cohorts whose latest claim is reported, keyed by output column prefix.
_EVIDENCE_FLAGS = {"obesity": "dx_obesity", "comorbid": "comorbid"}


def eligibility_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    feeds: Feeds | None = None,
) -> DataFrame:
    """Run the monthly job and report each eligible patient's rules, latest claims and lapse date.

    ``lapse_date`` is the first window end at which the patient would have no ``final_eligible``
    row if the window slid forward with no new claims. The ``eligibility_evidence`` table is
    published together with the three tables from ``patient_eligibility``, using the same scan of
    the claims.
    """
    claims, _ = read_claims(spark, data_dir, feeds, study)
    window = claims_window(claims, study)
    codes = all_codes(read_table(spark, data_dir, "code_lists"), study)
    with ScratchFolder(spark) as scratch, Release(
        spark, resolve_output_folder(spark, output_dir)
    ) as release:
        latest_matches = scratch.keep(
            _summarize_latest_matches(
                flag_claims(claims, codes, ALL_COHORTS, window), window
            )
        )
        flags = latest_matches.select(
            *IDENTITY_COLUMNS, *(flag(F.col(c) > 0).alias(c) for c in ALL_COHORTS)
        )
        patients = add_monthly_tables(release, scratch, data_dir, study, feeds, flags)
        evidence_inputs = (
            df.filter("patient_id IS NOT NULL") for df in (patients, latest_matches)
        )
        return release.add(
            "eligibility_evidence", _build_evidence(*evidence_inputs, window)
        )


def _summarize_latest_matches(
    flagged_claims: DataFrame, window: ClaimsWindow
) -> DataFrame:
    """Compute, per identity, days until each flag expires and the latest evidence claims' sort keys."""
    days_to_expiry = F.datediff("service_date", window.bounds()[0]) + 1
    # Pack date and claim id into one numeric key; a struct would force a sort-based aggregation.
    sort_key = days_to_expiry.cast("decimal(10)") * F.expr(f"{2**64}BD") + F.col(
        "claim_id"
    )
    return flagged_claims.groupBy(*IDENTITY_COLUMNS).agg(
        *(
            F.max(F.col(cohort) * days_to_expiry).alias(cohort)
            for cohort in ALL_COHORTS
        ),
        *(
            F.max(F.when(F.col(c) == 1, sort_key)).alias(f"{prefix}_order")
            for prefix, c in _EVIDENCE_FLAGS.items()
        ),
    )


def _build_evidence(
    patients: DataFrame, latest_matches: DataFrame, window: ClaimsWindow
) -> DataFrame:
    window_start, window_end = window.bounds()
    sort_key_cols = [f"{prefix}_order" for prefix in _EVIDENCE_FLAGS]
    patient_matches = aggregate_flags(
        latest_matches, ["patient_id"], [*ALL_COHORTS, *sort_key_cols]
    )
    rule_flags = aggregate_flags(
        patients.filter("final_eligible = 1"), ["patient_id"], list(QUALIFYING_CRITERIA)
    )
    rule_names = F.array_join(
        matching_labels({c: F.col(c) == 1 for c in sorted(QUALIFYING_CRITERIA)}), ","
    )

    def decode_latest_claim(prefix: str, cohort: str) -> list[Column]:
        service_date = F.when(
            F.col(cohort) > 0, F.date_add(window_start, F.col(cohort) - 1)
        )
        claim_id = F.expr(
            f"bigint({prefix}_order - CAST({cohort} AS decimal(10)) * {2**64}BD)"
        )
        return [
            service_date.alias(f"{prefix}_date"),
            claim_id.alias(f"{prefix}_claim_id"),
        ]

    eligible_days = _days_eligible(patients, latest_matches, patient_matches)
    return (
        rule_flags.join(patient_matches, "patient_id")
        .join(eligible_days, "patient_id")
        .select(
            "patient_id",
            rule_names.alias("rule_names"),
            *(
                column
                for item in _EVIDENCE_FLAGS.items()
                for column in decode_latest_claim(*item)
            ),
            F.date_add(window_end, "days").alias("lapse_date"),
        )
    )


def _days_eligible(
    patients: DataFrame, latest_matches: DataFrame, patient_matches: DataFrame
) -> DataFrame:
    """Compute the number of ``days`` until each patient first has no eligible row.

    Eligibility changes only when a flag expires, so the rules are re-evaluated only on those days.
    An expiry can also make a row eligible, when a pediatric diagnosis leaves the window.
    """
    patient_details = patients.select("patient_id", "bmi_band", "age_band").distinct()
    patient_details = patient_details.join(
        patient_matches.select("patient_id", *COMORBIDITY_COHORTS), "patient_id"
    )
    profile = skew_join(
        latest_matches.select("patient_id", *STUDY_COHORTS),
        patient_details,
        ["patient_id"],
    )
    intervals = (
        profile.withColumn(
            "changes", F.sort_array(F.array_distinct(F.array(F.lit(0), *ALL_COHORTS)))
        )
        .selectExpr("*", "posexplode(changes) AS (at, since)")
        .filter(F.col("since") < F.greatest(*STUDY_COHORTS))
        .withColumns(
            {cohort: flag(F.col("since") < F.col(cohort)) for cohort in ALL_COHORTS}
        )
    )
    continuous_days_sql = """aggregate(sort_array(collect_list(struct(since, until))), 0,
        (days, spell) -> if(spell.since <= days, greatest(days, spell.until), days))"""
    return (
        with_eligibility(intervals)
        .filter("final_eligible = 1")
        .groupBy("patient_id", "since")
        .agg(F.expr("max(get(changes, at + 1)) AS until"))
        .groupBy("patient_id")
        .agg(F.expr(continuous_days_sql).alias("days"))
    )
