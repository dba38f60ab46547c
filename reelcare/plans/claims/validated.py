"""Run the monthly job on validated claims only, and report how validation affects patients.

On raw claims, a single row with a mistyped future date shifts the window for the whole study. Here
the claims are first validated and partitioned by month, so later steps can prune partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import matching_labels
from reelcare.operators.stacking import union_by_name
from reelcare.plans.claims.code_sets import all_codes
from reelcare.plans.claims.cohorts import (
    IDENTITY_COLUMNS,
    ClaimsWindow,
    aggregate_flags,
    flag_claims,
)
from reelcare.plans.claims.eligibility import (
    ALL_COHORTS,
    add_monthly_tables,
    read_patient_attributes,
    standings,
)
from reelcare.plans.claims.intake import (
    ACCEPTED,
    add_judged_claims,
    with_validation_status,
)
from reelcare.plans.claims.study import DEFAULT_STUDY, StudyConfig
from reelcare.sources.releases import Release
from reelcare.sources.tables import read_table
from reelcare.workspace import ScratchFolder, materialize, resolve_output_folder

_RUNS = ("raw", "validated")


class DamagedFeedError(ValueError):
    """Raised when a feed's rejection rate is too high to publish the monthly release."""


def validated_eligibility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    most_rejected: float | None = None,
) -> DataFrame:
    """Validate the claims, write them by month, and run the monthly job on the accepted ones.

    The two ``claims_load_validation`` tables and the three ``patient_eligibility`` tables are
    published atomically, so patients are always consistent with their source claims. If any feed's
    fraction of quarantined rows exceeds ``most_rejected``, the job fails before identifying
    patients, and the previous release stays current.
    """
    with ScratchFolder(spark) as scratch, Release(
        spark, resolve_output_folder(spark, output_dir)
    ) as release:
        accepted, quarantined = add_judged_claims(release, data_dir, study)
        if most_rejected is not None:
            _check_rejection_rates(
                union_by_name([accepted, quarantined]), most_rejected
            )
        return add_monthly_tables(release, scratch, data_dir, study, accepted)


def quarantine_impact(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """List the patients whose eligibility changes when quarantined claims are excluded.

    ``raw_standing`` and ``validated_standing`` are 'eligible', 'in_study' or 'absent'. ``reasons``
    concatenates the rejection reasons of the patient's quarantined claims that had counted toward a
    cohort. It is empty if there are none; the change is then caused by the window, which ends on
    the anchor feed's latest accepted claim. One scan of the claims finds the windows, and both runs
    share a second.
    """
    claims, plans = (
        read_table(spark, data_dir, name) for name in ("claims", "payer_plans")
    )
    codes = all_codes(read_table(spark, data_dir, "code_lists"), study)
    flags = _flags_by_run(with_validation_status(claims, plans, study), codes, study)

    def eligibility_status(run: str) -> Column:
        eligible = f"max(if(run = '{run}', final_eligible, NULL))"
        label = f"CASE {eligible} WHEN 1 THEN 'eligible' WHEN 0 THEN 'in_study' ELSE 'absent' END"
        return F.expr(label).alias(f"{run}_standing")

    identity_flags = aggregate_flags(flags, ["run", *IDENTITY_COLUMNS], ALL_COHORTS)
    eligibility_by_run = standings(
        identity_flags, read_patient_attributes(spark, data_dir), ["run"]
    )
    statuses = eligibility_by_run.groupBy("patient_id").agg(
        *map(eligibility_status, _RUNS)
    )
    reasons_expr = F.expr(
        "array_join(sort_array(collect_set(verdict)), ',') AS reasons"
    )
    reasons = (
        flags.filter(F.col("verdict") != ACCEPTED)
        .groupBy("patient_id")
        .agg(reasons_expr)
    )
    changed = statuses.filter("raw_standing <> validated_standing")
    return changed.join(reasons, "patient_id", "left").fillna("", ["reasons"])


def _flags_by_run(
    claims_with_status: DataFrame, codes: DataFrame, study: StudyConfig
) -> DataFrame:
    """Aggregate cohort flags by identity and ``verdict``, and explode to each applicable ``run``."""
    date = F.col("service_date")
    is_accepted = F.col("verdict") == ACCEPTED
    anchor_claims = claims_with_status.filter(F.col("feed") == study.anchor_feed)
    window_ends = anchor_claims.agg(
        F.max(date), F.max(F.when(is_accepted, date))
    ).first()
    in_raw_window, in_validated_window = (
        date.between(*ClaimsWindow(end, study.window_days).bounds())
        for end in window_ends
    )
    recent_claims = claims_with_status.filter(
        F.isnotnull("patient_id") & (in_raw_window | in_validated_window)
    )
    claims_with_runs = recent_claims.withColumns(
        dict(zip(_RUNS, (in_raw_window, in_validated_window & is_accepted)))
    )
    flagged_claims = flag_claims(claims_with_runs, codes, ALL_COHORTS, None)
    flags = materialize(
        aggregate_flags(
            flagged_claims, [*IDENTITY_COLUMNS, "verdict", *_RUNS], ALL_COHORTS
        )
    )
    return flags.withColumn(
        "run", F.explode(matching_labels({run: F.col(run) for run in _RUNS}))
    )


def _check_rejection_rates(claims_with_status: DataFrame, most_rejected: float) -> None:
    rejection_rates = claims_with_status.groupBy("feed").agg(
        F.expr(f"avg(int(verdict <> '{ACCEPTED}')) AS share")
    )
    worst = rejection_rates.orderBy(F.desc("share"), "feed").first()
    if worst and worst.share > most_rejected:
        raise DamagedFeedError(
            f"{worst.share:.1%} of the rows of {worst.feed} are unusable;"
            f" at most {most_rejected:.1%} may be"
        )
