"""Cohort membership flags for claims and patients in the trailing claims window."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import flag
from reelcare.functions.sql import quoted
from reelcare.operators.joins import skew_join
from reelcare.plans.claims.code_sets import cohort_codes, comorbidity_codes
from reelcare.plans.claims.study import DEFAULT_STUDY, StudyConfig
from reelcare.sources.partitions import MONTH_COLUMNS, date_condition, latest_date
from reelcare.sources.tables import read_table

# A claim in any of these cohorts qualifies a patient for the study population.
STUDY_COHORTS = (
    "rx_injectable",
    "rx_any",
    "rx_focus",
    "dx_obesity",
    "px_obesity",
    "rx_glp1",
    "dx_t2d",
)
COMORBIDITY_COHORTS = (
    "pediatric",
    "morbid",
    "overweight",
    "induced",
    "comorbid",
    "preg_bariatric",
)
IDENTITY_COLUMNS = ("patient_id", "person_id")


class ClaimsWindow(NamedTuple):
    """Service date range from ``days`` before ``end`` through ``end``. Empty if ``end`` is None."""

    end: dt.date | None
    days: int

    def bounds(self) -> tuple[Column, Column]:
        """Return the start and end dates as constants, for file skipping and partition pruning."""
        start_sql, end_sql = self._ends()
        return F.expr(start_sql), F.expr(end_sql)

    def of(self, claims: DataFrame) -> DataFrame:
        """Filter claims to the window, pruning other months if they are partitioned by month."""
        return claims.filter(date_condition(claims, "service_date", *self._ends()))

    def _ends(self) -> tuple[str, str]:
        end_sql = f"DATE '{self.end}'" if self.end else "date(NULL)"
        return f"date_sub({end_sql}, {self.days})", end_sql


def claims_window(
    claims: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> ClaimsWindow:
    """Return the window that ends on the anchor feed's latest service date."""
    anchor_claims = claims.filter(F.col("feed") == study.anchor_feed)
    return ClaimsWindow(latest_date(anchor_claims, "service_date"), study.window_days)


def flag_claims(
    claims: DataFrame,
    code_sets: DataFrame,
    cohorts: Sequence[str],
    window: ClaimsWindow | None,
) -> DataFrame:
    """Return claims in the window whose code is in a requested cohort, with a 0/1 flag per cohort.

    The code sets are first aggregated to one row per code, so the join never duplicates a claim.
    If ``window`` is None, no date filter is applied.
    """
    cohort = F.col("cohort")
    flags = (F.max(flag(cohort == name)).alias(name) for name in cohorts)
    codes = code_sets.filter(cohort.isin(*cohorts)).groupBy("code").agg(*flags)
    return skew_join(window.of(claims) if window else claims, codes, ["code"])


def aggregate_flags(
    df: DataFrame, keys: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key, setting each flag to 1 if it is 1 on any of the key's rows."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"max({n}) AS {n}") for n in map(quoted, flags))
    )


def claim_cohort_flags(
    spark: SparkSession,
    data_dir: str,
    code_sets: DataFrame | None = None,
    cohorts: Sequence[str] = STUDY_COHORTS,
    window: ClaimsWindow | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Flag claim lines from the trailing two years with the cohorts their codes belong to."""
    claims = read_table(spark, data_dir, "claims", months=True)
    if code_sets is None:
        code_sets = cohort_codes(read_table(spark, data_dir, "code_lists"), study)
    flagged = flag_claims(
        claims, code_sets, cohorts, window or claims_window(claims, study)
    )
    return flagged.drop("plan_id", "loaded_at", *MONTH_COLUMNS.values())


def patient_cohort_flags(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Build the study population, with each patient's cohort flags for the window.

    A patient with two person ids has two rows.
    """
    return aggregate_flags(
        claim_cohort_flags(spark, data_dir, study=study),
        IDENTITY_COLUMNS,
        STUDY_COHORTS,
    )


def patient_comorbidity_flags(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Flag the comorbidities and obesity subtypes that a patient had at any time in the window."""
    codes = comorbidity_codes(read_table(spark, data_dir, "code_lists"))
    flagged = claim_cohort_flags(
        spark, data_dir, codes, COMORBIDITY_COHORTS, study=study
    )
    return aggregate_flags(flagged, ["patient_id"], COMORBIDITY_COHORTS)
