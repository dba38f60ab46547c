"""Streaming jobs for cohort memberships, treatment episodes and fills after a diagnosis."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import recode
from reelcare.operators.intervals import merge_intervals
from reelcare.operators.joins import as_of_join, skew_join
from reelcare.plans.claims.code_sets import cohort_codes, filter_by_code_list
from reelcare.plans.claims.cohorts import ClaimsWindow, claims_window
from reelcare.plans.claims.journeys import dated_claims
from reelcare.plans.claims.study import DEFAULT_STUDY, StudyConfig
from reelcare.sources.keyed_table import TOMBSTONE, KeyedTable
from reelcare.sources.tables import read_table
from reelcare.streaming.runner import (
    DEFAULT_STREAM,
    StreamJob,
    StreamSettings,
    deduplicate_stream,
    merge_batch,
)
from reelcare.workspace import ScratchFolder, materialize

_EVENT_COLUMNS = ("patient_id", "service_date", "code")
_MEMBERSHIP_KEY = ("patient_id", "cohort")
_FILL_COLUMNS = ("patient_id", "claim_id", "fill_date", "fill_month")


def stream_patient_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    settings: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Update each patient's cohort memberships as claims arrive and the window advances.

    The ``memberships`` table also holds hits dated after the window end, flagged ``is_pending``
    until the window reaches them. The window end is committed together with the rows.
    """
    job = StreamJob(spark, "patient_cohorts", output_dir, settings)
    codes = materialize(cohort_codes(read_table(spark, data_dir, "code_lists"), study))
    table = job.table("memberships", _MEMBERSHIP_KEY)

    def process_batch(claims: DataFrame, label: str) -> None:
        commit_note = table.note()
        previous_end = commit_note and dt.date.fromisoformat(commit_note)
        end = max(
            filter(None, [previous_end, claims_window(claims, study).end]), default=None
        )
        window = ClaimsWindow(end, study.window_days)
        compact = partial(_compact_hits, window=window)
        hits = skew_join(dated_claims(claims), codes, ["code"])
        changes = compact(hits.withColumnRenamed("service_date", "last_hit_date")).drop(
            TOMBSTONE
        )
        if end != previous_end and table.exists():
            changes = changes.unionByName(
                _get_reached_or_expired_hits(table.read(), window)
            )
        merge_batch(table, compact, changes, label, note=end and end.isoformat())

    memberships = job.maintain(
        job.source(data_dir, "claims", "feed", *_EVENT_COLUMNS), table, process_batch
    )
    return memberships.filter("NOT is_pending").drop("is_pending")


def stream_treatment_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_gap_days: int = 60,
    settings: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Sessionize each patient's obesity-drug fills into episodes that end after a long gap.

    Each new fill date is a one-day episode that is merged with the patient's existing episodes,
    so a late-arriving fill can extend an episode or merge two.
    """
    job = StreamJob(spark, "treatment_episodes", output_dir, settings)
    claims = dated_claims(job.source(data_dir, "claims", *_EVENT_COLUMNS))
    fills = filter_by_code_list(
        claims, read_table(spark, data_dir, "code_lists"), "drugs_a"
    )
    new_episodes = deduplicate_stream(
        fills.select("patient_id", "service_date")
    ).selectExpr(
        "patient_id",
        "service_date AS first_fill",
        "service_date AS last_fill",
        "1 AS fill_days",
    )

    def merge_episodes(episodes: DataFrame) -> DataFrame:
        total_fill_days = F.expr("int(sum(fill_days)) AS fill_days")
        return merge_intervals(
            episodes,
            ["patient_id"],
            "first_fill",
            "last_fill",
            max_gap_days,
            total_fill_days,
        )

    table = job.table("episodes", ["patient_id"])
    return job.maintain(
        new_episodes, table, partial(merge_batch, table, merge_episodes)
    )


def stream_fills_after_diagnosis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    within_days: int = 90,
    study: StudyConfig = DEFAULT_STUDY,
    settings: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Match each obesity-drug fill to the latest obesity diagnosis up to ``within_days`` before it.

    Either side may arrive arbitrarily late, so both are stored as tables. Each batch matches its
    own fills and rematches stored fills in the months after its diagnoses. A stream-stream join
    would hold all of a high-volume patient's fills in one task, and emit a row per diagnosis.
    """
    job = StreamJob(spark, "fills_after_diagnosis", output_dir, settings)
    diagnoses = job.table(
        "diagnoses", ["patient_id", "diagnosis_date"], lookup=["patient_id"]
    )
    fills = job.table("fills", _FILL_COLUMNS, lookup=["patient_id", "fill_month"])
    code_list_by_feed = {
        **dict.fromkeys(study.pharmacy_feeds, "drugs_a"),
        **dict.fromkeys(study.medical_feeds, "diagnosis_list"),
    }
    codes = materialize(
        read_table(spark, data_dir, "code_lists", ["list_name", "code"]).distinct()
    )

    def process_batch(claims: DataFrame, label: str) -> None:
        claims = claims.withColumn("list_name", recode("feed", code_list_by_feed))
        with ScratchFolder(spark) as scratch:
            events = scratch.keep(skew_join(claims, codes, codes.columns, "left_semi"))
            _match_fills(events, diagnoses, fills, within_days, label)

    claims = dated_claims(
        job.source(data_dir, "claims", "feed", "claim_id", *_EVENT_COLUMNS)
    )
    return (
        job.maintain(claims, fills, process_batch)
        .filter("diagnosis_date IS NOT NULL")
        .drop("fill_month")
    )


def _match_fills(
    events: DataFrame,
    diagnoses: KeyedTable,
    fills: KeyedTable,
    within_days: int,
    label: str,
) -> None:
    """Upsert a batch's diagnoses, then match and upsert every fill that the batch may affect."""
    diagnosis_events = events.filter("list_name = 'diagnosis_list'")
    new_diagnoses = diagnosis_events.selectExpr(
        "patient_id", "service_date AS diagnosis_date"
    )
    diagnoses.upsert(new_diagnoses.distinct(), label)
    fills_to_match = events.filter("list_name = 'drugs_a'").selectExpr(
        "patient_id",
        "claim_id",
        "service_date AS fill_date",
        "trunc(service_date, 'month') AS fill_month",
    )
    if fills.exists():
        month_range = f"trunc(diagnosis_date, 'month'), diagnosis_date + {within_days}, INTERVAL 1 MONTH"
        months = new_diagnoses.selectExpr(
            "patient_id", f"explode(sequence({month_range})) AS fill_month"
        )
        fills_to_match = fills_to_match.union(fills.read(months).select(*_FILL_COLUMNS))
    history = diagnoses.read(events.select("patient_id"))
    matched_fills = as_of_join(
        fills_to_match.distinct(),
        history,
        ["patient_id"],
        "fill_date",
        "diagnosis_date",
        within_days,
    )
    fills.upsert(matched_fills, label)


def _get_reached_or_expired_hits(
    stored_hits: DataFrame, window: ClaimsWindow
) -> DataFrame:
    """Return pending hits dated up to the window end, and expired hits dated before its start."""
    start, end = window.bounds()
    hit_date = F.col("last_hit_date")
    return stored_hits.filter(
        (F.col("is_pending") & (hit_date <= end)) | (hit_date < start)
    )


def _compact_hits(hits: DataFrame, window: ClaimsWindow) -> DataFrame:
    """Keep each membership's latest hit up to the window end, plus a pending row per later date."""
    start, end = window.bounds()
    hit_date = F.col("last_hit_date")
    return (
        hits.withColumn(
            "pending_day", F.when(hit_date <= end, None).otherwise(hit_date)
        )
        .groupBy(*_MEMBERSHIP_KEY, "pending_day")
        .agg(F.expr("max(last_hit_date) AS last_hit_date"))
        .withColumn("is_pending", F.isnotnull("pending_day"))
        .withColumn(TOMBSTONE, (hit_date < start).eqNullSafe(True))
        .drop("pending_day")
    )
