"""Streaming jobs for claim headers, plan volumes, inferred plans and formulary coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.plans.claims.coverage import PLAN_BRAND_KEY, current_statuses
from reelcare.plans.claims.payers import (
    PLAN_CHOICE,
    filter_claims_for_inference,
    most_claimed,
    with_payment_methods,
)
from reelcare.plans.claims.study import DEFAULT_STUDY, StudyConfig
from reelcare.sources.tables import read_table
from reelcare.streaming.runner import (
    DEFAULT_STREAM,
    StreamJob,
    StreamSettings,
    deduplicate_stream,
)
from reelcare.workspace import ScratchFolder

_CLAIM_HEADER_COLUMNS = ("claim_id", "patient_id", "plan_id", "service_date")


def stream_distinct_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    settings: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Deduplicate incoming claim lines from all feeds into claim headers, each written once."""
    job = StreamJob(spark, "distinct_claims", output_dir, settings)
    lines = job.source(data_dir, "claims", *_CLAIM_HEADER_COLUMNS)
    headers = deduplicate_stream(
        lines.filter(f"service_date >= DATE '{study.plans_since}'")
    )
    return job.append(headers, "headers")


def stream_plan_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weeks: int = 4,
    late_after_days: int = 30,
    settings: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Count each plan's total and late claim lines in sliding windows that start every Monday.

    A late-arriving row updates its windows, however old they are. Windows are computed from dates
    rather than timestamps, so they do not depend on the session time zone.
    """
    job = StreamJob(spark, "plan_activity", output_dir, settings)
    window_starts = ", ".join(f"monday - {7 * week}" for week in range(weeks))
    counts = (
        job.source(data_dir, "claims", "plan_id", "service_date", "loaded_at")
        .filter("service_date IS NOT NULL")
        .selectExpr(
            "plan_id",
            "service_date - weekday(service_date) AS monday",
            f"datediff(loaded_at, service_date) > {late_after_days} AS is_late",
        )
        .selectExpr("*", f"explode(array({window_starts})) AS window_start")
        .groupBy("plan_id", "window_start")
        .agg(
            F.expr("count(*) AS line_count"), F.expr("count_if(is_late) AS late_count")
        )
    )
    table = job.table("counts", ["plan_id", "window_start"])
    return job.maintain(counts, table, table.upsert)


def stream_best_guess_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    settings: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Update each patient's most frequently used plan and payment method as claims arrive.

    Counts never decrease, so only the stored top plan and the changed counts need comparing.
    """
    job = StreamJob(spark, "best_guess_plan", output_dir, settings)
    claims = filter_claims_for_inference(
        job.source(data_dir, "claims", "feed", *_CLAIM_HEADER_COLUMNS),
        study.plans_since,
    )
    enriched_claims = with_payment_methods(
        claims, read_table(spark, data_dir, "payer_plans"), study
    )
    counts = job.table("counts", PLAN_CHOICE)
    inferred_plans = job.table("guesses", ["patient_id"])

    def sum_claim_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*PLAN_CHOICE).agg(F.expr("sum(claim_count) AS claim_count"))

    def process_batch(new_claims: DataFrame, label: str) -> None:
        with ScratchFolder(spark) as scratch:
            deltas = scratch.keep(
                sum_claim_counts(new_claims.withColumn("claim_count", F.lit(1)))
            )
            counts.merge(deltas, sum_claim_counts, label)
            inferred_plans.merge(scratch.keep(counts.read(deltas)), most_claimed, label)

    return job.maintain(
        deduplicate_stream(enriched_claims.select(*PLAN_CHOICE, "claim_id")),
        inferred_plans,
        process_batch,
    )


def stream_formulary_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Update the dominant coverage statuses of each plan and brand as snapshot rows arrive.

    A newer snapshot replaces a plan-brand pair's rows; late rows from older snapshots are ignored.
    """
    job = StreamJob(spark, "formulary_status", output_dir, settings)
    formulary = job.source(data_dir, "formulary").dropna(
        subset=[*PLAN_BRAND_KEY, "snapshot_month"]
    )
    table = job.table("statuses", PLAN_BRAND_KEY)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(batch_df, current_statuses, label)

    return job.maintain(formulary, table, process_batch)
