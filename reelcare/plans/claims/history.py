"""Cohort membership across monthly runs: historical backfill and incremental merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcare.operators.intervals import merge_intervals
from reelcare.operators.joins import skew_join
from reelcare.plans.claims.code_sets import cohort_codes, cohort_rules
from reelcare.plans.claims.cohorts import (
    STUDY_COHORTS,
    ClaimsWindow,
    claims_window,
    aggregate_flags,
    flag_claims,
)
from reelcare.plans.claims.study import DEFAULT_STUDY, StudyConfig
from reelcare.sources.keyed_table import TOMBSTONE, KeyedTable
from reelcare.sources.tables import read_table, replace_table
from reelcare.workspace import materialize, resolve_output_folder


def cohort_monthly_backfill(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Backfill each cohort's size, entries and exits for every historical monthly run.

    All runs are computed at once. Each claim makes its patient a member for an interval of runs;
    the merged intervals give the entries and exits, and their running sum gives the sizes.
    """
    claims = read_table(spark, data_dir, "claims").filter("service_date IS NOT NULL")
    runs = materialize(_monthly_runs(claims, study))
    window_dates_sql = (
        f"explode(sequence(window_end - {study.window_days}, window_end))"
    )
    run_calendar = (
        runs.selectExpr("run", f"{window_dates_sql} AS service_date")
        .groupBy("service_date")
        .agg(F.expr("min(run) AS first_run"), F.expr("max(run) AS last_run"))
    )
    codes = cohort_codes(read_table(spark, data_dir, "code_lists"), study)
    matched_claims = skew_join(claims.filter("patient_id IS NOT NULL"), codes, ["code"])
    intervals = (
        skew_join(matched_claims, run_calendar, ["service_date"])
        .groupBy("patient_id", "cohort", "first_run")
        .agg(F.expr("max(last_run) AS last_run"))
    )
    merged_intervals = merge_intervals(
        intervals, ["patient_id", "cohort"], "first_run", "last_run", 1
    )
    turnover = (
        merged_intervals.selectExpr(
            "cohort", "stack(2, first_run, 1, last_run + 1, 0) AS (run, enters)"
        )
        .groupBy("cohort", "run")
        .agg(
            F.expr("sum(enters) AS entered_count"),
            F.expr("sum(1 - enters) AS exited_count"),
        )
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("run")
    cohort_size = (
        F.sum(F.expr("entered_count - exited_count"))
        .over(cumulative_window)
        .alias("patient_count")
    )
    return (
        runs.withColumn("cohort", F.explode(F.lit(list(cohort_rules(study)))))
        .join(turnover, ["cohort", "run"], "left")
        .fillna(0)
        .select("window_end", "cohort", cohort_size, "entered_count", "exited_count")
    )


def diff_patient_flags(old_flags: DataFrame, new_flags: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of patient flags."""
    flags_sql = f"struct({', '.join(STUDY_COHORTS)})"
    change_kind_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old_flags.selectExpr("patient_id", f"{flags_sql} AS old")
        .join(
            new_flags.selectExpr("patient_id", f"{flags_sql} AS new"),
            "patient_id",
            "full",
        )
        .filter("NOT old <=> new")
        .selectExpr("patient_id", f"{change_kind_sql} AS change_kind", "new.*")
        .fillna(0)
    )


def cohort_flags_monthly_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Merge this month's changes into the ``patient_flags`` table and return them.

    The first run initializes the table from claims loaded before this month. Changes are logged
    to ``patient_flag_changes`` before they are committed, and each month is applied only once.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    claims = read_table(spark, data_dir, "claims", months=True)
    codes = cohort_codes(read_table(spark, data_dir, "code_lists"), study)

    def compute_patient_flags(
        source_claims: DataFrame, window: ClaimsWindow
    ) -> DataFrame:
        flagged_claims = flag_claims(
            source_claims.filter("patient_id IS NOT NULL"), codes, STUDY_COHORTS, window
        )
        return aggregate_flags(flagged_claims, ["patient_id"], STUDY_COHORTS)

    window = claims_window(claims, study)
    table = KeyedTable(spark, f"{output_folder}/patient_flags", ["patient_id"])
    if not table.exists():
        month_start = F.trunc(window.bounds()[1], "month").cast("timestamp_ntz")
        prior_claims = claims.filter(F.col("loaded_at") < month_start)
        table.upsert(
            compute_patient_flags(prior_claims, claims_window(prior_claims, study)),
            "start",
        )
    month = f"{window.end:%Y-%m}" if window.end else "undated"
    changelog_path = f"patient_flag_changes/month={month}"
    if table.has_applied(month):
        return spark.read.parquet(f"{output_folder}/{changelog_path}")
    changes = replace_table(
        diff_patient_flags(table.read(), compute_patient_flags(claims, window)),
        output_folder,
        changelog_path,
    )
    is_delete = F.expr("change_kind = 'delete'")
    table.upsert(changes.withColumn(TOMBSTONE, is_delete).drop("change_kind"), month)
    return changes


def _monthly_runs(claims: DataFrame, study: StudyConfig) -> DataFrame:
    """Return ``run`` and ``window_end`` for each calendar month with claims in the anchor feed."""
    return (
        claims.filter(F.col("feed") == study.anchor_feed)
        .groupBy(F.trunc("service_date", "month"))
        .agg(F.expr("max(service_date) AS window_end"))
        .selectExpr("sort_array(collect_list(window_end)) AS ends")
        .selectExpr("posexplode(ends) AS (run, window_end)")
    )
