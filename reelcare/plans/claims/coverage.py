"""Plan coverage status by brand, derived from monthly formulary snapshots.

A snapshot has one row per benefit group. The dominant status is that of the single group with
the most covered lives; lives are never summed across groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcare.operators.joins import as_of_join, latest_snapshot, skew_join
from reelcare.operators.ranking import top_with_ties
from reelcare.plans.claims.code_sets import drug_brands, injectable_brands
from reelcare.plans.claims.study import DEFAULT_STUDY, PLACEHOLDER_DATE, StudyConfig
from reelcare.sources.tables import read_table, replace_table
from reelcare.workspace import materialize, resolve_output_folder

PLAN_BRAND_KEY = ("plan_id", "brand")
_SNAPSHOT_KEY = (*PLAN_BRAND_KEY, "snapshot_month")
# Statuses under which a plan covers a brand without restrictions.
COVERED_STATUSES = ("PREFERRED", "COVERED")


def dominant_statuses(
    formulary: DataFrame,
    nulls_highest: bool = False,
    group_cols: Sequence[str] = _SNAPSHOT_KEY,
) -> DataFrame:
    """Return the dominant statuses, including ties, in the latest snapshot per ``group_cols``."""
    sort_desc = F.desc_nulls_first if nulls_highest else F.desc_nulls_last
    order_by = [F.desc("snapshot_month"), sort_desc("lives")]
    return top_with_ties(
        _largest_group_per_status(formulary, nulls_highest), group_cols, order_by
    )


def current_statuses(formulary: DataFrame, nulls_highest: bool = False) -> DataFrame:
    """Return the dominant statuses for each plan and brand from its own latest snapshot."""
    return dominant_statuses(formulary, nulls_highest, PLAN_BRAND_KEY)


def monthly_statuses(formulary: DataFrame) -> DataFrame:
    """Return one dominant status per plan, brand and snapshot, breaking ties alphabetically."""
    order_by = [F.desc_nulls_last("lives"), F.asc_nulls_last("coverage_status")]
    dominant = top_with_ties(
        _largest_group_per_status(formulary), _SNAPSHOT_KEY, order_by
    )
    return dominant.select(*_SNAPSHOT_KEY, "coverage_status")


def formulary_status(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Find each plan's dominant statuses for the focus and rival brands in the latest snapshot.

    The latest month is taken over the whole table, so a plan or brand missing from it has no row.
    """
    snapshot = latest_snapshot(
        read_table(spark, data_dir, "formulary"), "snapshot_month"
    )
    in_scope = F.isnotnull("plan_id") & F.col("brand").isin(
        study.focus_brand, study.rival_brand
    )
    return current_statuses(snapshot.filter(in_scope), study.null_lives_highest).drop(
        "snapshot_month"
    )


def status_intervals(formulary: DataFrame) -> DataFrame:
    """Collapse consecutive months with the same status into intervals per plan and brand.

    A missing month ends an interval.
    """
    formulary = formulary.dropna(subset=[*_SNAPSHOT_KEY, "coverage_status"])
    formulary = formulary.withColumn(
        "snapshot_month", F.trunc("snapshot_month", "month")
    )
    # Gaps and islands: subtracting the row number gives consecutive months the same key.
    status_window = Window.partitionBy(*PLAN_BRAND_KEY, "coverage_status").orderBy(
        "snapshot_month"
    )
    island_key = F.add_months("snapshot_month", -F.row_number().over(status_window))
    latest_month = formulary.agg(F.max("snapshot_month")).scalar()
    return (
        monthly_statuses(formulary)
        .withColumn("run", island_key)
        .groupBy(*PLAN_BRAND_KEY, "coverage_status", "run")
        .agg(
            F.expr("min(snapshot_month) AS first_month"),
            F.expr("max(snapshot_month) AS last_month"),
            F.expr("int(count(*)) AS month_count"),
        )
        .select(
            *PLAN_BRAND_KEY,
            "first_month",
            "last_month",
            "coverage_status",
            "month_count",
        )
        .withColumn("is_current", F.col("last_month") == latest_month)
    )


def formulary_status_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the table of coverage status intervals per plan and brand."""
    intervals = status_intervals(read_table(spark, data_dir, "formulary"))
    return replace_table(
        intervals, resolve_output_folder(spark, output_dir), "formulary_status_spells"
    )


def coverage_change_impact(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Compare a brand's fills, new starts and share in a plan before and after each status change.

    The "after" period includes the month of the change. A start is a patient's first fill of the
    brand on any plan, and share is relative to the plan's fills of all obesity drugs.
    """
    history_window = Window.partitionBy(*PLAN_BRAND_KEY).orderBy("first_month")
    changes = (
        status_intervals(read_table(spark, data_dir, "formulary"))
        .withColumn(
            "old", F.lag(F.struct("last_month", "coverage_status")).over(history_window)
        )
        .filter("add_months(old.last_month, 1) = first_month")
        .select(
            *PLAN_BRAND_KEY, "first_month", "old.coverage_status", "coverage_status"
        )
        .toDF(*PLAN_BRAND_KEY, "change_month", "old_status", "new_status")
    )
    comparison_months = changes.selectExpr(
        "*", f"explode(sequence(-{months}, {months} - 1)) AS step"
    )
    comparison_months = comparison_months.withColumn(
        "month", F.add_months("change_month", "step")
    )
    metric_templates = {
        "fills": "sum(if(filled = brand AND {period}, fills, 0))",
        "starts": "sum(if(filled = brand AND {period}, starts, 0))",
        "share": "sum(if(filled = brand AND {period}, fills, 0)) / sum(if({period}, fills, NULL))",
    }
    agg_exprs = (
        F.expr(template.format(period=period_filter)).alias(f"{name}_{suffix}")
        for name, template in metric_templates.items()
        for suffix, period_filter in (("before", "step < 0"), ("after", "step >= 0"))
    )
    volumes = comparison_months.join(
        _monthly_fills(spark, data_dir), ["plan_id", "month"], "left"
    )
    return volumes.groupBy(*changes.columns).agg(*agg_exprs)


def fills_with_coverage(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Join each injectable fill to its plan's status for the brand as of the service date."""
    brands = injectable_brands(read_table(spark, data_dir, "code_lists"), study)
    claims = read_table(spark, data_dir, "claims").filter("service_date IS NOT NULL")
    claim_lines = skew_join(claims, brands, ["code"])
    fills = claim_lines.select(
        "claim_id", "plan_id", "service_date", "brand"
    ).distinct()
    status_history = monthly_statuses(
        read_table(spark, data_dir, "formulary").dropna(subset=_SNAPSHOT_KEY)
    )
    return as_of_join(
        fills, status_history, PLAN_BRAND_KEY, "service_date", "snapshot_month"
    )


def _monthly_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``fills`` and ``starts`` per ``plan_id``, ``month`` and ``filled`` brand."""
    claims = read_table(spark, data_dir, "claims").filter(
        F.col("service_date") != PLACEHOLDER_DATE
    )
    claim_lines = skew_join(
        claims, drug_brands(read_table(spark, data_dir, "code_lists")), ["code"]
    )
    fills = materialize(
        claim_lines.select("patient_id", *PLAN_BRAND_KEY, "service_date")
        .dropna()
        .distinct()
    )
    first_fills = fills.groupBy("patient_id", "brand").agg(
        F.expr("min(service_date) AS first_fill")
    )
    return (
        skew_join(fills, first_fills, ["patient_id", "brand"])
        .groupBy(
            "plan_id",
            F.expr("trunc(service_date, 'month') AS month"),
            F.expr("brand filled"),
        )
        .agg(
            F.expr("count(*) AS fills"),
            F.expr("count_if(service_date = first_fill) AS starts"),
        )
    )


def _largest_group_per_status(
    formulary: DataFrame, nulls_highest: bool = False
) -> DataFrame:
    """Pre-aggregate to one row per snapshot and status to avoid sorting a large plan's groups."""
    max_lives_sql = (
        "if(count(lives) < count(*), NULL, max(lives))"
        if nulls_highest
        else "max(lives)"
    )
    grouped = formulary.groupBy(*PLAN_BRAND_KEY, "coverage_status", "snapshot_month")
    return grouped.agg(F.expr(f"{max_lives_sql} AS lives"))
