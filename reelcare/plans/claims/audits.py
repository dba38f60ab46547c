"""Audits to review before a monthly run: late feeds, feed overlap, unlisted codes, unmatched ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcare.operators.graph import connected_components
from reelcare.operators.joins import skew_join
from reelcare.plans.claims.code_sets import all_codes
from reelcare.plans.claims.cohorts import IDENTITY_COLUMNS, claims_window
from reelcare.plans.claims.payers import (
    best_guess_plan,
    latest_recorded_plan,
    padded_patient_id,
)
from reelcare.plans.claims.study import DEFAULT_STUDY, StudyConfig
from reelcare.sources.tables import read_table
from reelcare.workspace import materialize


def claims_window_coverage(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Report each feed's latest dates and row counts before, within and after the claims window."""
    claims = read_table(spark, data_dir, "claims")
    start, end = claims_window(claims, study).bounds()
    service_date = F.col("service_date")
    return claims.groupBy("feed").agg(
        start.alias("window_start"),
        end.alias("window_end"),
        F.expr("max(service_date) AS latest_service_date"),
        F.expr("max(loaded_at) AS latest_loaded_at"),
        F.count_if(service_date < start).alias("rows_before"),
        F.count_if(service_date.between(start, end)).alias("rows_inside"),
        F.count_if(service_date > end).alias("rows_after"),
        F.count_if(service_date.isNull()).alias("rows_undated"),
    )


def claims_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claim ids per combination of feeds, and how many have conflicting plans.

    Each claim is aggregated to its distinct feeds and min/max plan id, regardless of line count.
    """
    return (
        read_table(spark, data_dir, "claims")
        .groupBy("claim_id")
        .agg(
            F.expr("array_join(sort_array(collect_set(feed)), '+') AS feeds"),
            F.expr("count(*) AS row_count"),
            F.expr("min(plan_id) <> max(plan_id) AS has_conflict"),
        )
        .groupBy("feeds")
        .agg(
            F.expr("count(*) AS claim_count"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("count_if(has_conflict) AS plan_conflicts"),
        )
    )


def unlisted_claim_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim codes missing from all code lists, and suggest a likely match.

    A suggestion is a listed code that differs only in case, dots, spaces or leading zeros.
    """
    listed = read_table(spark, data_dir, "code_lists", ["code"]).distinct()
    normalized_code = F.expr(
        "trim(LEADING '0' FROM translate(upper(code), '. ', '')) AS loose_code"
    )
    suggestions = listed.groupBy(normalized_code).agg(
        F.expr("min(code) AS suggested_code")
    )
    unlisted = (
        skew_join(read_table(spark, data_dir, "claims"), listed, ["code"], "left_anti")
        .filter("code IS NOT NULL")
        .groupBy("code")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT patient_id) AS patient_count"),
        )
    )
    return (
        unlisted.select("*", normalized_code)
        .join(suggestions, "loose_code", "left")
        .drop("loose_code")
    )


def code_set_usage(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Count claim lines and patients per cohort and code in the window, for code set maintenance.

    Codes without claims have zero counts. ``sole_patients`` counts the patients who would leave
    the cohort if the code were removed from it.
    """
    claims = read_table(spark, data_dir, "claims", months=True)
    codes = materialize(
        all_codes(read_table(spark, data_dir, "code_lists"), study).dropna()
    )
    recent_claims = (
        claims_window(claims, study).of(claims).filter("patient_id IS NOT NULL")
    )
    line_counts = (
        skew_join(recent_claims, codes, ["code"])
        .groupBy("patient_id", "cohort", "code")
        .count()
    )
    usage = (
        line_counts.withColumn(
            "own_codes", F.count("*").over(Window.partitionBy("patient_id", "cohort"))
        )
        .groupBy("cohort", "code")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS patient_count"),
            F.expr("count_if(own_codes = 1) AS sole_patients"),
        )
    )
    return codes.join(usage, ["cohort", "code"], "left").fillna(0)


def patient_id_match_audit(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """List patients whose ``patient_ref`` rows are missing, duplicated, or match only on padded id.

    Plans are joined on the padded id but age and gender on the exact id, so a 'padded_only'
    patient has a recorded plan and no demographics.
    """
    patient_ref = read_table(spark, data_dir, "patient_ref", ["patient_id"])
    exact_counts = patient_ref.groupBy("patient_id").agg(
        F.expr("count(*) AS exact_rows")
    )
    padded_counts = patient_ref.groupBy(
        padded_patient_id(study).alias("padded_id")
    ).agg(F.expr("count(*) AS padded_rows"))
    patients = read_table(spark, data_dir, "claims", ["patient_id"]).dropna().distinct()
    patients = patients.withColumn("padded_id", padded_patient_id(study)).join(
        exact_counts, "patient_id", "left"
    )
    finding_expr = """CASE
        WHEN padded_rows = 0 THEN 'missing'
        WHEN exact_rows = 0 THEN 'padded_only'
        WHEN padded_rows > 1 THEN 'several'
    END AS finding"""
    matched = skew_join(patients, padded_counts, ["padded_id"], "left").fillna(0)
    return matched.selectExpr("*", finding_expr).filter("finding IS NOT NULL")


def plan_guess_agreement(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Measure how often the inferred plan matches the recorded most frequent or most recent one."""
    kinds = ("frequent", "recent")
    recorded_plans = (
        read_table(spark, data_dir, "patient_ref")
        .select(
            padded_patient_id(study).alias("padded_id"),
            *(latest_recorded_plan(k).alias(k) for k in kinds),
        )
        .unpivot("padded_id", kinds, "kind", "recorded_plan")
        .dropna()
        .distinct()
    )
    conditions = {}
    for kind in kinds:
        conditions[f"{kind}_known"] = f"kind = '{kind}'"
        conditions[f"{kind}_agrees"] = f"kind = '{kind}' AND recorded_plan = plan_id"
    inferred_plans = best_guess_plan(spark, data_dir, study=study)
    with_padded_id = inferred_plans.withColumn("padded_id", padded_patient_id(study))
    return (
        skew_join(with_padded_id, recorded_plans, ["padded_id"], "left")
        .groupBy("patient_id", "payment_method")
        .agg(
            *(
                F.expr(f"bool_or({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .groupBy("payment_method")
        .agg(
            F.expr("count(*) AS patient_count"),
            *(F.expr(f"count_if({n}) AS {n}") for n in conditions),
        )
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient ids that are transitively linked through shared person ids.

    The cluster id is the smallest patient id in the connected component.
    """
    identities = read_table(spark, data_dir, "claims", IDENTITY_COLUMNS).filter(
        "patient_id IS NOT NULL"
    )
    edges = materialize(identities.toDF("node", "hub").distinct())
    components = materialize(connected_components(edges))
    clusters = components.groupBy("component").agg(
        F.expr("min(node) AS cluster_id"),
        F.expr("count(DISTINCT node) AS patient_count"),
        F.expr("count(DISTINCT hub) AS person_count"),
    )
    patients = components.selectExpr("node AS patient_id", "component").distinct()
    return skew_join(patients, clusters, ["component"]).drop("component")
