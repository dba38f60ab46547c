"""Longitudinal patient analyses: plans, treatment initiation, brand use and diagnoses.

Claims are pre-aggregated to one row per patient and day (or year) before any sort, so even a
high-volume patient's row count is bounded by the date range.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcare.operators.intervals import merge_intervals
from reelcare.operators.itemsets import find_frequent_itemsets
from reelcare.operators.joins import skew_join
from reelcare.operators.ranking import first_per_group
from reelcare.operators.stacking import union_by_name
from reelcare.plans.claims.code_sets import (
    drug_brands,
    in_list,
    injectable_brands,
    filter_by_code_list,
)
from reelcare.plans.claims.cohorts import claims_window
from reelcare.plans.claims.study import DEFAULT_STUDY, PLACEHOLDER_DATE, StudyConfig
from reelcare.sources.tables import read_table
from reelcare.workspace import materialize


def dated_claims(claims: DataFrame) -> DataFrame:
    """Filter to claims with a non-null patient id and service date."""
    return claims.filter("patient_id IS NOT NULL AND service_date IS NOT NULL")


def patient_plan_years(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Find each patient's most frequent and most recent pharmacy plan per calendar year.

    Ties are broken by the smallest plan id. ``plan_changed`` is null after a year without claims.
    """
    prior_year_window = (
        Window.partitionBy("patient_id").orderBy("service_year").rangeBetween(-1, -1)
    )
    frequent_plan = F.col("frequent_plan")
    return (
        dated_claims(read_table(spark, data_dir, "claims"))
        .filter(F.col("feed").isin(*study.pharmacy_feeds) & F.isnotnull("plan_id"))
        .groupBy("patient_id", F.expr("year(service_date) AS service_year"), "plan_id")
        .agg(
            F.expr("count(DISTINCT claim_id) AS claims"),
            F.expr("max(service_date) AS latest"),
        )
        .groupBy("patient_id", "service_year")
        .agg(
            F.expr("min_by(plan_id, struct(-claims, plan_id)) AS frequent_plan"),
            F.expr("max(claims) AS frequent_claims"),
            F.expr(
                "min_by(plan_id, struct(-unix_date(latest), plan_id)) AS recent_plan"
            ),
        )
        .withColumn(
            "plan_changed",
            frequent_plan != F.max(frequent_plan).over(prior_year_window),
        )
    )


def diagnosis_to_treatment(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Measure the days from each patient's first obesity diagnosis to the next injectable fill."""
    code_lists = read_table(spark, data_dir, "code_lists")
    # Diagnosis codes get a null brand, so a single claims scan finds both diagnoses and fills.
    diagnosis_codes = (
        code_lists.filter(in_list("diagnosis_list")).select("code").distinct()
    )
    codes = union_by_name([injectable_brands(code_lists, study), diagnosis_codes])
    events = (
        skew_join(dated_claims(read_table(spark, data_dir, "claims")), codes, ["code"])
        .groupBy(
            "patient_id",
            "brand",
            F.expr("nvl2(brand, service_date, NULL) AS fill_date"),
        )
        .agg(F.expr("min(nvl2(brand, NULL, service_date)) AS diagnosed"))
    )
    first_diagnosis = F.min("diagnosed").over(Window.partitionBy("patient_id"))
    next_fill_sql = (
        "min(struct(fill_date, brand)) FILTER (WHERE fill_date >= diagnosis_date)"
    )
    return (
        events.withColumn("diagnosis_date", first_diagnosis)
        .filter("diagnosis_date IS NOT NULL")
        .groupBy("patient_id", "diagnosis_date")
        .agg(
            F.expr(f"{next_fill_sql} AS fill"),
            F.expr("count_if(fill_date < diagnosis_date) > 0 AS treated_before"),
        )
        .selectExpr(
            "patient_id",
            "diagnosis_date",
            "fill.*",
            "datediff(fill.fill_date, diagnosis_date) AS days_to_fill",
            "treated_before",
        )
    )


def brand_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly starts, refills and switches between brands in the obesity market.

    A start has a null ``from_brand``, and a refill has ``from_brand`` equal to ``to_brand``.
    """
    brands = drug_brands(read_table(spark, data_dir, "code_lists"))
    history_window = Window.partitionBy("patient_id").orderBy(
        "service_date", "to_brand"
    )
    return (
        skew_join(dated_claims(read_table(spark, data_dir, "claims")), brands, ["code"])
        .selectExpr("patient_id", "service_date", "brand AS to_brand")
        .distinct()
        .withColumn("from_brand", F.lag("to_brand").over(history_window))
        .groupBy(
            F.expr("trunc(service_date, 'month') AS service_month"),
            "from_brand",
            "to_brand",
        )
        .agg(
            F.expr("count(*) AS fill_count"),
            F.expr("count(DISTINCT patient_id) AS patient_count"),
        )
    )


def treatment_persistence(
    spark: SparkSession,
    data_dir: str,
    max_gap_days: int = 60,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Compute patient persistence on each injectable, by 30-day period since the first fill.

    A first episode is discontinued once more than ``max_gap_days`` pass without a fill. Episodes
    that may still be ongoing at the end of the claims window are censored. ``persistence`` is the
    Kaplan-Meier estimate of the share of patients whose fills continue beyond the period. Every
    period up to a brand's last has a row. Fills with the placeholder date are excluded.
    """
    claims = read_table(spark, data_dir, "claims")
    _, window_end = claims_window(claims, study).bounds()
    brands = injectable_brands(read_table(spark, data_dir, "code_lists"), study)
    has_valid_date = (F.col("service_date") != PLACEHOLDER_DATE) & (
        F.col("service_date") <= window_end
    )
    fill_dates = (
        skew_join(dated_claims(claims).filter(has_valid_date), brands, ["code"])
        .selectExpr(
            "patient_id", "brand", "service_date AS began", "service_date AS ended"
        )
        .distinct()
    )
    patient_brand_key = ["patient_id", "brand"]
    episodes = merge_intervals(
        fill_dates, patient_brand_key, "began", "ended", max_gap_days
    )
    is_discontinued = F.datediff(window_end, "ended") > max_gap_days
    cumulative_window = Window.partitionBy("brand").orderBy("period")
    at_risk_window = Window.partitionBy("brand").orderBy(F.desc("period"))
    exit_counts = (
        first_per_group(episodes, patient_brand_key, ["began"])
        .groupBy("brand", F.expr("int(datediff(ended, began) DIV 30) AS last_period"))
        .agg(
            F.count_if(is_discontinued).alias("stopped"),
            F.count_if(~is_discontinued).alias("censored"),
        )
    )
    agg_exprs = (
        f"sum(if(period = last_period, {c}, 0)) AS {c}" for c in ("stopped", "censored")
    )
    return (
        exit_counts.selectExpr("*", "explode(sequence(0, last_period)) AS period")
        .groupBy("brand", "period")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("at_risk", F.sum(F.expr("stopped + censored")).over(at_risk_window))
        .withColumn(
            "persistence",
            F.product(F.expr("1 - stopped / at_risk")).over(cumulative_window),
        )
    )


def frequent_diagnosis_sets(
    spark: SparkSession, data_dir: str, min_support: float = 0.02, min_patients: int = 5
) -> DataFrame:
    """Mine frequent itemsets of co-occurring diagnoses as candidates for code sets.

    Each patient's basket size is bounded by the number of known diagnosis codes.
    """
    claims = read_table(spark, data_dir, "claims").filter("patient_id IS NOT NULL")
    diagnoses = filter_by_code_list(
        claims, read_table(spark, data_dir, "code_lists"), "diagnosis_dim"
    )
    patient_diagnoses = diagnoses.groupBy("patient_id").agg(
        F.expr("collect_set(code) AS items")
    )
    # Repartition explicitly: mining costs far more per byte than AQE assumes when sizing tasks.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    baskets = materialize(patient_diagnoses.select("items").repartition(num_partitions))
    total_patients = max(baskets.count(), 1)
    min_count = max(
        min_patients, math.ceil(Fraction(str(min_support)) * total_patients)
    )
    return (
        find_frequent_itemsets(baskets, min_count)
        .filter("size(items) > 1")
        .selectExpr(
            "array_join(items, ',') AS code_set",
            "size(items) AS set_size",
            "freq AS patient_count",
            f"freq / {total_patients} AS support",
        )
    )
