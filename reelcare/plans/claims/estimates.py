"""Approximate aggregations over all claims using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.operators.joins import skew_join
from reelcare.plans.claims.code_sets import drug_brands
from reelcare.plans.claims.journeys import dated_claims
from reelcare.sources.tables import read_table, replace_table
from reelcare.workspace import materialize, resolve_output_folder

# 2^13 buckets or samples per sketch give a standard error of about 1.1%.
_SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# Tracking _TRACKED_PER_SHARE / min_share values keeps the count error under 10% of the threshold.
_TRACKED_PER_SHARE = 40


def monthly_plan_summaries(claims: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of patients per plan and service month."""
    return (
        dated_claims(claims)
        .filter("plan_id IS NOT NULL")
        .groupBy("plan_id", F.expr("trunc(service_date, 'month') AS service_month"))
        .agg(
            F.expr("count(*) AS row_count"),
            # Hash the id because sketches ignore empty strings.
            F.expr(f"hll_sketch_agg(xxhash64(patient_id), {_SKETCH_BITS}) AS patients"),
        )
    )


def yearly_plan_patients(summaries: DataFrame) -> DataFrame:
    """Cube ``monthly_plan_summaries`` by plan and year. Null keys mark subtotal and total rows."""
    return (
        summaries.withColumn("service_year", F.year("service_month"))
        .cube("plan_id", "service_year")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(patients)) AS patient_estimate"),
        )
    )


def approx_plan_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per plan and year, with totals, from stored monthly sketches."""
    summaries = monthly_plan_summaries(read_table(spark, data_dir, "claims"))
    output_folder = resolve_output_folder(spark, output_dir)
    return yearly_plan_patients(
        replace_table(summaries, output_folder, "plan_month_summaries")
    )


def approx_claim_lag_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentages: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of service-to-load lag in days, to assess when a month is complete."""
    probabilities = [percentage / 100 for percentage in percentages]
    lag_quantiles = F.percentile_approx(
        F.datediff("loaded_at", "service_date"), probabilities, _RANK_ACCURACY
    )
    return (
        read_table(spark, data_dir, "claims")
        .filter("service_date IS NOT NULL")
        .groupBy("feed", F.expr("year(service_date) AS service_year"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.map_from_arrays(F.lit(list(percentages)), lag_quantiles).alias("lags"),
        )
        .selectExpr("*", "explode(lags) AS (pct, lag_days)")
        .select("feed", "service_year", "pct", "row_count", "lag_days")
    )


def approx_heavy_keys(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("plan_id", "patient_id", "code"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find heavy hitters: plans, patients and codes with a large share of the claim rows.

    Every value in at least ``min_share`` of its column's non-null rows is reported, and values
    below half that share never are.
    """
    share_threshold = 0.75 * min_share
    max_items_tracked = round(_TRACKED_PER_SHARE / min_share)
    top_k_sql = f"approx_top_k(key_value, {round(2 / min_share)}, {max_items_tracked})"
    return (
        read_table(spark, data_dir, "claims", columns)
        .unpivot([], columns, "key_column", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("key_column")
        .agg(F.expr(f"{top_k_sql} AS heaviest"), F.expr("count(*) AS total_rows"))
        .selectExpr(
            "key_column", "inline(heaviest) AS (key_value, row_estimate)", "total_rows"
        )
        .filter(f"row_estimate >= {share_threshold}D * total_rows")
    )


def approx_brand_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the patient overlap for each pair of drug brands, across both markets.

    Builds one theta sketch per brand and intersects them, avoiding a patient-level self-join.
    Brands come from the code lists, so the number of pairs does not grow with claim volume.
    """
    brands = drug_brands(
        read_table(spark, data_dir, "code_lists"), ["drugs_a", "drugs_b"]
    )
    claims = read_table(spark, data_dir, "claims").filter("patient_id IS NOT NULL")
    patient_sketch = F.expr(
        f"theta_sketch_agg(xxhash64(patient_id), {_SKETCH_BITS}) AS patients"
    )
    sketches = materialize(
        skew_join(claims, brands, ["code"]).groupBy("brand").agg(patient_sketch)
    )
    return (
        sketches.selectExpr("sort_array(collect_list(brand)) AS brands")
        .selectExpr("brands", "posexplode(brands) AS (at, brand_a)")
        .selectExpr(
            "brand_a", "explode(slice(brands, at + 2, size(brands))) AS brand_b"
        )
        .repartition("brand_a")
        .join(sketches.toDF("brand_a", "a"), "brand_a")
        .join(sketches.toDF("brand_b", "b"), "brand_b")
        .withColumn(
            "both_estimate", F.theta_sketch_estimate(F.theta_intersection("a", "b"))
        )
        .withColumn("either_estimate", F.theta_sketch_estimate(F.theta_union("a", "b")))
        .withColumn("both_estimate", F.least("both_estimate", "either_estimate"))
        .select("brand_a", "brand_b", "both_estimate", "either_estimate")
    )
