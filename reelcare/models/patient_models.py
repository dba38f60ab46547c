"""Predict BMI bands and treatment starts from a patient's claim codes, age and gender."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import flag
from reelcare.models.training import (
    IS_TEST,
    ModelRun,
    data_split,
    feature_token,
    feature_tokens,
)
from reelcare.operators.joins import skew_join
from reelcare.plans.claims.code_sets import injectable_brands
from reelcare.plans.claims.cohorts import claims_window
from reelcare.plans.claims.journeys import dated_claims
from reelcare.plans.claims.study import DEFAULT_STUDY, StudyConfig
from reelcare.sources.tables import read_table

MEASURED_BANDS = (
    "BMI under 25",
    "BMI 25-26.9",
    "BMI 27-29.9",
    "BMI 30-34.9",
    "BMI 35-39.9",
    "BMI 40+",
)

# Hash codes into buckets to bound the row size, even for a catch-all id with every misspelt code.
_CODE_BUCKETS = 1 << 17


def bmi_band_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each patient's BMI band, to size the cohort whose band is missing or unspecified.

    Training uses only patients with exactly one measured band. The report compares test accuracy
    with a majority-class baseline.
    """
    bands_df = (
        read_table(spark, data_dir, "patient_bmi")
        .filter(F.col("bmi_band").isin(*MEASURED_BANDS))
        .groupBy("patient_id")
        .agg(
            F.expr(
                "if(min(bmi_band) = max(bmi_band), min(bmi_band), NULL) AS known_band"
            )
        )
    )
    claims_df = read_table(spark, data_dir, "claims").filter("patient_id IS NOT NULL")
    patients_df = claims_df.groupBy("patient_id").agg(
        _collect_code_buckets(F.lit(True))
    )
    examples_df = _with_tokens(
        spark, data_dir, patients_df.join(bands_df, "patient_id", "left")
    ).select("patient_id", _split(F.isnotnull("known_band")), "known_band", "tokens")
    with ModelRun("bmi_band", examples_df, output_dir) as run:
        fallback_sql = f"'{MEASURED_BANDS[len(MEASURED_BANDS) // 2]}'"
        scored_df, majority_class = run.classify(
            F.col("known_band"), _logistic(run, 15), fallback_sql
        )
        predictions_df = run.store(
            scored_df.selectExpr(
                "patient_id", "data_split", "known_band", "predicted AS predicted_band"
            )
        )
        known_band = F.col("known_band")
        run.report(
            predictions_df,
            accuracy=F.avg(flag(known_band == F.col("predicted_band"))),
            baseline_accuracy=F.avg(flag(known_band == majority_class)),
        )
    return predictions_df


def treatment_start_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_days: int = 365,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Score each untreated patient's propensity to start an injectable in the prediction window.

    The window covers the last ``horizon_days`` days, and features use only claims up to its start.
    The report gives the area under the ROC curve on the test set.
    """
    claims_df = read_table(spark, data_dir, "claims")
    cutoff_date, end_date = (
        claims_window(claims_df, study)._replace(days=horizon_days).bounds()
    )
    injectables_df = injectable_brands(read_table(spark, data_dir, "code_lists"), study)
    is_historical = F.col("service_date") <= cutoff_date
    is_fill = F.isnotnull("brand")
    patients_df = (
        skew_join(dated_claims(claims_df), injectables_df, ["code"], "left")
        .filter(F.col("service_date") <= end_date)
        .groupBy("patient_id")
        .agg(
            (F.bool_or(is_historical) & ~F.bool_or(is_historical & is_fill)).alias(
                "is_untreated"
            ),
            F.max(flag(is_fill)).alias("started"),
            _collect_code_buckets(is_historical),
        )
        .filter("is_untreated")
    )
    columns = ("patient_id", "data_split", "started")
    examples_df = _with_tokens(spark, data_dir, patients_df).select(
        "*", _split(F.lit(True))
    )
    with ModelRun(
        "treatment_start", examples_df.select(*columns, "tokens"), output_dir
    ) as run:
        labelled_df = run.training.withColumn("label", F.col("started"))
        scored_df = run.score(labelled_df, [_logistic(run, 40)], "0.5D AS chance")
        probability = (
            vector_to_array(F.col("probability"))[1]
            if run.training_count
            else F.col("chance")
        )
        predictions_df = run.store(
            scored_df.select(*columns, probability.alias("start_score"))
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="start_score", labelCol="started"
        )
        has_both_classes = F.expr("min(started) < max(started)")
        auc = F.when(
            has_both_classes, evaluator.evaluate(predictions_df.filter(IS_TEST))
        )
        run.report(predictions_df, area_under_roc=auc)
    return predictions_df


def _split(is_labelled: Column) -> Column:
    """Hold out patient ids ending in 3 or 7, so the split is deterministic across runs."""
    return data_split(is_labelled, F.expr("right(patient_id, 1) IN ('3', '7')"))


def _collect_code_buckets(condition: Column) -> Column:
    bucket = F.expr(f"nvl2(code, pmod(hash(code), {_CODE_BUCKETS}), NULL)")
    return F.collect_set(F.when(condition, bucket)).alias("codes")


def _with_tokens(
    spark: SparkSession, data_dir: str, patients_df: DataFrame
) -> DataFrame:
    demographics_df = (
        read_table(spark, data_dir, "patient_ref")
        .groupBy("patient_id")
        .agg(F.expr("max(age) DIV 10 AS age_decade"), F.expr("min(gender) AS gender"))
    )
    features = F.concat(
        feature_tokens("code", "codes"),
        feature_token("age", "age_decade"),
        feature_token("gender", "gender"),
    )
    return patients_df.join(demographics_df, "patient_id", "left").withColumn(
        "tokens", features
    )


def _logistic(run: ModelRun, penalty: float) -> LogisticRegression:
    return LogisticRegression(
        regParam=run.penalty(penalty), standardization=False, maxIter=25, tol=1e-3
    )
