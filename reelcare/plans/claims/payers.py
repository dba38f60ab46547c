"""Resolve each patient's payer plan and payment method, and each plan's opt-in status."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import recode
from reelcare.operators.bloom import semi_join
from reelcare.operators.joins import repeat_rows, skew_join
from reelcare.operators.ranking import first_per_group, nulls_last
from reelcare.operators.stacking import union_with_labels
from reelcare.plans.claims.code_sets import cohort_codes
from reelcare.plans.claims.cohorts import (
    IDENTITY_COLUMNS,
    STUDY_COHORTS,
    claims_window,
    flag_claims,
    patient_cohort_flags,
)
from reelcare.plans.claims.study import DEFAULT_STUDY, StudyConfig
from reelcare.sources.partitions import date_condition
from reelcare.sources.tables import read_table
from reelcare.workspace import materialize

PLAN_CHOICE = ("patient_id", "plan_id", "payment_method")
PLAN_COLUMNS = (
    "recorded_plan",
    "recorded_method",
    "guessed_method",
    "final_method",
    "final_plan",
)

# Maps each feed name to its (claims, plans) DataFrames.
Feeds = Mapping[str, tuple[DataFrame, DataFrame]]

# Bridge relationships for which the opt-in sheet uses the plan name instead of the sponsor name.
_NAMED_BY_PLAN = ("ONE TO MANY", "MANY TO MANY")


def padded_patient_id(study: StudyConfig) -> Column:
    """Zero-pad or truncate ``patient_id`` to the fixed width of the registry's join key."""
    return F.lpad("patient_id", study.id_width, "0")


def latest_recorded_plan(kind: str) -> Column:
    """Return a registry row's 'frequent' or 'recent' plan from the latest year that has one."""
    return F.coalesce(*(f"{kind}_plan_y{years_back}" for years_back in range(3)))


def with_plan_source(claims: DataFrame, study: StudyConfig) -> DataFrame:
    """Add ``plan_source``, the name of the lookup table for each claim's plan."""
    source = recode("feed", study.feed_plan_sources, study.plan_source)
    return claims.withColumn("plan_source", source)


def with_payment_methods(
    claims: DataFrame, plans: DataFrame, study: StudyConfig
) -> DataFrame:
    """Left join unioned claims to every matching payment method in their feed's plan table."""
    methods = plans.select("plan_source", "plan_id", "payment_method").distinct()
    return skew_join(
        with_plan_source(claims, study), methods, ["plan_source", "plan_id"], "left"
    )


def union_feeds(feeds: Feeds) -> DataFrame:
    """Left join each feed to the payment methods in its own plan table, then union the feeds."""
    claims_by_feed = {}
    for name, (claims, plans) in feeds.items():
        methods = plans.select("plan_id", "payment_method").distinct()
        claims_by_feed[name] = skew_join(
            claims.drop("feed"), methods, ["plan_id"], "left"
        )
    return union_with_labels(claims_by_feed, "feed")


def filter_claims_for_inference(claims: DataFrame, start_date: dt.date) -> DataFrame:
    """Keep claims that have a patient id and a service date on or after ``start_date``."""
    is_recent = date_condition(claims, "service_date", f"DATE '{start_date}'")
    return claims.filter(f"patient_id IS NOT NULL AND {is_recent}")


def plan_inference_order() -> list[Column | str]:
    """Return the sort keys for plan inference: claim count descending, then plan and method."""
    return [F.expr("-claim_count"), *nulls_last("plan_id", "payment_method")]


def most_claimed(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each patient's top plan and method by ``claim_count``, with nulls last on ties."""
    return first_per_group(counts, [*scope, "patient_id"], plan_inference_order())


def read_claims(
    spark: SparkSession,
    data_dir: str,
    feeds: Feeds | DataFrame | None,
    study: StudyConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the claims, and the same claims joined to their payment methods.

    ``feeds`` may be a mapping of feeds or one unioned DataFrame. If None, the input table is read.
    """
    if isinstance(feeds, DataFrame):
        claims = feeds
    elif feeds:
        claims_by_feed = {
            name: claims.drop("feed") for name, (claims, _) in feeds.items()
        }
        return union_with_labels(claims_by_feed, "feed"), union_feeds(feeds)
    else:
        claims = read_table(spark, data_dir, "claims", months=True)
    return claims, with_payment_methods(
        claims, read_table(spark, data_dir, "payer_plans"), study
    )


def infer_plans(
    claims_with_methods: DataFrame, population: DataFrame, start_date: dt.date
) -> DataFrame:
    """Return the plan and method with the most distinct claims for each patient in ``population``.

    ``claims_with_methods`` comes from ``with_payment_methods`` or ``union_feeds``. A claim that
    appears in two feeds counts once. ``population`` should be materialized. Other patients' claims
    are filtered out at the scan, even if the population is too large to broadcast.
    """

    def select_top_plan(claims: DataFrame) -> DataFrame:
        counts = claims.groupBy(*PLAN_CHOICE).agg(
            F.expr("count(DISTINCT claim_id) AS claim_count")
        )
        # At one row per patient, plan and method, the counts are smaller than a partial aggregate.
        return most_claimed(counts.repartition("patient_id"))

    return semi_join(
        filter_claims_for_inference(claims_with_methods, start_date),
        population,
        "patient_id",
        summarize=select_top_plan,
    )


def read_recorded_plans(
    spark: SparkSession, data_dir: str, study: StudyConfig
) -> DataFrame:
    """Read the registry's plan and its payment method for each ``padded_id``.

    Duplicate registry and plan rows all count. They are collapsed into a ``copies`` weight so that
    a heavily duplicated row does not skew one task.
    """
    plan = latest_recorded_plan("frequent").alias("recorded_plan")
    recorded_plans = (
        read_table(spark, data_dir, "patient_ref")
        .groupBy(padded_patient_id(study).alias("padded_id"), plan)
        .agg(F.expr("count(*) AS register_rows"))
    )
    methods = (
        read_table(spark, data_dir, "payer_plans")
        .filter(F.col("plan_source") == study.plan_source)
        .groupBy(
            F.expr("plan_id AS recorded_plan"),
            F.expr("payment_method AS recorded_method"),
        )
        .agg(F.expr("count(*) AS plan_rows"))
    )
    copies_expr = "register_rows * coalesce(plan_rows, 1) AS copies"
    joined = skew_join(recorded_plans, methods, ["recorded_plan"], "left")
    return joined.selectExpr(
        "padded_id", "recorded_plan", "recorded_method", copies_expr
    )


def resolve_plans(
    inferred_plans: DataFrame, recorded_plans: DataFrame, study: StudyConfig
) -> DataFrame:
    """Add ``PLAN_COLUMNS`` and ``copies`` to patient rows with a nullable inferred plan and method.

    The recorded plan and method fall back to their inferred values independently, so the final
    values may refer to different plans.
    """
    padded = inferred_plans.withColumn("padded_id", padded_patient_id(study))
    return skew_join(padded, recorded_plans, ["padded_id"], "left").selectExpr(
        *inferred_plans.drop("plan_id", "payment_method", "claim_count").columns,
        "recorded_plan",
        "recorded_method",
        "payment_method AS guessed_method",
        "coalesce(recorded_method, payment_method) AS final_method",
        "coalesce(recorded_plan, plan_id) AS final_plan",
        "coalesce(copies, 1) AS copies",
    )


def opt_in_answers(
    sheet: DataFrame, bridge: DataFrame, overrides: Mapping[str, str]
) -> DataFrame:
    """Return distinct ``plan_id`` and ``opt_in`` pairs, matching sheet names case-insensitively.

    An override replaces the sheet's value, but does not add a plan that is missing from the sheet.
    """
    uses_plan_name = F.col("relationship").isin(*_NAMED_BY_PLAN)
    join_key = F.upper(
        F.when(uses_plan_name, F.col("plan_name")).otherwise(F.col("org_name"))
    )
    plans = (
        bridge.filter("plan_id IS NOT NULL")
        .select("plan_id", join_key.alias("name"))
        .distinct()
    )
    opt_ins = sheet.selectExpr("upper(plan_name) AS name", "opt_in").distinct()
    resolved_opt_in = recode("plan_id", overrides, F.col("opt_in")).alias("opt_in")
    return (
        skew_join(plans, opt_ins, ["name"])
        .select("plan_id", resolved_opt_in)
        .distinct()
    )


def best_guess_plan(
    spark: SparkSession,
    data_dir: str,
    feeds: Feeds | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Infer each study patient's plan and payment method by highest distinct claim count.

    If given, ``feeds`` supplies each feed's claims and plan table in place of the unioned tables.
    """
    claims, claims_with_methods = read_claims(spark, data_dir, feeds, study)
    codes = cohort_codes(read_table(spark, data_dir, "code_lists"), study)
    flagged_claims = flag_claims(
        claims, codes, STUDY_COHORTS, claims_window(claims, study)
    )
    return infer_plans(
        claims_with_methods,
        materialize(flagged_claims.select("patient_id").distinct()),
        study.plans_since,
    )


def resolved_plan(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Resolve each study patient's plan and payment method, preferring recorded over inferred."""
    members = materialize(
        patient_cohort_flags(spark, data_dir, study).select(*IDENTITY_COLUMNS)
    )
    _, claims_with_methods = read_claims(spark, data_dir, None, study)
    inferred_plans = members.join(
        infer_plans(claims_with_methods, members, study.plans_since),
        "patient_id",
        "left",
    )
    recorded_plans = read_recorded_plans(spark, data_dir, study)
    return repeat_rows(resolve_plans(inferred_plans, recorded_plans, study), "copies")


def plan_opt_in(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Map names in the manually maintained opt-in sheet to plan ids, keeping conflicting values."""
    bridge = read_table(spark, data_dir, "payer_plans").filter("plan_source = 'bridge'")
    return opt_in_answers(
        read_table(spark, data_dir, "opt_in_sheet"), bridge, study.forced_opt_ins
    )
