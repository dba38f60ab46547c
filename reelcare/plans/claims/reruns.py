"""Reruns of the monthly job: point-in-time backfills and leave-one-feed-out impact analysis.

All runs are computed together. Claims are first aggregated by patient and by the set of runs they
contribute to. Consecutive months in which nothing changes for a patient are processed as a single
half-open run range, ``[first_run, stop_run)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcare.operators.joins import skew_join
from reelcare.plans.claims.code_sets import all_codes
from reelcare.plans.claims.cohorts import (
    IDENTITY_COLUMNS,
    claims_window,
    aggregate_flags,
    flag_claims,
)
from reelcare.plans.claims.coverage import COVERED_STATUSES, dominant_statuses
from reelcare.plans.claims.eligibility import (
    ALL_COHORTS,
    build_member_rows,
    read_patient_attributes,
    with_eligibility,
)
from reelcare.plans.claims.payers import (
    PLAN_CHOICE,
    Feeds,
    filter_claims_for_inference,
    plan_inference_order,
    most_claimed,
    plan_opt_in,
    read_claims,
    read_recorded_plans,
)
from reelcare.plans.claims.study import DEFAULT_STUDY, NO_MATCH, OPTED_IN, StudyConfig
from reelcare.sources.tables import read_table, replace_partitions
from reelcare.workspace import (
    materialize,
    materialize_all,
    resolve_output_folder,
    shuffle_partitions,
)

_RUN_RANGE_COLUMNS = ("first_run", "stop_run")


def effective_access_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only_month: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Backfill the monthly job as of each past month and track access to each brand.

    Each month with a formulary snapshot gets one run, using the claims loaded by month end.
    ``access_history`` stores each run's eligible patients, partitioned by ``run_month``. If
    ``only_month`` is set (e.g. '2024-03'), only that partition is overwritten. Stored months whose
    snapshot has been withdrawn are ignored. Access requires a plan that both covers the brand and
    has opted in.
    """
    formulary = read_table(spark, data_dir, "formulary").filter(
        "snapshot_month IS NOT NULL"
    )
    latest_snapshots = formulary.groupBy(F.trunc("snapshot_month", "month")).agg(
        F.max("snapshot_month")
    )
    snapshots = dict(sorted(latest_snapshots.collect()))
    months = _date_array_literal(snapshots)
    months_to_write = [
        month for month in snapshots if only_month in (None, f"{month:%Y-%m}")
    ]
    brands = {"focus_access": study.focus_brand, "rival_access": study.rival_brand}

    opted_in = plan_opt_in(spark, data_dir, study).filter(F.col("opt_in") == OPTED_IN)
    brand_formulary = formulary.filter(F.col("brand").isin(*brands.values()))
    plan_access = (
        dominant_statuses(brand_formulary, study.null_lives_highest)
        .filter(F.col("coverage_status").isin(*COVERED_STATUSES))
        .join(opted_in, "plan_id")
        .withColumn(
            "run",
            F.array_position(
                _date_array_literal(snapshots.values()), F.col("snapshot_month")
            ),
        )
        .selectExpr("int(run - 1) AS run", "plan_id AS final_plan", "brand")
        .groupBy("final_plan")
        .agg(
            *(
                F.collect_set(F.when(F.col("brand") == brand, F.col("run"))).alias(name)
                for name, brand in brands.items()
            )
        )
    )
    eligible = _backfill_runs(spark, data_dir, list(snapshots), study).filter(
        "final_eligible = 1"
    )
    runs = F.expr("sequence(first_run, stop_run - 1)")
    access = (
        skew_join(eligible, plan_access, ["final_plan"], "left")
        .groupBy("patient_id", *_RUN_RANGE_COLUMNS)
        .agg(
            *(
                F.flatten(F.collect_set(F.array_intersect(n, runs))).alias(n)
                for n in brands
            )
        )
        .withColumn("run", F.explode(runs))
        .select(
            "patient_id",
            months[F.col("run")].alias("run_month"),
            *(F.array_contains(name, F.col("run")).alias(name) for name in brands),
        )
    )
    folder = resolve_output_folder(spark, output_dir)
    history = replace_partitions(
        access, folder, "access_history", "run_month", months_to_write
    )
    history = history.filter(F.array_contains(months, F.col("run_month")))

    run_index = (F.array_position(months, F.col("run_month")) - 1).alias("at")
    patient_window = Window.partitionBy("patient_id").orderBy("at")
    in_previous_run = F.lag("at").over(patient_window).eqNullSafe(F.col("at") - 1)
    transitions = history.select("patient_id", run_index, *brands).select(
        "*",
        F.lead("at").over(patient_window).eqNullSafe(F.col("at") + 1).alias("stays"),
        *(
            (in_previous_run & F.lag(name).over(patient_window)).alias(f"had_{name}")
            for name in brands
        ),
    )
    brand_structs = [
        F.struct(
            F.lit(brand).alias("brand"),
            F.col(n).alias("has"),
            F.col(f"had_{n}").alias("had"),
        )
        for n, brand in brands.items()
    ]
    # Each stored row counts toward its own run, and toward the next if the patient drops out of it.
    stack_expr = "stack(2, at, true, has, had, at + 1, false, false, has AND NOT stays)"
    conditions = {
        "eligible_count": "eligible",
        "access_count": "now",
        "gained_count": "now AND NOT was",
        "lost_count": "was AND NOT now",
        "lost_ineligible_count": "was AND NOT eligible",
    }
    counts = (
        transitions.select("at", "stays", F.inline(F.array(*brand_structs)))
        .selectExpr("brand", f"{stack_expr} AS (run, eligible, now, was)")
        .groupBy("run", "brand")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    spine = spark.range(1).select(F.posexplode(months).alias("run", "run_month"))
    spine = spine.withColumn("brand", F.explode(F.lit(list(brands.values()))))
    filled_counts = spine.join(counts, ["run", "brand"], "left").fillna(0)
    return filled_counts.select("run_month", "brand", *conditions)


def eligibility_feed_impact(
    spark: SparkSession,
    data_dir: str,
    feeds: Feeds | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Measure how excluding each claim feed would change patients, eligibility and plans.

    Every leave-one-out run uses the full run's claims window, and none writes a table. See
    ``patient_eligibility`` for ``feeds``.
    """
    claims, claims_with_methods = read_claims(spark, data_dir, feeds, study)
    distinct_feeds = materialize(claims.select("feed").distinct())
    feed_names = [name for (name,) in distinct_feeds.dropna().collect()]
    # Feeds are indexed from 1. Run N excludes feed N, and run 0 is the full baseline.
    feed_index = F.array_position(
        F.lit(feed_names).cast("array<string>"), F.col("feed")
    ).cast("int")
    runs = list(range(len(feed_names) + 1))

    codes = all_codes(read_table(spark, data_dir, "code_lists"), study)
    flagged_claims = flag_claims(
        claims, codes, ALL_COHORTS, claims_window(claims, study)
    )
    inference_claims = filter_claims_for_inference(
        claims_with_methods, study.plans_since
    )
    flags = _flags_by_run(flagged_claims.withColumn("feed", feed_index), runs)
    inferred_plans = _infer_plans_by_run(
        inference_claims.withColumn("feed", feed_index), runs
    )
    totals = materialize(
        _run_totals(
            _build_run_profiles(flags, inferred_plans, ["run"], data_dir, study)
        )
    )

    def decrease_from_baseline(count_column: str) -> Column:
        baseline = totals.filter("run = 0").select(count_column).scalar()
        return F.coalesce(baseline, F.lit(0)) - F.col(count_column)

    by_feed = (
        distinct_feeds.withColumn("run", feed_index)
        .join(totals, "run", "left")
        .fillna(0)
    )
    return by_feed.select(
        "feed",
        "patient_count",
        "eligible_count",
        decrease_from_baseline("patient_count").alias("lost_patients"),
        (decrease_from_baseline("eligible_count") + F.col("gained_eligible")).alias(
            "lost_eligible"
        ),
        "gained_eligible",
        "plan_changed",
    )


def _flags_by_run(flagged_claims: DataFrame, runs: list[int]) -> DataFrame:
    """Aggregate flags per known identity and run, exploding to runs only after the last shuffle."""
    by_feed = aggregate_flags(
        flagged_claims.filter("patient_id IS NOT NULL"),
        [*IDENTITY_COLUMNS, "feed"],
        ALL_COHORTS,
    )
    exploded = _repartition_for_fanout(by_feed, *IDENTITY_COLUMNS).withColumn(
        "run", F.explode(F.lit(runs))
    )
    return aggregate_flags(
        exploded.filter("NOT run <=> feed"), ["run", *IDENTITY_COLUMNS], ALL_COHORTS
    )


def _infer_plans_by_run(claims: DataFrame, runs: list[int]) -> DataFrame:
    """Infer each patient's plan per run, exploding to runs only after the last shuffle.

    A run drops only the claims that are unique to its excluded feed.
    """
    exclusive_feed = F.expr("if(min(feed) = max(feed), min(feed), NULL) AS feed")
    counts_per_run = F.array(*(F.expr(f"count_if(NOT feed <=> {run})") for run in runs))
    by_claim = claims.groupBy(*PLAN_CHOICE, "claim_id").agg(exclusive_feed)
    counts = _repartition_for_fanout(
        by_claim.groupBy(*PLAN_CHOICE).agg(counts_per_run.alias("counts")), "patient_id"
    )
    exploded = counts.selectExpr(
        *PLAN_CHOICE, "posexplode(counts) AS (run, claim_count)"
    )
    return most_claimed(exploded.filter("claim_count > 0"), ["run"])


def _repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit partition count to prevent AQE coalescing."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def _run_totals(rows: DataFrame) -> DataFrame:
    """Count each run's patients, and those whose outcome differs from the full run."""
    outcomes = rows.groupBy("patient_id", "run").agg(
        F.expr("max(final_eligible) AS eligible"),
        F.expr(f"sort_array(collect_set(coalesce(final_plan, '{NO_MATCH}'))) AS plans"),
    )
    # Every patient also appears in the full run, which sorts first.
    patient_window = Window.partitionBy("patient_id").orderBy("run")
    with_baseline = outcomes.select(
        "*",
        F.first("eligible").over(patient_window).alias("was_eligible"),
        F.first("plans").over(patient_window).alias("full_plans"),
    )
    return with_baseline.groupBy("run").agg(
        F.expr("count(*) AS patient_count"),
        F.expr("count_if(eligible = 1) AS eligible_count"),
        F.expr("count_if(eligible > was_eligible) AS gained_eligible"),
        F.expr("count_if(plans <> full_plans) AS plan_changed"),
    )


def _date_array_literal(dates: Iterable[dt.date | None]) -> Column:
    return F.lit([date and date.isoformat() for date in dates]).cast("array<date>")


def _count_dates_before(dates: Sequence[dt.date | None], column: str) -> Column:
    """Count the ascending ``dates`` before ``column``. Nulls come first and count as earlier."""
    cases = (
        f"WHEN {column} <= DATE '{date}' THEN {i}"
        for i, date in enumerate(dates)
        if date
    )
    return F.expr(
        f"CASE WHEN {column} IS NULL THEN 0 {' '.join(cases)} ELSE {len(dates)} END"
    )


def _backfill_runs(
    spark: SparkSession, data_dir: str, months: list[dt.date], study: StudyConfig
) -> DataFrame:
    """Build patient profiles for the given months with ``_build_run_profiles``.

    The claims window only moves forward, so each claim belongs to a contiguous range of runs.
    """
    claims, claims_with_methods = read_claims(spark, data_dir, None, study)
    load_month = F.trunc(F.col("loaded_at").cast("date"), "month")
    anchor_claims = claims.filter(F.col("feed") == study.anchor_feed).filter(
        "service_date IS NOT NULL"
    )
    max_service_dates = (
        anchor_claims.groupBy(load_month).agg(F.max("service_date")).collect()
    )
    window_ends = [
        max(
            (end for month, end in max_service_dates if month <= run_month),
            default=None,
        )
        for run_month in months
    ]

    first_available_run = _count_dates_before(months, "load_month")
    codes = all_codes(read_table(spark, data_dir, "code_lists"), study)
    dated_claims = claims.filter("patient_id IS NOT NULL AND service_date IS NOT NULL")
    flagged_claims = (
        flag_claims(dated_claims, codes, ALL_COHORTS, None)
        .withColumn("load_month", load_month)
        .withColumn(
            "first_run",
            F.greatest(
                first_available_run, _count_dates_before(window_ends, "service_date")
            ),
        )
        .withColumn(
            "stop_run",
            _count_dates_before(window_ends, f"service_date + {study.window_days + 1}"),
        )
    )
    counts = (
        filter_claims_for_inference(claims_with_methods, study.plans_since)
        .withColumn("load_month", load_month)
        .groupBy(*PLAN_CHOICE, "claim_id")
        .agg(F.min(first_available_run).alias("first_run"))
        .groupBy(*PLAN_CHOICE, "first_run")
        .count()
    )
    inputs = materialize_all(
        _flags_by_run_range(flagged_claims, len(months)),
        _infer_plans_by_run_range(counts, len(months)),
    )
    return _build_run_profiles(
        *_align_run_ranges(*inputs), _RUN_RANGE_COLUMNS, data_dir, study
    )


def _flags_by_run_range(flagged_claims: DataFrame, num_runs: int) -> DataFrame:
    """Return one row per identity and run range in which the flags are constant and not all zero."""
    bitmask = " + ".join(f"{name} * {1 << i}" for i, name in enumerate(ALL_COHORTS))
    # No flag is set before the first run or after the last.
    run_bitmasks = (
        f"bit_or(if(first_run <= {n} AND {n} < stop_run, bits, 0))"
        for n in range(num_runs)
    )
    boundaries = (
        f"filter(sequence(0, {num_runs}), run -> states[run] <> states[run + 1])"
    )
    return (
        flagged_claims.withColumn("bits", F.expr(bitmask))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.expr(f"array({', '.join(['0', *run_bitmasks, '0'])}) AS states"))
        .withColumn("turns", F.expr(boundaries))
        .transform(_split_at_boundaries)
        .withColumn("bits", F.expr("states[first_run + 1]"))
        .filter("bits <> 0")
        .selectExpr(
            *IDENTITY_COLUMNS,
            *_RUN_RANGE_COLUMNS,
            *(
                f"int(getbit(bits, {i})) AS {name}"
                for i, name in enumerate(ALL_COHORTS)
            ),
        )
    )


def _infer_plans_by_run_range(counts: DataFrame, num_runs: int) -> DataFrame:
    """Return one row per patient and run range in which the inferred plan and method are constant.

    ``counts`` holds the number of claims first seen in ``first_run``. Running totals never
    decrease, so a run's inferred plan is the one with the highest total reached up to that run.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("first_run")
    running_total = F.sum("count").over(
        Window.partitionBy(*PLAN_CHOICE).orderBy("first_run")
    )
    totals = (
        counts.repartition("patient_id")
        .withColumn("claim_count", running_total)
        .drop("count")
    )
    top_plan = F.min_by(
        F.struct("plan_id", "payment_method"), F.struct(*plan_inference_order())
    )
    return (
        most_claimed(totals, ["first_run"])
        .withColumn("guess", top_plan.over(patient_window))
        .withColumn("earlier", F.lag("guess").over(patient_window))
        .filter(f"NOT guess <=> earlier AND first_run < {num_runs}")
        .withColumn("stop_run", F.lead("first_run", 1, num_runs).over(patient_window))
        .select("patient_id", *_RUN_RANGE_COLUMNS, "guess.*")
    )


def _align_run_ranges(flags: DataFrame, inferred_plans: DataFrame) -> list[DataFrame]:
    """Split each patient's run ranges at both inputs' boundaries so they can serve as join keys."""
    ranges = flags.select("patient_id", *_RUN_RANGE_COLUMNS).union(
        inferred_plans.select("patient_id", *_RUN_RANGE_COLUMNS)
    )
    boundaries = F.expr(
        "sort_array(array_union(collect_set(first_run), collect_set(stop_run)))"
    )
    patient_boundaries = materialize(
        ranges.groupBy("patient_id").agg(boundaries.alias("turns"))
    )
    boundaries_in_range = F.expr(
        "filter(turns, run -> run >= first_run AND run <= stop_run)"
    )
    joined = (
        skew_join(rows, patient_boundaries, ["patient_id"])
        for rows in (flags, inferred_plans)
    )
    return [
        _split_at_boundaries(rows.withColumn("turns", boundaries_in_range))
        for rows in joined
    ]


def _split_at_boundaries(rows: DataFrame) -> DataFrame:
    """Explode each row into one run range per pair of adjacent boundaries in sorted ``turns``."""
    return (
        rows.drop(*_RUN_RANGE_COLUMNS)
        .selectExpr("*", "posexplode(turns) AS (turn, first_run)")
        .withColumn("stop_run", F.expr("get(turns, turn + 1)"))
        .filter("stop_run IS NOT NULL")
        .drop("turn", "turns")
    )


def _build_run_profiles(
    flags: DataFrame,
    inferred_plans: DataFrame,
    run_keys: Sequence[str],
    data_dir: str,
    study: StudyConfig,
) -> DataFrame:
    """Return known patients with their plans and eligibility per run, keyed by ``run_keys``."""
    spark = flags.sparkSession
    inputs = materialize_all(
        flags,
        inferred_plans,
        read_recorded_plans(spark, data_dir, study),
        read_patient_attributes(spark, data_dir),
    )
    return with_eligibility(build_member_rows(*inputs, study, run_keys))
