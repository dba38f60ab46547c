"""Raw claim feed ingestion: quarantine invalid rows and upsert the latest version of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import first_match
from reelcare.operators.joins import skew_join
from reelcare.operators.ranking import nulls_last
from reelcare.operators.stacking import union_by_name
from reelcare.plans.claims.payers import with_plan_source
from reelcare.plans.claims.study import DEFAULT_STUDY, PLACEHOLDER_DATE, StudyConfig
from reelcare.sources.keyed_table import KeyedTable
from reelcare.sources.releases import Release
from reelcare.sources.tables import read_table
from reelcare.workspace import resolve_output_folder, run_together

# The claim id comes first because sorts and merges compare the first key column fastest.
LINE_KEY = ("claim_id", "line_no", "feed")
_LINE_VALUE_COLUMNS = ("patient_id", "person_id", "plan_id", "service_date", "code")

ACCEPTED = "accepted"
# Reasons to quarantine a row; the first matching rule sets its ``verdict``.
_REJECTION_RULES = {
    "no_patient": "coalesce(patient_id, '') = ''",
    "no_date": f"service_date IS NULL OR service_date = DATE '{PLACEHOLDER_DATE}'",
    "future_date": "service_date > date(loaded_at)",
    "no_code": "coalesce(code, '') = ''",
    "unknown_plan": "plan_id IS NOT NULL AND is_listed IS NULL",
}


def with_validation_status(
    claims: DataFrame, plans: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Add a ``verdict`` column containing 'accepted' or the rejection reason."""
    known_plans = plans.selectExpr(
        "plan_source", "plan_id", "true AS is_listed"
    ).distinct()
    joined = skew_join(
        with_plan_source(claims, study), known_plans, ["plan_source", "plan_id"], "left"
    )
    status = first_match(
        [(F.expr(condition), reason) for reason, condition in _REJECTION_RULES.items()],
        ACCEPTED,
    )
    return joined.select(*claims.columns, status.alias("verdict"))


def claims_load_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Write valid claims partitioned by feed and month, quarantine the rest, and count both.

    The counts come from the ``accepted_claims`` and ``quarantined_claims`` tables, which are
    published together. If a directory has no ``claims`` table, downstream jobs fall back to the
    accepted claims and read only the month partitions they need.
    """
    with Release(spark, resolve_output_folder(spark, output_dir)) as release:
        stored_claims = union_by_name(add_judged_claims(release, data_dir, study))
    return stored_claims.groupBy("feed", "verdict").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT claim_id) AS claim_count"),
    )


def add_judged_claims(
    release: Release, data_dir: str, study: StudyConfig
) -> list[DataFrame]:
    """Add ``accepted_claims`` and ``quarantined_claims`` to a release and return both tables."""
    spark = release.spark
    claims, plans = (
        read_table(spark, data_dir, name) for name in ("claims", "payer_plans")
    )
    validated_claims = with_validation_status(claims, plans, study)
    is_accepted = F.col("verdict") == ACCEPTED

    def write_accepted() -> DataFrame:
        partition_cols = ["feed", "service_month"]
        month = F.trunc("service_date", "month")
        accepted = validated_claims.filter(is_accepted).withColumn(
            "service_month", month
        )
        # Rebalance to avoid small files while still splitting a large month across many tasks.
        stored_claims = release.add(
            "accepted_claims",
            accepted.hint("rebalance", *partition_cols),
            partition_cols,
        )
        # Partition paths do not distinguish an empty feed name from null.
        return stored_claims.fillna("", ["feed"])

    def write_quarantined() -> DataFrame:
        return release.add("quarantined_claims", validated_claims.filter(~is_accepted))

    return run_together(spark, write_accepted, write_quarantined)


def current_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate to the latest full record per claim line, keeping its earliest load time.

    Ties on ``loaded_at`` are broken by the column values, so the result does not depend on the
    order or batching in which rows are merged.
    """
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    # The sort key contains every value column, so the values need not be shuffled separately.
    sort_key = F.struct(
        F.expr(f"{epoch} - loaded_at AS age"), *nulls_last(*_LINE_VALUE_COLUMNS)
    )
    return (
        lines.groupBy(*LINE_KEY)
        .agg(
            F.min(sort_key).alias("latest"),
            F.expr("min(first_loaded_at) AS first_loaded_at"),
        )
        .selectExpr(
            *LINE_KEY,
            *(f"latest.{name}" for name in _LINE_VALUE_COLUMNS),
            f"{epoch} - latest.age AS loaded_at",
            "first_loaded_at",
        )
    )


def upsert_delivery(table: KeyedTable, batch: DataFrame, batch_id: str) -> None:
    """Upsert a batch of raw claim rows into a stored table of ``current_lines``."""
    table.merge(
        batch.withColumn("first_loaded_at", F.col("loaded_at")), current_lines, batch_id
    )


def claims_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert claims into the ``current_claims`` table, one batch per load year.

    Each batch is identified by a checksum of its rows. A rerun resumes from the first unapplied
    batch and merges a year again if any of its rows changed.
    """
    claims = read_table(spark, data_dir, "claims")
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_claims", LINE_KEY
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*claims.columns, *map(F.isnull, claims.columns)).cast(
        "decimal(38)"
    )
    batch_stats = claims.groupBy(F.year("loaded_at")).agg(F.count("*"), F.sum(row_hash))
    for year, row_count, checksum in sorted(batch_stats.collect()):
        year_start = f"TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'"
        batch = claims.filter(
            f"loaded_at >= {year_start} AND loaded_at < {year_start} + INTERVAL 1 YEAR"
        )
        upsert_delivery(table, batch, f"{year}-{row_count}-{checksum}")
    if not table.exists():
        upsert_delivery(table, claims, "empty")
    return table.read().select(
        "feed",
        "claim_id",
        "line_no",
        *_LINE_VALUE_COLUMNS,
        "loaded_at",
        "first_loaded_at",
    )
