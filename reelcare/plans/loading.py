"""Load CSV input that may contain malformed records, without data loss or misaligned columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.operators.observing import RowCounts
from reelcare.sources.csv import OK, SHORT, SURPLUS, RECORD_STATUSES, validate_records
from reelcare.sources.csv_mending import repair_surplus_fields
from reelcare.sources.csv_records import (
    DEFAULT_DIALECT,
    UTF_8,
    CsvRecords,
    Dialect,
    MalformedCsvError,
    read_records,
)
from reelcare.sources.releases import Release
from reelcare.sources.schemas import SCHEMAS
from reelcare.workspace import (
    materialize,
    resolve_output_folder,
    run_together,
    create_local_dataframe,
)

logger = logging.getLogger(__name__)

# Status of a record whose surplus fields were merged back into one column.
REPAIRED = "mended"


def load_csv(
    spark: SparkSession,
    path: str,
    table: str,
    output_dir: str | None = None,
    strict: bool = False,
    schema: Mapping[str, str] | None = None,
    encoding: str = UTF_8,
    dialect: Dialect = DEFAULT_DIALECT,
    mend: bool = False,
) -> DataFrame:
    """Load a CSV file or directory using the table's declared schema or the given ``schema``.

    Returns every record's ``record_no``, ``field_count``, ``verdict`` and values, and publishes
    three tables together:

        <table>              'ok' and null-padded 'short' records, for downstream jobs
        <table>_quarantine   all other records, with their source file and ``raw`` text, plus
                             ``raw_bytes`` if they cannot be decoded with the given ``encoding``
        <table>_verdicts     record counts by status

    If a file is truncated inside a quoted field, all records before the truncated one still load.
    If ``strict``, an error identifies the first record that is not 'ok', and nothing is published.

    With ``mend``, a record with surplus fields is loaded as 'mended' if the split column can be
    inferred unambiguously from the other records and all repaired values match their types. This
    adds a ``mended_column`` column, and costs an extra pass if the input has surplus fields.
    """
    row_counts = RowCounts()
    status = F.col("verdict")
    schema = schema or SCHEMAS[table]
    records = read_records(spark, path, encoding, dialect, keep_unclosed=not strict)
    raw = F.when(status != OK, F.col("raw"))
    raw_bytes = F.when(~F.is_valid_utf8(raw), raw.cast("binary"))
    validated_df = validate_records(records, schema)
    validated_df = validated_df.withColumns(
        {"raw": F.make_valid_utf8(raw), "raw_bytes": raw_bytes}
    )
    validated_df = materialize(
        row_counts.watch(
            validated_df, **{name: status == name for name in RECORD_STATUSES}
        )
    )
    status_counts = row_counts.result()
    logger.info("records of %s by verdict: %s", path, status_counts)
    if strict and status_counts[OK] < sum(status_counts.values()):
        first_invalid = (
            validated_df.filter(status != OK)
            .drop("values")
            .orderBy("record_no")
            .first()
        )
        raise MalformedCsvError(
            f"record {first_invalid.record_no} of {first_invalid.file} is {first_invalid.verdict},"
            f" with {first_invalid.field_count} fields: {first_invalid.raw[:200]!r}"
        )

    columns = ["record_no", "field_count", "verdict", "values.*"]
    if mend:
        columns.append("mended_column")
        validated_df, status_counts = _apply_repairs(
            validated_df, status_counts, records, schema
        )
    result_df = validated_df.select(*columns)
    is_usable = status.isin(OK, SHORT, REPAIRED)
    quarantine_df = validated_df.filter(~is_usable).drop("values", "mended_column")
    report_df = create_local_dataframe(
        spark, status_counts.items(), "verdict string, record_count long"
    )
    with Release(spark, resolve_output_folder(spark, output_dir)) as release:
        run_together(
            spark,
            lambda: release.add(table, result_df.filter(is_usable)),
            lambda: release.add(f"{table}_quarantine", quarantine_df),
            lambda: release.add(f"{table}_verdicts", report_df),
        )
    return result_df


def _apply_repairs(
    validated_df: DataFrame,
    status_counts: dict[str, int],
    records: CsvRecords,
    schema: Mapping[str, str],
) -> tuple[DataFrame, dict[str, int]]:
    """Repair surplus fields where possible and return the updated records and status counts."""
    validated_df = validated_df.withColumn("mended_column", F.lit(None).cast("string"))
    if not status_counts[SURPLUS]:
        return validated_df, status_counts | {REPAIRED: 0}
    is_surplus = F.col("verdict") == SURPLUS
    malformed_df = validated_df.filter(is_surplus).selectExpr(
        "file", "record_no", "raw", "field_count found"
    )
    candidate_records = records._replace(
        rows=repair_surplus_fields(malformed_df, records), unclosed=None
    )
    accepted_df = validate_records(candidate_records, schema).filter(
        F.col("verdict") == OK
    )
    column_updates = {"verdict": F.lit(REPAIRED), "field_count": F.col("found")}
    repaired_df = materialize(
        accepted_df.withColumns(column_updates).drop("raw", "found")
    )
    repaired_count = repaired_df.count()
    logger.info(
        "mended %d of %d records with surplus fields",
        repaired_count,
        status_counts[SURPLUS],
    )
    unrepaired_df = validated_df.filter(is_surplus).join(
        repaired_df, "record_no", "left_anti"
    )
    unchanged_df = validated_df.filter(~is_surplus).unionByName(unrepaired_df)
    status_counts = status_counts | {
        SURPLUS: status_counts[SURPLUS] - repaired_count,
        REPAIRED: repaired_count,
    }
    return (
        unchanged_df.unionByName(repaired_df, allowMissingColumns=True),
        status_counts,
    )
