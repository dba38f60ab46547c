"""Read input tables as Structured Streaming file sources."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelcare.sources import files
from reelcare.sources.schemas import SCHEMAS
from reelcare.sources.tables import (
    fingerprint_inputs,
    read_parquet_table,
    read_table,
    resolve_table_path,
)

# By default, Spark skips files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "10000000d"
_MIN_FILE_BYTES = 256 << 10


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    work_dir: str,
    batch_bytes: int,
    replay_batches: int,
) -> DataFrame:
    """Stream the given columns of an input table (all if empty) with their declared types.

    A Parquet directory is streamed in place, ``batch_bytes`` per micro-batch, so later runs pick
    up new files regardless of their timestamps. Any other table is staged once as files under
    ``work_dir`` and replayed in at least ``replay_batches`` micro-batches.
    """
    path = resolve_table_path(spark, data_dir, table)
    path_stats = files.get_path_stats(spark, path)
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if path_stats.is_folder and path.endswith(".parquet"):
        schema = {
            column: SCHEMAS[table][column] for column in columns or SCHEMAS[table]
        }
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return read_parquet_table(spark, path, schema, path_stats, reader)

    df = read_table(spark, data_dir, table, columns)
    replay_dir = f"{work_dir}/arrivals"
    num_batches = max(replay_batches, math.ceil(path_stats.size / batch_bytes))
    max_files_per_batch = math.ceil(path_stats.size / num_batches / _MIN_FILE_BYTES)
    num_files = num_batches * min(
        max_files_per_batch, spark.sparkContext.defaultParallelism
    )
    _ensure_replay_batches(
        df, replay_dir, num_files, fingerprint_inputs(spark, data_dir, [table])
    )
    files_per_batch = max(
        files.count_glob_matches(spark, f"{replay_dir}/part-*") // num_batches, 1
    )
    return (
        reader.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(replay_dir)
    )


def _ensure_replay_batches(
    df: DataFrame, path: str, num_files: int, fingerprint: str
) -> None:
    spark = df.sparkSession

    def write_replay_files(staging_dir: str) -> None:
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            staging_dir
        )
        files.publish_text(spark, f"{staging_dir}/_ORIGIN", fingerprint)

    if not files.is_complete(spark, path):
        files.publish(spark, path, write_replay_files)
    elif files.read_text(spark, f"{path}/_ORIGIN") != fingerprint:
        raise ValueError(
            f"the input has changed since it was copied to {path};"
            " to add rows to a stream, let them arrive as new files in a Parquet folder"
        )
