"""Parquet directories that are hash-bucketed by a key, so joins on that key avoid a shuffle.

Spark only reads bucketing metadata from its catalog, so each read or write temporarily registers
a uniquely named external table. Dropping the table leaves its files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelcare.functions.sql import quoted, text_literal
from reelcare.sources import files

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
# With more literals than this, the planning overhead outweighs the gain from bucket pruning.
_MAX_PRUNING_KEYS = 10_000


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a new bucketed directory. Each task writes one sorted file per non-empty bucket."""
    path = files.qualify_path(df.sparkSession, path)
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(num_buckets, key).sortBy(key)
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed`` with the same key and number of buckets."""
    path = files.qualify_path(spark, path)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({quoted(key)}) INTO {num_buckets} BUCKETS LOCATION {text_literal(path)}"
        )
        return spark.table(table_name)


def collect_pruning_keys(keys_df: DataFrame, num_buckets: int) -> list | None:
    """Collect a one-column DataFrame's distinct keys, or None if it is too large for pruning.

    Spark only prunes buckets for literal keys in a filter, never for a join.
    """
    max_keys = min(2 * num_buckets, _MAX_PRUNING_KEYS)
    key_rows = keys_df.take(max_keys + 1)
    return list({value for (value,) in key_rows}) if len(key_rows) <= max_keys else None


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelcare_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
