"""Parquet tables sorted by a key, so that lookups can skip most of the data.

``rows`` holds the data, and ``ranges`` indexes each file's min and max key. A lookup opens only
files with an overlapping key range, and Parquet statistics prune the row groups within them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class FileLayout(NamedTuple):
    """Maximum rows per file and per row group, the smallest unit that a lookup reads."""

    file_rows: int = 1_000_000
    group_rows: int = 10_000


DEFAULT_LAYOUT = FileLayout()


def write_sorted(
    df: DataFrame,
    path: str,
    sort_columns: Sequence[str],
    layout: FileLayout = DEFAULT_LAYOUT,
) -> None:
    """Write a new sorted table, indexed by the first of ``sort_columns``.

    The remaining sort columns distribute the rows of a hot key across multiple tasks and files.
    """
    writer = df.orderBy(*sort_columns).write.option(
        "maxRecordsPerFile", layout.file_rows
    )
    writer.option("parquet.block.row.count.limit", layout.group_rows).parquet(
        f"{path}/rows"
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")
    ranges = written_df.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min(sort_columns[0]).alias("least"), F.max(sort_columns[0]).alias("greatest")
    )
    ranges.write.parquet(f"{path}/ranges")


def read_between(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    min_key: Any,
    max_key: Any,
) -> DataFrame:
    """Read the rows with a key between ``min_key`` and ``max_key`` inclusive, without a shuffle."""
    key_type = schema[key].dataType.simpleString()
    ranges_schema = f"file string, least {key_type}, greatest {key_type}"
    ranges = spark.read.load(f"{path}/ranges", "parquet", ranges_schema)
    overlapping = ranges.filter(
        (F.col("least") <= max_key) & (F.col("greatest") >= min_key)
    )
    paths = [f"{path}/rows/{file}" for (file,) in overlapping.select("file").collect()]
    return spark.read.load(paths, "parquet", schema).filter(
        F.col(key).between(min_key, max_key)
    )
