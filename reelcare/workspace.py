"""Intermediate results, stored in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, Self

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcare.sources import files
from reelcare.sources.bucketed import MAX_BUCKETS, read_bucketed, write_bucketed


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps whose cost is not reflected in data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _create_folder_with_cleanup(
            spark, tempfile.mkdtemp(prefix="reelcare-")
        )
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    return _create_folder_with_cleanup(
        spark, f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a temporary folder deleted on application exit."""
    return output_dir.rstrip("/") if output_dir else create_temp_folder(spark, "output")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving partitions and their row order."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


class ScratchFolder:
    """A folder for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_temp_folder(spark, "scratch")

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and return a DataFrame that reads it back.

        Unlike a checkpoint, Parquet gives later steps column pruning and accurate size statistics.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        frame.write.parquet(path, compression="zstd")
        return self._spark.read.schema(frame.schema).parquet(path)

    def keep_bucketed(
        self, frame: DataFrame, key: str, num_buckets: int | None = None
    ) -> DataFrame:
        """Like ``keep``, but bucket the table so later joins on ``key`` do not shuffle it."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        num_buckets = min(num_buckets or shuffle_partitions(self._spark), MAX_BUCKETS)
        write_bucketed(frame, path, key, num_buckets)
        return read_bucketed(self._spark, path, frame.schema, key, num_buckets)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = files.resolve_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Like ``ScratchFolder.keep``, but retain the table until application exit for lazy results."""
    return ScratchFolder(frame.sparkSession).keep(frame)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Run ``materialize`` on several DataFrames concurrently."""
    return run_together(
        frames[0].sparkSession, *(partial(materialize, f) for f in frames)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that can be read without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        1
    )


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _create_folder_with_cleanup(spark: SparkSession, unique_path: str) -> str:
    """Create a folder that is deleted on exit. The path must be newly generated by this module."""
    fs, hadoop_path = files.resolve_path(spark, unique_path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return unique_path
