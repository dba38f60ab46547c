"""Shared runner for streaming jobs: output folder, trigger and exactly-once batch processing.

No job sets a watermark. Claims can arrive years late and must still be counted, so state is kept
indefinitely. It is stored off-heap in RocksDB, unless the session configures another state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.session import STATE_STORE_CONF
from reelcare.sources import files
from reelcare.sources.arrivals import read_input_stream
from reelcare.sources.keyed_table import KeyedTable
from reelcare.workspace import resolve_output_folder, shuffle_partitions

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Input bytes per task in a batch. Rows take about 20x their on-disk size in an aggregation.
_TASK_BYTES = 16 << 20
# Defaults that the caller's session can override. Splits are capped as scan tasks also aggregate.
_DEFAULT_CONF = {**STATE_STORE_CONF, "spark.sql.files.maxPartitionBytes": _TASK_BYTES}


@dataclass(frozen=True)
class StreamSettings:
    """Batching and partitioning settings for a stream. None of them affect its results.

    :ivar batch_bytes: input size per batch, which bounds the work lost on interruption. Defaults
        to 16 MB per state partition, so a larger backlog needs no more memory per task.
    :ivar replay_batches: minimum batch count for a table that is not a folder of Parquet files.
    :ivar state_partitions: fixed by a stream's first run. Defaults to the session's number of
        shuffle partitions if explicitly set, and otherwise to one per core.
    """

    batch_bytes: int | None = None
    replay_batches: int = 3
    state_partitions: int | None = None


DEFAULT_STREAM = StreamSettings()


class StreamJob:
    """Manages a streaming job's tables and checkpoint under ``<output_dir>/<name>``.

    A run processes all available files and then stops. The next run with the same output folder
    resumes from the checkpoint, whether the last one finished or was interrupted. The stream runs
    in a copy of the caller's session, so the caller's configuration is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        settings: StreamSettings,
    ) -> None:
        self.folder = f"{resolve_output_folder(spark, output_dir)}/{name}"
        self._settings = settings
        self._spark = spark
        self._streaming = spark.newSession()
        caller_conf = spark.conf.getAll
        default_partitions = caller_conf.get(
            _SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism
        )
        stream_conf = {
            **_DEFAULT_CONF,
            **caller_conf,
            _SHUFFLE_PARTITIONS_KEY: settings.state_partitions or default_partitions,
        }
        for key, value in stream_conf.items():
            if spark.conf.isModifiable(key):
                self._streaming.conf.set(key, value)

    def source(self, data_dir: str, table: str, *columns: str) -> DataFrame:
        """Read the job's single streaming source."""
        default_batch_bytes = _TASK_BYTES * shuffle_partitions(self._streaming)
        batch_limits = (
            self._settings.batch_bytes or default_batch_bytes,
            self._settings.replay_batches,
        )
        return read_input_stream(
            self._streaming, data_dir, table, columns, self.folder, *batch_limits
        )

    def table(
        self, name: str, keys: Sequence[str], lookup: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a keyed table stored in the job's folder."""
        return KeyedTable(self._spark, f"{self.folder}/{name}", keys, lookup=lookup)

    def maintain(
        self,
        changes: DataFrame,
        target: KeyedTable,
        process_batch: Callable[[DataFrame, str], None],
    ) -> DataFrame:
        """Call ``process_batch(batch_df, label)`` for each batch of changes, then read ``target``.

        ``process_batch`` must commit to ``target`` last, using the label. Spark retries an
        interrupted batch, and the label is the idempotency key that shows if it was committed.
        """
        self._catch_up(changes, target.has_applied, process_batch)
        if not target.exists():
            process_batch(
                self._spark.createDataFrame([], changes.schema), "nothing-arrived"
            )
        return target.read()

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        """Atomically append each batch to a Parquet table as a partition, then read the table."""
        spark, path = self._spark, f"{self.folder}/{name}"
        prefix = f"{path}/arrival="
        self._catch_up(
            rows,
            lambda label: files.is_complete(spark, prefix + label),
            lambda batch_df, label: files.publish(
                spark, prefix + label, batch_df.write.parquet
            ),
        )
        if not files.exists(spark, path):
            return spark.createDataFrame([], rows.schema)
        return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def _catch_up(
        self,
        stream: DataFrame,
        has_applied: Callable[[str], bool],
        process_batch: Callable[[DataFrame, str], None],
    ) -> None:
        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if has_applied(label):
                # Stateful operators commit their state only if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(batch_df, label)

        writer = stream.writeStream.outputMode("update").foreachBatch(
            process_batch_once
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch in which it first arrives.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an
    aggregation combines duplicates map-side. A batch keeps its timestamp even if it is retried.
    """
    is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new)
        .filter("is_new")
        .drop("is_new")
    )


def merge_batch(
    table: KeyedTable,
    combine: Callable[[DataFrame], DataFrame],
    changes: DataFrame,
    label: str,
    note: str | None = None,
) -> None:
    """Run ``KeyedTable.merge`` with ``changes`` persisted to avoid an expensive recomputation."""
    changes.persist()
    try:
        table.merge(changes, combine, label, note)
    finally:
        changes.unpersist()
