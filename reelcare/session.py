"""SparkSession setup and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Streaming state never expires, so store it on disk with RocksDB.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count adds a read before every write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_SPARK_CONF = {
    # Joins rely on AQE to split skewed partitions and to broadcast based on runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **STATE_STORE_CONF,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Longer jobs exceed the default cache size of 100 and would evict their own generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, which makes wide rows several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site costs about twenty JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "reelcare",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Jobs return the same rows with an externally created session.

    Both ``settings`` and ``spark-submit`` options override ``DEFAULT_SPARK_CONF``.
    """
    overrides = dict(settings or {})
    # spark-submit options are only visible once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides.items()))
    submitted_conf = SparkConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SPARK_CONF.items()
        if not submitted_conf.contains(key)
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **overrides}
    )
    return (builder.master(master) if master else builder).getOrCreate()
