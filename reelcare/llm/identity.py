"""Row keys for joining decisions made on a narrow table back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.llm.batches import sanitize_text
from reelcare.operators.bloom import build_bloom_predicate
from reelcare.operators.mapping import compute_once


def row_key() -> Column:
    """Combine a text hash with ``doc_id`` to distinguish rows with null or duplicate ids."""
    return F.concat_ws(
        ":", F.hex(F.xxhash64(sanitize_text())), F.col("doc_id").cast("string")
    )


def nest_with_row_key(docs_df: DataFrame) -> DataFrame:
    """Add ``key`` and nest the input columns under ``doc`` to avoid column name collisions."""
    return docs_df.select(row_key().alias("key"), F.struct("*").alias("doc"))


def deduplicate_by_key(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """For each ``key`` in ``decisions_df``, keep one row if ``stays`` is true and none if false.

    Rows with other keys are all kept. ``decisions_df`` must be materialized, with one row per key.
    A Bloom filter on its keys lets nearly all other documents skip the shuffle.
    """
    keyed_df = compute_once(
        docs_df.select("doc_id", "text", F.struct("*").alias("doc")), key=row_key()
    )
    is_candidate = build_bloom_predicate(decisions_df, "key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    # Duplicates are dropped map-side and the join reuses the partitioning, so these rows shuffle once.
    deduped_df = (
        keyed_df.filter(is_candidate).withColumn("copy", row_number).filter("copy = 1")
    )
    retained_df = deduped_df.join(decisions_df.filter("NOT stays"), "key", "left_anti")
    return (
        keyed_df.filter(~is_candidate)
        .select("doc.*")
        .union(retained_df.select("doc.*"))
    )
