"""SHA-256 digests of texts that span multiple rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EMPTY_DIGEST = hashlib.sha256().hexdigest()


def concat_ordered(
    text: Column | str, order_by: Sequence[str], separator: str = ""
) -> Column:
    """Build an aggregate that concatenates a group's texts in order. Group size must be bounded."""
    text = F.col(text) if isinstance(text, str) else text
    sorted_items = F.sort_array(F.collect_list(F.struct(*order_by, text.alias("item"))))
    return F.array_join(sorted_items["item"], separator)


def digest_ordered_blocks(
    blocks_df: DataFrame, key_col: str, separator: str, output_col: str
) -> DataFrame:
    """Compute the hex digest of each key's ``text`` values, concatenated in ``block`` order.

    SHA-256 cannot be parallelized, so all blocks for a key go through a single task. They are
    hashed incrementally, so their total size may exceed the task's memory.
    """
    separator_bytes = separator.encode()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = hashlib.sha256()
        for batch in batches:
            digests = []
            for text, is_last in zip(
                batch["text"].to_pylist(), batch["is_last"].to_pylist()
            ):
                hasher.update(text if is_last else text + separator_bytes)
                if is_last:
                    digests.append(hasher.hexdigest())
                    hasher = hashlib.sha256()
            keys = batch[key_col].filter(batch["is_last"])
            yield pa.record_batch(
                [keys, pa.array(digests, pa.string())], [key_col, output_col]
            )

    is_last = F.lead(F.lit(False), 1, True).over(
        Window.partitionBy(key_col).orderBy("block")
    )
    ordered_df = blocks_df.select(
        key_col, F.col("text").cast("binary"), is_last.alias("is_last")
    )
    return ordered_df.mapInArrow(
        hash_batches,
        blocks_df.select(key_col, F.lit("").alias(output_col)).schema.toNullable(),
    )
