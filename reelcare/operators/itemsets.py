"""Exact, level-wise frequent itemset mining (Apriori).

Baskets are never shuffled. Each task converts one batch at a time into a bitmap per item and
shuffles only its counts, so runtime is linear in the number of baskets and task memory is constant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.operators.stacking import union_by_name
from reelcare.workspace import materialize

_ITEMSETS_PER_STEP = 1024


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, sets_per_scan: int = 500_000
) -> DataFrame:
    """Return itemsets found in at least ``min_count`` baskets, as sorted ``items`` and ``freq``.

    ``baskets`` must be materialized, with distinct, non-null ``items``. For each itemset size, it
    is scanned once per batch of roughly ``sets_per_scan`` candidates.
    """
    item_counts = baskets.selectExpr("explode(items) AS item").groupBy("item").count()
    counts = [item_counts.selectExpr("array(item) AS items", "count AS freq")]
    levels = []
    while True:
        levels.append(
            union_by_name(
                [materialize(c.filter(f"freq >= {max(min_count, 1)}")) for c in counts]
            )
        )
        candidates = materialize(_generate_candidates(levels[-1]))
        scans = math.ceil(candidates.count() / sets_per_scan)
        if not scans:
            return union_by_name(levels)
        batches = (
            candidates.filter(f"pmod(xxhash64(items), {scans}) = {i}")
            for i in range(scans)
        )
        counts = (_count_support(baskets, batch) for batch in batches)


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Join itemsets that differ only in their last item. No other candidate can be frequent."""
    split = itemsets.selectExpr(
        "slice(items, 1, size(items) - 1) AS stem", "element_at(items, -1) AS low"
    )
    pairs = split.join(split.toDF("stem", "high"), "stem").filter("low < high")
    return pairs.selectExpr("stem || array(low, high) AS items")


def _count_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the baskets containing each of a bounded number of equal-length candidates."""
    itemsets = candidates.toArrow()["items"].combine_chunks()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = itemsets.flatten().dictionary_encode()
        item_codes = encoded.indices.to_numpy().reshape(
            len(itemsets), len(encoded) // max(len(itemsets), 1)
        )
        support = np.zeros(len(itemsets), np.int64)
        for batch in batches:
            # Items that appear in no candidate map to the last bitmap.
            item = (
                pc.index_in(batch["items"].flatten(), encoded.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            basket = pc.list_parent_indices(batch["items"]).to_numpy()
            bitmaps = np.zeros(
                (len(encoded.dictionary) + 1, len(batch) // 64 + 1), np.uint64
            )
            np.bitwise_or.at(
                bitmaps, (item, basket // 64), 1 << (basket % 64).astype(np.uint64)
            )
            for start in range(0, len(itemsets), _ITEMSETS_PER_STEP):
                chunk = slice(start, start + _ITEMSETS_PER_STEP)
                intersection = np.bitwise_and.reduce(bitmaps[item_codes[chunk].T])
                support[chunk] += np.bitwise_count(intersection).sum(
                    axis=1, dtype=np.int64
                )
        yield pa.record_batch({"items": itemsets, "freq": support}).filter(support > 0)

    partial_counts = baskets.select("items").mapInArrow(
        count_partition, f"{candidates.schema.toDDL()}, freq bigint"
    )
    return partial_counts.groupBy("items").agg(F.expr("sum(freq) AS freq"))
