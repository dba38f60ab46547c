"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Matches are found with a meet-in-the-middle search: two fingerprints within Hamming distance r share
a variant at most half of r away from each. Every distinct fingerprint emits that Hamming ball of
variants, and one shuffle by variant co-locates all matches. Fingerprints are deduplicated first,
so a variant's group never exceeds the ball size, however many exact duplicates there are.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcare.llm.batches import (
    parent_indices,
    concat_ranges,
    raw_bytes,
    split_words,
    sanitize_text,
    with_batch_columns,
)
from reelcare.llm.identity import row_key, deduplicate_by_key
from reelcare.operators.graph import connected_components_from_edges
from reelcare.operators.joins import skew_join
from reelcare.workspace import materialize, shuffle_partitions

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace ``fingerprint``, the strict bitwise majority of the shingles' XXH64 hashes.

    Shingles are word n-grams of the full ``text`` after ASCII lowercasing, including duplicates.
    A text shorter than ``shingle_words`` is one shingle. Null or blank text has fingerprint zero.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    return with_batch_columns(
        docs, lambda: fingerprint_fn, "fingerprint long", sanitize_text()
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return enough distinct edges (``a``, ``b``) to connect all near-duplicate fingerprints.

    The input's ``fingerprint`` must be unique. Each member of a variant's group is paired with the
    smallest member within ``max_distance // 2`` of the variant. That representative is within
    ``max_distance`` of all the others, so edges among them would be redundant.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flips = [
        bits
        for count in range(outer_radius + 1)
        for bits in combinations(range(64), count)
    ]
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )
    mask_literals = ", ".join(f"{mask}L" for mask in masks)
    representative = F.expr(
        f"min(if(bit_count(fingerprint ^ variant) <= {inner_radius}, fingerprint, NULL))"
    )
    # The explode has a large fan-out. Repartition by a hash, as Spark would drop a repartition by
    # the column itself as redundant after an aggregation, and then coalesce the small partitions.
    n_partitions = shuffle_partitions(fingerprints.sparkSession)
    return (
        fingerprints.repartition(n_partitions, F.xxhash64("fingerprint"))
        .selectExpr("fingerprint", f"explode(array({mask_literals})) AS mask")
        .selectExpr("fingerprint", "fingerprint ^ mask AS variant")
        .select(representative.over(Window.partitionBy("variant")), "fingerprint")
        .toDF("a", "b")
        .filter(f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are connected components, so matching is transitive. Null and blank texts match like any
    other, duplicate rows are preserved, and other columns are ignored. Rows with a null id are
    included, but ``component_id`` is null only if the group has no other id. Each text must fit in
    a single task, and empty input gives no rows.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, nulls last, with ties broken by a hash. Only dropped
    or duplicated texts are shuffled.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance).groupBy("key")
    key_stats = grouped.agg(
        F.expr("count(*) AS copies"), F.expr("any(key = first.key) AS stays")
    )
    return deduplicate_by_key(
        docs, materialize(key_stats.filter("copies > 1 OR NOT stays"))
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, plus its group's representative as ``first``."""
    fingerprinted = with_fingerprint(
        docs.select("doc_id", "text", row_key().alias("key")), shingle_words
    )
    rows = materialize(fingerprinted.drop("text"))
    nodes = rows.groupBy("fingerprint").agg(
        F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, key)) AS first")
    )
    edges = find_near_duplicate_pairs(nodes.select("fingerprint"), max_distance)
    nodes = connected_components_from_edges(
        nodes.withColumnRenamed("fingerprint", "node"), edges
    )
    representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
    group_lookup = skew_join(
        nodes.selectExpr("node AS fingerprint", "component"),
        representatives,
        ["component"],
    )
    return skew_join(rows, group_lookup, ["fingerprint"])


def _compute_fingerprints(
    shingle_words: int, texts: pa.StringArray
) -> list[np.ndarray]:
    words, row_offsets = split_words(pc.ascii_lower(texts))
    data, byte_offsets = raw_bytes(pc.binary_join_element_wise(words, "", " "))
    word_counts = np.diff(row_offsets)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    rows = parent_indices(shingle_counts)
    first_words = concat_ranges(row_offsets[:-1], shingle_counts)
    starts = byte_offsets[first_words]
    stops = byte_offsets[first_words + shingle_sizes[rows]] - 1
    shingles = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(rows)
    )

    bin_offsets = 256 * rows
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()]
