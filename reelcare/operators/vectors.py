"""Item embeddings learned from sparse features, and approximate nearest neighbour search.

Spark computes the sparse matrix products and partitions the items into regions. NumPy only
processes one batch, one region or one bounded sample at a time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.operators.joins import skew_join
from reelcare.operators.ranking import top_per_group
from reelcare.workspace import materialize

# Serialize the NumPy helpers with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each pass shuffles every vector once per tree. Reordering within a region needs no extra shuffle.
_TREES_PER_PASS = 2
_ORDERINGS_PER_TREE = 3
_BLOCKS_PER_REGION = 32
_SAMPLES_PER_REGION = 256
_MAX_SAMPLE_SIZE = 1 << 17


class NeighbourSearchResult(NamedTuple):
    """Neighbours (``id``, ``other_id``, ``cosine``, ``place``), estimated recall and search cost."""

    rows: DataFrame
    recall: float
    orderings: int


def compute_latent_vectors(
    entries: DataFrame, dimensions: int, passes: int = 1
) -> DataFrame:
    """Compute a unit ``vector`` per ``id`` from sparse (``id``, ``feature``, ``weight``) entries.

    Items are projected onto the matrix's leading singular vectors, found by randomized subspace
    iteration (Halko, Martinsson and Tropp, SIAM Review 2011). Features that occur in similar items
    get similar vectors, so items can be close without sharing any feature.
    ``entries`` is read several times.
    """

    def sum_weighted_vectors(vectors: DataFrame, key: str) -> DataFrame:
        sums = ", ".join(f"sum(weight * vector[{i}])" for i in range(dimensions))
        return vectors.groupBy(key).agg(F.expr(f"array({sums}) AS vector"))

    random_init = ", ".join(f"hash(feature, {i}) / {2**31}" for i in range(dimensions))
    # Shuffle the entries, which are far smaller than the partial sums of their vectors.
    by_item = entries.filter("id IS NOT NULL").repartition("id")
    items = sum_weighted_vectors(
        by_item.selectExpr("*", f"array({random_init}) AS vector"), "id"
    )
    for _ in range(passes):
        feature_vectors = materialize(
            sum_weighted_vectors(by_item.join(items, "id"), "feature")
        )
        basis = feature_vectors.select(
            "feature",
            _multiply_by_matrix(_whitening_matrix(feature_vectors, dimensions)),
        )
        items = sum_weighted_vectors(skew_join(entries, basis, ["feature"]), "id")
    l2_norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
    nonzero = items.selectExpr("*", f"{l2_norm} AS length").filter("length > 0")
    return nonzero.selectExpr("id", "transform(vector, x -> x / length) AS vector")


def nearest_vectors(
    items: DataFrame,
    k: int,
    min_recall: float = 0.9,
    block_size: int = 1024,
    num_queries: int = 500,
) -> NeighbourSearchResult:
    """Find the approximate ``k`` nearest neighbours of each unit vector in a materialized table.

    Random projection trees recursively halve the items along high-variance directions, which keeps
    neighbours together. The search runs in equal-sized blocks, so a dense cluster cannot produce an
    oversized block. The top-level splits are fitted on a sample and assign all items to regions,
    one per shuffle group. The remaining splits are made within each region.
    An exact search for ``num_queries`` sampled items provides the ground truth. Orderings are added
    until recall on that sample exceeds ``min_recall`` by two standard errors.
    """
    if not 0 <= min_recall <= 1:
        raise ValueError("min_recall must lie between 0 and 1")
    ground_truth = _compute_ground_truth(items, k, num_queries)
    neighbours = None
    passes = 0
    num_items = items.count()
    depth = _tree_depth(num_items, block_size * _BLOCKS_PER_REGION)
    stride = max(
        math.ceil(num_items / min(_SAMPLES_PER_REGION << depth, _MAX_SAMPLE_SIZE)), 1
    )
    # The "lot" column is a tie-breaker, so that a cluster of identical vectors can still be split.
    items = items.selectExpr("id", "vector", "hash(id) AS lot")
    sample = items.filter(f"pmod(xxhash64(id), {stride}) = 0").toArrow()
    while True:
        pairs = _find_block_neighbours(
            _assign_regions(items, sample, depth, passes), k, block_size, passes
        )
        pairs = (
            pairs if neighbours is None else pairs.unionByName(neighbours.drop("place"))
        )
        pairs = pairs.groupBy("id", "other_id").agg(F.expr("max(cosine) AS cosine"))
        neighbours = materialize(
            top_per_group(pairs, ["id"], [F.desc("cosine"), "other_id"], k)
        )
        passes += 1
        recall, std_error = _estimate_recall(neighbours, ground_truth)
        if recall - 2 * std_error >= min_recall:
            return NeighbourSearchResult(
                neighbours, recall, passes * _TREES_PER_PASS * _ORDERINGS_PER_TREE
            )


def _compute_ground_truth(items: DataFrame, k: int, num_queries: int) -> DataFrame:
    """Return each sampled id's exact top-k count (``wanted``) and minimum cosine (``least``)."""
    sample = items.orderBy(F.xxhash64("id")).limit(num_queries).toArrow()

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (
                _to_matrix(sample["vector"].combine_chunks())
                @ _to_matrix(batch["vector"]).T
            )
            count = min(k + 1, len(batch))
            neighbour_idx = np.argpartition(cosines, -count)[:, -count:].ravel()
            query_idx = np.arange(len(sample)).repeat(count)
            ids = sample["id"].combine_chunks().take(query_idx), batch["id"].take(
                neighbour_idx
            )
            yield pa.record_batch(
                [*ids, cosines[query_idx, neighbour_idx]], ["id", "other_id", "cosine"]
            )

    pairs = items.mapInArrow(search_batches, _pair_schema(items)).filter(
        "id <> other_id"
    )
    nearest = top_per_group(pairs, ["id"], [F.desc("cosine"), "other_id"], k)
    return materialize(
        nearest.groupBy("id").agg(
            F.expr("count(*) AS wanted"), F.expr("min(cosine) AS least")
        )
    )


def _estimate_recall(
    neighbours: DataFrame, ground_truth: DataFrame
) -> tuple[float, float]:
    """Return the sample's mean recall and its standard error. Tied neighbours count as correct."""
    recall_expr = F.expr("count_if(cosine >= least - 1e-8) / wanted AS share")
    recalls = (
        ground_truth.join(neighbours, "id", "left")
        .groupBy("id", "wanted")
        .agg(recall_expr)
    )
    recall, stddev, count = recalls.selectExpr(
        "avg(share)", "stddev_pop(share)", "count(*)"
    ).first()
    return (recall, stddev / math.sqrt(count)) if count else (1.0, 0.0)


def _pair_schema(items: DataFrame) -> str:
    id_type = dict(items.dtypes)["id"]
    return f"id {id_type}, other_id {id_type}, cosine double"


def _assign_regions(
    items: DataFrame, sample: pa.Table, depth: int, seed: int
) -> DataFrame:
    """Fit trees on the sample and emit each item's ``region`` once per tree (``dealing``)."""
    rng = np.random.default_rng(seed)
    points = (
        _to_jittered_points(sample["vector"], sample["lot"]) if len(sample) else None
    )
    trees = [
        [] if points is None else _build_projection_tree(points, depth, rng)
        for _ in range(_TREES_PER_PASS)
    ]

    @F.arrow_udf("array<bigint>")
    def find_regions(vectors: pa.Array, tie_breakers: pa.Array) -> pa.Array:
        batch_points = _to_jittered_points(vectors, tie_breakers)
        return _to_list_array(
            np.column_stack([_assign_leaves(batch_points, tree) for tree in trees])
        )

    return items.select(
        "*", F.posexplode(find_regions("vector", "lot")).alias("dealing", "region")
    )


def _find_block_neighbours(
    items: DataFrame, k: int, block_size: int, seed: int
) -> DataFrame:
    """Find each item's nearest neighbours within its blocks, over several orderings per region."""

    def search_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("id")
        rng = np.random.default_rng([seed, region["dealing"][0].as_py(), len(region)])
        points = _to_jittered_points(region["vector"], region["lot"])
        candidates = []
        for _ in range(_ORDERINGS_PER_TREE):
            leaves = _assign_leaves(
                points,
                _build_projection_tree(
                    points, _tree_depth(len(points), block_size), rng
                ),
            )
            blocks = (np.flatnonzero(leaves == leaf) for leaf in np.unique(leaves))
            candidates += [
                _brute_force_knn(points[block, :-1], block, k) for block in blocks
            ]
        query_idx, neighbour_idx, cosines = map(np.concatenate, zip(*candidates))
        _, pair_idx = np.unique(
            query_idx * len(points) + neighbour_idx, return_index=True
        )
        pair_idx = pair_idx[np.lexsort((-cosines[pair_idx], query_idx[pair_idx]))]
        pair_idx = pair_idx[
            np.arange(len(pair_idx))
            - np.searchsorted(query_idx[pair_idx], query_idx[pair_idx])
            < k
        ]
        ids = region["id"].take(query_idx[pair_idx]), region["id"].take(
            neighbour_idx[pair_idx]
        )
        return pa.table([*ids, cosines[pair_idx]], ["id", "other_id", "cosine"])

    return items.groupBy("dealing", "region").applyInArrow(
        search_region, _pair_schema(items)
    )


def _brute_force_knn(
    vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query ids, neighbour ids and cosines for each vector's ``k`` nearest neighbours."""
    cosines = vectors @ vectors.T.copy()
    np.fill_diagonal(cosines, -np.inf)
    query_idx = np.arange(len(vectors))
    neighbour_idx, scores = np.empty((2, min(k, len(query_idx) - 1), len(query_idx)))
    for rank in range(len(neighbour_idx)):
        neighbour_idx[rank] = nearest_idx = cosines.argmax(axis=1)
        scores[rank] = cosines[query_idx, nearest_idx]
        cosines[query_idx, nearest_idx] = -np.inf
    return (
        np.tile(ids, len(neighbour_idx)),
        ids[neighbour_idx.ravel().astype(int)],
        scores.ravel().round(9),
    )


def _tree_depth(num_points: int, max_leaf_size: int) -> int:
    return (max(math.ceil(num_points / max_leaf_size), 1) - 1).bit_length()


def _build_projection_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Build a balanced tree, storing a direction and a median threshold per level and node."""
    levels = []
    nodes = np.zeros(len(points), np.int64)
    for level in range(depth):
        splits = np.zeros((1 << level, points.shape[1] + 1))
        end_offsets = np.bincount(nodes, minlength=len(splits)).cumsum()
        for split, members in zip(
            splits, np.split(points[nodes.argsort(kind="stable")], end_offsets)
        ):
            if len(members):
                sample = members[
                    rng.integers(len(members), size=_SAMPLES_PER_REGION), :-1
                ]
                sample -= sample.mean(axis=0)
                direction = sample.T @ (sample @ rng.normal(size=sample.shape[1]))
                split[:-1] = *direction / (np.linalg.norm(direction) or 1), 1
                split[-1] = np.median(members @ split[:-1])
        levels.append(splits)
        nodes = _route_to_children(points, nodes, splits)
    return levels


def _route_to_children(
    points: np.ndarray, nodes: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (
        np.einsum("ij,ij->i", points, splits[nodes, :-1]) > splits[nodes, -1]
    )


def _assign_leaves(points: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    nodes = np.zeros(len(points), np.int64)
    for splits in levels:
        nodes = _route_to_children(points, nodes, splits)
    return nodes


def _to_jittered_points(
    vectors: pa.Array | pa.ChunkedArray, tie_breakers: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Append a jitter component to each vector, small enough that it only breaks ties."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return np.column_stack([_to_matrix(combined), tie_breakers.to_numpy() * 1e-15])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return _to_list_array(_to_matrix(vectors) @ matrix)

    return multiply("vector").alias("vector")


def _whitening_matrix(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the small matrix that orthonormalizes the vectors' columns, zeroing dependent ones."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"])
            cells = (matrix.T @ matrix).ravel()
            yield pa.record_batch({"cell": np.arange(cells.size), "value": cells})

    partials = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    gram = np.zeros((dimensions, dimensions))
    for cell, value in partials.groupBy("cell").sum("value").collect():
        gram.flat[cell] = value
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_nonzero = eigvals > eigvals.max() * 1e-12
    return (
        eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero]) @ eigvecs[:, is_nonzero].T
    )
