"""Exact top-k search by inner product, with cover trees over both the queries and the data.

The two trees share a top level that is distributed across the cluster: a few well-separated pivots
partition all vectors into cells, and large cells are hash-partitioned by id into blocks.
Each block is indexed once. A query block first searches one data block in its own cell to get a
lower bound on each query's k-th score. It is then shuffled only to the cells whose covering
radius allows a score above those bounds, where a dual-tree traversal is run.

For clustered vectors, most pairs are pruned. For unclustered, high-dimensional vectors, none are,
and the search costs as much as multiplying the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelcare.llm import cover_tree
from reelcare.llm.batches import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    with_batch_columns,
)
from reelcare.operators.joins import skew_join
from reelcare.operators.ranking import top_per_group
from reelcare.operators.stacking import union_by_name
from reelcare.workspace import (
    ScratchFolder,
    materialize,
    run_together,
    shuffle_partitions,
)

# Pivots affect only performance, never the result. These bound the sample collected to choose them.
_MAX_PIVOTS = 1024
_MIN_PIVOTS = 8
_SAMPLE_PER_PIVOT = 16
# A task searches one band of query blocks against one band of data blocks. Bands are as wide as
# possible while keeping every task busy, but hold at most this many vector components.
_MIN_BAND_SIZE = 2
_BAND_COMPONENTS = 1 << 25


def quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Return an ``id`` and ``point`` per ``vec_id``, quantising ``embedding`` as floor(scale * x).

    Rows are dropped if the id or the vector is null, or a component is null or not finite.
    Rows with the same id are deduplicated by keeping the smallest point.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    point = f"min(transform(embedding, x -> floor({scale} * double(x)))) AS point"
    valid = vectors.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.expr(point))


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, scale: int = 64, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs go through ``quantise_vectors``, and other columns are ignored. Ties go to the
    smaller id, matches with the query's own id are excluded, and short vectors are zero-padded.
    Returns no rows if either input is empty. Raises ValueError if scores could overflow 64 bits.
    """
    spark = data.sparkSession
    with ScratchFolder(spark) as scratch:

        def prepare_vectors(vectors: DataFrame) -> tuple:
            points = scratch.keep(quantise_vectors(vectors, scale))
            squared_norm = "aggregate(point, 0D, (sum, x) -> sum + pow(x, 2))"
            stats = points.selectExpr(
                "count(*)", "max(size(point))", f"max({squared_norm})"
            )
            return points, *stats.first()

        prepared = run_together(
            spark, partial(prepare_vectors, queries), partial(prepare_vectors, data)
        )
        (queries, data), counts, dims, squared_norms = zip(*prepared)
        if not all(counts):
            return spark.range(0).selectExpr(
                "id query_id", "1 rank", "id vec_id", "id score"
            )
        if (
            math.prod(max(squared_norm, 1) for squared_norm in squared_norms)
            >= 2.0**126
        ):
            raise ValueError(
                "the vectors are too large for 64-bit scores; use a smaller scale"
            )
        n_cells = min(max(counts[0] // block_rows, _MIN_PIVOTS), _MAX_PIVOTS)
        pivots = _select_pivots(data, n_cells, max(dims))
        (query_blocks, query_shards, _), (data_blocks, shards, radii) = run_together(
            spark,
            *(
                partial(_build_index, side, pivots, block_rows)
                for side in (queries, data)
            ),
        )

    seed_blocks = data_blocks.filter("shard = 0").selectExpr("cell", "tree AS home")
    routed_queries = materialize(
        skew_join(query_blocks, seed_blocks, ["cell"], "left")
        .repartition(shuffle_partitions(spark), "cell", "shard")
        .mapInArrow(
            partial(_find_candidate_cells, k, pivots, shards, radii),
            "cell long, shard long, tree binary, floors binary, cells array<long>",
        )
    )
    pairs_per_task = query_shards.sum() * shards.sum() / shuffle_partitions(spark)
    max_blocks = _BAND_COMPONENTS // (block_rows * max(*dims, 1))
    band_size = max(
        min(math.ceil(math.sqrt(pairs_per_task)), max_blocks), _MIN_BAND_SIZE
    )
    candidates = _group_into_tiles(
        routed_queries, query_shards, data_blocks, shards, band_size
    ).applyInArrow(
        lambda tile: _search_tile(k, tile), "query_id long, vec_id long, score long"
    )
    top_k = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _select_pivots(data: DataFrame, n_pivots: int, dim: int) -> np.ndarray:
    sample = (
        data.orderBy(F.xxhash64("id")).limit(n_pivots * _SAMPLE_PER_PIVOT).toArrow()
    )
    points = _to_matrix(sample["point"], dim).astype(float)
    return points[cover_tree.select_farthest_centres(points, 0, n_pivots)[0]]


def _build_index(points: DataFrame, pivots: np.ndarray, block_rows: int) -> tuple:
    """Materialize a ``tree`` per ``cell`` and ``shard``; also return shard counts and radii."""
    dim = pivots.shape[1]

    def find_nearest_pivot(vectors: pa.ListArray) -> list[np.ndarray]:
        matrix = _to_matrix(vectors, dim).astype(float)
        cell = ((pivots**2).sum(1) - 2 * matrix @ pivots.T).argmin(1)
        return [cell, np.linalg.norm(matrix - pivots[cell], axis=1)]

    def build_tree(key: tuple, block: pa.Table) -> pa.Table:
        tree = cover_tree.build(block["id"].to_numpy(), _to_matrix(block["point"], dim))
        return pa.table(
            {"cell": [key[0]], "shard": [key[1]], "tree": [cover_tree.serialise(tree)]}
        )

    schema = "cell long, distance double"
    assigned = with_batch_columns(
        points, lambda: find_nearest_pivot, schema, F.col("point")
    )
    shards = np.zeros(len(pivots), int)
    radii = np.zeros(len(pivots))
    for cell, n_rows, radius in (
        assigned.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        shards[cell], radii[cell] = math.ceil(n_rows / block_rows), radius
    shard = f"pmod(xxhash64(id), array({', '.join(map(str, shards))})[cell])"
    blocks = assigned.withColumn("shard", F.expr(shard)).groupBy("cell", "shard")
    trees = blocks.applyInArrow(build_tree, "cell long, shard long, tree binary")
    return materialize(trees), shards, radii


def _find_candidate_cells(
    k: int, pivots: np.ndarray, shards: np.ndarray, radii: np.ndarray, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Get each query block's lower bounds from its seed block, and prune cells below them."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        queries = cover_tree.deserialise(block["tree"])
        lower_bounds = np.full(len(queries.ids), cover_tree.NO_LOWER_BOUND)
        if block["home"]:
            seed_tree = cover_tree.deserialise(block["home"])
            search = cover_tree.DualTreeSearch(queries, seed_tree, k, lower_bounds)
            search.run()
            lower_bounds = search.floors
        is_candidate = np.zeros(len(pivots), bool)
        for leaf in np.flatnonzero(queries.children == 0):
            centre = queries.points[queries.centre[leaf]]
            start = queries.start[leaf]
            upper_bounds = cover_tree.score_upper_bounds(
                centre, queries.radius[leaf], pivots, radii
            )
            is_candidate |= (
                upper_bounds >= lower_bounds[start : start + queries.size[leaf]].min()
            )
        columns = {name: [block[name]] for name in ("cell", "shard", "tree")}
        cells = pa.array(
            [np.flatnonzero(is_candidate & (shards > 0))], pa.list_(pa.int64())
        )
        yield pa.record_batch(
            {**columns, "floors": [lower_bounds.tobytes()], "cells": cells}
        )


def _group_into_tiles(
    routed_queries: DataFrame,
    query_shards: np.ndarray,
    data: DataFrame,
    shards: np.ndarray,
    band_size: int,
) -> GroupedData:
    """Group each band of consecutive query blocks with each of its candidate data bands.

    Blocks are routed by band number, so a tree is shuffled once per tile instead of once per pair.
    """

    def block_offset_sql(counts: np.ndarray, cell: str) -> str:
        return f"array({', '.join(f'{start}L' for start in counts_to_offsets(counts))})[{cell}]"

    first = block_offset_sql(shards, "c")
    stop = block_offset_sql(shards, "c + 1")
    candidate_bands = f"transform(cells, c -> sequence({first} div {band_size}, ({stop} - 1) div {band_size}))"
    query_tiles = routed_queries.selectExpr(
        "*",
        f"({block_offset_sql(query_shards, 'cell')} + shard) div {band_size} AS query_band",
        f"explode(array_distinct(flatten({candidate_bands}))) AS data_band",
    )
    tile_keys = ["query_band", "data_band"]
    query_bands = query_tiles.groupBy("data_band").agg(
        F.collect_set("query_band").alias("visitors")
    )
    data_tiles = data.selectExpr(
        "*",
        f"({block_offset_sql(shards, 'cell')} + shard) div {band_size} AS data_band",
    )
    data_tiles = data_tiles.join(query_bands, "data_band").withColumn(
        "query_band", F.explode("visitors")
    )
    tiles = union_by_name([query_tiles, data_tiles.drop("visitors")])
    return tiles.repartition(shuffle_partitions(data.sparkSession), *tile_keys).groupBy(
        *tile_keys
    )


def _search_tile(k: int, tile: pa.Table) -> pa.Table:
    """Search a tile's data blocks for each query block, tightening lower bounds after each one."""
    blocks, columns = tile.to_pylist(), []
    data_blocks = [block for block in blocks if block["floors"] is None]
    for block in (block for block in blocks if block["floors"] is not None):
        queries = cover_tree.deserialise(block["tree"])
        lower_bounds = np.frombuffer(block["floors"], np.int64)
        top_k = cover_tree.empty_matches()
        for candidate in (
            candidate
            for candidate in data_blocks
            if candidate["cell"] in block["cells"]
        ):
            search = cover_tree.DualTreeSearch(
                queries, cover_tree.deserialise(candidate["tree"]), k, lower_bounds
            )
            top_k = search.keep_best(top_k, search.run())
            lower_bounds = search.floors
        columns.append([queries.ids[top_k.query], top_k.id, top_k.score])
    return pa.table(list(np.hstack(columns)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray | pa.ChunkedArray, dim: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), dim), np.int64)
    matrix[parent_indices(sizes), concat_ranges(np.zeros_like(sizes), sizes)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
