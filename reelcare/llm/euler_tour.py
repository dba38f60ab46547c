"""Subtree sums for large trees of any depth or width, using the Euler tour technique.

An Euler tour enters and exits every node once. Each arc's successor depends only on the node's
first child, next sibling and parent. List ranking then gives every arc its position and the
prefix sums at that position. A subtree lies between its root's entry and exit arcs, so its totals
are the differences between their prefix sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.operators.joins import skew_join
from reelcare.operators.ordering import with_row_index
from reelcare.workspace import materialize

# Maximum number of consecutively numbered arcs that are ranked locally before pointer jumping.
BLOCK_SIZE = 4096


def with_child_sibling_links(nodes_df: DataFrame) -> DataFrame:
    """Add ``n_children``, ``first_child`` and ``next_sibling``, given ``node_id`` and ``parent_id``.

    Siblings are ordered by id with a range sort, so a high-fanout node's children span many tasks.
    """
    indexed_df = with_row_index(nodes_df, ["parent_id", "node_id"], "place")
    next_siblings_df = indexed_df.selectExpr(
        "place - 1 AS place", "parent_id", "node_id AS next_sibling"
    )
    child_stats_df = indexed_df.groupBy(F.col("parent_id").alias("node_id")).agg(
        F.min("node_id").alias("first_child"), F.count("*").alias("n_children")
    )
    return (
        indexed_df.join(next_siblings_df, ["place", "parent_id"], "left")
        .drop("place")
        .join(child_stats_df, "node_id", "left")
        .fillna(0, ["n_children"])
    )


def subtree_totals(
    tree_df: DataFrame, weights: Mapping[str, Column], block_size: int = BLOCK_SIZE
) -> DataFrame:
    """For each ``node_id``, sum every named integer weight over the node and its descendants.

    ``tree_df`` must be a materialized result of ``with_child_sibling_links`` with a single root
    and zero-based ids. The output also includes the tour positions ``enter_at`` and ``exit_at``,
    which enclose all of the node's descendants.
    """
    # A node's entry arc is numbered 2 * node_id, and its exit arc 2 * node_id + 1.
    arcs_expr = """stack(2,
        2 * node_id, coalesce(2 * first_child, 2 * node_id + 1),
        2 * node_id + 1, coalesce(2 * next_sibling, 2 * parent_id + 1)) AS (item, next)"""
    is_entry = F.col("item") % 2 == 0
    arc_weights = (
        F.when(is_entry, weight).otherwise(0).alias(name)
        for name, weight in weights.items()
    )
    tour_df = tree_df.selectExpr("*", arcs_expr).select("item", "next", *arc_weights)
    ranked_df = rank_list(tour_df, block_size, list(weights))

    def sum_subtree(name: str) -> Column:
        return F.sum(F.when(is_entry, -F.col(name)).otherwise(F.col(name))).alias(name)

    return ranked_df.groupBy(F.expr("item div 2 AS node_id")).agg(
        F.min("rank").alias("enter_at"),
        F.max("rank").alias("exit_at"),
        *map(sum_subtree, weights),
    )


def rank_list(
    links_df: DataFrame, block_size: int = BLOCK_SIZE, weight_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the zero-based ``rank`` of each ``item`` in a single list linked by ``next``.

    Each integer column in ``weight_cols`` is replaced by its exclusive prefix sum. The rank is
    itself a prefix sum of ones, so all are computed together.

    List segments that stay within one block of item ids are ranked locally and contracted to one
    weighted link each. Pointer jumping then ranks the segments in a logarithmic number of rounds.
    The list's locality affects only the runtime, not the result.
    """
    sum_cols = ["rank", *weight_cols]

    def rank_block(block: pa.Table) -> pa.Table:
        return _rank_block(block, sum_cols)

    items_df = links_df.selectExpr("item", "next", "1L AS rank", *weight_cols)
    output_cols = [
        "item",
        "next",
        "stretch",
        *sum_cols,
        *(f"{name}_within" for name in sum_cols),
    ]
    blocks = items_df.groupBy(F.expr(f"item div {block_size}"))
    ranked_df = materialize(
        blocks.applyInArrow(rank_block, ", ".join(f"{c} long" for c in output_cols))
    )
    total_exprs = (f"{name}_within + {name} AS {name}" for name in sum_cols)
    segment_links_df = ranked_df.filter("next IS NOT NULL").selectExpr(
        "stretch back", "next stretch", *total_exprs
    )
    joined_df = ranked_df.drop(*sum_cols).join(
        _pointer_jump(segment_links_df, sum_cols), "stretch", "left"
    )
    return joined_df.selectExpr(
        "item", *(f"coalesce({c}, 0) + {c}_within AS {c}" for c in sum_cols)
    )


def _rank_block(block: pa.Table, sum_cols: Sequence[str]) -> pa.Table:
    """Add each item's segment id (``stretch``) and its prefix sums within that segment.

    A segment is identified by its first item, and only its last item keeps ``next``.
    """
    block = block.sort_by("item")
    items, successors, *weights = (
        block[name].cast(pa.int64()).fill_null(fill_value).to_numpy()
        for name, fill_value in {
            "item": -1,
            "next": -1,
            **dict.fromkeys(sum_cols, 0),
        }.items()
    )
    next_indices = np.searchsorted(items, successors).clip(max=len(items) - 1)
    is_local = items[next_indices] == successors
    weights = np.stack(weights, 1)
    prev_indices = np.arange(len(items))
    prefix_sums = np.zeros_like(weights)
    prev_indices[next_indices[is_local]], prefix_sums[next_indices[is_local]] = (
        np.flatnonzero(is_local),
        weights[is_local],
    )
    for _ in range(len(items).bit_length()):
        prev_indices, prefix_sums = (
            prev_indices[prev_indices],
            prefix_sums + prefix_sums[prev_indices],
        )
    next_segments = pa.array(successors, mask=is_local | (successors < 0))
    output_cols = [
        "item",
        "next",
        "stretch",
        *sum_cols,
        *(f"{name}_within" for name in sum_cols),
    ]
    return pa.table(
        [items, next_segments, items[prev_indices], *weights.T, *prefix_sums.T],
        output_cols,
    )


def _pointer_jump(links_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Compute exclusive prefix sums for every segment except the first by pointer jumping.

    Each input row holds a segment (``stretch``), its predecessor (``back``) and the predecessor's
    totals.
    """

    def jump_once(links_df: DataFrame) -> DataFrame:
        target_sum_exprs = (f"{name} AS more_{name}" for name in sum_cols)
        targets_df = links_df.selectExpr(
            "stretch AS target", "back AS further", *target_sum_exprs
        )
        # Resolved links join to themselves and ignore the match, to avoid skew on null join keys.
        keyed_df = links_df.withColumn("target", F.coalesce("back", "stretch"))
        updated_sum_exprs = (
            f"{name} + nvl2(back, coalesce(more_{name}, 0), 0) AS {name}"
            for name in sum_cols
        )
        joined_df = skew_join(keyed_df, targets_df, ["target"], "left")
        return joined_df.selectExpr("stretch", "further AS back", *updated_sum_exprs)

    links_df = materialize(links_df)
    # Each iteration jumps twice, and 4**32 hops cover any list with 64-bit item ids.
    for _ in range(32):
        if links_df.filter("back IS NOT NULL").isEmpty():
            return links_df.drop("back")
        links_df = materialize(jump_once(jump_once(links_df)))
    raise ValueError("the links form a cycle")
