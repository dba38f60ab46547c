"""Exact nearest-neighbour search over small feature sets, robust to feature skew.

Items that share a feature form a block. Small blocks are compared pairwise. In an oversized block,
each item is paired only with the candidates that would rank highest if they shared nothing beyond
the block's features, and the block is then split into sub-blocks on one more feature.
Any two items co-occur in a small block, or in the block of exactly the features they share, so no
neighbour is missed and the cost scales with the number of items rather than the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.operators.joins import skew_join
from reelcare.operators.ranking import top_per_group, top_with_ties
from reelcare.operators.stacking import union_by_name
from reelcare.workspace import materialize

_ITEM_COLUMNS = ("id", "features", "year")


def cosine_similarity(
    overlap: Column | str, features_a: str, features_b: str
) -> Column:
    """Return the cosine similarity of two feature sets, given the size of their intersection."""
    return F.try_divide(
        overlap, F.expr(f"sqrt(double(size({features_a})) * size({features_b}))")
    )


def score_desc() -> Column:
    """Sort by ``score`` descending, to nine decimals so floating-point noise cannot break ties."""
    return F.expr("rint(score * 1e9)").desc()


def nearest_neighbours(items: DataFrame, k: int, block_limit: int = 64) -> DataFrame:
    """Return the ``k`` nearest neighbours of each item.

    ``items`` has a unique ``id``, a ``year``, and ``features``: a sorted set whose first
    ``anchors`` elements are the blocking keys. Neighbours share at least one blocking key and
    are ranked by cosine similarity over all features, then by closest year, then by id.
    The result has ``id``, ``place``, ``other_id``, ``shared`` and ``score``.
    """
    members = items.selectExpr(
        *_ITEM_COLUMNS, "posexplode(slice(features, 1, anchors)) AS (at, feature)"
    )
    members = members.selectExpr(
        *_ITEM_COLUMNS, "at", "array(feature) AS block", "0L AS parent_size"
    )
    candidates = []
    while True:
        block_sizes = members.groupBy("block", "parent_size").count()
        oversized_blocks = materialize(block_sizes.filter(f"count > {block_limit}"))
        if oversized_blocks.isEmpty():
            candidates.append(members.join(_add_other_prefix(members), "block"))
            break
        small_df = skew_join(
            members, oversized_blocks.select("block"), ["block"], "left_anti"
        )
        large_df = materialize(
            skew_join(members, _prune_redundant_blocks(oversized_blocks), ["block"])
        )
        candidates += [
            small_df.join(_add_other_prefix(small_df), "block"),
            _pair_with_top_candidates(large_df, k),
        ]
        members = _split(large_df)
    scored = union_by_name([_score(pairs) for pairs in candidates])
    top_k = top_per_group(scored, ["id"], [score_desc(), "gap", "other_id"], k)
    return top_k.select("id", "place", "other_id", "shared", "score")


def _add_other_prefix(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "block", *(f"{name} AS other_{name}" for name in _ITEM_COLUMNS)
    )


def _score(pairs: DataFrame) -> DataFrame:
    overlap = F.expr("size(array_intersect(features, other_features))")
    return (
        pairs.filter("id <> other_id")
        .withColumn("shared", overlap)
        .withColumn("score", cosine_similarity("shared", "features", "other_features"))
        .selectExpr(
            "id", "other_id", "shared", "score", "abs(bigint(year) - other_year) AS gap"
        )
    )


def _prune_redundant_blocks(oversized_blocks: DataFrame) -> DataFrame:
    """Drop blocks that skip a feature common to all items in their parent block.

    No pair shares exactly such a block's features. Without pruning, a heavily duplicated item
    would be expanded into every subset of its features.
    """
    siblings = Window.partitionBy(
        F.expr("slice(block, 1, greatest(size(block) - 1, 1))")
    )
    first_full_block = F.min(F.expr("if(count = parent_size, block, NULL)")).over(
        siblings
    )
    return (
        oversized_blocks.withColumn("universal", first_full_block)
        .filter("universal IS NULL OR block <= universal")
        .selectExpr("block", "count AS block_size")
    )


def _pair_with_top_candidates(members: DataFrame, k: int) -> DataFrame:
    """Pair each item with its block's top candidates by fewest features, closest year and id.

    Keeps ``k + 1`` candidates because the item itself may be among them.
    """
    per_year = top_per_group(
        members.select("block", *_ITEM_COLUMNS),
        ["block", "year"],
        [F.size("features"), "id"],
        k + 1,
    )
    smallest_sets = top_with_ties(per_year, ["block"], [F.size("features")], k + 1)
    years = per_year.filter("place = 1").select("block", "year")
    order = [
        F.size("other_features"),
        F.expr("abs(bigint(year) - other_year)"),
        "other_id",
    ]
    candidates = top_per_group(
        years.join(_add_other_prefix(smallest_sets), "block"),
        ["block", "year"],
        order,
        k + 1,
    )
    return skew_join(members, candidates, ["block", "year"])


def _split(members: DataFrame) -> DataFrame:
    remaining_features = (
        "posexplode(slice(features, at + 2, size(features))) AS (skipped, feature)"
    )
    return members.selectExpr("*", remaining_features).selectExpr(
        *_ITEM_COLUMNS,
        "at + 1 + skipped AS at",
        "concat(block, array(feature)) AS block",
        "block_size AS parent_size",
    )
