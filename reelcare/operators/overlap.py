"""Exact Jaccard set-similarity join using prefix filtering.

With each set's members sorted by ascending frequency, two similar sets must share a member in
their prefixes (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection",
WWW 2008). Only prefix members generate candidate pairs, and a frequent member does so only in
combination with a second one. A member found in a third of all sets thus yields no pairs by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.operators.joins import skew_join
from reelcare.workspace import materialize, materialize_all

# Prevents floating-point error in a bound from dropping a pair exactly at the threshold.
_EPSILON = 1e-9
_NUM_CHUNKS = 256


def jaccard_pairs(
    members: DataFrame, threshold: float, min_size: int = 1, frequency_cutoff: int = 100
) -> DataFrame:
    """Return ``id_a`` < ``id_b``, ``shared`` and ``jaccard`` for set pairs meeting the threshold.

    ``members`` must hold distinct rows of ``id`` and ``member``, and is scanned several times.
    """
    sets = materialize(_build_ordered_sets(members, threshold, min_size))
    set_groups = sets.groupBy("shape", "size", "members").agg(
        F.expr("count(*) AS copies"), F.expr("collect_set(chunk) AS chunks")
    )
    pairs = (
        _find_similar_set_groups(materialize(set_groups), threshold, frequency_cutoff)
        .selectExpr("*", "explode(chunks_a) AS chunk_a")
        .selectExpr("*", "explode(chunks_b) AS chunk_b")
        .select("shape_a", "chunk_a", "shape_b", "chunk_b", "shared", "jaccard")
        .repartition(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    for side in "ab":
        ids = sets.selectExpr(
            *(f"{name} AS {name}_{side}" for name in ("id", "shape", "chunk"))
        )
        pairs = skew_join(pairs, ids, [f"shape_{side}", f"chunk_{side}"])
    return pairs.filter("shape_a <> shape_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "shared", "jaccard"
    )


def _build_ordered_sets(
    members: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return each set's size and the members it shares with any other set, rarest first.

    Sets that match on both get the same ``shape`` fingerprint and are compared as one group.
    ``chunk`` salts each group so that its output pairs are spread across many tasks.
    """
    sizes, frequencies = materialize_all(
        members.groupBy("id")
        .agg(F.expr("count(*) AS size"))
        .filter(f"size >= {min_size}"),
        members.groupBy("member")
        .agg(F.expr("count(*) AS frequency"))
        .filter("frequency > 1"),
    )
    sizes = sizes.filter(f"size <= {_largest_matchable_size(sizes, threshold)}")
    return (
        skew_join(skew_join(members, sizes, ["id"]), frequencies, ["member"])
        .groupBy("id", "size")
        .agg(F.expr("sort_array(collect_list(struct(frequency, member))) AS members"))
        .selectExpr(
            "*",
            "unhex(md5(to_json(struct(size, members.member)))) AS shape",
            f"pmod(hash(id), {_NUM_CHUNKS}) AS chunk",
        )
    )


def _find_similar_set_groups(
    set_groups: DataFrame, threshold: float, frequency_cutoff: int
) -> DataFrame:
    """Return group pairs meeting the threshold. A group of several sets may pair with itself."""
    signatures = _build_signatures(set_groups, threshold, frequency_cutoff)
    # The fraction of its members a set must share to match a set that is at least as large.
    min_overlap_ratio = 2 * threshold / (1 + threshold) - _EPSILON
    smaller_side = signatures.filter(f"room >= {min_overlap_ratio}D * size")
    candidate_filter = (
        "(size_a < size_b OR size_a = size_b AND shape_a < shape_b)"
        f" AND least(room_a, room_b) >= {min_overlap_ratio / 2}D * (size_a + size_b)"
    )
    candidates = skew_join(
        smaller_side.toDF("shape_a", "size_a", "room_a", "signature"),
        signatures.toDF("shape_b", "size_b", "room_b", "signature"),
        ["signature"],
        condition=candidate_filter,
    )
    self_pairs = set_groups.filter("copies > 1").select("shape", "shape")
    pairs = candidates.select("shape_a", "shape_b").union(self_pairs).distinct()
    lookup = set_groups.selectExpr(
        "shape", "size", "members.member AS members", "chunks"
    )
    for side in "ab":
        suffixed = lookup.toDF(*(f"{name}_{side}" for name in lookup.columns))
        pairs = skew_join(pairs, suffixed, [f"shape_{side}"])
    return (
        pairs.selectExpr("*", "size(array_intersect(members_a, members_b)) AS shared")
        .selectExpr("*", "shared / (size_a + size_b - shared) AS jaccard")
        .filter(f"jaccard >= {threshold}D")
    )


def _largest_matchable_size(sizes: DataFrame, threshold: float) -> int:
    """Return the size of the largest set that could match another set.

    A catch-all id has a set too large to match any other, so its members need not be aggregated.
    The size histogram is safe to collect: there are fewer distinct sizes than the square root of
    twice the number of memberships.
    """
    histogram = sorted(sizes.groupBy("size").count().collect(), reverse=True)
    for (size, num_sets), (next_size, _) in zip(histogram, [*histogram[1:], (0, 0)]):
        if num_sets > 1 or next_size >= (threshold - _EPSILON) * size:
            return size
    return 0


def _build_signatures(
    sets: DataFrame, threshold: float, frequency_cutoff: int
) -> DataFrame:
    """Build each set's join keys. ``room`` counts members from the key's first member onward."""
    with_prefix = sets.selectExpr(
        "*", f"int(size(members) + 1 - ceil({threshold - _EPSILON}D * size)) AS prefix"
    ).filter("prefix > 0")
    # The trailing null is reached only by sets small enough to match on a single shared member.
    next_members = "slice(concat(members.member, array(NULL)), at + 2, prefix - at)"
    second_members = f"if(frequency <= {frequency_cutoff}, array(NULL), {next_members})"
    return (
        with_prefix.selectExpr(
            "*", "posexplode(slice(members, 1, prefix)) AS (at, first)"
        )
        .selectExpr("*", "first.*")
        .selectExpr("*", f"explode({second_members}) AS second")
        .selectExpr(
            "shape", "size", "size(members) - at AS room", "xxhash64(member, second)"
        )
    )
