"""Graph algorithms implemented with joins and aggregations.

Most graphs are given as memberships: rows of ``node`` and ``hub``, such as actor and film, where
all nodes of a hub are connected. The pairs within a hub are never materialized, so a hub can be
any size. Each iteration is persisted to the shared folder, which truncates lineage and limits
recomputation after an executor failure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.operators.bloom import semi_join
from reelcare.operators.joins import skew_join
from reelcare.operators.stacking import union_in_order
from reelcare.sources.bucketed import MAX_BUCKETS, collect_pruning_keys
from reelcare.workspace import (
    ScratchFolder,
    materialize,
    run_together,
    shuffle_partitions,
)

_MAX_CHAINED_STEPS = 9


def connected_components(memberships: DataFrame) -> DataFrame:
    """Add a ``component`` column holding the representative node of each connected component.

    A null hub creates no edges. ``memberships`` is scanned several times.
    """
    hubs = (
        memberships.groupBy("hub")
        .agg(F.expr("min(node) AS a"), F.expr("max(node) AS highest"))
        .filter("a < highest")
    )
    edges = skew_join(memberships, hubs, ["hub"]).selectExpr("a", "node AS b")
    return connected_components_from_edges(
        memberships, edges.filter("a < b").distinct()
    )


def connected_components_from_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Like ``connected_components``, for rows with a ``node`` and edges from ``a`` to ``b``.

    Each iteration merges every node into the neighbour with the lowest hash. This shrinks even a
    path graph by a constant factor, so the iteration count is logarithmic in the component size.
    """
    with ScratchFolder(nodes.sparkSession) as scratch:
        edges, mappings = scratch.keep(edges), []
        while not edges.isEmpty():
            # A star graph needs two iterations with the same seed; a path needs the seed to change.
            mappings.append(_find_min_neighbours(edges, seed=len(mappings) // 2))
            edges = scratch.keep(_contract_edges(edges, mappings[-1]))
        labels = None
        for mapping in reversed(mappings):
            labels = _map_to_representatives(mapping, "leader", labels)
        self_labelled = nodes.selectExpr("*", "node AS component")
        return materialize(_map_to_representatives(self_labelled, "component", labels))


class MembershipIndex:
    """Persisted memberships, bucketed once by ``node`` and once by ``hub`` for repeated lookups."""

    def __init__(self, memberships: DataFrame, buckets: int | None = None) -> None:
        spark = memberships.sparkSession
        self.buckets = min(buckets or shuffle_partitions(spark), MAX_BUCKETS)

        def write(key: str) -> DataFrame:
            # Rebalance to write few files per bucket while spreading a hot key over many tasks.
            bucketed = memberships.withColumn(
                "_bucket", F.pmod(F.hash(key), F.lit(self.buckets))
            )
            bucketed = bucketed.hint("rebalance", "_bucket").drop("_bucket")
            return ScratchFolder(spark).keep_bucketed(bucketed, key, self.buckets)

        keys = ("node", "hub")
        self.by = dict(
            zip(keys, run_together(spark, *(partial(write, key) for key in keys)))
        )


def hub_distances(index: MembershipIndex, sources: DataFrame) -> DataFrame:
    """Return the shortest distance, in hubs, from ``sources`` to each reachable node.

    Runs a breadth-first search that materializes only each level's hubs and nodes. The graph is
    undirected, so only the previous level can be revisited. A small frontier uses bucket pruning,
    and a large one shuffles only its own memberships. Runtime still grows with the search depth.
    """

    def expand(
        frontier: DataFrame, next_key: str, visited: DataFrame | None
    ) -> DataFrame | None:
        (key,), ids = frontier.columns, collect_pruning_keys(frontier, index.buckets)
        if ids == []:
            return None
        table = index.by[key]
        matched = (
            table.filter(F.col(key).isin(ids))
            if ids
            else semi_join(table, frontier, key)
        )
        reached = matched.select(next_key).distinct()
        return materialize(
            reached if visited is None else reached.join(visited, next_key, "left_anti")
        )

    levels = []
    nodes = materialize(sources.select("node").distinct())
    hubs = None
    while nodes is not None:
        levels.append(nodes)
        hubs = expand(nodes, "hub", hubs)
        nodes = None if hubs is None else expand(hubs, "node", nodes)
    return union_in_order(levels, "distance")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``node``, ``degree`` and ``rank`` for an undirected graph with edges ``a`` to ``b``.

    Iterates until every rank is guaranteed to be within ``tolerance`` of its true value. An
    undirected graph has a real spectrum, so Chebyshev acceleration applies and saves two thirds
    of the iterations.
    """
    edges = edges.filter("a <> b").select("a", "b")
    nodes = edges.selectExpr("stack(2, a, b) AS node").distinct()
    # Numeric ids are much faster to shuffle and compare than strings.
    node_ids = materialize(nodes.withColumn("number", F.monotonically_increasing_id()))
    for side in ("a", "b"):
        edges = skew_join(edges, node_ids.toDF(side, f"number_{side}"), [side]).drop(
            side
        )
    with ScratchFolder(edges.sparkSession) as scratch:
        # Self-loops carry each node's own state through an iteration's single aggregation.
        adjacency = scratch.keep(_build_neighbourhoods(edges.toDF("a", "b")).distinct())
        ranks = _iterate_pagerank(adjacency, damping, tolerance).withColumnRenamed(
            "node", "number"
        )
    return node_ids.join(ranks, "number").drop("number")


def _build_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, plus self-loops for its endpoints."""
    return edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_neighbour = (
        f"min_by(neighbour, struct(xxhash64(neighbour, {seed}), neighbour)) AS leader"
    )
    return _build_neighbourhoods(edges).groupBy("node").agg(F.expr(min_neighbour))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    merged = _map_to_representatives(
        _map_to_representatives(edges, "a", mapping), "b", mapping
    )
    return (
        merged.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _map_to_representatives(
    df: DataFrame, column: str, mapping: DataFrame | None
) -> DataFrame:
    """Replace each node in ``column`` with its representative (``leader``), if it has one."""
    if mapping is None:
        return df
    lookup = mapping.selectExpr(f"node AS {column}", "leader AS _next")
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.expr(f"coalesce(_next, {column})")).drop("_next")


def _iterate_pagerank(
    adjacency: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    max_error = tolerance / (1 + tolerance)
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    weights = _chebyshev_weights(damping)
    degrees = adjacency.groupBy("node").agg(F.expr("count(*) - 1 AS degree"))
    state = degrees.selectExpr("*", "1D AS rank", "1D AS previous")
    steps = _MAX_CHAINED_STEPS
    while True:
        for weight in islice(weights, steps):
            state = _pagerank_step(state, adjacency, damping, weight)
        state = materialize(state)
        num_nodes, error = state.agg(
            F.count("*"), _pagerank_error_bound(damping)
        ).first()
        if not num_nodes or error <= max_error:
            return state.selectExpr(
                "node", "degree", f"plain / {max(num_nodes, 1)} AS rank"
            )
        steps = min(
            math.ceil(math.log(max_error / error, convergence_rate)), _MAX_CHAINED_STEPS
        )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _pagerank_step(
    state: DataFrame, adjacency: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Run one iteration with ranks scaled to a mean of 1. ``plain`` is the unaccelerated rank."""
    degree, rank, previous = (
        f"sum(if(node = neighbour, {name}, 0))"
        for name in ("degree", "rank", "previous")
    )
    unaccelerated = (
        f"1 - {damping}D + {damping}D * sum(if(node = neighbour, 0, rank / degree))"
    )
    accelerated = f"{previous} + {weight}D * ({unaccelerated} - {previous})"
    return (
        skew_join(state, adjacency, ["node"])
        .groupBy("neighbour")
        .agg(*map(F.expr, (degree, unaccelerated, accelerated, rank)))
        .toDF("node", "degree", "plain", "rank", "previous")
    )


def _pagerank_error_bound(damping: float) -> Column:
    """Return an upper bound on every rank's relative error, computed from the residuals.

    Errors propagate the same way as rank. Residuals below a fraction of the teleport term keep
    errors below that fraction of the ranks, and residuals proportional to degree keep errors
    proportional to degree. The second bound is tighter if the graph has a very high-degree node.
    """
    residual = "abs(plain - previous)"
    degree_bound = (
        f"try_divide(max({residual} / degree), greatest(min(previous / degree), 0))"
    )
    return F.expr(f"least(max({residual}), {degree_bound}) / (1 - {damping}D)")
