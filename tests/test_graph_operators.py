"""Tests that compare the graph algorithms with exact reference solutions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelcare.operators.graph import (
    MembershipIndex,
    connected_components,
    hub_distances,
    page_rank,
)
from reelcare.plans.films.network import actor_influence
from reelcare.workspace import materialize
from tests.support import make_df, query, rows, count_scanned_rows, count_shuffled_rows


def test_connected_components_on_long_chain_large_hub_and_isolated_nodes(spark):
    chain = [(node + offset, node) for node in range(300) for offset in (0, 1)]
    hub = [(node, -1) for node in range(1000, 3000)]
    isolated = [(5000, None), (5001, None), (5002, -2)]
    result = connected_components(
        make_df(spark, "node int, hub int", chain + hub + isolated)
    )
    nodes_by_component = {}
    for node, component in rows(result, "node", "component"):
        nodes_by_component.setdefault(component, set()).add(node)
    expected = [set(range(301)), set(range(1000, 3000)), {5000}, {5001}, {5002}]
    assert sorted(nodes_by_component.values(), key=min) == expected


@pytest.mark.parametrize("size", [6, 41])
def test_bfs_on_ring_does_not_shuffle_unreachable_nodes(spark, size):
    ring = [((node + offset) % size, node) for node in range(size) for offset in (0, 1)]
    unreachable_df = spark.range(300_000).selectExpr(
        "int(-1 - id)", "int(-1 - id % 1000)"
    )
    memberships_df = materialize(
        make_df(spark, "node int, hub int", ring).union(unreachable_df)
    )
    index = MembershipIndex(memberships_df)

    def run_bfs():
        distances = hub_distances(index, make_df(spark, "node int", [(0,)]))
        assert rows(distances, "node", "distance") == [
            (n, min(n, size - n)) for n in range(size)
        ]

    assert count_shuffled_rows(spark, run_bfs) < 1000


def test_small_bfs_frontier_scans_only_matching_buckets(spark):
    chain_df = make_df(spark, "node long, hub long", [(-1, -1), (-2, -1)])
    index = MembershipIndex(
        chain_df.union(spark.range(64_000).selectExpr("id", "id")), buckets=64
    )
    assert (
        count_scanned_rows(spark, lambda: hub_distances(index, chain_df.limit(1)))
        < 8000
    )


def exact_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge})
    index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = 1
    degrees = adjacency.sum(axis=0)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return (
        nodes,
        degrees,
        np.linalg.solve(np.eye(len(nodes)) - 0.85 * adjacency / degrees, teleport),
    )


def assert_ranks_within_one_percent(result, edges):
    nodes, degrees, ranks = exact_pagerank(edges)
    actual_nodes, actual_degrees, actual_ranks = zip(*rows(result))
    assert list(actual_nodes) == nodes
    assert list(actual_degrees) == list(degrees)
    np.testing.assert_allclose(actual_ranks, ranks, rtol=0.01)
    assert abs(sum(actual_ranks) - 1) < 1e-9


def test_page_rank_on_star_path_and_random_graph(spark):
    rng = random.Random(1)
    edges = [(0, leaf) for leaf in range(1, 400)] + [
        (n, n + 1) for n in range(399, 450)
    ]
    edges += [tuple(rng.sample(range(500, 600), 2)) for _ in range(200)]
    duplicates_and_self_loops = [(b, a) for a, b in edges[:50]] + [(7, 7), (999, 999)]
    result = page_rank(
        make_df(spark, "a int, b int", edges + duplicates_and_self_loops)
    )
    assert_ranks_within_one_percent(result, edges)


def test_actor_influence_matches_exact_pagerank(spark, odd_dir):
    casts = query(
        odd_dir, "SELECT actor_1_name, actor_2_name, actor_3_name FROM films_flat"
    )
    edges = [(a, b) for cast in casts for a in cast for b in cast if a and b and a != b]
    assert_ranks_within_one_percent(actor_influence(spark, odd_dir), edges)
