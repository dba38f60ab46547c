"""Test cover-tree search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcare.definitions import build_duckdb_sql
from reelcare.llm import cover_tree, jobs
from reelcare.llm.search import top_inner_products
from tests.support import make_df, sort_rows, rows, count_shuffled_bytes


def make_clustered_points(n_points, seed, n_clusters=12, n_dims=8):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-100, 100, (n_clusters, n_dims))
    return centres[rng.integers(n_clusters, size=n_points)] + rng.integers(
        -3, 4, (n_points, n_dims)
    )


def reference_top_k(query_ids, queries, ids, points, k):
    for query_id, scores in zip(query_ids.tolist(), queries @ points.T):
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        )


def make_vectors_df(spark, input_rows):
    df = make_df(spark, "vec_id long, embedding array<float>", input_rows)
    return df.withColumns(
        {name: F.lit("junk") for name in ("id", "point", "score", "cell")}
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = cover_tree.build(np.arange(3000), make_clustered_points(3000, seed=1))
    assert sorted(tree.ids) == list(range(3000))
    for node, centre in enumerate(tree.centre):
        members = tree.points[tree.start[node] :][: tree.size[node]]
        assert (
            np.linalg.norm(members - tree.points[centre], axis=1).max()
            == tree.radius[node]
        )
        children = tree.first_child[node] + np.arange(tree.children[node])
        if len(children):
            assert tree.centre[children[0]] == centre and tree.size[
                children
            ].sum() == len(members)
            centres = tree.points[tree.centre[children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (
                distances[np.triu_indices(len(children), 1)].min()
                >= tree.radius[children].max()
            )


@pytest.mark.parametrize("factor", [1, 1_000_003])
def test_dual_tree_search_is_exact_and_prunes_most_pairs(factor):
    ids = np.random.default_rng(2).permutation(30_000)
    points = make_clustered_points(30_000, seed=2) * factor
    query_tree = cover_tree.build(ids[:2000], points[:2000])
    data_tree = cover_tree.deserialise(
        cover_tree.serialise(cover_tree.build(ids, points))
    )
    search = cover_tree.DualTreeSearch(
        query_tree, data_tree, 5, np.full(2000, cover_tree.NO_LOWER_BOUND)
    )
    matches = search.run()
    assert len(matches.id) == 2000 * 5 and 0 < search.scored < 0.4 * 2000 * 30_000
    expected = reference_top_k(ids[:100], points[:100], ids, points, 5)
    assert {
        (query_id, neighbour_id, score) for query_id, _, neighbour_id, score in expected
    } <= set(zip(query_tree.ids[matches.query], matches.id, matches.score))


def test_multi_block_search_handles_ties_and_skew(shuffling_spark):
    points = make_clustered_points(1500, seed=3)
    points[::3], points[5], ids = points[0], 0, np.arange(1500)
    vectors_df = make_vectors_df(shuffling_spark, enumerate(points.tolist()))
    matches_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, scale=1, block_rows=150
    )
    assert rows(matches_df) == list(
        reference_top_k(ids[::5], points[::5], ids, points, 7)
    )


def test_trees_are_not_shuffled_per_block_pair(shuffling_spark):
    points = np.random.default_rng(1).integers(-99, 99, (2048, 64))
    ids = np.arange(2048)
    vectors_df = make_vectors_df(shuffling_spark, enumerate(points.tolist()))
    matches_df = top_inner_products(vectors_df, vectors_df, 1, scale=1, block_rows=64)
    serialised_tree = cover_tree.serialise(cover_tree.build(ids[:64], points[:64]))
    assert (
        count_shuffled_bytes(shuffling_spark, matches_df.collect)
        < 32 * 32 * len(serialised_tree) / 4
    )
    assert rows(matches_df) == list(reference_top_k(ids, points, ids, points, 1))


def test_search_handles_edge_case_vectors(spark):
    input_rows = [
        (0, [1.0, -0.01]),
        (1, [0.5, 0.5, 9.0]),
        (1, [0.5, 0.5, 9.0]),
        (2, [0.25]),
        (2, [0.75]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_vectors_df(spark, input_rows)
    matches_df = top_inner_products(
        vectors_df.filter("vec_id IN (0, 4, 6)"), vectors_df, 20
    )
    assert rows(matches_df) == [
        (0, 1, 1, 64 * 32 - 32),
        (0, 2, 2, 64 * 16),
        (0, 3, 3, 0),
    ]
    empty_df = top_inner_products(vectors_df.filter("false"), vectors_df, 20)
    assert rows(empty_df) == [] and empty_df.dtypes == matches_df.dtypes


def test_raises_when_scores_could_overflow(spark):
    vectors_df = make_vectors_df(spark, [(0, [1e30]), (1, [1e30])])
    with pytest.raises(ValueError, match="too large"):
        top_inner_products(vectors_df, vectors_df, 1)


def test_nearest_vectors_job_matches_duckdb(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
    )
    expected = connection.execute(build_duckdb_sql("nearest_vectors")).fetchall()
    assert rows(jobs.nearest_vectors(spark, sample_dir)) == sort_rows(expected)
