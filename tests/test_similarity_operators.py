"""Check similarity searches against brute-force results on data with heavily skewed features."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from reelcare.operators.neighbours import nearest_neighbours
from reelcare.operators.overlap import jaccard_pairs
from reelcare.operators.spelling import edit_distance_join
from reelcare.operators.vectors import compute_latent_vectors, nearest_vectors
from tests.support import assert_same_rows, make_df, rows, count_shuffled_bytes


def test_nearest_neighbours_are_exact_with_oversized_blocks(spark):
    rng = random.Random(1)
    items = []
    for i in range(300):
        people = {"a:star"} if i % 3 else set()
        people |= {f"a:{rng.randrange(25)}" for _ in range(rng.randint(0, 2))}
        genres = {f"g:{rng.randrange(4)}" for _ in range(rng.randint(0, 2))}
        items.append(
            (i, rng.randrange(2000, 2012), sorted(people | genres), len(people))
        )
    items += [(i, 2005, ["a:twin", "g:0", "g:1"], 1) for i in range(300, 340)]
    expected = []
    for item_id, year, features, num_blocking_keys in items:
        candidates = []
        for other_id, other_year, other_features, _ in items:
            if other_id != item_id and set(features[:num_blocking_keys]) & set(
                other_features
            ):
                shared_count = len(set(features) & set(other_features))
                score = shared_count / math.sqrt(len(features) * len(other_features))
                candidates.append(
                    (
                        -round(score, 9),
                        abs(year - other_year),
                        other_id,
                        shared_count,
                        score,
                    )
                )
        expected += [
            (item_id, rank, *neighbour[2:])
            for rank, neighbour in enumerate(sorted(candidates)[:3], 1)
        ]
    items_df = make_df(
        spark, "id int, year int, features array<string>, anchors int", items
    )
    assert_same_rows(
        nearest_neighbours(items_df, 3, block_limit=12).collect(), expected
    )


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(("edits", "block_limit"), [(2, 10_000), (2, 4), (1, 4)])
def test_edit_distance_join_matches_brute_force(spark, edits, block_limit):
    rng = random.Random(2)

    def make_random_rows():
        prefixes = rng.choices(["", "the "], k=150)
        return {
            (prefix + "".join(rng.choices("aé🎬", k=rng.randint(0, 7))), 1)
            for prefix in prefixes
        }

    left = make_random_rows() | {("aaa", 2)}
    right = make_random_rows()
    joined_df = edit_distance_join(
        make_df(spark, "a string, k int", left),
        make_df(spark, "b string, k int", right),
        "a",
        "b",
        edits,
        ["k"],
        block_limit,
    )
    pairs = (
        (a, left_key, b, edit_distance(a, b))
        for a, left_key in left
        for b, right_key in right
        if left_key == right_key
    )
    assert rows(joined_df) == sorted(pair for pair in pairs if pair[-1] <= edits)


@pytest.mark.parametrize(
    ("threshold", "common_above"), [(0.5, 1000), (0.5, 5), (0.3, 0), (1.0, 5)]
)
def test_jaccard_pairs_match_brute_force(spark, threshold, common_above):
    rng = random.Random(3)
    sets = [
        {int(rng.paretovariate(0.5)) % 60 for _ in range(rng.randint(1, 12))}
        for _ in range(200)
    ]
    sets.append(set(range(500)))
    members = [
        (set_id, member) for set_id, items in enumerate(sets) for member in items
    ]
    actual_df = jaccard_pairs(
        make_df(spark, "id int, member int", members), threshold, 1, common_above
    )
    pairs = (
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    assert_same_rows(
        actual_df.collect(), [pair for pair in pairs if pair[-1] >= threshold]
    )


def test_blocked_vector_search_has_high_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40, 16)).repeat(30, axis=0) + rng.normal(
        scale=0.4, size=(1200, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    items_df = make_df(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    actual = rows(nearest_vectors(items_df, 5, block_size=100).rows)
    cosines = vectors @ vectors.T
    ground_truth = np.argsort(-cosines, axis=1)[:, 1:6]
    assert len(actual) == ground_truth.size
    assert all(abs(cosine - cosines[a, b]) < 1e-8 for a, b, cosine, _ in actual)
    assert np.mean([b in ground_truth[a] for a, b, *_ in actual]) > 0.95


def test_vector_search_iterates_until_min_recall_is_reached(spark):
    vectors = np.random.default_rng(6).normal(size=(3000, 10))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    items_df = make_df(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    result = nearest_vectors(items_df, 5, min_recall=0.9, block_size=32)
    ground_truth = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:6]
    recall = np.mean([b in ground_truth[a] for a, b, *_ in rows(result.rows)])
    assert result.orderings > 6 and recall >= 0.9
    assert result.recall == pytest.approx(recall, abs=0.02)


def test_vectors_are_shuffled_less_than_once_per_ordering_despite_duplicates(spark):
    vectors = (
        np.random.default_rng(7)
        .normal(size=(21, 200))
        .repeat([100] * 20 + [3000], axis=0)
    )
    vectors[:2000] += np.random.default_rng(8).normal(scale=0.1, size=(2000, 200))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    items_df = make_df(
        spark, "id int, vector array<double>", enumerate(vectors.tolist())
    )
    results = []
    shuffled_bytes = count_shuffled_bytes(
        spark, lambda: results.append(nearest_vectors(items_df, 5, block_size=128))
    )
    (result,) = results
    assert shuffled_bytes < result.orderings * vectors[:2000].nbytes
    assert rows(result.rows.filter("id >= 2000"), "cosine") == [(1.0,)] * 15_000


def test_latent_vectors_cluster_related_items_without_shared_features(spark):
    rng = random.Random(5)
    features_by_item = {
        item: rng.sample(range(item % 2 * 20, item % 2 * 20 + 20), 4)
        for item in range(200)
    }
    entries = [
        (item, feature, 1.0)
        for item, features in features_by_item.items()
        for feature in features
    ]
    latent_df = compute_latent_vectors(
        make_df(spark, "id int, feature int, weight double", entries), 2, passes=3
    )
    vectors = {item: np.array(vector) for item, vector in rows(latent_df)}
    for a, b in combinations(range(40), 2):
        assert vectors[a] @ vectors[b] == pytest.approx(float(a % 2 == b % 2), abs=0.25)
