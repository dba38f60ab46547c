"""Tests for frequent itemsets against brute-force counts. All baskets and claims are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial
from itertools import combinations

import pytest

from reelcare.operators.itemsets import find_frequent_itemsets
from reelcare.plans.claims.journeys import frequent_diagnosis_sets
from tests.support import make_claim, make_df, rows, count_shuffled_bytes, write_tables


@pytest.mark.parametrize("sets_per_scan", [8, 1000])
def test_frequent_itemsets_of_all_sizes_match_brute_force(spark, sets_per_scan):
    rng = random.Random(1)
    baskets = [rng.sample("abcdeÉ", rng.randrange(6)) for _ in range(300)] + [
        ["z", "a"]
    ]
    counts = Counter(
        s for b in baskets for n in range(1, 7) for s in combinations(sorted(b), n)
    )
    result = find_frequent_itemsets(
        make_df(spark, "items array<string>", zip(baskets)), 20, sets_per_scan
    )
    assert rows(result) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 20
    )


def test_itemset_mining_shuffles_counts_instead_of_basket_prefixes(spark, tmp_path):
    rng = random.Random(2)
    codes = [f"E{i}" for i in range(60)]
    claims = [
        make_claim(str(patient), "2024-01-01", code=code)
        for patient in range(3000)
        for code in rng.sample(codes, 30)
    ]
    code_lists = [{"code": code, "list_name": "diagnosis_dim"} for code in codes]

    def mine_itemsets(size):
        data_dir = write_tables(
            tmp_path / str(size), claims=claims[:size], code_lists=code_lists
        )
        assert (
            rows(frequent_diagnosis_sets(spark, data_dir, 0.2), "set_size")
            == [(2,)] * 1770
        )

    half_bytes, full_bytes = (
        count_shuffled_bytes(spark, partial(mine_itemsets, size))
        for size in (45_000, 90_000)
    )
    assert full_bytes - half_bytes < 30 * 45_000
