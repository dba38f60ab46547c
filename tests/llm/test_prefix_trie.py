"""Test the prefix trie and its Euler tour against a recursive reference, using synthetic turns."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest

from reelcare.llm.euler_tour import rank_list
from reelcare.llm.prefix_trie import build_prefix_trie
from tests.llm.conversations import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    digest,
    reference_trie,
    random_turns,
    make_turns_df,
)
from tests.support import (
    assert_scalable,
    checking_stored_plans,
    make_df,
    sort_rows,
    rows,
)


@pytest.mark.parametrize(("size", "block_size"), [(1, 4), (70, 1), (600, 256)])
def test_rank_list_handles_arbitrary_item_order(spark, size, block_size):
    items = random.Random(size).sample(range(size), size)
    links_df = make_df(spark, "item long, next long", pairwise([*items, None]))
    assert rows(rank_list(links_df, block_size), "rank", "item") == list(
        enumerate(items)
    )


@pytest.mark.parametrize("block_size", [16, 1000])
def test_rank_list_computes_prefix_sums_of_weights(spark, block_size):
    rng = random.Random(block_size)
    items = rng.sample(range(60), 60)
    weights = rng.choices([0, 1, -7, 2**55 + 1, None], k=60)
    links_df = make_df(
        spark, "item int, next int, size long", zip(items, [*items[1:], None], weights)
    )
    prefix_sums = accumulate((weight or 0 for weight in weights), initial=0)
    ranked_df = rank_list(links_df, block_size, ["size"])
    assert rows(ranked_df, "rank", "item", "size") == list(
        zip(range(60), items, prefix_sums)
    )


@pytest.mark.parametrize("part_rows", [2, 1024])
def test_trie_matches_recursive_reference(shuffling_spark, part_rows):
    turns = [
        *random_turns(250, ["é", "bb", None], ["user", "user", None], 5),
        *EDGE_CASE_TURNS,
    ]
    empty_conv_ids = [-9, 5000, 9000, 10_000]
    conv_ids_df = make_df(
        shuffling_spark, "conv_id long", zip([*empty_conv_ids, 0, 5000])
    )
    with checking_stored_plans(shuffling_spark):
        trie_df = build_prefix_trie(
            make_turns_df(shuffling_spark, turns), conv_ids_df, 64, part_rows
        )
    nodes = trie_df.collect()
    conversations = {
        conv_id: [t[1:] for t in conv_turns]
        for conv_id, conv_turns in group_by_conversation(turns, empty_conv_ids).items()
    }
    assert sort_rows(node[:8] for node in nodes) == sort_rows(
        reference_trie(conversations)
    )
    assert {dtype for _, dtype in trie_df.drop("ends_sha256").dtypes} == {"bigint"}
    assert_scalable(trie_df)

    nodes_by_id = {node.node_id: node for node in nodes}
    assert sorted(position for node in nodes for position in node[-2:]) == list(
        range(2 * len(nodes))
    )
    for node in (node for node in nodes if node.depth):
        parent = nodes_by_id[node.parent_id]
        assert parent.enter_at < node.enter_at < node.exit_at < parent.exit_at


def test_trie_handles_deep_path_high_fanout_and_many_duplicates(spark):
    depth, fanout, n_duplicates = 9000, 10_000, 12_000
    turn_dfs = (
        spark.range(depth).selectExpr("0L AS conv_id", "id AS turn", "'same' AS text"),
        spark.range(1, fanout + 1).selectExpr("id", "0", "string(id)"),
        spark.range(-n_duplicates, 0).selectExpr("id", "0", "'same'"),
    )
    turns_df = (
        turn_dfs[0]
        .union(turn_dfs[1])
        .union(turn_dfs[2])
        .selectExpr("*", "'user' AS role")
    )
    trie_df = build_prefix_trie(turns_df).filter("conv_id < 0 OR depth = 2")
    duplicates_digest = digest(",".join(map(str, range(-n_duplicates, 0))))
    assert sort_rows(node[:8] for node in trie_df.collect()) == [
        (
            -n_duplicates,
            0,
            None,
            1 + fanout + n_duplicates,
            fanout + 1,
            fanout + 1,
            4 * n_duplicates,
            digest(""),
        ),
        (
            -n_duplicates,
            1,
            -n_duplicates,
            1 + n_duplicates,
            1,
            1,
            4 * n_duplicates,
            duplicates_digest,
        ),
        (0, 2, -n_duplicates, 1, 1, 1, 0, digest("")),
    ]


def test_empty_input_returns_no_nodes(spark):
    assert rows(build_prefix_trie(make_turns_df(spark, []))) == []
