"""Test conversation repair against an exhaustive edit search, using synthetic turns."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import pytest

from reelcare.llm import jobs
from reelcare.llm.digests import digest_ordered_blocks
from reelcare.llm.repair import build_report_with_digests, repair_conversations
from reelcare.llm.suffix_automaton import (
    EditCosts,
    SuffixAutomaton,
    find_min_cost_edit_scripts,
)
from tests.llm.conversations import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    digest,
    reference_repair,
    random_turns,
    make_turns_df,
)
from tests.llm.samples import read_sample_rows
from tests.support import (
    assert_scalable,
    checking_stored_plans,
    make_df,
    sort_rows,
    rows,
)

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "other", "x": "user"}


def test_automaton_finds_first_min_cost_edit_script_for_all_short_signatures():
    automaton = SuffixAutomaton()
    reversed_signatures = sorted(
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoUx", repeat=length)
    )
    for reversed_signature in reversed_signatures:
        turns = [
            (
                i,
                ROLES[symbol.lower()],
                "" if symbol == "x" else f"{i}{'.' * symbol.islower()}",
            )
            for i, symbol in enumerate(reversed(reversed_signature))
        ]
        assert automaton.add(reversed_signature) == reference_repair(turns)[0][5:7]
    assert automaton.nodes_built == len(reversed_signatures) - 1


@pytest.mark.parametrize("part_rows", [2, 1024])
def test_report_and_repaired_turns_match_reference(shuffling_spark, part_rows):
    texts = [*(f"{word}." for word in "abcdefgh"), "cut", "off", " \n", "", None]
    turns = [
        *random_turns(300, texts, ["user", "assistant"] * 3 + ["system", "x"]),
        *EDGE_CASE_TURNS,
    ]
    conv_ids_df = make_df(
        shuffling_spark, "conv_id long", [(5000,), (5000,), (0,), (None,)]
    )
    with checking_stored_plans(shuffling_spark):
        turns_df = make_turns_df(shuffling_spark, turns)
        repair = repair_conversations(turns_df, conv_ids_df, part_rows=part_rows)
    expected = {
        conv_id: reference_repair(conv_turns)
        for conv_id, conv_turns in group_by_conversation(turns, [5000]).items()
    }
    report_df = build_report_with_digests(repair)
    assert rows(report_df) == sort_rows(
        (conv_id, *report_row) for conv_id, (report_row, _) in expected.items()
    )
    assert rows(repair.turns, "conv_id", "turn", "role", "text") == sort_rows(
        (conv_id, i, *turn)
        for conv_id, (_, repaired_turns) in expected.items()
        for i, turn in enumerate(repaired_turns)
    )
    assert_scalable(report_df)


def test_repaired_turns_record_edit_and_source_turn(spark):
    turns = [
        (1, 4, "system", "Be brief."),
        (1, 6, "assistant", "Hello."),
        (1, 9, "user", "Bye."),
    ]
    repaired_df = repair_conversations(
        make_turns_df(spark, turns), costs=EditCosts(rerole=9)
    ).turns
    assert rows(repaired_df, "turn", "role", "edit", "source_turn") == [
        (0, "system", "K", 4),
        (1, "user", "I", None),
        (2, "assistant", "K", 6),
        (3, "user", "K", 9),
        (4, "assistant", "I", None),
    ]


def test_repair_handles_single_large_conversation(spark):
    n_unique_turns = 60_000
    turns_df = spark.range(n_unique_turns + 20_000).selectExpr(
        "7L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        f"concat(if(id < {n_unique_turns}, id, id % 2), '.') AS text",
    )
    repair = repair_conversations(turns_df)
    lines = (f"{'assistant' if i % 2 else 'user'}:{i}." for i in range(n_unique_turns))
    edit_script = "K" * n_unique_turns + "D" * 20_000
    assert rows(build_report_with_digests(repair)) == [
        (7, 0, 0, 20_000, 0, 0, 80_000, edit_script, digest("\n".join(lines)))
    ]
    assert (
        max(count for _, count in repair.turns.groupBy("part").count().collect())
        <= 1024
    )


def test_partitioned_edit_script_matches_unpartitioned(spark):
    rng = random.Random(5)
    costs = EditCosts(rerole=2, delete=2, insert=1, truncated=1)
    signatures = ["".join(rng.choices("suuaaoUAx", k=400 + i)) for i in range(8)]
    turns = [
        (
            conv_id,
            i,
            ROLES[symbol.lower()],
            f"{i}{'.' * symbol.islower()}" * (symbol != "x"),
        )
        for conv_id, signature in enumerate(signatures)
        for i, symbol in enumerate(signature)
    ]
    report_df = repair_conversations(
        make_turns_df(spark, turns), costs=costs, part_rows=7
    ).report
    assert rows(report_df, "conv_id", "cost", "audit") == [
        (conv_id, *SuffixAutomaton(costs).add(signature[::-1]))
        for conv_id, signature in enumerate(signatures)
    ]


def test_repair_handles_skewed_conv_id_with_null_turn_numbers(spark):
    n_skewed_rows = 200_000
    turns_df = spark.range(3 * n_skewed_rows).selectExpr(
        f"if(id < {n_skewed_rows}, -1, id div 4) AS conv_id",
        f"if(id < {n_skewed_rows}, NULL, id % 4) AS turn",
        f"if(id < {n_skewed_rows} OR id % 2 = 0, 'user', 'assistant') AS role",
        "concat(id, '.') AS text",
    )
    repair = repair_conversations(turns_df)
    n_pairs = n_skewed_rows // 2
    assert rows(repair.report.filter("cost > 0")) == [
        (-1, 0, 0, 0, 0, n_skewed_rows - 1, 3 * n_pairs, "KR" * n_pairs)
    ]
    assert repair.turns.groupBy("part").count().filter("count > 1024").isEmpty()


def test_empty_input_returns_empty_results(spark):
    repair = repair_conversations(make_turns_df(spark, []))
    assert rows(build_report_with_digests(repair)) == rows(repair.turns) == []


def test_rejects_zero_insert_cost(spark):
    with pytest.raises(ValueError, match="must cost something"):
        find_min_cost_edit_scripts(
            make_df(spark, "signature string", []), EditCosts(insert=0)
        )


def test_digest_accumulates_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    blocks_df = session.range(40).selectExpr(
        "id % 2 AS key", "-id AS block", "string(id) AS text"
    )
    assert rows(digest_ordered_blocks(blocks_df, "key", "é", "hash")) == [
        (
            key,
            hashlib.sha256(
                "é".join(map(str, range(38 + key, -1, -2))).encode()
            ).hexdigest(),
        )
        for key in (0, 1)
    ]


def test_error_report_job_covers_all_sample_conversations(spark, sample_dir):
    conversations = group_by_conversation(
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    )
    expected = [
        (conv_id, *reference_repair(turns)[0][:-1])
        for conv_id, turns in conversations.items()
    ]
    assert rows(jobs.conversation_error_report(spark, sample_dir)) == sort_rows(
        expected
    )
