"""Test turn ordering and balanced partitioning of conversations, using synthetic turns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window

from reelcare.llm.turns import OrderedTurns, with_running_state
from tests.llm.conversations import group_by_conversation, make_turns_df
from tests.support import sort_rows, rows


def test_partitions_are_balanced_regardless_of_turn_numbers(spark):
    numbering_fns = {
        1: lambda i: None,
        2: lambda i: 7,
        3: lambda i: i * 10**9,
        None: abs,
    }
    turns = [
        (conv_id, numbering_fn(i), "user", f"{i % 90}")
        for conv_id, numbering_fn in numbering_fns.items()
        for i in range(250)
    ]
    turns += [(4, None, "user", "same")] * 250 + [(5, 0, "user", "alone")]
    numbered_df = OrderedTurns(make_turns_df(spark, turns), 100).numbered(
        "turn", "role", "text"
    )
    actual = rows(
        numbered_df,
        "conv_id",
        "position",
        "turn",
        "role",
        "text",
        "n_turns",
        "part.number",
    )
    assert actual == sort_rows(
        (conv_id, position, *turn, len(conv_turns), position // 100)
        for conv_id, conv_turns in group_by_conversation(turns).items()
        for position, turn in enumerate(conv_turns)
    )
    assert set(Counter((row[0], row[-1]) for row in actual).values()) == {1, 50, 100}


def test_running_state_spans_batches_and_resets_per_window_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    numbers_df = session.range(20).selectExpr("id", "id % 2 AS key")
    window = Window.partitionBy("key").orderBy("id")
    prefix_sums_df = with_running_state(
        numbers_df, window, "before long", 0, lambda acc, x: acc + x, "id"
    )
    assert rows(prefix_sums_df, "id", "before") == [
        (n, sum(range(n % 2, n, 2))) for n in range(20)
    ]
