"""Synthetic conversations and slow but simple reference implementations of their operators."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

COLLIDING_COLUMNS = (
    "part",
    "position",
    "start",
    "slot",
    "signature",
    "prefix",
    "count",
    "_hash",
    "a.b",
)
EDGE_CASE_TURNS = [
    (1000, 0, "user", "b."),
    (1000, 0, "user", "a."),
    (1000, 1, "assistant", "twice 🙂! \t\n\x0b\x0c\r"),
    (1000, 1, "assistant", "twice 🙂! \t\n\x0b\x0c\r"),
    (1000, None, "assistant", None),
    (1000, 70_000, None, "late"),
    (1000, -5, "supervisor", "early.\xa0"),
    (1001, None, "user", "only a null turn?"),
    (1002, 3, "tool", "long " * 100_000),
    (-7, 0, "us", "er."),
    (-7, 1, "user", "."),
    (None, 0, "user", "no id."),
    (None, 1, "user", "no id."),
]


def make_turns_df(spark: SparkSession, turns: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition turns DataFrame with dummy columns that collide with internal names."""
    df = make_df(
        spark, "conv_id long, turn long, role string, text string", turns
    ).repartition(3)
    return df.withColumns({name: F.lit("junk") for name in COLLIDING_COLUMNS})


def random_turns(
    count: int, texts: list[str], roles: list[str], max_turns: int = 7
) -> list[tuple]:
    """Generate short conversations, half of them with large gaps between turn numbers."""
    rng = random.Random(3)
    return [
        (conv_id, turn * (1 + conv_id % 2 * 600), rng.choice(roles), rng.choice(texts))
        for conv_id in range(count)
        for turn in range(rng.randint(1, max_turns))
    ]


def group_by_conversation(
    turns: Iterable[tuple], include_ids: Iterable[int] = ()
) -> dict[int, list[tuple]]:
    """Map each conversation ID to its sorted ``(turn, role, text)`` tuples."""
    grouped = defaultdict(list, {conv_id: [] for conv_id in include_ids})
    for conv_id, turn, role, text in turns:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, rows in grouped.items()
    }


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_repair(rows: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Return a conversation's report and repaired turns using uniform-cost search over edits."""
    defects = []
    for i, (_, role, text) in enumerate(rows):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        previous_turns = [row[1:] for row in rows[:i]]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in previous_turns,
            "truncated": True,
        }
        defect = next(name for name, matched in checks.items() if matched)
        defects.append(None if defect == "truncated" and last_char in ".!?" else defect)
    heap = [(0, "", 0, [])]
    while True:
        cost, edit_script, i, turns = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            break
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if i < len(rows):
            edits.append((4, "D", 1, []))
        if i < len(rows) and defects[i] in (None, "truncated"):
            penalty = 3 if defects[i] else 0
            edits.append((penalty, "K", 1, [rows[i][1:]]))
            edits += [
                (3 + penalty, "R", 1, [(role, rows[i][2])])
                for role in ("user", "assistant")
            ]
        for edit_cost, opcode, step, new_turns in edits:
            heapq.heappush(
                heap,
                (cost + edit_cost, edit_script + opcode, i + step, turns + new_turns),
            )
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *counts,
        illegal_transitions,
        cost,
        edit_script,
        digest("\n".join(map(":".join, turns))),
    ), turns


def reference_trie(conversations: Mapping[int, list[tuple]]) -> list[tuple]:
    """Build the expected trie rows from every prefix of each conversation's roles and texts."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def collect_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in collect_subtree(child)
            ),
        ]

    def get_min_conv_id(node: tuple) -> int | None:
        return min(set(ids_by_prefix[node]) - {None}, default=None)

    nodes = []
    for node, ids in ids_by_prefix.items():
        terminal_ids = sorted(
            i for i in ids if i is not None and len(conversations[i]) == len(node)
        )
        num_leaves = sum(
            not children[descendant] for descendant in collect_subtree(node)
        )
        bytes_saved = sum(
            (len(ids_by_prefix[n]) - 1) * len(n[-1][1].encode())
            for n in collect_subtree(node)
            if n
        )
        stats = (
            len(ids),
            len(children[node]),
            num_leaves,
            bytes_saved,
            digest(",".join(map(str, terminal_ids))),
        )
        nodes.append(
            (
                get_min_conv_id(node),
                len(node),
                get_min_conv_id(node[:-1]) if node else None,
                *stats,
            )
        )
    return nodes
