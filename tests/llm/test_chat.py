"""Tests for chat event replay and reversible transcript rendering. All turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from reelcare.llm import jobs
from reelcare.llm.chat import (
    replay_events,
    parse_transcripts,
    render_transcripts,
    transcript_digests,
)
from tests.llm.conversations import group_by_conversation
from tests.llm.samples import EDGE_CASE_TEXTS, random_texts, read_sample_rows
from tests.support import executed_plan, make_df, sort_rows, rows

LOG_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def make_log_df(spark, events):
    shuffled_df = make_df(
        spark, LOG_SCHEMA, random.Random(1).sample(events, len(events))
    )
    return shuffled_df.withColumns(
        {name: F.lit("junk") for name in ("part", "event", "log", "end")}
    )


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 1, 2, "delta", "assistant", "Wrong "),
        (1, 1, 1, 3, "delta", None, "start"),
        (1, 0, 0, 4, "edit", None, "Hello"),
        (1, 1, 1, 5, "regenerate", None, None),
        (1, 1, 1, 6, "delta", None, "Hi "),
        (1, 1, 1, 6, "delta", None, "Hi "),
        (1, 1, 1, 7, "typing", None, "..."),
        (1, 1, 1, 10, "delta", None, "there"),
        (1, 2, 2, 11, "message", "user", "Oops"),
        (1, 2, 2, 12, "delete", None, None),
        (1, 2, 2, 13, "delta", None, "late"),
    ]
    rendered_df = render_transcripts(replay_events(make_log_df(spark, events)))
    text = (
        "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi there<|im_end|>\n"
    )
    assert rows(rendered_df) == [(1, 0, text, [(55, 63)])] and text[55:63] == "Hi there"
    plan = executed_plan(rendered_df)
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_random_logs_match_sequential_replay(spark):
    rng, events, state = random.Random(2), [], {}
    for seq, text in enumerate(random_texts(600, "ab ", 4)):
        key = rng.randrange(8), rng.randrange(9)
        kind = rng.choice(["message", "edit", "regenerate", "delete", *["delta"] * 4])
        events += [(*key, 0, seq, kind, "user", text)] * rng.randint(1, 2)
        previous_text = state.get(key, "")
        appended = None if previous_text is None else previous_text + text
        state[key] = {"delete": None, "delta": appended}.get(kind, text)
    expected = [(*key, text) for key, text in state.items() if text is not None]
    assert rows(
        replay_events(make_log_df(spark, events), 4), "conv_id", "turn", "text"
    ) == sort_rows(expected)


def test_adversarial_texts_and_roles_round_trip_across_parts(spark):
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "assistant",
        "🙂",
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts(300, fragments, 8)]
    roles = ["assistant", "user", "assistant", None, "a b+%\n<|im_end|>"]
    turns = [(roles[i % 5], text) for i, text in enumerate(texts)]
    events = [(7, i, 0, 0, "message", *turn) for i, turn in enumerate(turns)]
    rendered_df = render_transcripts(
        replay_events(make_log_df(spark, events), turns_per_part=16)
    )

    expected = [(role or "", text or "") for role, text in turns]
    parts = parse_transcripts(rendered_df).orderBy("part").collect()
    assert [tuple(turn) for part in parts for turn in part.turns] == expected
    formatted = "".join(part.formatted for part in parts)
    assert formatted.count("<|") == 2 * len(turns) and len(parts) == 20

    plain_text = "".join(f"{role}\n{text}\n" for role, text in expected)
    loss_text = "".join(text for role, text in expected if role == "assistant")
    plain_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (plain_text, loss_text)
    )
    assert rows(transcript_digests(rendered_df)) == [
        (7, len(turns), plain_digest, len(loss_text), loss_digest, len(formatted))
    ]


def test_handles_nulls_and_ties(spark):
    events = [
        (None, None, None, None, "message", "user", "no turn"),
        (None, 3, 1, 1, "delta", "user", "b"),
        (None, 3, 1, 1, "message", "user", "a"),
        (None, 3, 2, None, "message", "user", "ab"),
        (None, 3, 3, None, None, None, None),
    ]
    parts = (
        parse_transcripts(render_transcripts(replay_events(make_log_df(spark, events))))
        .orderBy("part")
        .collect()
    )
    assert [turn.text for part in parts for turn in part.turns] == [
        "",
        "ab",
        "ab",
        "no turn",
    ]


def test_null_or_duplicate_turns_do_not_skew_part_sizes(spark):
    turn_keys = [(1, None), (None, 3)] * 150 + [(1, 5), (2, 0), (2, None)]
    events = [
        (*key, i, 0, "message", "user", f"{i % 40}") for i, key in enumerate(turn_keys)
    ]
    split_df = replay_events(make_log_df(spark, events), turns_per_part=2)
    assert (
        max(row[-1] for row in rows(split_df.groupBy("conv_id", "part").count())) == 2
    )
    unsplit_df = replay_events(make_log_df(spark, events))
    assert rows(transcript_digests(render_transcripts(split_df))) == rows(
        transcript_digests(render_transcripts(unsplit_df))
    )
    assert "Python" not in executed_plan(split_df)


def test_empty_log_returns_no_rows(spark):
    assert (
        rows(
            transcript_digests(
                render_transcripts(replay_events(make_log_df(spark, [])))
            )
        )
        == []
    )


def test_job_renders_all_conversations_without_python_udfs(spark, sample_dir):
    def build_expected_row(conv_id, turns):
        formatted, spans = "", []
        for _, role, text in turns:
            formatted += f"<|im_start|>{role}\n"
            spans += [(len(formatted), len(formatted + text))] * (role == "assistant")
            formatted += f"{text}<|im_end|>\n"
        return conv_id, formatted, spans

    conversations = group_by_conversation(
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    )
    transcripts_df = jobs.chat_transcripts(spark, sample_dir)
    assert rows(transcripts_df, "conv_id", "formatted", "loss_spans") == sort_rows(
        build_expected_row(*conversation) for conversation in conversations.items()
    )
    assert not any(
        keyword in executed_plan(transcripts_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
