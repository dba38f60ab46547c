"""Rebuild chat transcripts for training from event logs, using only built-in Spark functions.

An event log has the columns ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and
``text``. A message is identified by ``turn`` and ``message_id``, and its events are applied in
``seq`` order:

- ``message``, ``edit`` and ``regenerate`` reset the message to the event's text;
- ``delta`` appends a streamed fragment;
- ``delete`` removes the message until a later event resets it.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped by inserting a
backslash between ``<`` and ``|``, in addition to any already there. This prevents control token
injection, leaves other backslashes unchanged and is fully reversible. Roles are URL-encoded.

Logs are partitioned by conversation, and long conversations are split into parts with a fixed
number of turns. Replay and rendering share that one shuffle, and no row holds more than one part.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.operators.joins import skew_join
from reelcare.operators.ordering import with_group_row_number
from reelcare.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_PART_KEYS = ("conv_id", "part")
# A part is considered skewed if it has more than this many events per turn number it spans.
_EVENTS_PER_TURN = 64
_RESET_EVENT_TYPES = "('message', 'edit', 'regenerate', 'delete')"


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one event each.

    Every row becomes a separate message, including duplicates.
    """
    event_exprs = (
        "monotonically_increasing_id() AS message_id",
        "0L AS seq",
        "'message' AS kind",
    )
    return turns_df.selectExpr("conv_id", "turn", *event_exprs, "role", "text")


def replay_events(events_df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay events into final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Events are deduplicated. Null ``seq`` sorts first, and ties are broken by kind (deltas last),
    then by text. Null text is treated as empty, the role is the last non-null one (or empty), and
    an unknown or null kind leaves the text unchanged. Null turns sort last, null ids are treated
    as regular keys, and other columns are ignored. Each part must fit in a task's memory
    regardless of text length. An empty log produces no messages.

    A part spans ``turns_per_part`` turn numbers. If null or duplicate turn numbers would skew a
    part, that conversation's messages are instead range-sorted and assigned to parts by row number.
    """
    event_expr = "struct(seq, kind <=> 'delta' AS is_delta, kind, coalesce(text, '') AS text, role)"
    part_expr = f"coalesce(turn div {turns_per_part}, {2**63 - 1}) AS part"
    log_df = events_df.selectExpr(
        "conv_id", part_expr, "turn", "message_id", f"{event_expr} AS event"
    )
    hot_keys_df = (
        log_df.groupBy(*_PART_KEYS)
        .count()
        .filter(f"count > {_EVENTS_PER_TURN * turns_per_part}")
    )
    hot_keys_df = materialize(hot_keys_df.select("conv_id").distinct())
    if hot_keys_df.isEmpty():
        return _folded(log_df.repartition(*_PART_KEYS)).drop("message_id")

    regular_df, skewed_df = (
        skew_join(log_df, hot_keys_df, ["conv_id"], how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    numbered_df = with_group_row_number(
        materialize(_folded(skewed_df)),
        ["conv_id"],
        [*_message_sort_keys(), "message_id"],
    )
    rebalanced_df = numbered_df.withColumn(
        "part", F.expr(f"(place - 1) div {turns_per_part}")
    ).drop("place")
    return (
        _folded(regular_df.repartition(*_PART_KEYS))
        .union(rebalanced_df.repartition(*_PART_KEYS))
        .drop("message_id")
    )


def _message_sort_keys() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _folded(log_df: DataFrame) -> DataFrame:
    last_reset_expr = f"array_max(transform(log, (e, at) -> if(e.kind IN {_RESET_EVENT_TYPES}, at, NULL)))"
    active_events_expr = "filter(log, (e, at) -> at = restart OR e.is_delta AND at > coalesce(restart, -1))"
    return (
        log_df.groupBy(*_PART_KEYS, "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("log"))
        .withColumn("restart", F.expr(last_reset_expr))
        .filter("get(log, restart).kind IS DISTINCT FROM 'delete'")
        .selectExpr(
            *_PART_KEYS,
            "turn",
            "message_id",
            "coalesce(try_element_at(array_compact(log.role), -1), '') AS role",
            f"array_join({active_events_expr}.text, '') AS text",
        )
    )


def render_transcripts(
    messages_df: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render replayed messages as ``formatted`` text and ``loss_spans`` per conversation part.

    Concatenating the parts of a ``conv_id`` in ``part`` order gives the full conversation. Each
    span holds the ``start`` and ``end`` of one ``trained_role`` message text, as zero-based code
    point offsets within its part. Messages that share a turn are all kept, ordered by role and text.
    """
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy(*_message_sort_keys())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns_df = (
        messages_df.withColumn("body", escape(F.col("text")))
        .withColumn("rendered", F.concat(header, "body", F.lit(TURN_END)))
        .withColumn(
            "end", F.sum(F.length("rendered")).over(running_window) - len(TURN_END)
        )
        .withColumn("start", F.col("end") - F.length("body"))
        .withColumn("trained", F.col("role") == trained_role)
        .groupBy(*_PART_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, end, trained, rendered))) AS turns"
            )
        )
    )
    return turns_df.selectExpr(
        *_PART_KEYS,
        "array_join(turns.rendered, '') AS formatted",
        "transform(filter(turns, t -> t.trained), t -> struct(t.start, t.end)) AS loss_spans",
    )


def parse_transcripts(rendered_df: DataFrame) -> DataFrame:
    """Add the ``turns`` parsed from ``formatted`` and the ``loss_text`` in its spans, unescaped."""
    turn_pattern = f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
    roles, bodies = (
        F.regexp_extract_all("formatted", F.lit(turn_pattern), group)
        for group in (1, 2)
    )

    def decode_turn(role: Column, body: Column) -> Column:
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    def extract_span_text(span: Column) -> Column:
        return unescape(
            F.col("formatted").substr(span["start"] + 1, span["end"] - span["start"])
        )

    return rendered_df.withColumns(
        {
            "turns": F.zip_with(roles, bodies, decode_turn),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span_text), ""),
        }
    )


def transcript_digests(rendered_df: DataFrame) -> DataFrame:
    """Parse the rendered parts and compute sizes and SHA-256 digests per conversation.

    SHA-256 digests cannot be merged, so unlike rendering, this audit needs each conversation's
    text in a single row. Only the text of multi-part conversations is shuffled.
    """
    later_parts_df = rendered_df.filter("part <> 0").selectExpr(
        "conv_id", "true AS is_split"
    )
    multipart_ids_df = materialize(later_parts_df.distinct())
    parts_df = skew_join(
        parse_transcripts(rendered_df),
        multipart_ids_df,
        ["conv_id"],
        "left",
        match_nulls=True,
    )
    plain_text_expr = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )

    def sha256_agg(text_expr: str) -> Column:
        sorted_parts = f"sort_array(collect_list(if(is_split, struct(part, {text_expr} AS text), NULL)))"
        single_part_digest = f"max(if(is_split, NULL, sha2({text_expr}, 256)))"
        return F.expr(
            f"coalesce({single_part_digest}, sha2(array_join({sorted_parts}.text, ''), 256))"
        )

    return parts_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        sha256_agg(plain_text_expr).alias("turns_sha256"),
        F.sum(F.length("loss_text")).alias("loss_chars"),
        sha256_agg("loss_text").alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )


def escape(text: Column) -> Column:
    """Escape ``<|``, the prefix of every control token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Restore the original text. Inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")
