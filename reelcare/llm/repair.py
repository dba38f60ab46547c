"""Repair conversations so that user and assistant alternate, after at most one system turn.

Each row is flagged with the first error that applies: blank, duplicate (same role and text as an
earlier row), or truncated (not ending in '.', '!' or '?'). Roles are matched by their first letter.
Edits are planned on signatures of one letter per row, and texts are shuffled only to apply them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.llm.digests import EMPTY_DIGEST, digest_ordered_blocks, concat_ordered
from reelcare.llm.part_audits import with_edit_scripts
from reelcare.llm.suffix_automaton import DEFAULT_COSTS, UNUSABLE, EditCosts
from reelcare.llm.turns import (
    PART_ROWS,
    OrderedTurns,
    conversation_key,
    ordered_parts_window,
)
from reelcare.workspace import materialize

ERROR_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *ERROR_TYPES, "illegal", "cost")

_LAST_CHARACTER = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"


class RepairResult(NamedTuple):
    """The output DataFrames of ``repair_conversations``.

    :ivar report: one row per ``conv_id``, with ``gaps``, the count of missing turn numbers between
        the min and max; ``blank``, ``duplicate`` and ``truncated`` row counts; ``illegal``, the
        count of role transitions other than system-user, user-assistant or assistant-user; the
        minimum edit ``cost``; and ``audit``, the edits as initials (Keep, Rerole, Delete, Insert).
    :ivar turns: the repaired rows, with ``conv_id``, a contiguous zero-based ``turn``, ``role``,
        ``text``, the ``edit`` that produced the row, and its ``source_turn`` (null if inserted).
        The rows are partitioned by ``part``, which groups consecutive turns.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    costs: EditCosts = DEFAULT_COSTS,
    part_rows: int = PART_ROWS,
) -> RepairResult:
    """Find and apply minimum-cost edits to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Blank and duplicate rows are always deleted, and inserted turns have empty text. Cost ties are
    broken by ASCII order of the edit script. ``conversations`` may list additional ``conv_id``
    values; those without rows are reported with zero counts and an empty ``audit``.

    Null roles and texts are treated as empty, null turns sort first, and rows with a null id form
    one conversation. Rows sharing a turn number sort by role and text, so a repeated row is a
    duplicate. Empty input gives empty results, and extra columns are ignored whatever their names.

    Texts are used in full, and ``part_rows`` of them must fit in a task. Longer conversations are
    split across tasks with the same result; only the report concatenates the full edit script.
    """
    ordered = OrderedTurns(turns, part_rows)
    parts = materialize(_summarise_parts(_flag_row_errors(ordered)))
    edit_plan = materialize(_reconcile_part_boundaries(with_edit_scripts(parts, costs)))
    report = _report(edit_plan)
    if conversations is not None:
        expected = conversations.select(conversation_key()).distinct()
        missing = expected.join(
            report.select(conversation_key()), "conversation", "left_anti"
        )
        zeros = (f"0L AS {name}" for name in COUNT_COLUMNS)
        report = report.union(
            missing.selectExpr("conversation.conv_id", *zeros, "'' AS audit")
        )
    return RepairResult(report, _apply_edits(ordered, edit_plan))


def build_report_with_digests(repair: RepairResult) -> DataFrame:
    """Return the report with ``repaired_sha256``, the digest of one ``role:text`` line per turn."""
    line = F.concat("role", F.lit(":"), "text")
    blocks = repair.turns.groupBy("part").agg(
        concat_ordered(line, ["turn"], "\n").alias("text")
    )
    blocks = blocks.selectExpr(
        "struct(part.conv_id) conversation", "part.number AS block", "text"
    )
    digests = digest_ordered_blocks(blocks, "conversation", "\n", "repaired_sha256")
    report = repair.report.select("*", conversation_key()).join(
        digests, "conversation", "left"
    )
    return report.fillna(EMPTY_DIGEST, ["repaired_sha256"]).drop("conversation")


def _flag_row_errors(ordered: OrderedTurns) -> DataFrame:
    """Return each row's position, role ``initial`` and error type (``fault``)."""
    turns = ordered.numbered(
        "turn",
        F.expr("if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial"),
        F.expr(f"{_LAST_CHARACTER} AS ending"),
        F.expr(
            "unhex(sha2(concat(octet_length(role), ':', role, text), 256)) AS content"
        ),
    )

    def is_duplicate(*keys: Column | str) -> Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy("position")) > 1

    # Salt within-part duplicates so only each part's first occurrence is compared across parts.
    turns = turns.withColumn("repeats", is_duplicate("part", "content"))
    salt = F.when(F.col("repeats"), F.col("part"))
    error_type = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("repeats") | is_duplicate("content", "conv_id", salt), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    return turns.select(
        "part", "position", "n_turns", "turn", "initial", error_type.alias("fault")
    )


def _summarise_parts(flagged_turns: DataFrame) -> DataFrame:
    """Aggregate each part's ``signature``, error counts and turn number range."""
    signature_char = F.expr(
        "CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial)"
        f" ELSE '{UNUSABLE}' END"
    )
    return flagged_turns.groupBy("part").agg(
        concat_ordered(signature_char, ["position"]).alias("signature"),
        concat_ordered("initial", ["position"]).alias("initials"),
        F.expr("count(*) = max(n_turns) AS is_whole"),
        F.expr("min(turn) AS least_turn"),
        F.expr("max(turn) AS greatest_turn"),
        F.expr("size(collect_set(turn)) AS turns"),
        *(
            F.expr(f"count_if(fault = '{error_type}') AS {error_type}")
            for error_type in ERROR_TYPES
        ),
    )


def _reconcile_part_boundaries(parts: DataFrame) -> DataFrame:
    """Adjust counts across part boundaries and compute each part's output turn offset."""
    window = ordered_parts_window()
    output_rows = F.expr("length(replace(audit, 'D'))")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    overlaps_previous = F.lag("greatest_turn").over(window) == F.col("least_turn")
    boundary_columns = {
        "initials": F.concat(
            F.lag(F.expr("right(initials, 1)"), 1, "").over(window), "initials"
        ),
        "turns": F.col("turns") - F.when(overlaps_previous, 1).otherwise(0),
        "earlier": F.sum(output_rows).over(window) - output_rows,
        # Repaired turns come in user-assistant pairs, so an odd total implies a system turn.
        "system_turns": F.sum(output_rows).over(full_window) % 2,
    }
    illegal_count = F.expr(
        "length(initials) - 1 - regexp_count(initials, '[sa](?=u)|u(?=a)')"
    )
    return (
        parts.withColumns(boundary_columns)
        .withColumn("illegal", illegal_count)
        .drop("signature", "initials")
    )


def _report(edit_plan: DataFrame) -> DataFrame:
    span = "try_subtract(max(greatest_turn), min(least_turn))"
    return edit_plan.groupBy(F.col("part.conv_id").alias("conv_id")).agg(
        F.expr(f"if(sum(turns) = 0, 0, {span} - sum(turns) + 1) AS gaps"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS if name != "gaps"),
        concat_ordered("audit", ["part.number"]).alias("audit"),
    )


def _apply_edits(ordered: OrderedTurns, edit_plan: DataFrame) -> DataFrame:
    """Join each row to its part's edit script, and apply its edit and any adjacent inserts."""
    steps = "regexp_extract_all(audit, 'I*[KRD](?:I+$)?', 0) AS steps"
    edits = (
        ordered.numbered("turn", "role", "text")
        .join(edit_plan.selectExpr("part", "system_turns", "earlier", steps), "part")
        .withColumn("step", F.expr("steps[int(position - start)]"))
        .selectExpr(
            "*", "posexplode(regexp_extract_all(step, '[KRI]', 0)) AS (at, edit)"
        )
    )
    part_row_number = F.row_number().over(
        Window.partitionBy("part").orderBy("position", "at")
    )
    expected_role = "if((new_turn - system_turns) % 2 = 0, 'user', 'assistant')"
    return edits.withColumn(
        "new_turn", F.col("earlier") + part_row_number - 1
    ).selectExpr(
        "conv_id",
        "new_turn AS turn",
        f"if(edit = 'K', role, {expected_role}) AS role",
        "if(edit = 'I', '', text) AS text",
        "edit",
        "if(edit = 'I', NULL, turn) AS source_turn",
        "part",
    )
