"""Compute the minimum-cost edit script for a conversation whose parts span multiple tasks.

Each part depends on later rows only through their cost-to-go from each grammar state, and on
earlier rows only through their final state. A backward pass propagates a small cost vector per
part, all parts are solved in parallel, and a forward pass then propagates a single state.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.llm.batches import SliceFunction, with_batch_columns
from reelcare.llm.suffix_automaton import (
    START,
    EditCosts,
    find_min_cost_edit_scripts,
    terminal_costs,
    transition_cost_matrices,
)
from reelcare.llm.turns import ordered_parts_window, with_running_state
from reelcare.operators.joins import skew_join
from reelcare.workspace import materialize

_SUBPROBLEM_KEYS = ["signature", "ending"]


def with_edit_scripts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's portion of its conversation's edit ``cost`` and edit script (``audit``).

    ``parts`` is a materialized DataFrame with ``part``, ``signature`` and ``is_whole``, which marks
    single-part conversations. The result does not depend on where conversations are split.
    """
    single_part = parts.filter("is_whole").withColumn(
        "ending", F.array().cast("array<long>")
    )
    multi_part = parts.filter("NOT is_whole")
    if multi_part.isEmpty():
        solved = skew_join(
            single_part,
            find_min_cost_edit_scripts(single_part, costs),
            _SUBPROBLEM_KEYS,
        )
        return _select_edit_path(solved.withColumn("entry", F.lit(START)))

    multi_part = materialize(_with_suffix_costs(multi_part, costs))
    edit_scripts = materialize(
        find_min_cost_edit_scripts(single_part.unionByName(multi_part), costs)
    )
    single_part, multi_part = (
        skew_join(df, edit_scripts, _SUBPROBLEM_KEYS)
        for df in (single_part, multi_part)
    )
    multi_part = with_running_state(
        multi_part, ordered_parts_window(), "entry int", START, _exit_state, "ways"
    )
    return _select_edit_path(
        single_part.withColumn("entry", F.lit(START)).unionByName(multi_part)
    )


def _select_edit_path(solved: DataFrame) -> DataFrame:
    path_cols = {name: F.expr(f"ways[entry].{name}") for name in ("cost", "audit")}
    return solved.withColumns(path_cols).drop("ending", "ways", "entry")


def _exit_state(entry: int, ways: list[dict]) -> int:
    return ways[entry]["exit"]


def _with_suffix_costs(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add ``ending``, the per-state cost-to-go after each part, shifted so its minimum is zero.

    The array is empty for the last part of a conversation.
    """
    final_costs = terminal_costs(costs)

    def make_transition_cost_fn() -> SliceFunction:
        matrix_by_symbol = transition_cost_matrices(costs)

        def compute_transition_costs(signatures: pa.StringArray) -> list[list]:
            matrix_chains = (
                np.array(list(map(matrix_by_symbol.get, signature)))
                for signature in signatures.to_pylist()
            )
            return [[_min_plus_product(matrices).ravel() for matrices in matrix_chains]]

        return compute_transition_costs

    def propagate_suffix_costs(
        suffix_costs: list[int], transition_costs: list[int]
    ) -> list[int]:
        cost_to_go = (
            np.reshape(transition_costs, (len(final_costs), -1))
            + (suffix_costs or final_costs)
        ).min(axis=1)
        return (cost_to_go - cost_to_go.min()).tolist()

    transitions_df = with_batch_columns(
        parts, make_transition_cost_fn, "crossing array<long>", F.col("signature")
    )
    reverse_window = ordered_parts_window(backwards=True)
    suffix_costs_df = with_running_state(
        transitions_df,
        reverse_window,
        "ending array<long>",
        [],
        propagate_suffix_costs,
        "crossing",
    )
    return suffix_costs_df.drop("crossing")


def _min_plus_product(matrices: np.ndarray) -> np.ndarray:
    """Return the minimum state-to-state costs across a matrix chain by reducing adjacent pairs."""
    while (count := len(matrices)) > 1:
        path_costs = matrices[: count - 1 : 2, :, :, None] + matrices[1::2, None, :, :]
        matrices = np.concatenate(
            [path_costs.min(axis=2), matrices[count - count % 2 :]]
        )
    return matrices[0]
