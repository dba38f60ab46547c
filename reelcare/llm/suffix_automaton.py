"""Minimum-cost edits that make a conversation's roles alternate, computed once per distinct suffix.

A conversation's signature has one symbol per row:

    s u a o   a valid row whose role starts with 's', 'u', 'a' or anything else
    S U A O   the same, but truncated
    x         a row that must be deleted regardless of its role

Signatures with a common suffix share its nodes, as in a minimal word graph. Each node stores the
cost-to-go and the optimal edit script from each state of the grammar ``(s?(ua)+)?``; both depend
only on its symbol and the next node. Edit scripts are linked lists, so they share suffixes too.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

KEEP, REROLE, DELETE, INSERT = "KRDI"
UNUSABLE = "x"

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_COMPLETE = (START, _AFTER_ASSISTANT)
# Indexed by state: the role assigned to an inserted or relabelled turn, and the next state.
_EXPECTED_TRANSITIONS = (
    ("u", _AFTER_USER),
    ("u", _AFTER_USER),
    ("a", _AFTER_ASSISTANT),
    ("u", _AFTER_USER),
)

_ALPHABET = f"suaoSUAO{UNUSABLE}"
_EDIT_PATHS_TYPE = pa.list_(
    pa.struct({"cost": pa.int64(), "audit": pa.string(), "exit": pa.int32()})
)
# Exceeds the cost of any part's edit script, but a million of these still sum within 64 bits.
_INFINITE_COST = 1 << 42


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping is free; ``truncated`` is added per retained truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


DEFAULT_COSTS = EditCosts()


class _EditScript(NamedTuple):
    """A linked list of edits, ordered by cost and then by first edit.

    Candidates from the same state never share a first edit, so that edit is enough to break ties.
    The terminal node has an empty ``edit`` and stores the exit state in ``rest``.
    """

    cost: int
    edit: str
    rest: _EditScript | int


class SuffixAutomaton:
    """An automaton built incrementally from reversed signatures in sorted order.

    Sorting makes signatures that share a node adjacent, so only the latest signature's nodes are
    retained. If more rows follow the signatures, ``ending`` holds their cost-to-go from each state.
    """

    def __init__(
        self, costs: EditCosts = DEFAULT_COSTS, ending: Sequence[int] = ()
    ) -> None:
        self.ending = list(ending)
        self._costs = costs
        self._letters = ""
        continuation = tuple(
            _EditScript(cost, "", state) for state, cost in enumerate(ending)
        )
        self._path = [continuation or self._node("", ())]
        self.nodes_built = 0

    def add(self, reversed_signature: str) -> tuple[int, str]:
        """Add a reversed signature and return its minimum cost and edit script."""
        shared_length = len(commonprefix([self._letters, reversed_signature]))
        del self._path[shared_length + 1 :]
        for symbol in reversed_signature[shared_length:]:
            self._path.append(self._node(symbol, self._path[-1]))
        self._letters = reversed_signature
        self.nodes_built += len(reversed_signature) - shared_length
        return self.way(START)[:2]

    def way(self, state: int) -> tuple[int, str, int]:
        """Return the latest signature's own cost, edit script and exit state from ``state``."""
        script = best_script = self._path[-1][state]
        edits = []
        while script.edit:
            edits.append(script.edit)
            script = script.rest
        return best_script.cost - script.cost, "".join(edits), script.rest

    def costs_to_go(self) -> list[int]:
        """Return each state's minimum cost for the latest signature and all subsequent rows."""
        return [script.cost for script in self._path[-1]]

    def _node(
        self, symbol: str, next_node: tuple[_EditScript, ...]
    ) -> tuple[_EditScript, ...]:
        candidates = [list(self._ways(state, symbol, next_node)) for state in _STATES]
        # Two consecutive inserts can be optimal only at the start or after the system turn.
        for state in (_AFTER_USER, _AFTER_ASSISTANT, _AFTER_SYSTEM, START):
            rest = min(candidates[_EXPECTED_TRANSITIONS[state][1]])
            candidates[state].append(
                _EditScript(rest.cost + self._costs.insert, INSERT, rest)
            )
        return tuple(map(min, candidates))

    def _ways(
        self, state: int, symbol: str, next_node: tuple[_EditScript, ...]
    ) -> Iterator[_EditScript]:
        """Yield edit scripts for the next row or end of input that don't start with an insert."""
        costs, (expected_role, next_state) = self._costs, _EXPECTED_TRANSITIONS[state]
        if not symbol:
            if state in _COMPLETE:
                yield _EditScript(0, "", state)
            return
        yield _EditScript(
            next_node[state].cost + costs.delete, DELETE, next_node[state]
        )
        if symbol == UNUSABLE:
            return
        penalty = costs.truncated * symbol.isupper()
        yield _EditScript(
            next_node[next_state].cost + penalty + costs.rerole,
            REROLE,
            next_node[next_state],
        )
        if symbol.lower() == expected_role:
            yield _EditScript(
                next_node[next_state].cost + penalty, KEEP, next_node[next_state]
            )
        elif symbol.lower() == "s" and state == START:
            yield _EditScript(
                next_node[_AFTER_SYSTEM].cost + penalty, KEEP, next_node[_AFTER_SYSTEM]
            )


def terminal_costs(costs: EditCosts) -> list[int]:
    """Return the cost of ending a conversation from each state."""
    return SuffixAutomaton(costs).costs_to_go()


def transition_cost_matrices(costs: EditCosts) -> dict[str, np.ndarray]:
    """Return the matrix of minimum state-to-state transition costs for each symbol."""

    def compute_costs_to(symbol: str, target_state: int) -> list[int]:
        automaton = SuffixAutomaton(
            costs, [_INFINITE_COST * (state != target_state) for state in _STATES]
        )
        automaton.add(symbol)
        return automaton.costs_to_go()

    return {
        symbol: np.array([compute_costs_to(symbol, state) for state in _STATES]).T
        for symbol in _ALPHABET
    }


def find_min_cost_edit_scripts(
    signatures_df: DataFrame, costs: EditCosts = DEFAULT_COSTS
) -> DataFrame:
    """Find the optimal edit paths for each distinct ``signature`` and ``ending``.

    ``ways`` holds one path per start state: the minimum ``cost``, the edit script (``audit``, with
    ties broken in ASCII order) and the ``exit`` state. The work is range-partitioned by reversed
    signature, so adjacent partitions duplicate only the nodes on their shared boundary path.
    """
    if min(costs) < 0 or not costs.insert:
        raise ValueError("no cost may be negative, and an insert must cost something")

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(costs)
        for batch in batches:
            edit_paths = []
            for ending, reversed_signature in zip(*batch.to_pydict().values()):
                if ending != automaton.ending:
                    automaton = SuffixAutomaton(costs, ending)
                automaton.add(reversed_signature)
                edit_paths.append(list(map(automaton.way, _STATES)))
            yield batch.append_column("ways", pa.array(edit_paths, _EDIT_PATHS_TYPE))

    distinct_df = signatures_df.selectExpr(
        "ending", "reverse(signature) AS backwards"
    ).distinct()
    schema = distinct_df.schema.toNullable().add(
        "ways", from_arrow_type(_EDIT_PATHS_TYPE)
    )
    edit_paths_df = distinct_df.sort("ending", "backwards").mapInArrow(
        solve_partition, schema
    )
    return edit_paths_df.selectExpr("reverse(backwards) AS signature", "ending", "ways")
