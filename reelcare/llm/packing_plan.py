"""Plan how to bin-pack chunks into sequences using only a histogram of their lengths.

Uses the linear grouping scheme of Fernandez de la Vega and Lueker (1981):

1. Sort large chunks into groups of equal count and round each length up to its group's maximum,
   leaving few distinct sizes.
2. Solve a linear program to choose how often to use each configuration of those sizes.
3. Replace the rounded sizes with actual chunks. The last slot of each sequence is filled by best
   fit, which reclaims the space lost to rounding in the other slots.
4. Pack small chunks, and large ones left over after rounding down the solution, by best fit.

Identical sequences are stored as one pattern with a count, so running time and plan size depend on
the capacity rather than the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP solver stops once it is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_EPSILON = 1e-9
_PIVOTS_PER_SIZE = 50


class PackingPattern(NamedTuple):
    """A layout shared by ``copies`` sequences, each with ``free`` unused tokens.

    ``runs`` holds (chunk length, chunks per sequence) pairs.
    """

    free: int
    runs: tuple[tuple[int, int], ...]
    copies: int


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int, small_chunk_ratio: float
) -> list[PackingPattern]:
    """Return packing patterns with one slot per chunk.

    A chunk is small if its length is at most ``small_chunk_ratio * capacity``.
    """
    remaining = Counter(histogram)
    patterns = (
        [PackingPattern(0, ((capacity, 1),), remaining.pop(capacity))]
        if capacity in remaining
        else []
    )
    large_counts = {
        length: count
        for length, count in remaining.items()
        if length > small_chunk_ratio * capacity
    }
    length_groups = group_lengths(large_counts, groups)
    demand = {
        size: sum(count for _, count in queue) for size, queue in length_groups.items()
    }
    for configuration, copies in choose_configurations(demand, capacity):
        patterns += _expand_configuration(
            configuration, PackingPattern(capacity, (), copies), length_groups
        )
    remaining.subtract(large_counts)
    for length, count in (entry for queue in length_groups.values() for entry in queue):
        remaining[length] += count
    return best_fit_decreasing(patterns, remaining, capacity)


def group_lengths(histogram: Mapping[int, int], groups: int) -> dict[int, deque]:
    """Map each rounded size to a queue of the (actual length, count) pairs in its group."""
    group_size = -(-sum(histogram.values()) // groups)
    length_groups: dict[int, deque] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                free_slots = group_size
                queue = length_groups.setdefault(length, deque())
            num_assigned = min(free_slots, count)
            previous_count = queue.pop()[1] if queue and queue[-1][0] == length else 0
            queue.append((length, previous_count + num_assigned))
            free_slots = free_slots - num_assigned
            count = count - num_assigned
    return length_groups


def choose_configurations(
    demand: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Solve the cutting-stock LP relaxation to minimize the number of sequences.

    Yields each configuration (chunk count by size) with its usage count, rounded down.

    Uses the simplex method with the column generation of Gilmore and Gomory (1961). Every basis
    meets the demand exactly, so stopping early only reduces packing efficiency.
    """
    if not demand:
        return
    sizes = np.array(list(demand))
    demand_counts = np.array(list(demand.values()), float)
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution = basis_inverse @ demand_counts
    lower_bound = demand_counts @ sizes / capacity
    candidates = basis.astype(float)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(0)
        candidate_values = candidates @ dual_prices
        if candidate_values.max() <= 1 + _OPTIMALITY_GAP:
            candidates = _solve_knapsack(sizes, dual_prices, capacity)
            candidate_values = candidates @ dual_prices
            lower_bound = max(lower_bound, solution.sum() / candidate_values.max())
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP) + _EPSILON:
            break
        entering = candidates[candidate_values.argmax()]
        direction = basis_inverse @ entering
        eligible_rows = np.flatnonzero(direction > 1e-7)
        leaving = eligible_rows[
            (solution[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        solution = np.maximum(solution - step * direction, 0)
        basis[leaving], basis_inverse[leaving], solution[leaving] = (
            entering,
            pivot_row,
            step,
        )
    for counts, copies in zip(
        basis.tolist(), np.floor(solution + 1e-6).astype(int).tolist()
    ):
        if copies:
            yield {size: count for size, count in zip(demand, counts) if count}, copies


def best_fit_decreasing(
    patterns: list[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the fullest sequence it fits in, or to a new one."""
    patterns = sorted(patterns)
    for length, count in sorted(histogram.items(), reverse=True):
        while count > 0:
            idx = bisect_left(patterns, (length,))
            target = (
                patterns.pop(idx)
                if idx < len(patterns)
                else PackingPattern(capacity, (), count)
            )
            # Once a sequence receives a chunk, it remains the best fit until no more fit in it.
            chunks_per_sequence = min(target.free // length, count)
            copies = min(target.copies, count // chunks_per_sequence)
            insort(
                patterns, _extend_pattern(target, length, chunks_per_sequence, copies)
            )
            if target.runs and copies < target.copies:
                insort(patterns, target._replace(copies=target.copies - copies))
            count -= chunks_per_sequence * copies
    return patterns


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value configuration containing each size (unbounded knapsack)."""
    best_values = np.zeros(capacity + 1)
    item_counts = np.zeros((capacity + 1, len(sizes)), np.int32)
    for budget in range(sizes.min(), capacity - sizes.min() + 1):
        candidate_values = np.where(
            sizes <= budget, best_values[budget - sizes] + prices, 0
        )
        best_idx = candidate_values.argmax()
        if candidate_values[best_idx] > 0:
            best_values[budget], item_counts[budget] = (
                candidate_values[best_idx],
                item_counts[budget - sizes[best_idx]],
            )
            item_counts[budget, best_idx] += 1
    return item_counts[capacity - sizes] + np.eye(len(sizes))


def _expand_configuration(
    configuration: dict[int, int],
    empty_pattern: PackingPattern,
    length_groups: dict[int, deque],
) -> list[PackingPattern]:
    """Fill a configuration's slots with actual lengths, consuming them from ``length_groups``.

    If there are multiple slots, the smallest is left empty. Any chunk in its group fits there, so
    the best-fit pass needs no additional sequences for those chunks.
    """
    patterns = [empty_pattern]
    slot_sizes = sorted(Counter(configuration).elements(), reverse=True)
    for size in slot_sizes[:-1] or slot_sizes:
        queue, pending, patterns = (
            length_groups[size],
            deque(sorted(patterns, reverse=True)),
            [],
        )
        while pending and queue:
            pattern, (length, count) = pending.popleft(), queue.popleft()
            copies = min(pattern.copies, count)
            patterns.append(_extend_pattern(pattern, length, 1, copies))
            if copies < pattern.copies:
                pending.appendleft(pattern._replace(copies=pattern.copies - copies))
            if copies < count:
                queue.appendleft((length, count - copies))
        patterns += pending
    return [pattern for pattern in patterns if pattern.runs]


def _extend_pattern(
    pattern: PackingPattern, length: int, num_chunks: int, copies: int
) -> PackingPattern:
    return PackingPattern(
        pattern.free - num_chunks * length,
        (*pattern.runs, (length, num_chunks)),
        copies,
    )
