"""Linear-time byte-pair encoding (BPE) of one piece of text, without replaying its merges.

A token sequence is the BPE encoding if and only if every adjacent pair is compatible: encoding the
pair's bytes in isolation yields the same two tokens. The encoder greedily picks the longest token
compatible with the previous one and backtracks when there is none. The tokens up to any position
are then the unique encoding of that prefix, so no position is reached twice.

Bytes are represented as Latin-1 characters because the Aho-Corasick automaton matches strings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import cache, lru_cache, partial
from itertools import pairwise

import ahocorasick

# Maximum number of token-pair compatibility results cached per task (about 50 MB).
_PAIR_CACHE_SIZE = 1 << 18

_MergeSteps = list[tuple[float, str, str]]


class PieceEncoder:
    """Backtracking BPE encoder. The ranked vocabulary must contain all 256 single bytes."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._automaton = ahocorasick.Automaton()
        # Each match is a tuple of (rank, length, match for the token's longest proper prefix).
        for token in sorted(ranks, key=len):
            prefix = token[:-1]
            while prefix and prefix not in ranks:
                prefix = prefix[:-1]
            prefix_match = self._automaton.get(prefix) if prefix else None
            self._automaton.add_word(token, (ranks[token], len(token), prefix_match))
        self._automaton.make_automaton()
        # The caches hold no reference to the encoder, so they are freed as soon as its task ends.
        edges = cache(partial(_trace_merge_steps, ranks, self._tokens))
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, ranks, edges)
        )

    def encode(self, piece: str) -> list[int]:
        """Encode a piece as token ranks. A piece already in the vocabulary is not split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        candidates = [None] * len(piece)
        for end, match in self._automaton.iter(piece):
            candidates[end + 1 - match[1]] = match
        is_compatible = self.compatible
        encoded = [None]
        pos = 0
        piece_len = len(piece)
        while pos < piece_len:
            if candidates[pos] is None:
                pos -= len(self._tokens[encoded.pop()])
                continue
            rank, length, candidates[pos] = candidates[pos]
            if is_compatible(encoded[-1], rank):
                encoded.append(rank)
                pos += length
        return encoded[1:]


def _is_valid_token_pair(
    ranks: Mapping[str, int],
    edges: Callable[[int], _MergeSteps],
    left: int | None,
    right: int,
) -> bool:
    """Check that both tokens are fully merged before any merge across their boundary applies."""
    right_steps = edges(right)
    if left is None or not right_steps:
        return bool(right_steps)
    left_iter = iter(edges(left))
    right_iter = iter(right_steps)
    (left_rank, _, left_suffix), (right_rank, right_prefix, _) = next(left_iter), next(
        right_iter
    )
    while True:
        # On a rank tie, the leftmost pair merges first.
        boundary_rank = ranks.get(left_suffix + right_prefix)
        if (
            boundary_rank is not None
            and boundary_rank < left_rank
            and boundary_rank <= right_rank
        ):
            return False
        if left_rank > right_rank:
            right_rank, right_prefix, _ = next(right_iter)
        elif left_rank == math.inf:
            return True
        else:
            left_rank, _, left_suffix = next(left_iter)


def _trace_merge_steps(
    ranks: Mapping[str, int], tokens: Mapping[int, str], rank: int
) -> _MergeSteps:
    """Return a token's merge steps as (next merge rank, first part, last part) tuples.

    The list is empty if the token is unreachable through merges.
    """
    parts, steps = list(tokens[rank]), []
    while True:
        merge_ranks = [ranks.get(a + b, math.inf) for a, b in pairwise(parts)]
        min_rank = min(merge_ranks, default=math.inf)
        steps.append((min_rank, parts[0], parts[-1]))
        if min_rank == math.inf:
            return [] if merge_ranks else steps
        pos = merge_ranks.index(min_rank)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
