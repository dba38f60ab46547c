"""Count byte-pair encoding (BPE) tokens without materializing them."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelcare.llm.batches import (
    SliceFunction,
    to_object_array,
    remembering,
    sanitize_text,
    with_batch_columns,
)
from reelcare.llm.byte_bpe import PreTokenizer, read_tokenizer_definition


def with_token_count(docs_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_tokens``, the number of byte-level BPE tokens in the full ``text``.

    BOS and EOS tokens are not added, and a special token within the text counts as one. No shuffle
    is required. Null or empty text has zero tokens, duplicate rows are preserved, and an existing
    ``n_tokens`` column is overwritten. Each text must fit in a single task. Empty input returns no
    rows.
    """
    counter_factory = partial(
        _make_token_counter, read_tokenizer_definition(tokenizer_path)
    )
    return with_batch_columns(
        docs_df, counter_factory, "n_tokens long", sanitize_text()
    )


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in a word, applied by lowest rank and then leftmost position.

    Symbols are stored in a doubly linked list and candidate pairs in a heap, giving O(n log n) time
    for any word length. A popped entry is stale if the rank at its position has since changed.
    """
    symbols = [*word, ""]
    next_indices = list(range(1, len(word) + 2))
    prev_indices = list(range(-1, len(word)))
    get_rank = ranks.get
    pair_ranks = list(map(get_rank, pairwise(symbols)))
    heap = [(rank, idx) for idx, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, idx = heappop(heap)
        if pair_ranks[idx] != rank:
            continue
        num_merges += 1
        right_idx = next_indices[idx]
        pair_ranks[right_idx] = None
        symbols[idx] = merged = symbols[idx] + symbols[right_idx]
        next_indices[idx] = next_idx = next_indices[right_idx]
        prev_indices[next_idx] = idx
        pair_ranks[idx] = rank = get_rank((merged, symbols[next_idx]))
        if rank is not None:
            heappush(heap, (rank, idx))
        if idx:
            prev_idx = prev_indices[idx]
            pair_ranks[prev_idx] = rank = get_rank((symbols[prev_idx], merged))
            if rank is not None:
                heappush(heap, (rank, prev_idx))
    return num_merges


def _make_token_counter(definition: str) -> SliceFunction:
    pre_tokenizer = PreTokenizer(definition)
    ranks = {
        tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
        for rank, pair in enumerate(json.loads(definition)["model"]["merges"])
    }

    @remembering
    def count_chunk_tokens(chunk: str) -> int:
        num_tokens = 0
        for word in pre_tokenizer.words(chunk):
            num_tokens += (
                1
                if word in pre_tokenizer.special_ids
                else len(word) - count_merges(word, ranks)
            )
        return num_tokens

    def count_tokens(texts: pa.StringArray) -> list[np.ndarray]:
        chunks = pre_tokenizer.chunks(texts)
        token_counts = np.fromiter(
            map(count_chunk_tokens, to_object_array(chunks.distinct)), np.int64
        )
        return [chunks.totals(token_counts)]

    return count_tokens
