"""Bin-pack tokenized documents into fixed-length sequences, splitting only oversized documents.

Spark tokenizes and chunks the documents and counts the chunks by length. ``packing_plan`` turns
that histogram, which has at most ``capacity`` entries, into packing patterns. Spark then indexes
the chunks with a range-partitioned sort, so the most common length is spread across many tasks,
and derives each chunk's position from its row index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.llm.batches import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
    unique_column_name,
    sanitize_text,
)
from reelcare.llm.byte_bpe import make_id_encoder, read_tokenizer_definition
from reelcare.llm.packing_plan import PackingPattern, plan_sequences
from reelcare.operators.ordering import with_row_index
from reelcare.workspace import ScratchFolder


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 1024,
    end_id: int = 2,
    with_ids: bool = False,
) -> DataFrame:
    """Return the rows of ``chunk_documents`` with positions from ``assign_sequence_positions``."""
    return assign_sequence_positions(
        chunk_documents(docs, tokenizer_path, capacity, end_id, with_ids), capacity
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    if ``with_ids`` is set, ``ids``.

    Each document is encoded as the token IDs of its full ``text`` followed by ``end_id``; null or
    empty text yields only ``end_id``. Every chunk after a document's first has exactly ``capacity``
    tokens. Duplicate rows are each chunked, a null ``doc_id`` stays null, and other columns are
    ignored. Each text must fit in a single task. Empty input yields no chunks.
    """
    texts = docs.select(sanitize_text(), "doc_id")
    schema = f"doc_id {texts.dtypes[1][1]}, piece int, start long, length long, ids_crc32 long"
    chunk_fn = partial(
        _cut, read_tokenizer_definition(tokenizer_path), capacity, end_id, with_ids
    )
    return texts.mapInArrow(chunk_fn, schema + ", ids array<int>" * with_ids)


def assign_sequence_positions(
    chunks: DataFrame,
    capacity: int,
    num_groups: int = 256,
    small_chunk_ratio: float = 0.25,
) -> DataFrame:
    """Pack chunks by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Both start at 0 and leave no gaps. Chunks of equal length are assigned slots in ``doc_id`` and
    ``piece`` order; tied rows each get their own slot. Raises ``ValueError`` if a length is null or
    outside 1 to ``capacity``. A higher ``num_groups`` reduces rounding but takes longer to plan.
    """
    index_col = unique_column_name(chunks, "_number")
    with ScratchFolder(chunks.sparkSession) as scratch:
        materialized = scratch.keep(chunks)
        valid_length = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
        histogram = dict(materialized.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        indexed = with_row_index(materialized, ["length", "doc_id", "piece"], index_col)
    slot_runs = _build_slot_runs(
        plan_sequences(histogram, capacity, num_groups, small_chunk_ratio)
    )

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_positions(row_indices: pa.Array) -> pa.Array:
        row_indices = row_indices.to_numpy()
        run_idx = np.searchsorted(slot_runs[0], row_indices, side="right") - 1
        first_row_idx, length, chunks_per_sequence, first_sequence_id, offset = (
            slot_runs[:, run_idx]
        )
        sequence_idx, slot_idx = np.divmod(
            row_indices - first_row_idx, chunks_per_sequence
        )
        columns = [first_sequence_id + sequence_idx, offset + slot_idx * length]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    packed_chunks = indexed.withColumn(index_col, lookup_positions(index_col))
    position_cols = {name: F.col(index_col)[name] for name in ("sequence_id", "offset")}
    return packed_chunks.withColumns(position_cols).drop(index_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' concatenated ``ids`` and ``offsets``."""
    sorted_chunks = F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
    )


def _build_slot_runs(patterns: list[PackingPattern]) -> np.ndarray:
    """Build a lookup array with one column per run of equal-length slots, sorted by length.

    The rows are: first chunk index, chunk length, chunks per sequence, first sequence ID, offset.
    """
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, chunks_per_sequence in pattern.runs:
            runs.append(
                (
                    length,
                    chunks_per_sequence,
                    sequence_id,
                    offset,
                    chunks_per_sequence * pattern.copies,
                )
            )
            offset += chunks_per_sequence * length
        sequence_id += pattern.copies
    *run_fields, chunk_counts = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return np.array([counts_to_offsets(chunk_counts)[:-1], *run_fields])


def _cut(
    definition: str,
    capacity: int,
    end_id: int,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = make_id_encoder(definition)
    for docs in (docs for batch in batches for docs in iter_slices(batch)):
        ids, doc_offsets = encode(docs.column(0))
        ids, doc_lengths = (
            np.insert(ids, doc_offsets[1:], end_id).astype("<u4"),
            np.diff(doc_offsets) + 1,
        )
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx = parent_indices(chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        first_length = ((doc_lengths - 1) % capacity + 1).astype(np.int64)[doc_idx]
        chunk_lengths = np.where(chunk_idx > 0, capacity, first_length)
        chunk_offsets = counts_to_offsets(chunk_lengths)
        columns = {
            "doc_id": docs.column(1).take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": first_length + chunk_idx * capacity - chunk_lengths,
            "length": chunk_lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:stop])
                for start, stop in pairwise(chunk_offsets.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                chunk_offsets.astype(np.int32), ids.astype(np.int32)
            )
        yield pa.record_batch(columns)
