"""Tests that sequence packing is lossless, leaves no gaps and is near-optimal in sequence count."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from reelcare.llm import jobs, packing_plan
from reelcare.llm.inputs import BYTE_BPE_FILE, resolve_tokenizer_path
from reelcare.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_sequence_positions,
)
from tests.llm.samples import make_documents_df, make_edge_case_rows, read_sample_rows
from tests.support import make_df, sort_rows, rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_pieces(input_rows, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE_FILE)))
    for doc_id, text in input_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stops = sorted(range(len(ids), 0, -capacity))
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            checksum = zlib.crc32(struct.pack(f"<{stop - start}I", *ids[start:stop]))
            yield doc_id, piece, start, stop - start, checksum


def reference_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if max(free_space, default=0) < length:
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return sorted(free_space)


def count_valid_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_length_groups_are_equal_sized_and_rounded_up():
    groups = packing_plan.group_lengths({9: 1, 8: 3, 7: 1, 5: 4}, groups=3)
    assert {size: list(queue) for size, queue in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 1), (7, 1), (5, 1)],
        5: [(5, 3)],
    }


def test_planner_beats_best_fit_on_its_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        sum(p.copies for p in packing_plan.best_fit_decreasing([], histogram, 100))
        == 1100
    )
    assert (
        sum(p.copies for p in packing_plan.plan_sequences(histogram, 100, 5, 0.2))
        == 900
    )


@pytest.mark.parametrize("groups", [32, 64, 128])
def test_rounding_with_few_groups_wastes_little_capacity(groups):
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(5.3, 0.9)) + 1, 1024) for _ in range(20_000)]
    patterns = packing_plan.plan_sequences(Counter(lengths), 1024, groups, 0.25)
    assert sum(p.copies for p in patterns) <= 1.003 * sum(lengths) / 1024


@pytest.mark.parametrize("seed", range(40))
def test_plan_has_exactly_one_slot_per_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 100, 300])
    max_count = rng.choice([1, 5, 10**11])
    histogram = {
        rng.randint(1, capacity): rng.randint(1, max_count) for _ in range(seed * 3)
    }
    slot_counts = Counter()
    for pattern in packing_plan.plan_sequences(
        histogram, capacity, rng.choice([1, 8, 64]), 0.2
    ):
        assert (
            0
            <= pattern.free
            == capacity - sum(size * count for size, count in pattern.runs)
        )
        assert pattern.copies > 0 and pattern.runs
        for length, count in pattern.runs:
            slot_counts[length] += count * pattern.copies
    assert slot_counts == histogram


def test_best_fit_on_patterns_matches_best_fit_on_pieces():
    lengths = random.Random(3).choices(range(1, 60), k=400)
    patterns = packing_plan.best_fit_decreasing([], Counter(lengths), 64)
    assert [p.free for p in patterns for _ in range(p.copies)] == reference_best_fit(
        lengths, 64
    )


def test_edge_case_rows_are_split_packed_and_assembled(shuffling_spark):
    input_rows = make_edge_case_rows([" a" * count for count in (62, 63, 64, 127, 128)])
    docs = make_documents_df(
        shuffling_spark, input_rows, "length", "piece", "offset", "_number"
    )
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE), 64, with_ids=True
    )
    assert rows(packed_df, *PIECE_COLUMNS) == sort_rows(
        reference_pieces(input_rows, 64)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(packed_df, 64)
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[piece.offset :][: piece.length] == piece.ids
        assert piece.offset in sequence.offsets


def test_sample_packing_is_near_optimal(spark, sample_dir):
    input_rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    expected = sort_rows(reference_pieces(input_rows, 1024))
    packed_df = jobs.packed_pieces(spark, sample_dir)
    assert rows(packed_df, *PIECE_COLUMNS) == expected
    assert (
        count_valid_sequences(packed_df, 1024)
        <= 1.005 * sum(row[3] for row in expected) / 1024
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        rows(
            pack_documents(
                make_documents_df(spark, []), resolve_tokenizer_path(BYTE_BPE_FILE)
            )
        )
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        assign_sequence_positions(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]), 8
        )
