"""Test backtracking BPE against tiktoken. All texts and small vocabularies are synthetic."""

from __future__ import annotations

import hashlib
import random
from array import array
from itertools import product

import pytest
import tiktoken

from reelcare.llm import jobs, rank_codec
from reelcare.llm.backtracking import PieceEncoder
from reelcare.llm.inputs import BYTE_RANKS_FILE, resolve_tokenizer_path
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    random_texts,
    read_sample_rows,
)
from tests.support import executed_plan, make_df, sort_rows, rows

SINGLE_BYTE_RANKS = {chr(byte): byte for byte in range(256)}


def reference_encoder(ranks, pattern=rank_codec.SPLIT_PATTERN):
    byte_ranks = {token.encode("latin-1"): rank for token, rank in ranks.items()}
    codec = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return codec.encode_ordinary


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_cases_match_tiktoken_and_round_trip(spark, name):
    path = resolve_tokenizer_path(name)
    fragments = ["the", "  ", "'s", "日本", "...", *"a \n'é🙂1=\x1c\xa0"]
    input_rows = make_edge_case_rows(
        [*random_texts(500, fragments), "=" * 5001, "ab" * 3000 + "c", "0" * 999]
    )
    encoded_df = rank_codec.encode(
        make_documents_df(spark, input_rows, "ids", "decoded"), path
    )
    encode = reference_encoder(rank_codec.read_ranks(path))
    assert rows(
        rank_codec.decode(encoded_df, path), "doc_id", "ids", "decoded"
    ) == sort_rows(
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in input_rows
    )


def test_unicode_splitting_matches_tiktoken(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    input_rows = [
        (i, "".join(f"{chr(code_point)}'s" for code_point in code_points[i : i + 16]))
        for i in range(0, len(code_points), 16)
    ]
    path = resolve_tokenizer_path(BYTE_RANKS_FILE)
    encode = reference_encoder(rank_codec.read_ranks(path))
    encoded_df = rank_codec.encode(
        make_documents_df(spark, input_rows), path, packed=True
    )
    expected = [
        (doc_id, array("I", encode(text)).tobytes()) for doc_id, text in input_rows
    ]
    assert rows(encoded_df, "doc_id", "ids") == expected


@pytest.mark.parametrize("seed", range(20))
def test_encoder_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    words = [
        "".join(word) for length in range(2, 6) for word in product("ab", repeat=length)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        word: 256 + i for i, word in enumerate(rng.sample(words, 30))
    }
    encode = PieceEncoder(ranks).encode
    reference_encode = reference_encoder(ranks, ".+")
    for piece in filter(None, random_texts(300, "ab", 40, seed)):
        assert encode(piece) == reference_encode(piece)


def test_encoding_steps_scale_linearly_with_text_length():
    encoder = PieceEncoder(
        rank_codec.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    )

    def count_steps(length):
        calls_before = sum(encoder.compatible.cache_info()[:2])
        encoder.encode("-" * length)
        return sum(encoder.compatible.cache_info()[:2]) - calls_before

    assert count_steps(40_000) < 11 * count_steps(4000)


def test_invalid_ids_decode_to_null_and_missing_ids_to_empty_bytes(spark):
    path = resolve_tokenizer_path(BYTE_RANKS_FILE)
    id_lists = [[64, 65], None, [], [64, None], [-1], [50256], [127], [64]]
    encoded_df = make_df(spark, "n int, ids array<int>", enumerate(id_lists)).coalesce(
        1
    )
    expected = [b"ab", b"", b"", None, None, None, b"\xc3", b"a"]
    assert rows(rank_codec.decode(encoded_df, path), "n", "decoded") == list(
        enumerate(expected)
    )
    packed_ids = [b"@\0\0\0", None, b"@\0\0", b"\xff" * 4, b"A\0\0\0"]
    encoded_df = make_df(spark, "n int, ids binary", enumerate(packed_ids)).coalesce(1)
    decoded_df = rank_codec.decode(encoded_df, path)
    assert rows(decoded_df, "n", "decoded") == list(
        enumerate([b"a", b"", None, None, b"b"])
    )


def test_empty_input_round_trips_without_shuffle(spark):
    path = resolve_tokenizer_path(BYTE_RANKS_FILE)
    docs_df = make_df(spark, "doc_id long, text string", [])
    decoded_df = rank_codec.decode(rank_codec.encode(docs_df, path), path)
    assert rows(decoded_df) == [] and "Exchange" not in executed_plan(decoded_df)


def test_rejects_vocabulary_with_missing_single_bytes(tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks single bytes"):
        rank_codec.read_ranks(tmp_path / "few.tiktoken")


def test_round_trip_job_digests_match_tiktoken(spark, sample_dir):
    encode = reference_encoder(
        rank_codec.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    )
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        ids, text_bytes = (
            array("I", encode(doc["text"] or "")),
            (doc["text"] or "").encode(),
        )
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text_bytes))
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(jobs.byte_pair_round_trip(spark, sample_dir)) == sort_rows(expected)
