"""Test token counts and SentencePiece IDs against the reference libraries."""

from __future__ import annotations

import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelcare.llm import jobs, pieces
from reelcare.llm.byte_bpe import make_id_encoder, read_tokenizer_definition
from reelcare.llm.inputs import BYTE_BPE_FILE, PIECE_MODEL_FILE, resolve_tokenizer_path
from reelcare.llm.token_counts import count_merges, with_token_count
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    random_texts,
    read_sample_rows,
)
from tests.support import executed_plan, make_df, sort_rows, rows

TRICKY_PARTS = [
    *(
        "the",
        "ing",
        "A",
        "é",
        "à",
        "日",
        "🙂",
        "7",
        "42",
        "'",
        "'s",
        "'ll",
        ".",
        ",",
        "|",
        "t|",
    ),
    *(" ", " ", "  ", "\n", "\n\n", "\t", "\r", " ", " ", "　", "\u0085", "\x1c"),
    *("▁", "<|endoftext|>", "<|"),
]


@pytest.fixture(scope="module")
def byte_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_merges_apply_by_rank_then_left_to_right():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaaaa", {("a", "a"): 0, ("aa", "a"): 1}) == 3
    assert count_merges("a", {}) == count_merges("", {}) == 0


def test_chunked_ids_match_reference(byte_ids):
    texts = random_texts(5000, TRICKY_PARTS)
    ids, offsets = make_id_encoder(
        read_tokenizer_definition(resolve_tokenizer_path(BYTE_BPE_FILE))
    )(pa.array(texts))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert ids[start:stop].tolist() == byte_ids(text), repr(text)


def test_token_counts_match_reference_on_edge_cases(spark, byte_ids):
    input_rows = make_edge_case_rows(random_texts(500, TRICKY_PARTS))
    counts_df = with_token_count(
        make_documents_df(spark, input_rows, "n_tokens"),
        resolve_tokenizer_path(BYTE_BPE_FILE),
    )
    expected = [(doc_id, len(byte_ids(text)), "junk") for doc_id, text in input_rows]
    assert rows(counts_df, "doc_id", "n_tokens", "_computed") == sort_rows(expected)


def test_invalid_utf8_counts_as_replacement_character(spark, byte_ids):
    invalid_df = spark.sql("SELECT string(x'61ff') AS text")
    counts_df = with_token_count(invalid_df, resolve_tokenizer_path(BYTE_BPE_FILE))
    assert rows(counts_df, "n_tokens") == [(len(byte_ids("a�")),)]


def test_token_counts_job_matches_reference(spark, sample_dir, byte_ids):
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            n_tokens := len(byte_ids(doc["text"])),
            n_tokens > 512,
        )
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert rows(jobs.document_token_counts(spark, sample_dir)) == sort_rows(expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(resolve_tokenizer_path("word_bpe_49k.json"))


def test_sentencepiece_round_trip_matches_reference_on_edge_cases(shuffling_spark):
    path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=str(path))
    input_rows = make_edge_case_rows(random_texts(1000, TRICKY_PARTS))
    encoded_df = pieces.encode(
        make_documents_df(shuffling_spark, input_rows, "ids", "block", "rows"), path
    )
    decoded_df = pieces.decode(encoded_df, path)
    expected = [
        (doc_id, ids := processor.encode(text or ""), processor.decode(ids))
        for doc_id, text in input_rows
    ]
    assert rows(decoded_df) == sort_rows(expected)
    assert executed_plan(decoded_df).count("Exchange ") == 2


def test_encodes_partition_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(pieces, "_BLOCK_BYTES", 1)
    path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=str(path))
    input_rows = [
        (doc_id, " ".join([f"word{doc_id}"] * 150_000)) for doc_id in range(5)
    ]
    encoded_df = pieces.encode(make_documents_df(spark, input_rows).coalesce(1), path)
    summary_df = encoded_df.selectExpr("doc_id", "size(ids)", "array_distinct(ids)")
    assert rows(summary_df) == [
        (doc_id, 300_000, processor.encode(f"word{doc_id}")) for doc_id, _ in input_rows
    ]


def test_skips_word_splitting_when_pieces_cross_word_boundaries(spark, tmp_path):
    # A protobuf field that adds one synthetic piece with the highest score.
    piece = "▁of▁the".encode()
    entry = bytes([0x0A, len(piece)]) + piece + b"\x15" + struct.pack("<f", 0)
    path = tmp_path / "crossing.model"
    model_bytes = resolve_tokenizer_path(PIECE_MODEL_FILE).read_bytes()
    path.write_bytes(model_bytes + bytes([0x0A, len(entry)]) + entry)
    expected = SentencePieceProcessor(model_file=str(path)).encode("one of the few")
    assert 32_000 in expected
    assert rows(
        pieces.encode(make_documents_df(spark, [(1, "one of the few")]), path)
    ) == [(1, expected)]


def test_decoding_skips_nulls(spark):
    encoded_df = make_df(
        spark, "at int, ids array<int>", [(1, None), (2, []), (3, [None, 272])]
    )
    decoded_df = pieces.decode(encoded_df, resolve_tokenizer_path(PIECE_MODEL_FILE))
    assert rows(decoded_df, "at", "decoded") == [(1, ""), (2, ""), (3, "the")]


def test_sentencepiece_job_digests_match_reference(spark, sample_dir):
    processor = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )

    def build_expected_row(doc):
        ids = processor.encode(doc["text"])
        texts = ",".join(map(str, ids)), processor.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = map(build_expected_row, read_sample_rows(sample_dir, "documents"))
    assert rows(jobs.sentencepiece_round_trip(spark, sample_dir)) == sort_rows(expected)


@pytest.mark.parametrize("given", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_produces_no_tokens(spark, given):
    docs_df = make_documents_df(spark, given)
    counts_df = with_token_count(docs_df, resolve_tokenizer_path(BYTE_BPE_FILE))
    assert rows(counts_df, "doc_id", "n_tokens") == [(doc_id, 0) for doc_id, _ in given]
    assert rows(pieces.encode(docs_df, resolve_tokenizer_path(PIECE_MODEL_FILE))) == [
        (doc_id, []) for doc_id, _ in given
    ]
