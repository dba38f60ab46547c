"""Byte-level BPE using a token rank file: encode texts to ids and decode ids to bytes.

Both operations are row-wise and need no shuffle. The vocabulary is serialised with the job.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Regex, pre_tokenizers

from reelcare.llm.backtracking import PieceEncoder
from reelcare.llm.batches import (
    SliceFunction,
    to_object_array,
    counts_to_offsets,
    from_raw_bytes,
    raw_bytes,
    remembering,
    sanitize_text,
    with_batch_columns,
)
from reelcare.llm.byte_bpe import PreTokenizer

# Pre-tokenization pattern for GPT-2 family vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NO_SPECIAL_TOKENS = '{"added_tokens": []}'


def read_ranks(path: str | Path) -> dict[str, int]:
    """Read a ``.tiktoken`` file into a token-to-rank map, with token bytes decoded as Latin-1."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in entries
    }
    if any(chr(byte) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks single bytes, so it cannot encode every text")
    return ranks


def encode(
    docs: DataFrame,
    ranks_path: str | Path,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add token ``ids`` for the full ``text``, encoding each ``SPLIT_PATTERN`` match independently.

    The ids are an array or, if ``packed``, one binary value of little-endian uint32s. Special
    tokens are treated as plain text. Null or empty text yields no ids, and invalid UTF-8 is read
    as U+FFFD. Runtime is linear in text length, and each text must fit in a task. All rows are
    preserved, including duplicates, empty input stays empty, and an existing ``ids`` is replaced.

    ``round_trip`` also adds the ``decoded`` column, without a second Python worker per task.
    """
    encoder_factory = partial(_make_encoder, read_ranks(ranks_path), packed, round_trip)
    schema = (
        "ids binary" if packed else "ids array<int>"
    ) + ", decoded binary" * round_trip
    return with_batch_columns(docs, encoder_factory, schema, sanitize_text())


def decode(df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode ``ids``, in either format produced by ``encode``, into a ``decoded`` column.

    The result is binary, since a slice of ids may end mid-character. Null or empty ``ids`` decode
    to empty bytes, and a row containing a null or unknown id decodes to null. All rows are
    preserved, and an existing ``decoded`` is replaced.
    """
    is_packed = df.select("ids").schema[0].dataType == BinaryType()
    ids = F.coalesce("ids", F.lit(b"")) if is_packed else F.col("ids")
    return with_batch_columns(
        df, partial(_make_decoder, read_ranks(ranks_path)), "decoded binary", ids
    )


def _make_encoder(
    ranks: Mapping[str, int], packed: bool, round_trip: bool
) -> SliceFunction:
    """Build an encoder that chunks at match boundaries and scans each distinct chunk only once."""
    encode_piece = PieceEncoder(ranks).encode
    chunk_texts = PreTokenizer(_NO_SPECIAL_TOKENS).chunks
    split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    decode_ids = _make_decoder(ranks) if round_trip else None

    @remembering
    def encode_chunk(chunk: str) -> bytes:
        is_word = chunk.removeprefix(" ").isalpha()
        ids = array("I")
        for piece in [chunk] if is_word else [piece for piece, _ in split(chunk)]:
            ids.fromlist(encode_piece(piece.encode().decode("latin-1")))
        return ids.tobytes()

    def encode_texts(texts: pa.StringArray) -> list[pa.Array]:
        chunks = chunk_texts(texts)
        encoded_chunks = pa.array(
            list(map(encode_chunk, to_object_array(chunks.distinct))), pa.binary()
        )
        data, offsets = raw_bytes(encoded_chunks.take(chunks.slots))
        if packed:
            ids = from_raw_bytes(data, offsets[chunks.bounds], pa.binary())
        else:
            ids = pa.ListArray.from_arrays(
                offsets[chunks.bounds] // 4, data.view("<i4")
            )
        return [ids, *decode_ids(ids)] if decode_ids else [ids]

    return encode_texts


def _make_decoder(ranks: Mapping[str, int]) -> SliceFunction:
    tokens_by_rank = {rank: token.encode("latin-1") for token, rank in ranks.items()}
    unknown_id = max(tokens_by_rank) + 1
    vocabulary = pa.array(
        list(map(tokens_by_rank.get, range(unknown_id + 1))), pa.binary()
    )

    def decode_ids(encoded: pa.Array) -> list[pa.Array]:
        if pa.types.is_nested(encoded.type):
            ids = encoded.flatten().fill_null(-1).to_numpy().astype(np.uint64)
            row_offsets = counts_to_offsets(
                pc.list_value_length(encoded).fill_null(0).to_numpy()
            )
        else:
            is_aligned = pc.binary_length(encoded).to_numpy() % 4 == 0
            data, row_offsets = raw_bytes(
                pc.if_else(is_aligned, encoded, unknown_id.to_bytes(4, "little"))
            )
            ids = np.frombuffer(data, "<u4")
            row_offsets = row_offsets // 4
        tokens = vocabulary.take(np.minimum(ids, unknown_id))
        data, offsets = raw_bytes(tokens)
        is_known = (
            np.diff(counts_to_offsets(to_object_array(tokens.is_null()))[row_offsets])
            == 0
        )
        return [
            pc.if_else(
                is_known, from_raw_bytes(data, offsets[row_offsets], pa.binary()), None
            )
        ]

    return decode_ids
