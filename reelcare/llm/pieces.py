"""SentencePiece encoding with corpus-wide word deduplication, and decoding.

If no piece in the model crosses a word boundary, a text's token ids are the concatenation of its
words' token ids. Each distinct word is therefore tokenized once and joined back by position:

1. Documents are grouped into dictionary-encoded blocks. A block stores its distinct words, with
   their boundary markers, and a dictionary index (``slots``) for each word position.
2. The words are hash-partitioned into buckets, which co-locates equal words for tokenization. Each
   block emits a word only once regardless of its frequency, which avoids skew.
3. The token ids are joined back without shuffling the blocks, and ordered by dictionary lookup.

Words and token ids are shuffled as compressed arrays. One row per word occurrence would shuffle
many times the corpus size. Each bucket's cache is bounded: very long words, and the rarest ones if
there are too few shuffle partitions, are tokenized again for each block that contains them.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelcare.llm.batches import (
    TextSegments,
    SliceFunction,
    to_object_array,
    counts_to_offsets,
    split_chunks,
    from_raw_bytes,
    raw_bytes,
    remembering,
    iter_slices,
    sanitize_text,
    with_batch_columns,
)
from reelcare.sources.bucketed import MAX_BUCKETS
from reelcare.workspace import ScratchFolder, shuffle_partitions

_WORD_BOUNDARY_MARKER = "▁"
_BLOCK_BYTES = 40 << 20
# Appending this protobuf field to a model disables its character map, prefix and space trimming.
_DISABLE_NORMALISER_PROTO = bytes.fromhex("1a06 1200 1800 2000")

_PACKED_SCHEMA = "bucket long, sizes binary, data binary"


def encode(
    docs: DataFrame,
    model_path: str | Path,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full ``text`` with SentencePiece and return the ``keep`` columns and ``ids``.

    No BOS or EOS ids are added, and sampling is disabled. Null or empty text produces no ids. Each
    input row produces one output row, including duplicates, so empty input returns no rows. Other
    columns are ignored. If the model's pieces cross word boundaries, each text is treated as a
    single word. Each text, however long, must fit in one task.

    ``round_trip`` adds the same column as ``decode`` without a second Python worker per task.
    """
    model = Path(model_path).read_bytes()
    buckets = shuffle_partitions(docs.sparkSession)
    keep_schema = docs.select(*keep).schema.toNullable().toDDL()
    section_schema = f"rows array<struct<{keep_schema}>>, counts binary, slots binary"
    blocks = docs.select(sanitize_text(), F.struct(*keep)).mapInArrow(
        partial(_make_blocks, model, _pieces_stay_within_words(model), buckets),
        f"sections array<struct<{section_schema}>>, buckets binary, words array<struct<{_PACKED_SCHEMA}>>",
    )
    # Materialize the blocks so their ids and dictionary indices stay stable across task retries.
    blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
    # Use many partitions so that few tasks have to buffer several blocks at once.
    num_block_partitions = min(4 * buckets, MAX_BUCKETS)
    blocks = ScratchFolder(docs.sparkSession).keep_bucketed(
        blocks_with_id, "block", num_block_partitions
    )
    encoded_words = (
        blocks.select("block", F.inline("words"))
        .repartitionById(buckets, F.col("bucket").cast("int"))
        .mapInArrow(partial(_encode_words, model), f"block long, {_PACKED_SCHEMA}")
        .repartition(num_block_partitions, "block")
        .groupBy("block")
        .agg(F.expr("sort_array(collect_list(struct(bucket, sizes, data))) AS ids"))
    )
    joined = blocks.drop("words").join(encoded_words.hint("merge"), "block", "left")
    schema = f"{keep_schema}, ids array<int>"
    if not round_trip:
        return joined.mapInArrow(_assemble_token_ids, schema)

    def assemble_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = _make_decoder(model)
        for encoded in _assemble_token_ids(batches):
            yield encoded.append_column("decoded", *decoder(encoded["ids"]))

    return joined.mapInArrow(assemble_and_decode, f"{schema}, decoded string")


def decode(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode ``ids`` with SentencePiece, adding or replacing the ``decoded`` column.

    A null or empty list decodes to an empty string, and null ids are skipped.
    """
    decoder_factory = partial(_make_decoder, Path(model_path).read_bytes())
    return with_batch_columns(encoded, decoder_factory, "decoded string", F.col("ids"))


def _make_decoder(model: bytes) -> SliceFunction:
    processor = SentencePieceProcessor(model_proto=model)

    def decode_ids(ids: pa.ListScalar) -> str:
        return (
            processor.decode(ids.values.drop_null().to_numpy().tolist())
            if ids.values
            else ""
        )

    return lambda id_lists: [pa.array(map(decode_ids, id_lists), pa.string())]


def _pieces_stay_within_words(model: bytes) -> bool:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    return _WORD_BOUNDARY_MARKER in pieces and not any(
        _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER) for piece in pieces
    )


def _make_blocks(
    model: bytes, by_word: bool, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    normalize = SentencePieceProcessor(model_proto=model).normalize

    def is_word_start(data: np.ndarray) -> np.ndarray:
        is_marker = data == ord(" ")
        return is_marker[1:] & ~is_marker[:-1] & by_word

    words, rows, buffered_bytes = [], [], 0
    for docs in (docs for batch in batches for docs in iter_slices(batch)):
        # Replace the marker with a space, which takes one byte and which the model converts back.
        normalized = [
            normalize(text).replace(_WORD_BOUNDARY_MARKER, " ")
            for text in docs.column(0).to_pylist()
        ]
        words.append(split_chunks(pa.array(normalized, pa.string()), is_word_start))
        # Copy the column, because a slice would keep the whole batch in memory.
        rows.append(pa.concat_arrays([docs.column(1)]))
        buffered_bytes += docs.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield _block(words, rows, buckets)
            words, rows, buffered_bytes = [], [], 0
    if rows:
        yield _block(words, rows, buckets)


def _block(
    words: list[TextSegments], rows: list[pa.StructArray], buckets: int
) -> pa.RecordBatch:
    """Build one block row, with a section per document slice and the distinct words by bucket."""
    dictionary, index_maps = _unify_dictionaries(words)
    sections = pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(
                counts_to_offsets(list(map(len, rows))), pa.concat_arrays(rows)
            ),
            [_pack_numbers(part.counts) for part in words],
            [
                _pack_numbers(index_map[part.slots])
                for index_map, part in zip(index_maps, words)
            ],
        ],
        ["rows", "counts", "slots"],
    )
    data, offsets = map(memoryview, raw_bytes(dictionary))
    hashes = (zlib.crc32(data[start:stop]) for start, stop in pairwise(offsets))
    bucket_ids = np.fromiter(hashes, np.uint32) % buckets
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    packed = [
        (bucket, *_pack_values(dictionary.take(order[start:stop])))
        for bucket, (start, stop) in zip(
            used_buckets.tolist(), pairwise(counts_to_offsets(bucket_sizes))
        )
    ]
    packed_type = pa.struct(
        {"bucket": pa.int64(), "sizes": pa.binary(), "data": pa.binary()}
    )
    return pa.record_batch(
        {
            "sections": pa.ListArray.from_arrays([0, len(sections)], sections),
            "buckets": [_pack_numbers(bucket_ids)],
            "words": pa.array([packed], pa.list_(packed_type)),
        }
    )


def _unify_dictionaries(
    words: list[TextSegments],
) -> tuple[pa.StringArray, list[np.ndarray]]:
    """Return the merged word dictionary and each slice's mapping from local to merged indices.

    Frequent words get the lowest indices, which compress best.
    """
    merged = (
        pa.chunked_array(part.distinct for part in words)
        .dictionary_encode()
        .combine_chunks()
    )
    # The hash table was the task's largest allocation, and Arrow's pool would otherwise retain it.
    pa.default_memory_pool().release_unused()
    indices = merged.indices.to_numpy()
    frequencies = np.bincount(
        indices, np.concatenate([np.bincount(part.slots) for part in words])
    )
    frequency_order = np.argsort(-frequencies, kind="stable")
    remapped_indices = np.argsort(frequency_order).astype(np.uint32)[indices]
    end_offsets = np.cumsum([len(part.distinct) for part in words])
    return merged.dictionary.take(frequency_order), np.split(
        remapped_indices, end_offsets[:-1]
    )


def _encode_words(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model + _DISABLE_NORMALISER_PROTO)

    @remembering
    def encode_word(word: str) -> bytes:
        return array("i", processor.encode(word)).tobytes()

    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            words = to_object_array(_unpack_values(row, pa.string()))
            row["sizes"], row["data"] = _pack_values(
                pa.array(list(map(encode_word, words)))
            )
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        ids_by_bucket = [
            _unpack_values(row, pa.binary()) for row in block["ids"].as_py() or ()
        ]
        order = np.argsort(_unpack_numbers(block["buckets"].as_py()), kind="stable")
        ids_by_word = (
            pa.chunked_array(ids_by_bucket, pa.binary())
            .combine_chunks()
            .take(np.argsort(order))
        )
        del ids_by_bucket
        pa.default_memory_pool().release_unused()
        for section in block["sections"]:
            counts, indices = (
                _unpack_numbers(section[name].as_py()) for name in ("counts", "slots")
            )
            data, offsets = raw_bytes(ids_by_word.take(indices))
            ids = pa.ListArray.from_arrays(
                offsets[counts_to_offsets(counts)] // 4, data.view(np.int32)
            )
            yield pa.RecordBatch.from_struct_array(
                section["rows"].values
            ).append_column("ids", ids)


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers. Byte shuffling helps small values compress."""
    byte_planes = np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _unpack_numbers(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def _pack_values(values: pa.Array) -> tuple[bytes, bytes]:
    data, offsets = raw_bytes(values)
    return _pack_numbers(np.diff(offsets)), zstandard.compress(data)


def _unpack_values(row: dict, kind: pa.DataType) -> pa.Array:
    offsets = counts_to_offsets(_unpack_numbers(row["sizes"]))
    return from_raw_bytes(zstandard.decompress(row["data"]), offsets, kind)
