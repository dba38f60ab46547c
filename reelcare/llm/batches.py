"""Working on many texts at once, as Arrow and NumPy arrays inside a task.

Texts are handled in slices of about two megabytes, so a task's memory depends on the longest
single text and not on the size of its partition.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_BYTES = 2 << 20
# A task remembers this many results, each for a text of at most this length: about 100 MB.
_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHE_KEY_LENGTH = 32

SliceFunction = Callable[..., Sequence[Any]]


class TextSegments(NamedTuple):
    """The words, lines or chunks of a slice of texts, in order, with equal ones stored once."""

    distinct: pa.StringArray
    slots: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """How many parts each text has."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The text that each part belongs to."""
        return parent_indices(self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value that is given per distinct part."""
        sums = np.zeros(len(self.bounds) - 1, values.dtype)
        filled = self.counts > 0
        sums[filled] = np.add.reduceat(values[self.slots], self.bounds[:-1][filled])
        return sums


def sanitize_text(name: str = "text") -> Column:
    """A text column in which null is empty, and bytes that are no UTF-8 are U+FFFD."""
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def with_batch_columns(
    frame: DataFrame, prepare: Callable[[], SliceFunction], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name.

    ``prepare`` runs once per task. The function that it returns gets a slice of each input, the
    first of which is a text, bytes or a list, and returns one array per new column.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for batch in batches:
            for rows in iter_slices(pa.RecordBatch.from_struct_array(batch)):
                columns = list(function(*rows.columns))
                yield pa.record_batch(columns, schema=arrow_schema).to_struct_array()

    holder = unique_column_name(frame, "_computed")
    computed = frame.withColumn(holder, F.arrow_udf(compute, fields)(F.struct(*inputs)))
    return computed.withColumns(
        {name: F.col(holder)[name] for name in fields.names}
    ).drop(holder)


def unique_column_name(frame: DataFrame, name: str) -> str:
    """A name for a helper column that none of the frame's columns has."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def remembering(function: Callable[[str], Any]) -> Callable[[str], Any]:
    """Compute a function once per short text. Long ones seldom repeat, and would fill memory."""
    remembered = lru_cache(_MAX_CACHE_ENTRIES)(function)
    return lambda text: (
        remembered(text) if len(text) <= _MAX_CACHE_KEY_LENGTH else function(text)
    )


def iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows by the size of its first column."""
    first = batch.column(0)
    if pa.types.is_nested(first.type):
        sizes = 4 * pc.list_value_length(first).fill_null(0).to_numpy()
    else:
        sizes = pc.binary_length(first).to_numpy()
    if pa.types.is_large_string(first.type):
        batch = batch.set_column(0, "text", first.cast(pa.string()))
    _release_memory()
    for start, stop in runs(sizes, _SLICE_BYTES):
        yield batch.slice(start, stop - start)
    _release_memory()


def _release_memory() -> None:
    """A worker serves task after task, and each allocator would otherwise keep its own peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Start and stop of consecutive items that together exceed ``limit`` by one item at most."""
    number = (np.cumsum(sizes) - sizes) // limit
    return pairwise([*np.flatnonzero(np.diff(number, prepend=-1)).tolist(), len(sizes)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """For lists of the given lengths laid end to end, the list that each item belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """For lists of the given lengths laid end to end, where each starts and the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values laid end to end, and the bounds of each in them."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_raw_bytes(
    data: np.ndarray | bytes, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The reverse of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def to_object_array(values: pa.Array) -> np.ndarray:
    """Texts or binary values as Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def to_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts laid end to end, and how many each text has."""
    wide = str(raw_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), pc.utf8_length(texts).to_numpy()


def to_binary_keys(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    """Each row of a matrix as one value that Arrow can look up or count exactly."""
    kind = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        kind, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All runs between ASCII white space, and the bounds of each text's among them."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    bounds = counts_to_offsets(pc.list_value_length(lists).to_numpy())
    return words.filter(filled), counts_to_offsets(filled)[bounds]


def dictionary_encode_segments(
    parts: pa.StringArray, bounds: np.ndarray
) -> TextSegments:
    """Store equal parts once."""
    encoded = parts.dictionary_encode()
    return TextSegments(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_chunks(
    texts: pa.StringArray, may_cut: Callable[[np.ndarray], np.ndarray]
) -> TextSegments:
    """Cut texts into chunks without losing a byte.

    ``may_cut`` gets the bytes and says for each neighbouring pair whether a chunk ends there.
    """
    data, bounds = raw_bytes(texts)
    is_edge = np.zeros(len(data) + 1, bool)
    is_edge[1:-1] = may_cut(data)
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    return dictionary_encode_segments(
        from_raw_bytes(data, edges, pa.string()), np.searchsorted(edges, bounds)
    )
