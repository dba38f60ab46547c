"""Read CSV records in parallel, including records with line breaks in quoted fields.

Spark splits a text file at line boundaries, but whether a split starts inside quotes depends on all
preceding text. Each split is therefore first scanned under both initial states. A prefix scan over
these small summaries then gives each split its actual state and first record number. The splits are
then read in parallel, and only records that cross a split boundary are shuffled.

In a well-formed file, the state is the parity of the quote count. A quote inside an unquoted field
is literal text, though, so each line is matched against the grammar instead of counting quotes.
"""

from __future__ import annotations

import codecs
import csv
import re
import sys
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelcare.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Encodings in which delimiters, quotes and line terminators are single bytes.
UTF_8, LATIN_1, WINDOWS_1252 = ENCODINGS = ("utf-8", "iso-8859-1", "windows-1252")
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "bar": "|"}
LINE_ENDS = {"lf": "\n", "cr": "\r"}

# A longer first line means the file uses a different line terminator or is not CSV.
_MAX_HEADER_BYTES = 1 << 20
# Windows-1252 is Latin-1 with printable characters in place of most control codes from 128 on.
_WINDOWS_CHARACTERS = {
    chr(code): bytes([code]).decode(WINDOWS_1252, "ignore") or chr(code)
    for code in range(128, 160)
}

_RECORD_SCHEMA = "file string, record_no long, raw binary"
_SPLIT_SCAN_TYPE = pa.struct(
    dict(inside=pa.bool_(), overlong=pa.list_(pa.list_(pa.int64())))
    | dict.fromkeys(
        ["records", "body_start", "body_stop", "head_bytes", "open_bytes"], pa.int64()
    )
)
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    dict(file=pa.string(), header=pa.binary(), courses=pa.list_(_SPLIT_SCAN_TYPE))
    | dict.fromkeys(["start", "first", "stop"], pa.int64())
)


class MalformedCsvError(ValueError):
    """Raised when the input cannot be parsed into records with a single header."""


@dataclass(frozen=True)
class Dialect:
    """CSV format options for splitting text into records and fields.

    :ivar delimiter: one of the ``DELIMITERS``.
    :ivar line_end: the line terminator, either LF (which also covers CRLF) or CR.
    :ivar longest_record: maximum size of a multiline record in bytes, including line terminators.
        A longer record is treated as a stray quote that a later quote happens to close.
    """

    delimiter: str = ","
    line_end: str = "\n"
    longest_record: int = 64 << 20

    def __post_init__(self) -> None:
        for name, allowed in (("delimiter", DELIMITERS), ("line_end", LINE_ENDS)):
            if getattr(self, name) not in allowed.values():
                raise ValueError(f"the {name} must be one of {list(allowed.values())}")

    def moves(self, lines: pa.Array) -> list[np.ndarray]:
        """Return two masks of lines that end in quotes: when starting outside, and inside."""
        sep = re.escape(self.delimiter)
        in_quotes = '(?:[^"]|"")*'
        unquoted = f'(?:[^"{sep}][^{sep}]*)?'
        open_quote = f'(?:(?:"{in_quotes}")?{unquoted}{sep})*"{in_quotes}'
        patterns = (
            rf"\A{open_quote}\z",
            rf'\A{in_quotes}(?:"{unquoted}{sep}{open_quote})?\z',
        )
        matches = (pc.match_substring_regex(lines, pattern) for pattern in patterns)
        return [match.to_numpy(zero_copy_only=False) for match in matches]


DEFAULT_DIALECT = Dialect()


class CsvRecords(NamedTuple):
    """A CSV source's path, header and records, with columns ``file``, ``record_no`` and ``raw``.

    ``unclosed`` has the same schema and holds the lines of records whose quote is still open at the
    end of the file or at the record size limit.
    """

    path: str
    header: list[str]
    rows: DataFrame
    dialect: Dialect
    unclosed: DataFrame | None = None


@dataclass
class _SplitScan:
    """Scan state of a split for one assumed initial quote state.

    Lines from ``body_start`` up to ``body_stop`` hold complete records; both are -1 until a record
    ends. ``head_bytes`` and ``open_bytes`` count the bytes before and after that body. ``records``
    counts records that start in the split, and ``inside`` is the current quote state. ``overlong``
    lists the body's oversized records as [start line, exclusive stop line, preceding record count].
    """

    inside: bool
    body_start: int
    body_stop: int
    records: int = 0
    head_bytes: int = 0
    open_bytes: int = 0
    overlong: list[list[int]] = field(default_factory=list)

    def advance(
        self, chunk: pa.RecordBatch, transitions: list[np.ndarray], max_bytes: int
    ) -> None:
        """Update the scan state with the split's next chunk of lines."""
        is_start, in_quotes = _track_quote_state(
            chunk["value"], transitions, self.inside
        )
        counts = self.records + np.cumsum(is_start)
        offsets = self.open_bytes + np.cumsum(
            pc.binary_length(chunk["value"]).to_numpy() + 1
        )
        self.inside, self.records, self.open_bytes = (
            a[-1].item() for a in (in_quotes, counts, offsets)
        )
        if in_quotes.all():
            return
        stops = chunk["line"].to_numpy()[~in_quotes] + 1
        sizes = np.diff(offsets[~in_quotes], prepend=0)
        starts = np.concatenate([[self.body_stop], stops[:-1]])
        if self.body_start < 0:
            self.body_start, self.head_bytes = int(stops[0]), int(sizes[0])
        is_overlong = (sizes > max_bytes) & (starts >= 0) & (stops - starts > 1)
        self.overlong += np.stack([starts, stops, counts[~in_quotes] - 1], 1)[
            is_overlong
        ].tolist()
        self.body_stop, self.open_bytes = int(stops[-1]), self.open_bytes - int(
            sizes.sum()
        )


class _LineRanges:
    """Line ranges of all splits, grouped by the kind of record they contain.

    ``bodies`` hold complete records, ``crossings`` fragments of cross-split records, and ``tails``
    fragments of records with an unclosed quote. Each range is a tuple of (start line, exclusive
    stop line, first record number).
    """

    def __init__(self, splits: list[Row], max_bytes: int, keep_unclosed: bool) -> None:
        self.bodies = []
        self.crossings = []
        self.tails = []
        self._number = 0
        self._longest = max_bytes
        self._keep_unclosed = keep_unclosed
        for file, file_splits in groupby(splits, itemgetter("file")):
            self._add_file(file, file_splits)

    def _add_file(self, file: str, splits: Iterator[Row]) -> None:
        pending_ranges, pending_bytes = [], 0
        for split in splits:
            scan = split.courses[bool(pending_ranges)]
            if scan.body_start < 0:
                pending_ranges.append((split.first, split.stop))
                pending_bytes += scan.open_bytes
                continue
            if pending_ranges:
                pending_ranges.append((split.first, scan.body_start))
                self._add_crossing(
                    file, pending_ranges, pending_bytes + scan.head_bytes
                )
            body_start, counted = scan.body_start, 0
            for start, stop, records_before in scan.overlong:
                self._add_body(body_start, start, records_before - counted)
                self._add_overlong(file, [(start, stop)])
                body_start, counted = stop, records_before + 1
            self._add_body(
                body_start, scan.body_stop, scan.records - scan.inside - counted
            )
            pending_ranges = [(scan.body_stop, split.stop)] if scan.inside else []
            pending_bytes = scan.open_bytes
        if pending_ranges:
            self._add_tails(file, pending_ranges, "never closes its quote")

    def _add_body(self, start: int, stop: int, record_count: int) -> None:
        self.bodies.append((start, stop, self._number))
        self._number += record_count

    def _add_crossing(self, file: str, ranges: list[tuple], record_bytes: int) -> None:
        if record_bytes > self._longest:
            self._add_overlong(file, ranges)
        else:
            self.crossings += [(*line_range, self._number) for line_range in ranges]
            self._number += 1

    def _add_overlong(self, file: str, ranges: list[tuple]) -> None:
        self._add_tails(
            file, ranges, f"does not close its quote within {self._longest} bytes"
        )

    def _add_tails(self, file: str, ranges: list[tuple], reason: str) -> None:
        if not self._keep_unclosed:
            raise MalformedCsvError(f"record {self._number} of {file} {reason}")
        for start, stop in ranges:
            self.tails.append((start, stop, self._number))
            self._number += stop - start


def read_records(
    spark: SparkSession,
    path: str,
    encoding: str = UTF_8,
    dialect: Dialect = DEFAULT_DIALECT,
    keep_unclosed: bool = False,
) -> CsvRecords:
    """Read records from a CSV file with a header, or a directory of files with the same header.

    ``record_no`` is zero-based and contiguous, ordered by file name and then position in the file,
    regardless of splits. Empty lines are skipped. Each file's line ending is inferred from its
    header. The call eagerly scans the files once, or twice if a record crosses a split boundary.

    A quote that is still open at the end of its file, or after the dialect's ``longest_record``,
    raises an error unless ``keep_unclosed`` is set. Such a record can span any portion of the file,
    so its lines are never concatenated; each gets its own record number.
    """
    if encoding not in ENCODINGS:
        raise ValueError(
            f"the encoding must be one of {', '.join(ENCODINGS)}, not {encoding}"
        )
    lines = _read_lines_with_fixed_splits(spark, path, dialect.line_end)
    splits = lines.mapInArrow(
        partial(_scan_splits, dialect), from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
    ).collect()
    splits.sort(key=_file_sort_key)
    header = _common_header(path, splits, encoding, dialect)
    ranges = _LineRanges(splits, dialect.longest_record, keep_unclosed)
    all_single_line = all(
        split.courses[0].records == split.stop - split.first for split in splits
    )
    if all_single_line and not (ranges.crossings or ranges.tails):
        records = _read_single_line_records(lines, splits, ranges.bodies)
    else:
        assemble = partial(_assemble_records, np.array(sorted(ranges.bodies)), dialect)
        records = lines.mapInArrow(assemble, _RECORD_SCHEMA)
    if ranges.crossings:
        records = records.union(
            materialize(_assemble_cross_split_records(lines, ranges.crossings, dialect))
        )
    decoded = _decode_bytes(F.col("raw"), encoding)
    records = _strip_carriage_returns(records, splits).withColumn("raw", decoded)
    if not ranges.tails:
        return CsvRecords(path, header, records, dialect)
    unclosed = lines.mapInArrow(
        partial(_emit_unclosed_lines, np.array(sorted(ranges.tails))), _RECORD_SCHEMA
    )
    return CsvRecords(
        path, header, records, dialect, unclosed.withColumn("raw", decoded)
    )


def _decode_bytes(raw: Column, encoding: str) -> Column:
    if encoding == UTF_8:
        # Casting preserves invalid UTF-8 bytes, so affected records can be detected and saved.
        return raw.cast("string")
    text = F.decode(raw, LATIN_1)
    if encoding == LATIN_1:
        return text
    return F.translate(
        text, "".join(_WINDOWS_CHARACTERS), "".join(_WINDOWS_CHARACTERS.values())
    )


def _strip_carriage_returns(records: DataFrame, splits: list[Row]) -> DataFrame:
    """Strip the trailing carriage return from records in files whose header ends with one."""
    crlf_by_file = {
        split.file: split.header.endswith(b"\r") for split in splits if not split.start
    }
    if not (
        crlf_files := [file for file, uses_crlf in crlf_by_file.items() if uses_crlf]
    ):
        return records
    is_crlf_file = (
        F.lit(True) if all(crlf_by_file.values()) else F.col("file").isin(crlf_files)
    )
    trim_length = (is_crlf_file & F.expr("substr(raw, -1) = X'0D'")).cast("int")
    return records.withColumn(
        "raw", F.substr("raw", F.lit(1), F.length("raw") - trim_length)
    )


def _read_lines_with_fixed_splits(
    spark: SparkSession, path: str, line_end: str
) -> DataFrame:
    """Read each line with its split and a line ID that is consecutive within the split.

    Spark recomputes split sizes for each action based on the cores available at the time. A round
    trip through the scan's RDD, inside the JVM, pins the splits for all passes.
    """
    lines = spark.read.text(path, lineSep=line_end).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS line",
        "binary(value) AS value",
    )
    pinned_jdf = spark._jsparkSession.createDataFrame(
        lines._jdf.rdd(), lines._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def _file_sort_key(split: Row) -> tuple:
    """Order splits by file and offset. Part files gain a digit after 99999, so shorter go first."""
    directory, _, name = split.file.rpartition("/")
    return directory, len(name) if name.startswith("part-") else 0, name, split.start


def _common_header(
    path: str, splits: list[Row], encoding: str, dialect: Dialect
) -> list[str]:
    lines = {bytes(split.header): split.file for split in splits if not split.start}
    headers = {
        _parse_header(line, file, encoding, dialect): file
        for line, file in lines.items()
    }
    if len(headers) > 1:
        first, second, *_ = headers.values()
        raise MalformedCsvError(
            f"in {second} the header does not conform to that of {first}"
        )
    if not any(headers):
        raise MalformedCsvError(f"{path} has no header line")
    return list(*headers)


def _parse_header(
    line: bytes, file: str, encoding: str, dialect: Dialect
) -> tuple[str, ...]:
    line = line.removeprefix(codecs.BOM_UTF8)
    if len(line) > _MAX_HEADER_BYTES or dialect.moves(pa.array([line]))[0][0]:
        raise MalformedCsvError(f"the header of {file} does not end on its first line")
    try:
        return tuple(
            next(csv.reader([line.decode(encoding)], delimiter=dialect.delimiter))
        )
    except UnicodeDecodeError:
        raise MalformedCsvError(f"the header of {file} is not {encoding}") from None
    except csv.Error:
        raise MalformedCsvError(
            f"the lines of {file} do not end in line feeds"
        ) from None


def _read_single_line_records(
    lines: DataFrame, splits: list[Row], bodies: list[tuple]
) -> DataFrame:
    """Number single-line records directly, avoiding line concatenation and Python workers."""
    first_lines, _, record_nos = zip(*bodies)
    split_keys = {name: [split[name] for split in splits] for name in ("file", "start")}
    splits_df = lines.sparkSession.createDataFrame(
        pa.table({**split_keys, "first": first_lines, "n": record_nos})
    )
    split = F.xxhash64("file", "start").alias("split")
    # Safe to broadcast: three numbers per split is less than Spark holds to plan the scan.
    offsets_df = F.broadcast(splits_df.select(split, "first", "n"))
    joined_df = (
        lines.select("*", split).join(offsets_df, "split").where("line >= first")
    )
    return joined_df.selectExpr("file", "n + line - first AS record_no", "value AS raw")


def _assemble_cross_split_records(
    lines: DataFrame, cross_split_ranges: list[tuple], dialect: Dialect
) -> DataFrame:
    ranges = np.array(sorted(cross_split_ranges))

    def select_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for idx, chunk in _slice_batches_by_range(ranges, batches):
            yield chunk.append_column(
                "record_no", pa.array(np.full(len(chunk), ranges[idx, 2]))
            )

    fragments = lines.mapInArrow(
        select_fragments, f"{lines.schema.toNullable().toDDL()}, record_no long"
    )
    sorted_lines = F.expr(
        "sort_array(collect_list(struct(line, string(value) AS text))).text"
    )
    raw = F.array_join(sorted_lines, dialect.line_end).cast("binary")
    return fragments.groupBy("file", "record_no").agg(raw.alias("raw"))


def _track_quote_state(
    values: pa.Array, transitions: list[np.ndarray], in_quotes: bool
) -> tuple[np.ndarray, ...]:
    """Return masks of the lines that start a record and the lines that end inside quotes."""
    from_outside, from_inside = (
        np.concatenate([[in_quotes], mask]) for mask in transitions
    )
    # Each line preserves the state, toggles it, or resets it regardless of the previous state.
    toggles = np.cumsum(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.arange(len(toggles)) * (from_outside == from_inside)
    )
    states = from_outside[last_reset] ^ ((toggles - toggles[last_reset]) % 2 == 1)
    is_empty = pc.is_in(values, pa.array([b"", b"\r"])).to_numpy(zero_copy_only=False)
    return ~states[:-1] & ~is_empty, states[1:]


def _scan_splits(
    dialect: Dialect, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per split with its data line range and a scan for each initial quote state."""
    for (file, start), chunks in groupby(
        _slice_batches_by_split(batches), itemgetter(0)
    ):
        summary = None
        for _, chunk in chunks:
            if not summary:
                first = chunk["line"][0].as_py() + (start == 0)
                header = (
                    b"" if start else chunk["value"][0].as_py()[: 2 * _MAX_HEADER_BYTES]
                )
                summary = dict(
                    file=file, start=start, first=first, stop=first, header=header
                )
                scans = _SplitScan(False, first, first), _SplitScan(True, -1, -1)
                chunk = chunk.slice(start == 0)
            summary["stop"] += len(chunk)
            transitions = dialect.moves(chunk["value"])
            for scan in scans if len(chunk) else ():
                scan.advance(chunk, transitions, dialect.longest_record)
        summary["courses"] = list(map(asdict, scans))
        yield pa.RecordBatch.from_pylist([summary], _SPLIT_SUMMARY_SCHEMA)


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        ends = (
            pc.run_end_encode(batch[name]).run_ends.to_numpy()
            for name in ("file", "start")
        )
        for start, stop in pairwise([0, *np.union1d(*ends).tolist()]):
            chunk = batch.slice(start, stop - start)
            yield (chunk["file"][0].as_py(), chunk["start"][0].as_py()), chunk


def _slice_batches_by_range(
    ranges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (range index, batch slice) pairs for the lines within the sorted ranges."""
    starts, stops = np.ascontiguousarray(ranges.T[:2])
    for batch in filter(len, batches):
        batch_start = batch["line"][0].as_py()
        batch_stop = batch_start + len(batch)
        for idx in range(
            stops.searchsorted(batch_start, "right"), starts.searchsorted(batch_stop)
        ):
            if len(
                chunk := batch[
                    max(starts[idx] - batch_start, 0) : stops[idx] - batch_start
                ]
            ):
                yield idx, chunk


def _emit_unclosed_lines(
    tails: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for idx, chunk in _slice_batches_by_range(tails, batches):
        record_nos = chunk["line"].to_numpy() - tails[idx, 0] + tails[idx, 2]
        yield pa.record_batch(
            [chunk["file"], record_nos, chunk["value"]], ["file", "record_no", "raw"]
        )


def _assemble_records(
    bodies: np.ndarray, dialect: Dialect, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for idx, chunks in groupby(_slice_batches_by_range(bodies, batches), itemgetter(0)):
        record_no, pending = bodies[idx, 2], []
        for _, chunk in chunks:
            values = chunk["value"]
            _, in_quotes = _track_quote_state(
                values, dialect.moves(values), bool(pending)
            )
            ends = np.flatnonzero(~in_quotes) + 1
            if not len(ends):
                pending.append(values)
                continue
            offsets = np.concatenate([[0], ends + sum(map(len, pending))])
            record_lines = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays([*pending, values])
            )
            pending = [values[ends[-1] :]] if in_quotes[-1] else []
            raw = pc.binary_join(
                record_lines, pa.scalar(dialect.line_end.encode(), values.type)
            )
            raw = raw.filter(pc.invert(pc.is_in(raw, pa.array([b"", b"\r"]))))
            columns = [chunk["file"][: len(raw)], record_no + np.arange(len(raw)), raw]
            record_no += len(raw)
            yield pa.record_batch(columns, ["file", "record_no", "raw"])
