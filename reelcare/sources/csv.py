"""Read and write CSV files with headers, preserving all characters and row order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from reelcare.functions.rules import any_true, first_match
from reelcare.functions.sql import quoted
from reelcare.operators.mapping import compute_once
from reelcare.sources import files
from reelcare.sources.csv_records import (
    DEFAULT_DIALECT,
    UTF_8,
    CsvRecords,
    Dialect,
    read_records,
)
from reelcare.sources.schemas import to_ddl, match_columns

# Whole-field values that represent null in spreadsheet and DataFrame exports.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# In order: field count matches the header, too few fields, too many fields, a value that cannot be
# cast to its type, invalid bytes for the encoding, or a line inside an unclosed quote.
# Only the first two produce a usable row.
RECORD_STATUSES = ("ok", "short", "surplus", "unfit", "undecodable", "unclosed")
OK, SHORT, SURPLUS, UNFIT, UNDECODABLE, UNCLOSED = RECORD_STATUSES

# Quotes are escaped by doubling; backslashes are literal. Spark's defaults would also trim spaces.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_OPTIONS = {
    **_QUOTE_OPTIONS,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
# Spark's part file names gain a digit after part-99999, so sort by name length first.
_PART_ORDER = "struct(length(_metadata.file_name), _metadata.file_name, monotonically_increasing_id())"
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
# Spark's CSV parser treats the noncharacter U+FFFF as a line ending, so escape it before parsing.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))


def csv_writer(df: DataFrame, index: str | None = None) -> DataFrameWriter:
    """Return a writer that emits one CSV file with a header per partition, named in partition order.

    The ``index`` column, if any, is written first with an empty header. Nulls and empty strings are
    both written as empty fields.
    """
    if index:
        data_columns = [quoted(name) for name in df.columns if name != index]
        df = df.select(F.col(index).alias(""), *data_columns)
    return df.write.format("csv").options(**_CSV_OPTIONS, emptyValue="")


def write_csv(df: DataFrame, path: str, index: str | None = None) -> None:
    """Overwrite a directory with the output of ``csv_writer``."""
    files.publish(df.sparkSession, path, csv_writer(df, index).save)


def read_csv_output(
    spark: SparkSession, path: str, schema: Mapping[str, str], order: str
) -> DataFrame:
    """Read all columns written by ``write_csv``, adding a row sort key named by ``order``.

    Each file was written by a single task and needs no splitting, so Spark's built-in reader works
    without a pre-scan. Only empty strings are read as null. An index column is named ''.
    """
    spark_schema = StructType(
        [StructField(name, DataType.fromDDL(dtype)) for name, dtype in schema.items()]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", multiLine=True
    )
    return reader.csv(path, spark_schema).withColumn(order, F.expr(_PART_ORDER))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    *,
    missing: Sequence[str] = MISSING_MARKERS,
    order: str | None = None,
    strict: bool = True,
    encoding: str = UTF_8,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read CSV files with headers into typed columns. Even a single file is read in parallel.

    A field count that differs from the header, or an invalid encoding, raises an error identifying
    the record. To quarantine such records instead, use ``validate_records``.

    :param schema: the columns to read and their types. Columns are matched by name, and the read
        fails if one is missing from the header. ``None`` reads all columns and infers their types
        in an extra pass. Columns with an empty or repeated name are named ``_c<position>``.
    :param missing: whole-field values to read as null, quoted or not.
    :param order: name of an extra column holding the zero-based row number in file order.
    :param strict: fail on values that cannot be cast to their type instead of reading them as null.
    :param encoding: 'utf-8', 'iso-8859-1' or 'windows-1252'.
    :param dialect: the delimiter, line terminator and limit on quoted field length.
    """
    records = read_records(spark, path, encoding, dialect)
    return parse_records(records, schema, missing=missing, order=order, strict=strict)


def parse_records(
    records: CsvRecords,
    schema: Mapping[str, str] | None = None,
    *,
    missing: Sequence[str] = MISSING_MARKERS,
    order: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Parse raw CSV records into typed columns. See ``read_csv`` for behavior and options."""
    expected_text = F.lit(f" fields instead of {len(records.header)}: ")
    count_error = _error_message(
        F.lit("has "), F.size(split_raw_fields(records.dialect)), expected_text, "raw"
    )
    fields = F.col("fields")
    encoding_error = _error_message(
        F.lit(f"is not {UTF_8}: "), F.make_valid_utf8("raw")
    )
    checked_fields = (
        F.when(~F.is_valid_utf8("raw"), F.raise_error(encoding_error))
        .when(fields["corrupt"].isNotNull(), F.raise_error(count_error))
        .otherwise(fields)
    )
    # Evaluate the check in a generator so it runs before any filter that could drop the record.
    df = compute_once(_with_fields(records), checked=checked_fields)
    df = df.withColumn("fields", F.col("checked"))
    text_columns = {
        name: _text(pos, missing)
        for name, pos in _resolve_column_positions(records, schema).items()
    }
    if not schema:
        schema = _infer_types(
            df.select(*(t.alias(n) for n, t in text_columns.items())),
            list(text_columns),
        )

    def cast_column(name: str, dtype: str) -> Column:
        text = text_columns[name]
        converted = _cast_text(text_columns[name], dtype)
        if dtype == "string" or not strict:
            return converted
        cast_error = _error_message(
            F.lit(f"is unfit: column {name} needs {dtype} values but holds: "), text
        )
        return F.coalesce(
            converted, F.when(text.isNotNull(), F.raise_error(cast_error))
        )

    order_columns = [F.col("record_no").alias(order)] if order else []
    return df.select(
        *(cast_column(*column).alias(column[0]) for column in schema.items()),
        *order_columns,
    )


def validate_records(
    records: CsvRecords,
    schema: Mapping[str, str],
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Return every record with its ``field_count``, ``verdict`` and typed ``values``.

    ``verdict`` is one of ``RECORD_STATUSES``. Short records are padded with nulls. Records with
    surplus fields keep only the file's first column, since any other field may have shifted.
    Undecodable records have U+FFFD in their values and the original bytes in ``raw``. Lines inside
    an unclosed quote have no field count or values. Malformed records never fail the read.
    """
    num_columns = len(records.header)
    field_count = F.col("field_count")
    is_corrupt = F.isnotnull("fields.corrupt")
    positions = _resolve_column_positions(records, schema)
    count_expr = F.when(
        is_corrupt, F.size(split_raw_fields(records.dialect))
    ).otherwise(num_columns)
    text_columns = (
        _text(pos, missing).alias(f"text{pos}") for pos in positions.values()
    )
    df = _with_fields(records).select(
        "*", count_expr.alias("field_count"), *text_columns
    )

    values = {}
    error_conditions = [is_corrupt & (field_count == num_columns)]
    for name, pos in positions.items():
        text = F.col(f"text{pos}")
        is_aligned = field_count.between(pos + 1, num_columns) if pos else F.lit(True)
        values[f"value{pos}"] = F.when(is_aligned, _cast_text(text, schema[name]))
        if schema[name] != "string":
            error_conditions.append(
                is_aligned & text.isNotNull() & F.isnull(f"value{pos}")
            )
    status_rules = [
        (~F.is_valid_utf8("raw"), UNDECODABLE),
        (field_count > num_columns, SURPLUS),
        (any_true(error_conditions), UNFIT),
        (field_count < num_columns, SHORT),
    ]
    validated_df = df.withColumns(values).select(
        *records.rows.columns,
        field_count,
        first_match(status_rules, OK).alias("verdict"),
        F.struct(
            *(F.col(temp_name).alias(name) for temp_name, name in zip(values, schema))
        ).alias("values"),
    )
    if records.unclosed is None:
        return validated_df
    unclosed_df = records.unclosed.withColumn("verdict", F.lit(UNCLOSED))
    return validated_df.unionByName(unclosed_df, allowMissingColumns=True)


def split_raw_fields(dialect: Dialect) -> Column:
    """Split ``raw`` into an array of all its fields, verbatim and including their quotes."""
    delimiter = dialect.delimiter
    field_pattern = f"((?:{_QUOTED_FIELD_PATTERN})?+[^{delimiter}]*+)[{delimiter}]"
    return F.regexp_extract_all(
        F.concat("raw", F.lit(delimiter)), F.lit(field_pattern), 1
    )


def _with_fields(records: CsvRecords) -> DataFrame:
    """Add a ``fields`` struct of strings, with ``corrupt`` set if the field count is wrong."""
    raw = F.col("raw")
    names = [*(f"f{pos}" for pos in range(len(records.header))), "corrupt"]
    options = {
        **_QUOTE_OPTIONS,
        "sep": records.dialect.delimiter,
        "columnNameOfCorruptRecord": "corrupt",
    }

    def parse(text: Column) -> Column:
        return F.from_csv(text, to_ddl(dict.fromkeys(names, "string")), options)

    def replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
        )

    def unescape(fields: Column) -> Column:
        replacements = [(escaped, original) for original, escaped in reversed(_ESCAPES)]
        return F.struct(
            *(replace_all(fields[name], replacements).alias(name) for name in names)
        )

    unescaped_fields = F.transform(
        F.array(parse(replace_all(raw, _ESCAPES))), unescape
    )[0]
    fields = F.when(raw.contains("\uffff"), unescaped_fields).otherwise(parse(raw))
    return compute_once(records.rows, fields=fields)


def _resolve_column_positions(
    records: CsvRecords, schema: Mapping[str, str] | None
) -> dict[str, int]:
    header = records.header
    names = [
        n if n and header.index(n) == pos else f"_c{pos}"
        for pos, n in enumerate(header)
    ]
    column_mapping = match_columns(records.path, names, schema or names)
    return {name: names.index(source) for name, source in column_mapping.items()}


def _text(position: int, missing: Sequence[str]) -> Column:
    text = F.coalesce(f"fields.f{position}", F.lit(""))
    return F.when(
        ~F.array_contains(F.lit(list(missing)).cast("array<string>"), text), text
    )


def _error_message(*parts: Column | str) -> Column:
    location = F.format_string("record %d of %s ", "record_no", "file")
    return F.left(F.concat_ws("", location, *parts), F.lit(1000))


def _cast_text(text: Column, dtype: str) -> Column:
    value = text.try_cast(dtype)
    if dtype in ("int", "bigint"):
        # DataFrame exports write integers as floats (12.0) when the column contains nulls.
        value = F.coalesce(
            value, F.regexp_replace(text, r"\.0*\s*\z", "").try_cast(dtype)
        )
    return value


def _infer_types(text_df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type for each column. Codes with leading zeros remain strings."""
    types_by_rank = ("bigint", "double", "string")

    def get_type_rank(value: Column) -> Column:
        return (
            F.when(value.rlike(r"^0\d"), 2)
            .when(value.try_cast("bigint").isNotNull(), 0)
            .when(value.rlike(r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\z"), 1)
            .when(value.isNotNull(), 2)
        )

    max_ranks = text_df.agg(
        *(F.max(get_type_rank(F.col(quoted(name)))) for name in names)
    ).first()
    return {
        name: types_by_rank[2 if rank is None else rank]
        for name, rank in zip(names, max_ranks)
    }
