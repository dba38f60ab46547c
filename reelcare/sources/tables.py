"""Read the declared input tables, and replace output tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from collections.abc import Sequence
from functools import lru_cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelcare.functions.sql import quoted
from reelcare.sources import files
from reelcare.sources.csv import parse_records
from reelcare.sources.csv_records import CsvRecords, read_records
from reelcare.sources.partitions import MONTH_COLUMNS
from reelcare.sources.releases import Published, define_view
from reelcare.sources.schemas import SCHEMAS, to_ddl, match_columns
from reelcare.workspace import materialize

ROW_NUMBER = "row_no"

# Published job outputs to fall back on when a folder lacks the input table.
_FALLBACK_TABLES = {"claims": "accepted_claims"}

# The typical row group size. A smaller file is not split across tasks.
_BYTES_PER_SPLIT = 128 << 20
# Parsing less compressed text than this is faster than launching another task.
_MIN_BYTES_PER_TASK = 128 << 10
# Smaller CSV inputs are materialized, so that Spark knows their size and can broadcast them.
_SMALL_CSV_BYTES = 32 << 20


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    *,
    spread: bool = False,
    months: bool = False,
) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``, with its declared schema.

    Either may be a single file or a folder; ``data_dir`` may also be 'catalog:<database>'.
    ``columns`` limits the columns that are required and read. ``spread`` is for callers that parse
    long text: it repartitions by the first column if the scan has too few files to use all cores.
    ``months`` includes any ``MONTH_COLUMNS`` in the source, to enable partition pruning. A CSV
    record with the wrong field count or types raises an error.
    """
    schema = {column: SCHEMAS[name][column] for column in columns or SCHEMAS[name]}
    if qualified_name := _catalog_name(data_dir, name):
        df = spark.table(qualified_name)
        schema |= _month_columns(df.dtypes) if months else {}
        return _cast_catalog_table(qualified_name, df, schema)
    path = resolve_table_path(spark, data_dir, name)
    stats = files.get_path_stats(spark, path)
    if path.endswith(".csv"):
        df = _read_csv_table(spark, path, schema)
    else:
        schema |= _month_columns(_stored_columns(spark, path, stats)) if months else {}
        df = read_parquet_table(spark, path, schema, stats, spark.read)
    return repartition_small_scan(df, stats) if spread else df


def repartition_small_scan(df: DataFrame, extent: files.PathStats) -> DataFrame:
    """Repartition a scan by its first column if it has too few input splits to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(cores, math.ceil(extent.size / _MIN_BYTES_PER_TASK))
    scan_partitions = max(extent.files, extent.size // _BYTES_PER_SPLIT)
    return (
        df.repartition(target_partitions, df[0])
        if scan_partitions < target_partitions
        else df
    )


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table's file or folder, falling back to a published output."""
    folder = data_dir.rstrip("/")
    for suffix in ("parquet", "csv"):
        if files.exists(spark, path := f"{folder}/{name}.{suffix}"):
            return path
    published = Published(spark, folder)
    for candidate in (name, _FALLBACK_TABLES.get(name)):
        if candidate in published.tables:
            return published.path(candidate)
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def fingerprint_inputs(
    spark: SparkSession, data_dir: str, names: Sequence[str], settings: object = None
) -> str:
    """Return a short hash of the named tables' file listings and the settings.

    Catalog tables are always treated as changed.
    """
    if files.parse_database_name(data_dir):
        return files.new_version_name()
    paths = [resolve_table_path(spark, data_dir, name) for name in names]
    payload = repr(
        [settings, *((path, files.hash_file_listing(spark, path)) for path in paths)]
    )
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


def replace_table(
    df: DataFrame, location: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as a table in a folder or in 'catalog:<database>', and read it back.

    An existing table is replaced only once the new one is complete, and is kept under another
    name. In the catalog, ``name`` is a view of the latest version. Use a ``Release`` instead to
    publish multiple tables atomically.
    """
    spark = df.sparkSession
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    if qualified_name := _catalog_name(location, name):
        writer.saveAsTable(
            versioned_name := f"{qualified_name}_{files.new_version_name()}"
        )
        define_view(spark, qualified_name, f"SELECT * FROM {versioned_name}")
        return spark.table(qualified_name)
    files.publish(spark, f"{location}/{name}", writer.parquet)
    return spark.read.schema(df.schema).parquet(f"{location}/{name}")


def replace_partitions(
    df: DataFrame, folder: str, name: str, column: str, values: Sequence[dt.date | int]
) -> DataFrame:
    """Overwrite only the given partitions, each as a unit, and return the full table."""
    spark, path = df.sparkSession, f"{folder}/{name}"
    fs, staging_dir = files.resolve_path(
        spark, f"{path}/.draft-{files.new_version_name()}"
    )

    def move_partition(partition: str, temp_path: str) -> None:
        source, (_, target) = staging_dir.suffix(f"/{partition}"), files.resolve_path(
            spark, temp_path
        )
        if fs.exists(source) and not fs.rename(source, target):
            raise OSError(f"{partition} of {path} could not be moved into place")

    try:
        replacement_df = df.filter(df[column].isin(list(values)))
        replacement_df.write.partitionBy(column).parquet(staging_dir.toString())
        for partition in (f"{column}={value}" for value in values):
            files.publish(
                spark, f"{path}/{partition}", partial(move_partition, partition)
            )
    finally:
        fs.delete(staging_dir, True)
    return spark.read.schema(df.schema).parquet(path)


def read_parquet_table(
    spark: SparkSession,
    path: str,
    schema: dict[str, str],
    extent: files.PathStats,
    reader: DataFrameReader | DataStreamReader,
) -> DataFrame:
    """Read Parquet columns by their source names, and rename them to match the declared schema.

    Spark would otherwise read a missing or differently named column as null.
    """
    column_map = match_columns(
        path, list(dict(_stored_columns(spark, path, extent)) or schema), schema
    )
    read_schema = to_ddl(
        {column_map[column]: dtype for column, dtype in schema.items()}
    )
    df = reader.schema(read_schema).parquet(path)
    if df.columns == list(schema):
        return df
    return df.withColumnsRenamed({old: new for new, old in column_map.items()}).select(
        *schema
    )


def _catalog_name(location: str, name: str) -> str | None:
    database = files.parse_database_name(location)
    return database and f"{database}.{name}"


def _month_columns(dtypes: Sequence[tuple[str, str]]) -> dict[str, str]:
    return {name: "date" for name in MONTH_COLUMNS.values() if (name, "date") in dtypes}


def _cast_catalog_table(name: str, df: DataFrame, schema: dict[str, str]) -> DataFrame:
    column_map = match_columns(name, df.columns, schema)
    return df.selectExpr(
        *(
            f"CAST({quoted(column_map[column])} AS {dtype}) AS {column}"
            for column, dtype in schema.items()
        )
    )


@lru_cache(maxsize=64)
def _stored_columns(
    spark: SparkSession, path: str, extent: files.PathStats
) -> tuple[tuple, ...]:
    """Return a Parquet table's column names and types, or an empty tuple if it has no files yet.

    ``extent`` is part of the cache key, so that rewriting the table invalidates the cached result.
    """
    try:
        return tuple(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return ()
        raise


@lru_cache(maxsize=64)
def _csv_records(spark: SparkSession, path: str, listing: str) -> CsvRecords:
    """Read CSV records, cached so that files are inspected once until their ``listing`` changes."""
    records = read_records(spark, path)
    is_small = files.get_path_stats(spark, path).size < _SMALL_CSV_BYTES
    return records._replace(rows=materialize(records.rows)) if is_small else records


def _read_csv_table(
    spark: SparkSession, path: str, schema: dict[str, str]
) -> DataFrame:
    """Read a CSV table, deriving row numbers from record order if that column is missing."""
    records = _csv_records(spark, path, files.hash_file_listing(spark, path))
    if ROW_NUMBER not in schema or ROW_NUMBER in records.header:
        return parse_records(records, schema)
    read_schema = {
        column: dtype for column, dtype in schema.items() if column != ROW_NUMBER
    }
    return parse_records(records, read_schema, order=ROW_NUMBER).select(*schema)
