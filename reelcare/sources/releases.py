"""Publish a job's tables atomically, so that readers see either all old or all new versions.

For a folder location, each run writes immutable tables under ``releases/<version>``. It then
commits a small manifest, ``releases/<number>.json``, that maps every table to its current
version. Nothing is renamed or overwritten, so an interrupted run never affects readers.

For 'catalog:<database>', each table is exposed as a view. The views are first redefined to depend
on a shared switch view that still selects the old rows; flipping it publishes them all at once.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelcare.functions.sql import quoted
from reelcare.sources import files

RELEASES_DIR = "releases"
_RELEASE_NUMBER_WIDTH = 10


class Published:
    """The published tables of an output location. For a folder, this is a snapshot of one release.

    Tables that were replaced individually, outside any release, are also resolved. ``number``
    selects a specific release of a folder, starting from 1; the default is the latest.
    """

    def __init__(
        self, spark: SparkSession, location: str, number: int | None = None
    ) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._database = files.parse_database_name(location)
        if number is None:
            pattern = f"{self._location}/{RELEASES_DIR}/{'[0-9]' * _RELEASE_NUMBER_WIDTH}.json"
            path = None if self._database else files.last_glob_match(spark, pattern)
        elif not files.exists(spark, path := _manifest_path(self._location, number)):
            raise FileNotFoundError(f"{self._location} has no release {number}")
        manifest = json.loads(files.read_text(spark, path)) if path else {}
        self.number: int = manifest.get("number", 0)
        self.tables: dict[str, dict] = manifest.get("tables", {})

    def origin(self, name: str) -> str | None:
        """Return the provenance that the writer recorded for a released table."""
        return self.tables.get(name, {}).get("origin")

    def path(self, name: str) -> str:
        """Return the folder that contains a table's files."""
        if name in self.tables:
            return f"{self._location}/{self.tables[name]['path']}"
        if path := files.latest_complete_path(self._spark, f"{self._location}/{name}"):
            return path
        raise FileNotFoundError(
            f"{self._location}/{name} is not a completely published table"
        )

    def schema(self, name: str) -> StructType:
        """Return the schema of a released table."""
        return StructType.fromDDL(self.tables[name]["columns"])

    def read(self, name: str) -> DataFrame:
        """Read a published Parquet table."""
        if self._database:
            return self._spark.table(f"{self._database}.{name}")
        schema = self.schema(name) if name in self.tables else None
        return self._spark.read.load(self.path(name), "parquet", schema)


class Release:
    """A context manager that stages tables and publishes them atomically on a successful exit.

    Tables may be added from multiple threads. Tables from earlier releases stay current unless
    added again. ``origin`` is stored with each table, so that a rerun can tell if it is up to date.
    """

    def __init__(
        self, spark: SparkSession, location: str, origin: str | None = None
    ) -> None:
        self.spark = spark
        self._location = location.rstrip("/")
        self._origin = origin
        self._database = files.parse_database_name(location)
        self._version = files.new_version_name()
        self._before = Published(spark, location)
        self._schemas: dict[str, StructType] = {}

    def add(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table to this release and read it back."""
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        if self._database:
            self._schemas[name] = df.schema
            writer.saveAsTable(
                versioned_name := f"{self._database}.{name}_{self._version}"
            )
            return self.spark.table(versioned_name)
        writer.parquet(path := self.new_path(name, df.schema))
        return self.spark.read.schema(df.schema).parquet(path)

    def new_path(self, name: str, schema: StructType | None = None) -> str:
        """Register a model, or a table with a custom format or layout, and return its write path."""
        path = files.qualify_path(
            self.spark, f"{self._location}/{RELEASES_DIR}/{self._version}/{name}"
        )
        self._schemas[name] = schema or StructType()
        return path

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        if exc_type:
            self._discard()
        elif self._database:
            self._switch_views()
        else:
            self._write_manifest()

    def _discard(self) -> None:
        """Delete the data staged under this release's version name."""
        if self._database:
            for name in self._schemas:
                self.spark.sql(
                    f"DROP TABLE IF EXISTS {self._database}.{name}_{self._version}"
                )
        else:
            fs, version_path = files.resolve_path(
                self.spark, f"{self._location}/{RELEASES_DIR}/{self._version}"
            )
            fs.delete(version_path, True)

    def _write_manifest(self) -> None:
        current = Published(self.spark, self._location)
        base = self._before
        if conflicts := [
            n for n in self._schemas if current.tables.get(n) != base.tables.get(n)
        ]:
            self._discard()
            raise FileExistsError(
                f"another job has published {', '.join(conflicts)} in the meantime"
            )
        new_entries = {
            name: {
                "path": f"{RELEASES_DIR}/{self._version}/{name}",
                "columns": schema.toNullable().toDDL(),
                "origin": self._origin,
            }
            for name, schema in self._schemas.items()
        }
        _add_manifest(
            self.spark, self._location, current.number + 1, current.tables | new_entries
        )

    def _switch_views(self) -> None:
        spark = self.spark
        switch_view = f"{self._database}.release_{self._version}"
        views = {
            f"{self._database}.{name}": schema for name, schema in self._schemas.items()
        }
        is_new = f"(SELECT is_new FROM {switch_view})"
        define_view(spark, switch_view, "SELECT false AS is_new")
        for view, schema in views.items():
            query = f"SELECT * FROM {view}_{self._version} WHERE {is_new}"
            if previous_query := _ensure_view_query(spark, view):
                columns = _conform_select_list(spark.table(view).columns, schema)
                query += f" UNION ALL SELECT {columns} FROM ({previous_query}) WHERE NOT {is_new}"
            define_view(spark, view, query)
        define_view(spark, switch_view, "SELECT true AS is_new")
        for view in views:
            define_view(spark, view, f"SELECT * FROM {view}_{self._version}")
        spark.sql(f"DROP VIEW {switch_view}")


def publish_table(df: DataFrame, location: str, name: str) -> DataFrame:
    """Publish a single-table release, for a table that other jobs include in their releases."""
    with Release(df.sparkSession, location) as release:
        return release.add(name, df)


def restore_release(spark: SparkSession, location: str, number: int) -> list[str]:
    """Restore the tables published by a given release of a folder, and return their names.

    This creates a new release that points to the old files, so it copies no data, is atomic,
    and can itself be rolled back. Other tables in the folder are unchanged.
    """
    current = Published(spark, location)
    target = Published(spark, location, number)
    previous = Published(spark, location, number - 1).tables if number > 1 else {}
    restored = {
        name: entry
        for name, entry in target.tables.items()
        if entry != previous.get(name)
    }
    if missing := [
        name for name in restored if not files.exists(spark, target.path(name))
    ]:
        raise FileNotFoundError(
            f"release {number} no longer has the files of {', '.join(missing)}"
        )
    _add_manifest(
        spark, location.rstrip("/"), current.number + 1, current.tables | restored
    )
    return sorted(restored)


def define_view(spark: SparkSession, name: str, select: str) -> None:
    """Create or alter a view. Unlike replacing it, altering never leaves the view missing."""
    spark.sql(
        f"{'ALTER' if _ensure_view_query(spark, name) else 'CREATE'} VIEW {name} AS {select}"
    )


def _manifest_path(folder: str, number: int) -> str:
    return f"{folder}/{RELEASES_DIR}/{number:0{_RELEASE_NUMBER_WIDTH}d}.json"


def _add_manifest(
    spark: SparkSession, folder: str, number: int, tables: dict[str, dict]
) -> None:
    text = json.dumps({"number": number, "tables": tables}, indent=1, sort_keys=True)
    files.publish_text(spark, _manifest_path(folder, number), text)


def _ensure_view_query(spark: SparkSession, name: str) -> str | None:
    """Return a view's query, if it exists. A table is first renamed and wrapped in a view."""
    if not spark.catalog.tableExists(name):
        return None
    if spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(
            f"ALTER TABLE {name} RENAME TO {(versioned_name := f'{name}_{files.new_version_name()}')}"
        )
        spark.sql(f"CREATE VIEW {name} AS SELECT * FROM {versioned_name}")
    return {row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}[
        "View Text"
    ]


def _conform_select_list(source_columns: list[str], schema: StructType) -> str:
    """Build a select list that casts old rows to the new schema, with NULL for missing columns."""
    return ", ".join(
        f"try_cast({quoted(field.name) if field.name in source_columns else 'NULL'}"
        f" AS {field.dataType.simpleString()})"
        for field in schema
    )
