"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A location such as 'catalog:health' refers to a Spark catalog database instead of a directory.
CATALOG_PREFIX = "catalog:"

# Sibling of a published directory that archives its previous versions.
SUPERSEDED = ".superseded"
_COMPLETION_MARKER = "_COMPLETE"
_RESULT_FILE_GLOB = "{part-*,*=*}"


class PathStats(NamedTuple):
    """Total size and file count under a path, and the modification time of the path itself."""

    size: int
    files: int
    modified: int
    is_folder: bool


def parse_database_name(location: str) -> str | None:
    """Return the database name of a catalog location, or None for a filesystem path."""
    return (
        location.removeprefix(CATALOG_PREFIX)
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    if parse_database_name(path):
        raise ValueError(
            f"this job works on files, so it needs a folder in place of {path}"
        )
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of a possibly relative path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_path_stats(spark: SparkSession, path: str) -> PathStats:
    """Return statistics for a file, or recursively for a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return PathStats(
        summary.getLength(),
        summary.getFileCount(),
        status.getModificationTime(),
        status.isDirectory(),
    )


def hash_file_listing(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the names, sizes and modification times of a path's data files."""
    fs, hadoop_path = resolve_path(spark, path)
    if (status := fs.getFileStatus(hadoop_path)).isFile():
        return f"{status.getLen()}-{status.getModificationTime()}"
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    hash_expr = "CAST(xxhash64(path, length, modificationTime) AS decimal(38))"
    return str(listing.selectExpr(f"sum({hash_expr})").first()[0])


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, if any."""
    fs, hadoop_path = resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def new_version_name() -> str:
    """Generate a unique version name that sorts chronologically."""
    return f"{dt.datetime.now(dt.UTC):%Y%m%d_%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a sibling staging directory, then rename it to ``path`` once complete.

    The previous output stays readable until then, and is afterwards archived under ``SUPERSEDED``.
    Raises an error if the path holds anything but data files, partitions and hidden files.
    """
    fs, target = resolve_path(spark, path)
    if fs.isFile(target) or (
        count_glob_matches(spark, f"{path}/[!_.]*")
        > count_glob_matches(spark, f"{path}/{_RESULT_FILE_GLOB}")
    ):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    parent, _, name = qualify_path(spark, path).rpartition("/")
    version = new_version_name()
    _, staging_path = resolve_path(spark, f"{parent}/.draft-{version}")
    _, archive_path = resolve_path(spark, f"{parent}/{SUPERSEDED}/{name}-{version}")
    try:
        write(staging_path.toString())
        fs.create(staging_path.suffix(f"/{_COMPLETION_MARKER}")).close()
        target_exists = fs.exists(target)
        if target_exists and not (
            fs.mkdirs(archive_path.getParent()) and fs.rename(target, archive_path)
        ):
            raise OSError(f"the earlier {path} could not be moved aside")
        if not fs.rename(staging_path, target):
            if target_exists:
                fs.rename(archive_path, target)
            raise OSError(f"the new {path} could not be moved into place")
    finally:
        fs.delete(staging_path, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has the completion marker written by ``publish``."""
    return exists(spark, f"{path}/{_COMPLETION_MARKER}")


def latest_complete_path(spark: SparkSession, path: str) -> str | None:
    """Return the path if complete, or else the version archived by an interrupted ``publish``."""
    if is_complete(spark, path):
        return path
    parent, _, name = qualify_path(spark, path).rpartition("/")
    marker = last_glob_match(
        spark, f"{parent}/{SUPERSEDED}/{name}-[0-9]*/{_COMPLETION_MARKER}"
    )
    return marker and marker.removesuffix(f"/{_COMPLETION_MARKER}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising an error if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    _, staging_path = resolve_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        fs.delete(staging_path, False)
        raise FileExistsError(f"{path} was written by another job")
