"""A Parquet table that supports upserts, for clusters without a transactional table format."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelcare.operators.joins import skew_join
from reelcare.operators.ranking import top_with_ties
from reelcare.operators.stacking import union_by_name
from reelcare.sources import files
from reelcare.sources.bucketed import (
    collect_pruning_keys,
    read_bucketed,
    write_bucketed,
)
from reelcare.workspace import shuffle_partitions

TOMBSTONE = "_removed"
_VERSION = "_version"
# The hash of a row's lookup columns. Unlike them it is never null, so joins can use the buckets.
_SLOT = "_slot"


class KeyedTable:
    """A merge-on-read Parquet table where the latest write for a key replaces all of its rows.

    The first directory is the bucketed base: reads and merges never shuffle it, and those with few
    keys scan only the matching buckets. A merge with many keys writes its delta with the same
    bucketing, so later merges do not shuffle that either.

    Each write adds a delta directory with only the changed keys, followed by a commit file listing
    the active directories. Readers use the latest commit file, so they never see a partial write.
    Every write has a label, such as a month or a batch number, and a label that is already
    committed is skipped, making reruns idempotent. A row whose ``TOMBSTONE`` column is true
    replaces its key's rows and is itself hidden from reads.

    At ``max_folders``, the deltas are compacted into one directory, or into a new base once they
    reach half its size, keeping rewrites proportional to the changes. The table assumes a single
    writer and few rows per key. ``lookup`` names the key columns used for lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_folders: int = 16,
        lookup: Sequence[str] | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._lookup = list(lookup or keys)
        self._max_folders = max(max_folders, 2)
        self._written: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._commit_file("*") is not None

    def has_applied(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', unlike {label!r}"
            )
        return self._commit_file(label) is not None

    def note(self) -> str | None:
        """Return the note stored with the latest commit."""
        commit = self._latest_commit()
        return commit["note"] if commit else None

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read a snapshot as of the latest commit. Later writes do not affect the result.

        If given, ``lookup_df`` restricts the read to rows that match it on the lookup columns.
        """
        commit = self._latest_commit()
        if not commit:
            raise FileNotFoundError(f"nothing has been committed to {self._path}")
        if lookup_df is None:
            return _drop_tombstones(self._overlaid(commit, self._changes(commit)))
        keys = lookup_df.select(*self._lookup).distinct()
        candidates = self._in_slots_of(commit, keys, self._few_slots(commit, keys))
        return skew_join(candidates, keys, self._lookup, "left_semi", match_nulls=True)

    def upsert(self, df: DataFrame, label: str, note: str | None = None) -> None:
        """Insert the rows of ``df``, replacing all existing rows with the same keys."""
        if not self.has_applied(label):
            self._write(df, label, note, is_large=False)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str,
        note: str | None = None,
    ) -> None:
        """Apply ``combine`` to the changes and existing rows with matching keys, then upsert.

        ``changes`` is evaluated more than once. ``combine`` must be a no-op for unchanged keys.
        """
        if self.has_applied(label):
            return
        pruning_keys = None
        if commit := self._latest_commit():
            pruning_keys = self._few_slots(commit, changes)
            changes = self._in_slots_of(commit, changes, pruning_keys).unionByName(
                changes
            )
        self._write(combine(changes), label, note, is_large=pruning_keys is None)

    def _write(
        self, df: DataFrame, label: str, note: str | None, is_large: bool
    ) -> None:
        commit = self._latest_commit()
        version, previous_dirs = (
            (commit["version"] + 1, commit["folders"]) if commit else (0, [])
        )
        meta_cols = {
            TOMBSTONE: F.lit(False),
            _VERSION: F.lit(version),
            _SLOT: F.xxhash64(*self._lookup),
        }
        df = df.withColumns(
            {n: expr for n, expr in meta_cols.items() if n not in df.columns}
        )
        should_compact = len(previous_dirs) >= self._max_folders
        df, retained_dirs = (
            self._folded(commit, df) if should_compact else (df, previous_dirs)
        )

        data_dir = f"rows-{version:010d}-{uuid.uuid4().hex}"
        num_buckets = (
            commit["buckets"] if retained_dirs else shuffle_partitions(df.sparkSession)
        )
        bucketed = [
            name for name in retained_dirs if name in commit.get("bucketed", ())
        ]
        if retained_dirs and not is_large:
            df.write.parquet(f"{self._path}/{data_dir}")
        else:
            # Hashes do not compress, so drop the lookup hash and recompute it after the shuffle.
            partitioned_df = df.drop(_SLOT).repartition(num_buckets, meta_cols[_SLOT])
            partitioned_df = partitioned_df.withColumn(_SLOT, meta_cols[_SLOT])
            write_bucketed(
                partitioned_df, f"{self._path}/{data_dir}", _SLOT, num_buckets
            )
            bucketed.append(data_dir)
        new_commit = {
            "version": version,
            "folders": [*retained_dirs, data_dir],
            "bucketed": bucketed,
            "buckets": num_buckets,
            "schema": df.schema.jsonValue(),
            "note": note,
        }
        name = f"{version:010d}-{label}"
        files.publish_text(
            self._spark, f"{self._path}/commits/{name}", json.dumps(new_commit)
        )
        self._written.add(data_dir)
        if should_compact:
            self._expire_all_but({*previous_dirs, data_dir})

    def _commit_file(self, label: str) -> str | None:
        return files.last_glob_match(
            self._spark, f"{self._path}/commits/{'[0-9]' * 10}-{label}"
        )

    def _latest_commit(self) -> dict | None:
        path = self._commit_file("*")
        return json.loads(files.read_text(self._spark, path)) if path else None

    def _bucketed(self, commit: dict, data_dir: str) -> DataFrame:
        path = f"{self._path}/{data_dir}"
        schema = StructType.fromJson(commit["schema"])
        return read_bucketed(self._spark, path, schema, _SLOT, commit["buckets"])

    def _base(self, commit: dict) -> DataFrame:
        return self._bucketed(commit, commit["folders"][0])

    def _changes(self, commit: dict) -> list[DataFrame]:
        """Read the deltas: one DataFrame per bucketed directory, and one for all the others."""
        delta_dirs = commit["folders"][1:]
        bucketed = commit.get("bucketed", ())
        deltas = [
            self._bucketed(commit, name) for name in delta_dirs if name in bucketed
        ]
        paths = [f"{self._path}/{name}" for name in delta_dirs if name not in bucketed]
        reader = self._spark.read.schema(StructType.fromJson(commit["schema"]))
        return [*deltas, reader.parquet(*paths)] if paths else deltas

    def _few_slots(self, commit: dict, df: DataFrame) -> list | None:
        return collect_pruning_keys(
            df.select(F.xxhash64(*self._lookup)), commit["buckets"]
        )

    def _slots(self, commit: dict, df: DataFrame) -> DataFrame:
        hashes = df.select(F.xxhash64(*self._lookup).alias(_SLOT)).distinct()
        return hashes.repartition(commit["buckets"], _SLOT)

    def _latest(self, df: DataFrame) -> DataFrame:
        return top_with_ties(df, self._keys, [F.desc(_VERSION)])

    def _in_slots_of(
        self, commit: dict, df: DataFrame, pruning_keys: list | None
    ) -> DataFrame:
        def filter_by_hash(stored_df: DataFrame) -> DataFrame:
            if pruning_keys is None:
                return stored_df.join(self._slots(commit, df), _SLOT, "left_semi")
            return stored_df.filter(F.col(_SLOT).isin(pruning_keys))

        matches = [
            filter_by_hash(part)
            for part in (self._base(commit), *self._changes(commit))
        ]
        return _drop_tombstones(
            self._latest(union_by_name(matches)) if len(matches) > 1 else matches[0]
        )

    def _overlaid(self, commit: dict, deltas: list[DataFrame]) -> DataFrame:
        """Apply the deltas to the base.

        If the lookup columns are the full key, the base is scanned once, reader filters are pushed
        down to that scan, and only the keys of bucketed deltas are shuffled. Otherwise, rows that
        share a lookup hash with a change are read again and ranked by version.
        """
        base = self._base(commit)
        if not deltas:
            return base
        changes = union_by_name(deltas)
        if self._lookup == self._keys:
            key = F.struct(*self._keys)
            key_versions = changes.groupBy(*self._keys).agg(
                F.min(_VERSION).alias("_first"), F.max(_VERSION).alias("_last")
            )
            # An equality predicate would add a join key that the rows are not bucketed by.
            is_same_key = key.between(F.col("_changed"), F.col("_changed"))
            is_superseded = (
                F.expr(f"{_SLOT} = _changed_slot AND {_VERSION} < _last") & is_same_key
            )

            def drop_superseded(df: DataFrame, key_filter: Column) -> DataFrame:
                changed_keys = key_versions.filter(key_filter).select(
                    F.xxhash64(*self._keys).alias("_changed_slot"),
                    key.alias("_changed"),
                    "_last",
                )
                changed_keys = changed_keys.repartition(
                    commit["buckets"], "_changed_slot"
                )
                return df.join(changed_keys, is_superseded, "left_anti")

            is_rewritten = F.expr("_first < _last")
            return union_by_name(
                [
                    drop_superseded(base, F.lit(True)),
                    *(drop_superseded(delta, is_rewritten) for delta in deltas),
                ]
            )
        hashes = self._slots(commit, changes)
        merged_df = self._latest(
            base.join(hashes, _SLOT, "left_semi").unionByName(changes)
        )
        return base.join(hashes, _SLOT, "left_anti").unionByName(merged_df)

    def _folded(self, commit: dict, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the compacted rows to write and the directories to retain."""
        deltas = [*self._changes(commit), df]
        paths = (f"{self._path}/{data_dir}" for data_dir in commit["folders"])
        base_size, *delta_sizes = (
            files.get_path_stats(self._spark, path).size for path in paths
        )
        if 2 * sum(delta_sizes) < base_size:
            return self._latest(union_by_name(deltas)), commit["folders"][:1]
        return self._overlaid(commit, deltas).filter(f"NOT {TOMBSTONE}"), []

    def _expire_all_but(self, retained_dirs: set[str]) -> None:
        """Delete stale directories this instance wrote, allowing readers one compaction cycle."""
        for data_dir in self._written - retained_dirs:
            fs, hadoop_path = files.resolve_path(
                self._spark, f"{self._path}/{data_dir}"
            )
            fs.delete(hadoop_path, True)
        self._written &= retained_dirs


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {TOMBSTONE}").drop(TOMBSTONE, _VERSION, _SLOT)
