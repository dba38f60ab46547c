"""Intermediate CSV outputs passed between catalog stages."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from reelcare.plans.films.rules import TEXT_COLUMNS
from reelcare.sources import files
from reelcare.sources.csv import read_csv_output, write_csv

HANDOFF_ORDER = "handoff_order"
# Outputs committed with a different layout version are rebuilt.
_LAYOUT_VERSION = 2
_CATALOG_TYPES = {**dict.fromkeys(TEXT_COLUMNS, "string"), "title_year": "int"}

# Row counts after each step, keyed by stage and step name.
StageCounts = dict[str, dict[str, int]]


class StageOutput:
    """A stage's output folder, considered complete only once its commit marker exists.

    The marker is written last, and its name includes ``origin``, a fingerprint of the stage's
    inputs and rules. This prevents a restarted job from reusing partial or stale output. The marker
    stores the row counts of all steps so far, so they can be recovered after a restart. The stage's
    reports are stored in the folder for the same reason, hidden from CSV readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, origin: str, indexed: bool = False
    ) -> None:
        self._spark = spark
        self._path = path
        self._indexed = indexed
        self._seal = f"{path}/_SEALED-{_LAYOUT_VERSION}-{origin}"

    def is_complete(self) -> bool:
        """Return whether the output was committed for the current inputs and rules."""
        return files.exists(self._spark, self._seal)

    def counts(self) -> StageCounts:
        """Read the row counts from the commit marker."""
        return json.loads(files.read_text(self._spark, self._seal))

    def write(self, catalog: DataFrame) -> None:
        """Overwrite the folder with a sorted catalog. Indexed output requires ``row_pos``."""
        if self._indexed:
            write_csv(catalog, self._path, index="row_pos")
        else:
            write_csv(catalog.drop("row_pos"), self._path)

    def attach(self, name: str, report: DataFrame) -> None:
        """Store a report alongside the output. Call after ``write`` and before ``seal``."""
        report.write.parquet(f"{self._path}/_reports/{name}")

    def attached(self, name: str) -> DataFrame:
        """Read a report stored by ``attach``."""
        return self._spark.read.parquet(f"{self._path}/_reports/{name}")

    def seal(self, stage_counts: StageCounts) -> None:
        """Commit the output by writing the marker file with the row counts."""
        files.publish_text(self._spark, self._seal, json.dumps(stage_counts))

    def read(self) -> DataFrame:
        """Read the catalog columns and ``HANDOFF_ORDER``. Only empty strings become null."""
        if not self.is_complete():
            raise FileNotFoundError(f"{self._path} is not a complete hand-off")
        schema = {"": "bigint", **_CATALOG_TYPES} if self._indexed else _CATALOG_TYPES
        return read_csv_output(self._spark, self._path, schema, HANDOFF_ORDER).drop("")
