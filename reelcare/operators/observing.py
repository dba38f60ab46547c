"""Collect row counts for each step of a job as observed metrics, without extra scans."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowCounts:
    """Named row counts collected during the first action on each observed DataFrame.

    Observe a DataFrame in the stage that writes it, with no shuffle or sort in between. Spark
    counts each task of that stage exactly once, but reruns earlier stages for sampling or after
    a failure.
    """

    def __init__(self) -> None:
        self._watching: list[tuple[list[str], Observation]] = []

    def watch(self, df: DataFrame, **conditions: Column | bool) -> DataFrame:
        """Return ``df`` with an observation that counts the rows matching each named condition."""
        observation = Observation()
        self._watching.append((list(conditions), observation))
        counts = (
            F.count_if(F.lit(cond)).alias(name) for name, cond in conditions.items()
        )
        return df.observe(observation, *counts)

    def watch_filters(self, df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
        """Count all rows as 'read', then those passing each successive filter, dropping none."""
        cumulative_filters = accumulate(filters.values(), operator.and_)
        return self.watch(df, read=True, **dict(zip(filters, cumulative_filters)))

    def result(self) -> dict[str, int]:
        """Return the counts in registration order. Blocks until the DataFrames are written."""
        return {name: obs.get[name] for names, obs in self._watching for name in names}
