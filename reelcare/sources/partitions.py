"""Date predicates that enable partition pruning on tables partitioned by month.

Spark prunes partitions only by a filter on the partition column itself. It does not know that
``service_month`` is derived from ``service_date``, so these functions filter on both.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each date column to the month column that a table may be partitioned by.
MONTH_COLUMNS = {"service_date": "service_month"}


def find_month_column(df: DataFrame, date_col: str) -> str | None:
    """Return the name of the month column for ``date_col``, if present and of date type."""
    month_col = MONTH_COLUMNS.get(date_col)
    return month_col if dict(df.dtypes).get(month_col) == "date" else None


def date_condition(
    df: DataFrame, date_col: str, start: str, end: str | None = None
) -> str:
    """Build a SQL date range predicate. Bounds are inclusive SQL expressions; ``end`` is optional.

    Rows with a null month are filtered by date alone, so partitioned and unpartitioned tables can
    be unioned.
    """
    bounds = {">=": start, "<=": end} if end else {">=": start}
    predicates = [f"{date_col} {op} {bound}" for op, bound in bounds.items()]
    if month_col := find_month_column(df, date_col):
        predicates += (
            f"({month_col} IS NULL OR trunc({month_col}, 'month') {op} trunc({bound}, 'month'))"
            for op, bound in bounds.items()
        )
    return " AND ".join(predicates)


def latest_date(df: DataFrame, date_col: str) -> dt.date | None:
    """Return the maximum date, searching backwards from the latest month partition.

    The lookback doubles on each attempt, so few attempts are needed even if the data ends early.
    """
    months = _list_partition_months(df, date_col)
    lookback = 1
    while lookback < len(months):
        recent_df = df.filter(
            date_condition(df, date_col, f"DATE '{months[-lookback]}-01'")
        )
        if max_date := recent_df.agg(F.max(date_col)).first()[0]:
            return max_date
        lookback *= 2
    return df.agg(F.max(date_col)).first()[0]


def _list_partition_months(df: DataFrame, date_col: str) -> list[str]:
    """Return the sorted partition months from the input paths, without opening any files."""
    if not (month_col := find_month_column(df, date_col)):
        return []
    return sorted(
        set(re.findall(rf"/{month_col}=(\d{{4}}-\d\d)-", "\n".join(df.inputFiles())))
    )
