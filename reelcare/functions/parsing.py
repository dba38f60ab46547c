"""Parsers for dirty data. Invalid values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. A plain cast would also accept '2009'."""
    date_str = F.regexp_extract(text, r"^(?!0000)\d{4}-\d{2}-\d{2}\z", 0)
    return F.nullif(date_str, F.lit("")).try_cast("date")


def parse_numeric_id(text: Column | str) -> Column:
    """Parse an id of 1 to 18 digits as a bigint, so that '0042' and '42' are the same id."""
    return F.nullif(F.regexp_extract(text, r"^\d{1,18}\z", 0), F.lit("")).try_cast(
        "bigint"
    )


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return F.nanvl(number, F.lit(None).cast("double"))


def truncate_to_integer(number: Column | str) -> Column:
    """Truncate to an integer, e.g. for years that a DataFrame export widened to 2009.0."""
    return nan_to_null(number).try_cast("int")
