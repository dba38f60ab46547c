"""Helpers for derived columns, including those computed by user-defined functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ColumnFunction = Callable[[Column], Column]


def make_arrow_udf(func: Callable[[Any], Any], return_type: str) -> ColumnFunction:
    """Wrap a Python function as an Arrow UDF, usable wherever a column function is expected.

    Values are transferred in Arrow batches. Nulls propagate without calling ``func``, and structs
    are passed as dicts. Prefer built-in expressions where possible, since they run in the JVM.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply(batch: pa.Array) -> pa.Array:
        values = batch.to_pylist()
        return pa.array([None if v is None else func(v) for v in values], arrow_type)

    return apply


def map_values(
    df: DataFrame, column: str, func: ColumnFunction, into: str | None = None
) -> DataFrame:
    """Apply a function to a column, replacing it or writing the result to column ``into``."""
    return df.withColumn(into or column, func(F.col(column)))


def map_columns(
    df: DataFrame, columns: Sequence[str], func: ColumnFunction
) -> DataFrame:
    """Apply a function to several columns, replacing them in a single projection."""
    return df.withColumns({name: func(F.col(name)) for name in columns})


def map_rows(df: DataFrame, into: str, func: ColumnFunction) -> DataFrame:
    """Derive a column from the whole row, passed as a struct whose fields are ``row[name]``."""
    return df.withColumn(into, func(F.struct(*df.columns)))


def add_chained_flags(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add one 0/1 column per SQL condition. A condition may reference earlier flags."""
    flags = (
        f"CASE WHEN {rule} THEN 1 ELSE 0 END AS {name}" for name, rule in rules.items()
    )
    return df.selectExpr("*", *flags)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimiser inlines a regular column's expression into every filter that references it,
    which would parse the same text several times. A generator acts as an optimisation barrier.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))
