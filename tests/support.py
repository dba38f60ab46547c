"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcare.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_claim(patient_id: str | None, date: str, **overrides: Any) -> dict[str, Any]:
    """Build a synthetic claim line, defaulting to the anchor feed and an obesity diagnosis."""
    defaults = {
        "claim_id": 1,
        "line_no": 1,
        "feed": "pharmacy_a",
        "patient_id": patient_id,
        "service_date": parse_date(date),
        "code": "E66",
        "loaded_at": dt.datetime(2025, 1, 1),
    }
    return {**defaults, **overrides}


def make_df(
    spark: SparkSession, schema: str, values: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame via Arrow so that no Python worker is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_table(path: Path, name: str, records: Iterable[Mapping[str, Any]]) -> None:
    """Write records to Parquet with the table's declared schema; omitted columns are null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables to a directory and return its path; omitted tables are empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(values: Iterable[Sequence[Any]]) -> list[tuple]:
    """Sort rows by their non-float columns, then by their float columns, with nulls first."""

    def sort_key(row: tuple) -> list:
        non_float_key = [
            (0, 0) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return [non_float_key, [v for v in row if isinstance(v, float)]]

    return sorted(map(tuple, values), key=sort_key)


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def values_match(a: Any, b: Any) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual, expected = sort_rows(actual), sort_rows(expected)
    if len(actual) != len(expected) or not all(
        all(map(values_match, *p)) for p in zip(actual, expected)
    ):
        actual_counts = Counter(map(repr, actual))
        expected_counts = Counter(map(repr, expected))
        raise AssertionError(
            f"{len(actual)} rows instead of {len(expected)};"
            f" surplus: {list(actual_counts - expected_counts)[:3]}; missing: {list(expected_counts - actual_counts)[:3]}"
        )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    cursor = connect_duckdb(data_dir).execute(sql)
    sql_types = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in sql_types
    ]
    assert_same_rows(df.collect(), cursor.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan; after the DataFrame is collected, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run an action and return the number of shuffle records its jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def count_shuffled_bytes(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run an action and return the number of shuffle bytes its jobs write."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run an action and return the number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark: SparkSession, action: Callable[[], Any]) -> list[Any]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Ignore stages missing from the status store: Spark evicts skipped stages first, and
    # those wrote nothing.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins and no row-wise Python UDFs."""
    plan = executed_plan(df)
    violations = [operator for operator in _UNSCALABLE_OPERATORS if operator in plan]
    assert not violations, f"the plan holds {violations}"


@contextmanager
def checking_stored_plans(spark: SparkSession) -> Iterator[None]:
    """Apply ``assert_scalable`` to every DataFrame that is written or checkpointed."""
    df_class = type(spark.range(0))

    def with_plan_check(method: Callable[..., Any]) -> Callable[..., Any]:
        def wrapper(df: DataFrame, *args: Any) -> Any:
            assert_scalable(df)
            return method(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        patch.setattr(df_class, "checkpoint", with_plan_check(df_class.checkpoint))
        yield


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(
    monkeypatch: pytest.MonkeyPatch,
    owner: Any,
    name: str,
    call: int = 1,
    after: bool = False,
) -> Iterator[None]:
    """Patch a function to raise ``Stopped`` on the given call, before or just after it runs."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        should_fail = next(call_counter) == call
        result = original(*args, **kwargs) if after or not should_fail else None
        if should_fail:
            raise Stopped
        return result

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        yield
