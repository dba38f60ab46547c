"""Order conversation turns without requiring a whole conversation to fit in one task.

Conversations are processed in parts of at most ``PART_ROWS`` consecutive rows. Nearly all fit in
one part and are sorted within their partition. Longer ones are first numbered with a range sort,
so their parts are evenly sized even when turn numbers are duplicated, null or sparse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcare.operators.joins import skew_join
from reelcare.operators.ordering import with_group_row_number
from reelcare.workspace import materialize, materialize_all

PART_ROWS = 1024


def conversation_key() -> Column:
    """Return a null-safe join key for ``conv_id``."""
    return F.struct("conv_id").alias("conversation")


def ordered_parts_window(backwards: bool = False) -> WindowSpec:
    """Return an ordered per-conversation window for a DataFrame with one row per ``part``."""
    part_number = F.col("part.number")
    return Window.partitionBy("part.conv_id").orderBy(
        part_number.desc() if backwards else part_number
    )


class OrderedTurns:
    """Conversation rows ordered by turn number (nulls first), then by role and text.

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are retained. Null roles and texts become
    empty strings. ``has_long`` indicates whether any conversation spans multiple parts.
    """

    def __init__(self, rows: DataFrame, part_rows: int = PART_ROWS) -> None:
        text_exprs = (f"coalesce({name}, '') AS {name}" for name in ("role", "text"))
        turns_df = rows.selectExpr("conv_id", "bigint(turn) AS turn", *text_exprs)
        turns_df = turns_df.select(
            "*", conversation_key(), F.expr("xxhash64(conv_id, turn, role) AS slot")
        )
        sizes_df = turns_df.groupBy("conversation").agg(F.count("*").alias("total"))
        is_tied = F.expr("min(xxhash64(text)) <> max(xxhash64(text)) AS is_tied")
        ties_df = turns_df.groupBy("slot").agg(is_tied)
        # Both are almost always small. Materializing lets Spark broadcast them, not shuffle text.
        long_df, ties_df = materialize_all(
            sizes_df.where(f"total > {part_rows}"), ties_df.where("is_tied")
        )
        sort_key = F.expr("struct(turn, role, if(is_tied, text, '') AS text)")
        turns_df = skew_join(turns_df, ties_df, ["slot"], "left").withColumn(
            "order", sort_key
        )
        turns_df = turns_df.drop("slot", "is_tied")

        self.part_rows = part_rows
        self.has_long = not long_df.isEmpty()
        short_df = (
            skew_join(turns_df, long_df, ["conversation"], "left_anti")
            if self.has_long
            else turns_df
        )
        self._turns = short_df.selectExpr("*", "bigint(NULL) AS total", "0L AS number")
        if self.has_long:
            split_df = self._cut(skew_join(turns_df, long_df, ["conversation"]))
            self._turns = self._turns.unionByName(split_df)

    def numbered(self, *columns: Column | str) -> DataFrame:
        """Select the given columns, partition by ``part`` and add each row's position.

        ``position`` is the zero-based index among the conversation's ``n_turns`` rows, and
        ``start`` is the position of the part's first row. Text is shuffled only if it is selected
        or needed as a tiebreaker.
        """
        part_key = F.struct("conv_id", "number").alias("part")
        turns_df = self._turns.select("conv_id", part_key, "order", "total", *columns)
        part_window = Window.partitionBy("part")
        start = F.col("part.number") * self.part_rows
        position_cols = {
            "start": start,
            "position": start + F.row_number().over(part_window.orderBy("order")) - 1,
            "n_turns": F.coalesce("total", F.count("*").over(part_window)),
        }
        return turns_df.withColumns(position_cols).drop("order", "total")

    def _cut(self, turns_df: DataFrame) -> DataFrame:
        """Add each row's part ``number``. Materialized ids let the sort split duplicate rows."""
        turns_df = materialize(
            turns_df.withColumn("row_id", F.monotonically_increasing_id())
        )
        numbered_df = with_group_row_number(turns_df, ["conv_id"], ["order", "row_id"])
        part_number = F.expr(f"(place - 1) div {self.part_rows}")
        return numbered_df.withColumn("number", part_number).drop("place", "row_id")


def with_running_state(
    rows: DataFrame,
    window: WindowSpec,
    field_ddl: str,
    initial_state: Any,
    update_state: Callable[[Any, Any], Any],
    value_col: str,
) -> DataFrame:
    """Add a column, named and typed by ``field_ddl``, with the running state before each row.

    The first row of each window partition gets ``initial_state``. Each later row gets
    ``update_state`` applied to the previous row's state and ``value_col``. Rows are streamed, so a
    task tracks only one running state at a time.
    """
    state_schema = StructType.fromDDL(field_ddl)
    (state_field,) = to_arrow_schema(state_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = initial_state
        for batch in batches:
            states = []
            for is_first, value in zip(
                batch["is_first"].to_pylist(), batch[value_col].to_pylist()
            ):
                states.append(initial_state if is_first else state)
                state = update_state(states[-1], value)
            state_array = pa.array(states, state_field.type)
            yield batch.drop_columns("is_first").append_column(state_field, state_array)

    ordered_df = rows.withColumn("is_first", F.row_number().over(window) == 1)
    return ordered_df.mapInArrow(
        scan_partition, StructType([*rows.schema, *state_schema])
    )
