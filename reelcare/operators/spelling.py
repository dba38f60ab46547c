"""Exact string similarity join on edit distance.

A string split into d + 1 segments keeps at least one segment intact under d edits, at nearly the
same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). Segments therefore serve as
blocking keys: only strings that share one are compared. In oversized blocks, such as titles that
start 'the adventures of', the shared segment is removed and the remainder is split again, until
the blocks are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.operators.joins import skew_join
from reelcare.operators.mapping import compute_once
from reelcare.operators.stacking import union_with_labels, union_by_name
from reelcare.workspace import materialize, materialize_all


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    max_distance: int,
    keys: Sequence[str] = (),
    max_block_size: int = 30,
) -> DataFrame:
    """Return all distinct pairs with equal ``keys`` and strings within ``max_distance`` edits.

    The result has the columns of both inputs plus ``edit_distance``, counted in code points.
    Non-key column names must not overlap. Both inputs are read more than once.
    """
    initial_block = f"xxhash64({', '.join(['0', *keys])}) AS _block"
    # Probe once per possible length difference (left length minus right length).
    length_diff = f"explode(sequence({-max_distance}, {max_distance})) AS _surplus"
    probes = left.selectExpr("*", initial_block, f"{left_col} AS _rest", length_diff)
    entries = right.selectExpr(
        "*", initial_block, f"{right_col} AS _rest", "0 AS _surplus"
    )
    columns = [*left.columns, *(name for name in right.columns if name not in keys)]

    def join_candidates(probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Join on remainders, which also match for matching strings and are cheaper to compare."""
        entries = entries.drop("_surplus").withColumnRenamed("_rest", "_other_rest")
        is_match = f"levenshtein(_rest, _other_rest, {max_distance}) >= 0"
        return skew_join(probes, entries, ["_block", *keys], condition=is_match).select(
            *columns
        )

    candidates = []
    while True:
        probes = _cut(probes, max_distance, shifted=True)
        entries = _cut(entries, max_distance, shifted=False)
        oversized = materialize(
            _find_oversized_blocks(probes, entries, max_distance, max_block_size)
        )
        if oversized.isEmpty():
            candidates.append(join_candidates(probes, entries))
            break
        candidates.append(
            join_candidates(
                probes, skew_join(entries, oversized, ["_block"], "left_anti")
            )
        )
        probes, entries = _filter_to_blocks([probes, entries], oversized)
    distance = F.levenshtein(left_col, right_col, max_distance)
    scored_pairs = compute_once(
        union_by_name(candidates).distinct(), edit_distance=distance
    )
    return scored_pairs.filter("edit_distance >= 0")


def _cut(df: DataFrame, max_distance: int, shifted: bool) -> DataFrame:
    """Explode to one row per segment, hashing it into ``_block`` and removing it from ``_rest``.

    With ``shifted`` (the probe side), emit every offset to which edits before and after the
    segment could have moved it.
    """
    num_segments = max_distance + 1
    min_shift, max_shift = (
        (
            f"greatest(-_i, _surplus - {max_distance} + _i)",
            f"least(_i, _surplus + {max_distance} - _i)",
        )
        if shifted
        else ("0", "0")
    )
    passthrough_columns = [
        name for name in df.columns if name not in ("_block", "_rest")
    ]
    return (
        df.selectExpr("*", "length(_rest) - _surplus AS _size")
        .filter("_size >= 0")
        .selectExpr("*", f"explode(sequence(0, {max_distance})) AS _i")
        .selectExpr("*", f"explode(sequence({min_shift}, {max_shift})) AS _shift")
        .selectExpr(
            "*",
            f"int(_size * _i DIV {num_segments}) + _shift AS _from",
            f"int(_size * (_i + 1) DIV {num_segments}) + _shift AS _to",
        )
        .filter("_from >= 0 AND _to <= _size + _surplus")
        .selectExpr(
            *passthrough_columns,
            "xxhash64(_block, _size, _i, substr(_rest, _from + 1, _to - _from)) AS _block",
            "left(_rest, _from) || substr(_rest, _to + 1) AS _rest",
        )
    )


def _find_oversized_blocks(
    probes: DataFrame, entries: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    """Find blocks where both sides have more than ``max_size`` strings long enough to split."""
    return (
        union_with_labels({"probe": probes, "entry": entries}, "_side")
        .filter(f"length(_rest) - _surplus > {max_distance}")
        .groupBy("_block")
        .agg(
            F.expr(
                "least(count_if(_side = 'probe'), count_if(_side = 'entry')) AS fewer"
            )
        )
        .filter(f"fewer > {max_size}")
        .select("_block")
    )


def _filter_to_blocks(dfs: Sequence[DataFrame], blocks: DataFrame) -> list[DataFrame]:
    filtered = [skew_join(df, blocks, ["_block"], "left_semi").distinct() for df in dfs]
    return materialize_all(*filtered)
