"""A semi join that uses a Bloom filter to drop most unmatched rows before the shuffle.

A key set that is too large to broadcast can still fit in a Bloom filter at two bytes per key.
Spark injects its own runtime filter only for a small side with a selective predicate, so this one
is built from standard expressions. Each key sets five bits in a single 64-bit word, so a lookup
reads only that word.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.functions.sql import quoted
from reelcare.operators.joins import skew_join

# The filter is sent to every task. At this size the false positive rate is 0.5% for 33 million keys
# and 10% for four times as many. More keys increase shuffle volume but never cause false negatives.
MAX_FILTER_BYTES = 64 << 20

_KEYS_PER_WORD = 4
_NUM_PROBES = 5
_PAGE_WORDS = 4096


def semi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    most_bytes: int = MAX_FILTER_BYTES,
    *,
    summarize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the rows of ``left_df`` whose join key exists in ``right_df``. Null keys never match.

    ``right_df`` should be materialized, so that its size is known and because it may be scanned
    three times. If Spark can broadcast it, the join needs no shuffle and no filter is built.

    ``summarize`` must aggregate each key's rows independently of other keys. When the join needs a
    shuffle, it runs first so that only the aggregated rows are shuffled.
    """
    keys_df = right_df.select(join_key).distinct()
    if _can_broadcast(keys_df):
        return summarize(skew_join(left_df, keys_df, [join_key], "left_semi"))
    candidates_df = left_df.filter(
        build_bloom_predicate(right_df, join_key, most_bytes)
    )
    return skew_join(summarize(candidates_df), keys_df, [join_key], "left_semi")


def build_bloom_predicate(
    df: DataFrame, join_key: str, most_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Build a Bloom filter predicate to apply to another DataFrame's ``join_key``.

    It matches every key in ``df``, plus a small fraction of false positives.
    """
    (num_keys,) = df.agg(F.approx_count_distinct(join_key)).first()
    num_words = max(min(math.ceil(num_keys / _KEYS_PER_WORD), most_bytes // 8), 1)
    hash_sql = f"xxhash64({quoted(join_key)})"
    word_idx = F.expr(
        f"int(shiftrightunsigned({hash_sql}, {6 * _NUM_PROBES}) % {num_words})"
    )
    probes = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
        for i in range(_NUM_PROBES)
    )
    mask = F.expr(" | ".join(probes))

    zeros_df = df.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words_df = (
        zeros_df.union(df.select(word_idx, mask))
        .groupBy("word")
        .agg(F.expr("bit_or(bits) AS bits"))
    )
    pages_df = words_df.groupBy(F.expr(f"word div {_PAGE_WORDS} AS page")).agg(
        F.expr("sort_array(collect_list(struct(word, bits))).bits AS bits")
    )
    bitset = pages_df.selectExpr(
        "flatten(sort_array(collect_list(struct(page, bits))).bits)"
    ).scalar()
    return F.bitwise_not(F.get(bitset, word_idx)).bitwiseAND(mask) == 0


def _can_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()
