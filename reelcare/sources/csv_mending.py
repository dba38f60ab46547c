"""Repair CSV records in which one field was split by unquoted delimiters.

Each column gives one candidate repair, which merges all surplus fields into that column. Candidates
are scored by how often their values' text patterns occur in the same columns of the input's
well-formed records. A record is repaired only if one candidate is far more likely than the rest and
contains no unseen pattern. All of this runs in the JVM and shuffles only counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.operators.mapping import compute_once
from reelcare.sources.csv import split_raw_fields
from reelcare.sources.csv_records import CsvRecords

# Required likelihood ratio between the best candidate and the runner-up.
MIN_ODDS = 100.0

# Letters, digits, whitespace and everything else.
_CHAR_CLASSES = (r"[\p{L}\p{M}]", r"\p{N}", r"\s", r"[^\p{L}\p{M}\p{N}\s]")
# Smoothing count for patterns that occur in no well-formed record.
_UNSEEN_PSEUDOCOUNT = 0.1


def repair_surplus_fields(
    malformed_df: DataFrame, records: CsvRecords, min_odds: float = MIN_ODDS
) -> DataFrame:
    """Repair and return the rows of ``malformed_df`` with surplus fields and an unambiguous fix.

    ``raw`` is rewritten to match the header's field count, and ``mended_column`` names the column
    whose parts were merged. Patterns are counted over all ``records`` with that field count; if
    there are none, nothing is repaired. A repair is also rejected if the merged value would start
    or end with a delimiter, which more likely indicates a stray delimiter.
    """
    delimiter = records.dialect.delimiter
    num_columns = len(records.header)
    df = compute_once(malformed_df, _written=split_raw_fields(records.dialect))
    df = df.filter(F.size("_written") > num_columns)
    df = compute_once(df, _texts=F.transform("_written", _unquote_field))
    num_surplus = F.size("_written") - num_columns
    pattern_counts = _count_text_patterns(records)

    def merge_fields(pos: Column, num_fields: Column | int) -> Column:
        return F.array_join(F.slice("_texts", pos + 1, num_fields), delimiter)

    def lookup_counts(offset: Column | int, num_fields: Column | int) -> Column:
        """Return each column's pattern count for ``num_fields`` merged fields at ``offset`` from it."""

        def lookup_count(column_counts: Column, pos: Column) -> Column:
            pattern = _text_pattern(merge_fields(pos + offset, num_fields), delimiter)
            return F.coalesce(
                F.try_element_at(column_counts, pattern), F.lit(_UNSEEN_PSEUDOCOUNT)
            )

        return F.transform(pattern_counts, lookup_count)

    def score_candidate(merged_count: Column, pos: Column) -> Column:
        counts = F.concat(
            F.slice("_kept", 1, pos),
            F.array(merged_count),
            F.slice("_moved", pos + 2, num_columns),
        )
        score = F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + F.ln(count))
        return F.struct(
            score.alias("score"), pos.alias("at"), F.array_min(counts).alias("rarest")
        )

    df = compute_once(
        df,
        _kept=lookup_counts(0, 1),
        _merged=lookup_counts(0, num_surplus + 1),
        _moved=lookup_counts(num_surplus, 1),
    )
    df = compute_once(
        df, _readings=F.sort_array(F.transform("_merged", score_candidate), False)
    )
    best = F.get("_readings", 0)
    runner_up = F.get("_readings", 1)
    is_unambiguous = runner_up.isNull() | (
        best["score"] - runner_up["score"] > math.log(min_odds)
    )
    best_pos = best["at"]
    merged_value = merge_fields(best["at"], num_surplus + 1)
    is_plausible = (
        (best["rarest"] >= 1)
        & ~merged_value.startswith(delimiter)
        & ~merged_value.endswith(delimiter)
    )
    fields = F.concat(
        F.slice("_written", 1, best_pos),
        F.array(_quote_field(merged_value)),
        F.slice("_written", best_pos + num_surplus + 2, num_columns),
    )
    column_updates = {
        "raw": F.array_join(fields, delimiter),
        "mended_column": F.lit(records.header)[best_pos],
    }
    df = df.filter(is_unambiguous & is_plausible).withColumns(column_updates)
    return df.select(*malformed_df.drop("mended_column").columns, "mended_column")


def _count_text_patterns(records: CsvRecords) -> Column:
    """Build a pattern-to-count map for each column from records with the expected field count.

    There are at most 4,096 patterns, so the result stays small regardless of input size.
    """
    delimiter = records.dialect.delimiter
    num_columns = len(records.header)
    df = compute_once(records.rows, written=split_raw_fields(records.dialect))
    fields_df = df.filter(F.size("written") == num_columns).selectExpr(
        "posexplode(written) AS (at, cell)"
    )
    pattern_counts: list[dict[int, int]] = [{} for _ in range(num_columns)]
    text_df = compute_once(fields_df, text=_unquote_field(F.col("cell")))
    for pos, pattern, count in (
        text_df.groupBy("at", _text_pattern(F.col("text"), delimiter)).count().collect()
    ):
        pattern_counts[pos][pattern] = count
    map_args = (
        ", ".join(f"{pattern}, {count}D" for pattern, count in counts.items())
        for counts in pattern_counts
    )
    return F.array(
        *(F.expr(f"map({pairs})").cast("map<int, double>") for pairs in map_args)
    )


def _text_pattern(text: Column, delimiter: str) -> Column:
    """Encode a string's approximate length, first character class and classes used as an integer.

    Delimiters are not classified: if an export never quotes them, no well-formed value has one.
    """
    length_bucket = F.floor(F.log2(F.length(text) + 1)).cast("int")
    regexes = [f"[{char_class}&&[^{delimiter}]]" for char_class in _CHAR_CLASSES]
    regexes += (rf"\A[{delimiter}]*+{char_class}" for char_class in _CHAR_CLASSES[:-1])
    feature_bits = (
        text.rlike(regex).cast("int") * 2**bit for bit, regex in enumerate(regexes)
    )
    return sum(feature_bits, length_bucket * 2 ** len(regexes))


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, unquoted).otherwise(field)


def _quote_field(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
