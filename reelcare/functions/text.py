"""String helpers for splitting on literal delimiters. Null input always returns null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def drop_last_char(text: Column | str) -> Column:
    """Remove the last code point unconditionally."""
    return F.left(text, F.length(text) - 1)


def split_tokens(text: Column | str, separator: str = " ") -> Column:
    """Split on every occurrence of a literal separator, keeping empty tokens."""
    return F.split(text, re.escape(separator))


def words(text: Column | str) -> Column:
    """Split on spaces and drop empty tokens, preserving order and duplicates."""
    return F.array_remove(split_tokens(text), "")


def item_after(
    text: Column | str, marker: str, separator: str, index: int, default: str
) -> Column:
    """Return item ``index`` (zero-based) after the last marker, or of the whole text if no marker."""
    items = split_tokens(F.substring_index(text, marker, -1), separator)
    return F.when(F.isnotnull(text), F.coalesce(F.get(items, index), F.lit(default)))
