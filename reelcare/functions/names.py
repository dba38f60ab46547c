"""Helpers for flattening nested name arrays into catalog string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcare.functions.rules import recode

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def nth_name(names: Column | str, index: int, default: str) -> Column:
    """Return the name at a zero-based index, or the default if the array is too short."""
    return F.get(F.concat(names, F.array_repeat(F.lit(default), index + 1)), index)


def names_where(records: Column | str, field: str, value: str) -> Column:
    """Return the names of records whose ``field`` equals ``value``, preserving order."""
    return F.filter(records, lambda record: record[field] == value)["name"]


def edit_names(
    names: Column | str,
    exclude: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
) -> Column:
    """Remove excluded names from an array and apply ``renames``. Null names are preserved."""
    for name in exclude:
        names = F.array_remove(names, name)
    return (
        F.transform(names, lambda name: recode(name, renames, name))
        if renames
        else names
    )


def join_names(names: Column | str, default: str) -> Column:
    """Join names with spaces. Return the default for an empty array, or null if any name is null."""
    all_non_null = F.forall(names, lambda name: name.isNotNull())
    return F.when(F.array_size(names) == 0, default).when(
        all_non_null, F.array_join(names, " ")
    )


def label_matches(names: Column | str, name: str, label: str, default: str) -> Column:
    """Repeat ``label`` per exact match of ``name``, space-separated, or return the default if none.

    Null names never match, and a null array returns null.
    """
    count = F.array_size(F.filter(names, lambda x: x == name))

    def format_labels(match_count: Column) -> Column:
        labels = F.array_join(F.array_repeat(F.lit(label), match_count), " ")
        return F.when(match_count == 0, default).otherwise(labels)

    # Bind the count as a lambda argument to evaluate it once, since parsing can be expensive.
    return F.transform(F.array(count), format_labels)[0]


def extract_json_names(document: Column | str, key: str) -> Column:
    """Extract ``name`` from each entry of the top-level array at ``key``; null for invalid JSON."""
    # The parser stops after the first value, so wrap it in an array to detect trailing content.
    wrapped = F.concat(F.lit("["), document, F.lit(",0]"))
    is_valid = F.array_size(F.from_json(wrapped, "array<string>", _STRICT_JSON)) == 2
    entries = F.from_json(document, f"`{key}` array<string>", _STRICT_JSON)[key]
    names = F.transform(entries, lambda entry: F.get_json_object(entry, "$.name"))
    return F.when(is_valid, names)
