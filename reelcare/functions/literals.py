"""Parse record lists stored as Python literals, such as ``[{'name': "O'Neil", 'job': None}]``.

This is not JSON: it has two quote styles, its own escapes, and None, True and False, which may
also occur inside names. One regex validates the text and extracts the requested keys in a single
pass, so the long credit lists never leave the JVM. Nested lists, tuples and records of any depth
are validated and then parsed as None.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcare.functions.sql import let, quoted, text_literal

# Possessive quantifiers keep stack usage constant regardless of list length.
_CODE_POINT = r"x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}"
_ESCAPE = rf"\\(?:{_CODE_POINT}|[^xuU\r])"
_STRING = "|".join(
    rf"{quote}[^{quote}\\\n\r]*(?:{_ESCAPE}[^{quote}\\\n\r]*)*+{quote}"
    for quote in "'\""
)
_VALUE = rf"(?:{_STRING}|None|True|False|[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?)"

_PAIR = rf"{_VALUE}\s*:\s*{_VALUE}"
_INNERMOST_CONTAINER = "|".join(
    rf"\{opening}\s*+(?:{item}\s*+(?:,\s*+|(?=\{closing})))*+\{closing}"
    for opening, item, closing in (
        ("[", _VALUE, "]"),
        ("(", _VALUE, ")"),
        ("{", _PAIR, "}"),
    )
)
# Matches from a key's colon through any enclosing lists, up to the first innermost container.
_NESTING_PREFIX = (
    rf"\s*+(?:(?!{_INNERMOST_CONTAINER})[\[(]\s*+(?:{_VALUE}\s*+,\s*+)*+)*+"
)
_NESTED_VALUE = rf"""\G((?:{_STRING}|[^'":]++|:(?!{_NESTING_PREFIX}(?:{_INNERMOST_CONTAINER})))*+:{_NESTING_PREFIX})(?:{_INNERMOST_CONTAINER})"""

_TOKEN = rf"{_VALUE}|\S"
_INNERMOST_SHAPE = r"\[(?:[sv](?:,|(?=\])))*+\]|\{(?:s:[sv](?:,|(?=\})))*+\}"
# JSON numbers cannot have a leading plus or zero, and need digits on both sides of a decimal point.
_JSON_NUMBER_EDITS = (
    (r"^\+?(-?)(?:0(?=\d))*", "$1"),
    (r"(?<!\d)\.", "0."),
    (r"\.(?!\d)", ".0"),
)

_STRING_SEGMENT = rf"(?s)\\(?:{_CODE_POINT}|[0-7]{{1,3}}|.)|[^\\]++"
# Python's single-character escape sequences and their decoded values.
_ESCAPE_LETTERS = "\\'\"abfnrtv"
_ESCAPED_CHARACTERS = "\\'\"\a\b\f\n\r\t\v"


def is_record_list(column: str) -> Column:
    """Check whether a column holds one complete record list. False for null or truncated text."""
    list_pattern = text_literal(rf"\A\s*\[\s*(?:{_build_record_pattern([])})*+\]\s*\z")
    return F.expr(f"coalesce({_flatten_sql(column)} RLIKE {list_pattern}, false)")


def extract_record_values(column: str, key: str) -> Column:
    """Extract ``key`` from each record as a string, in list order; null if the list is malformed.

    None values and missing keys become null elements. Booleans become "True" and "False".
    """
    return F.expr(_extract_values_sql(column, [key]))


def records(column: str, *keys: str) -> Column:
    """Extract an array of structs with one string field per key. See ``extract_record_values``."""
    fields = ", ".join(
        f"cells[i * {len(keys)} + {offset}] AS {quoted(key)}"
        for offset, key in enumerate(keys)
    )
    record_slots = f"slice(cells, 1, int(size(cells) DIV {len(keys)}))"
    structs = f"transform({record_slots}, (cell, i) -> struct({fields}))"
    return F.expr(let("cells", _extract_values_sql(column, keys), structs))


def parse_literal_document(column: str) -> Column:
    """Convert a literal of arbitrarily nested lists and string-keyed dicts to JSON; null if invalid.

    The returned struct also holds the maximum nesting ``depth`` and a ``scalar_count`` that excludes
    keys. For validation, the text is reduced to a shape with "s" for strings and "v" for other
    values. Innermost containers are collapsed level by level; a valid literal reduces to one value.
    """
    tokens = f"regexp_extract_all({quoted(column)}, {text_literal(_TOKEN)}, 0)"
    token_type = f"""CASE
        WHEN contains('[]{{}},:', token) THEN token
        WHEN length(token) = 1 AND token NOT BETWEEN '0' AND '9' THEN '?'
        WHEN ascii(token) IN (34, 39) THEN 's'
        ELSE 'v'
    END"""
    collapsed = f"regexp_replace(state.now, {text_literal(_INNERMOST_SHAPE)}, 'v')"
    reduced_shape = f"""aggregate(
        sequence(0, length(shape) DIV 2),
        struct(shape AS now, '' AS earlier, -1 AS depth),
        (state, step) -> if(state.now = state.earlier, state,
            struct({collapsed} AS now, state.now AS earlier, state.depth + 1 AS depth)))"""
    json_number = "token"
    for pattern, replacement in _JSON_NUMBER_EDITS:
        json_number = (
            f"regexp_replace({json_number}, {text_literal(pattern)}, '{replacement}')"
        )
    json_string = let(
        "list",
        f"to_json(array({_decode_token_sql()}))",
        "substr(list, 2, length(list) - 2)",
    )
    json_token = f"""CASE
        WHEN token = ',' AND get(tokens, at + 1) IN (']', '}}') THEN ''
        WHEN length(token) = 1 THEN token
        WHEN ascii(token) IN (34, 39) THEN {json_string}
        WHEN token = 'None' THEN 'null'
        WHEN token IN ('True', 'False') THEN lower(token)
        ELSE {json_number}
    END"""
    document = f"""if(rest.now IN ('s', 'v'), struct(
        array_join(transform(tokens, (token, at) -> {json_token}), '') AS document,
        rest.depth AS depth,
        regexp_count(shape, '[sv](?!:)') AS scalar_count), NULL)"""
    shape = f"array_join(transform(tokens, token -> {token_type}), '')"
    return F.expr(
        let("tokens", tokens, let("shape", shape, let("rest", reduced_shape, document)))
    )


def _flatten_sql(column: str) -> str:
    """Build SQL that replaces nested values with None, innermost first."""
    text, open_bracket = quoted(column), r"[\[({]"
    collapsed = f"regexp_replace(state.now, {text_literal(_NESTED_VALUE)}, '$1None')"
    flattened = f"""aggregate(
        sequence(1, regexp_count({text}, {text_literal(open_bracket)})),
        struct({text} AS now, '' AS earlier),
        (state, step) -> if(state.now = state.earlier, state,
            struct({collapsed} AS now, state.now AS earlier))).now"""
    nesting_pattern = text_literal(rf":\s*{open_bracket}")
    return f"if({text} RLIKE {nesting_pattern}, {flattened}, {text})"


def _build_record_pattern(keys: Sequence[str]) -> str:
    """Build a regex for one record and its trailing comma, capturing the value of each key."""
    key_patterns = (
        rf"""(?:'{key}'|"{key}")\s*:\s*({_VALUE})""" for key in map(re.escape, keys)
    )
    entry = "|".join([*key_patterns, _PAIR])
    return rf"\{{\s*(?:(?:{entry})\s*(?:,\s*|(?=\}})))*+\}}\s*(?:,\s*|(?=\]))"


def _extract_values_sql(column: str, keys: Sequence[str]) -> str:
    """Build SQL that extracts the decoded values of ``keys`` as a flat array in record order.

    Each record is rewritten to its requested values, each terminated by a carriage return, which
    cannot occur in a literal. The closing bracket is kept only if all preceding records match.
    """
    anchor = r"\G(?:\A\s*\[\s*|(?!\A))"
    pattern = rf"(?s){anchor}(?:{_build_record_pattern(keys)}|(\])\s*\z)|.+"
    replacement = "\r".join(f"${group}" for group in range(1, len(keys) + 2))
    replace_args = ", ".join(map(text_literal, [pattern, replacement]))
    delimited = f"regexp_replace({_flatten_sql(column)}, {replace_args})"
    values = f"transform(slice(tokens, 1, size(tokens) - {len(keys) + 1}), token -> {_decode_token_sql()})"
    values_or_null = f"if(element_at(tokens, -1) = ']', {values}, NULL)"
    return let("tokens", f"split({delimited}, chr(13))", values_or_null)


def _decode_token_sql() -> str:
    unquoted = "substr(token, 2, length(token) - 2)"
    return f"""CASE
        WHEN contains(token, chr(92)) THEN {_unescape_sql(unquoted)}
        WHEN startswith(token, chr(39)) OR startswith(token, chr(34)) THEN {unquoted}
        WHEN token <> '' AND token <> 'None' THEN token
    END"""


def _unescape_sql(text: str) -> str:
    letters = text_literal(_ESCAPE_LETTERS)
    characters = text_literal(_ESCAPED_CHARACTERS)
    segments = f"regexp_extract_all({text}, {text_literal(_STRING_SEGMENT)}, 0)"
    return f"""array_join(transform({segments}, piece -> CASE
        WHEN NOT startswith(piece, chr(92)) THEN piece
        WHEN substr(piece, 2, 1) IN ('x', 'u', 'U') THEN {_hex_to_char_sql("substr(piece, 3)")}
        WHEN substr(piece, 2, 1) BETWEEN '0' AND '7'
            THEN {_hex_to_char_sql("conv(substr(piece, 2), 8, 16)")}
        WHEN substr(piece, 2) = chr(10) THEN ''
        WHEN contains({letters}, substr(piece, 2))
            THEN translate(substr(piece, 2), {letters}, {characters})
        ELSE piece
    END), '')"""


def _hex_to_char_sql(hex_digits: str) -> str:
    """Build SQL that decodes a hex code point, prepending a BOM because the decoder strips one."""
    return f"decode(unhex('0000FEFF' || lpad({hex_digits}, 8, '0')), 'UTF-32')"
