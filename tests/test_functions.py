"""Tests for column expressions. All names and malformed strings are synthetic."""

from __future__ import annotations

import ast
import json
import random

from pyspark.sql import functions as F

from reelcare.functions.literals import (
    is_record_list,
    parse_literal_document,
    extract_record_values,
    records,
)
from reelcare.functions.names import (
    edit_names,
    join_names,
    extract_json_names,
    nth_name,
)
from reelcare.functions.parsing import (
    parse_iso_date,
    parse_numeric_id,
    truncate_to_integer,
)
from reelcare.functions.sql import text_literal
from reelcare.functions.text import drop_last_char, item_after, split_tokens
from reelcare.plans.claims.code_sets import diabetes_type
from reelcare.plans.claims.eligibility import age_band
from tests.support import parse_date, make_df


def evaluate(spark, expression, values, schema="x string"):
    return [
        row[0]
        for row in make_df(spark, schema, zip(values)).select(expression).collect()
    ]


def assert_maps(spark, expression, cases, schema="x string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, schema))) == cases


def test_list_literal_parsing_matches_python(spark):
    rng = random.Random(1)
    tokens = [
        "None",
        "True",
        "'",
        '"',
        "\\",
        "\\x41",
        "'name': 'x'",
        "}, {",
        "]",
        "a",
        " ",
        "$1",
    ]
    tokens += [
        "\n",
        "\r",
        "\t",
        "\0",
        "\xa0",
        "\u200b",
        "\ufeff",
        "\U000e0041",
        "é",
        "🎬",
    ]

    def make_value():
        text = "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        return rng.choice([text, text, text, None, True, -12, 1.5e-9])

    def make_record():
        return {
            k: make_value()
            for k in rng.sample(["name", "job", "names", 3], rng.randint(0, 4))
        }

    record_lists = [
        [make_record() for _ in range(rng.randint(0, 4))] for _ in range(1500)
    ]
    parsed = evaluate(spark, records("x", "name", "job"), map(repr, record_lists))
    assert [[tuple(row) for row in parsed_rows] for parsed_rows in parsed] == [
        [
            tuple(
                None if r.get(key) is None else str(r[key]) for key in ("name", "job")
            )
            for r in items
        ]
        for items in record_lists
    ]


def test_handwritten_literal_parsing_matches_python(spark):
    texts = [
        ' [\n {"name" : "A",} , {} ,\r\n] ',
        "[{'name': 'first', 'name': 'last'}]",
        r"[{'name': '\101\7\a\b\f\v\"'}]",
        "[{'name': 'one \\\nline'}]",
    ]
    expected = [
        [record.get("name") for record in ast.literal_eval(text)] for text in texts
    ]
    assert evaluate(spark, extract_record_values("x", "name"), texts) == expected


def test_nested_values_are_validated_but_not_extracted(spark):
    rng = random.Random(2)

    def make_value(depth):
        items = [
            make_value(depth - 1) for _ in range(rng.randint(0, 3) if depth else 0)
        ]
        return rng.choice(
            ["x: ['", None, 1.5, items, tuple(items), dict(zip(["name", 2], items))]
        )

    lists = [
        [{"a": make_value(5), "name": f": [{n}]", "z": make_value(5)} for n in "12"]
        for _ in range(300)
    ]
    texts = [
        *map(repr, lists),
        "[{'name': ['B']}]",
        "[{'a': [1 2]}]",
        "[{'a': [{1: 2]}]",
    ]
    expected = [*[[": [1]", ": [2]"]] * 300, [None], None, None]
    assert evaluate(spark, extract_record_values("x", "name"), texts) == expected


def test_arbitrarily_nested_literals_convert_to_json(spark):
    rng = random.Random(3)
    scalars = [
        "",
        "None",
        'it\'s "x": [',
        "\\\n\0é\u200b🎬",
        None,
        True,
        False,
        7,
        -12,
        1.5e-9,
    ]

    def make_value(depth):
        items = [
            make_value(depth - 1) for _ in range(rng.randint(0, 3) if depth else 0)
        ]
        return rng.choice([rng.choice(scalars), items, dict(zip(scalars, items))])

    def get_stats(item):
        if not isinstance(item, list | dict):
            return 0, 1
        stats = list(map(get_stats, item.values() if isinstance(item, dict) else item))
        return 1 + max((depth for depth, _ in stats), default=0), sum(
            count for _, count in stats
        )

    texts = [
        *(repr(make_value(4)) for _ in range(400)),
        "[+1, .5, -2., 1.e3, {'a': 00,}, ]",
    ]
    for text, parsed in zip(texts, evaluate(spark, parse_literal_document("x"), texts)):
        expected = ast.literal_eval(text)
        assert (json.loads(parsed.document), *parsed[1:]) == (
            expected,
            *get_stats(expected),
        )
    nested = "[" * 1000 + "]" * 1000
    invalid = [
        None,
        "",
        "[",
        "[1 2]",
        "[,]",
        "{1: 2}",
        "{'a'}",
        "['a]",
        "[s]",
        "[] []",
        nested[1:],
    ]
    parsed = evaluate(spark, parse_literal_document("x"), [nested, *invalid])
    assert parsed == [(nested, 1000, 0)] + [None] * len(invalid)


def test_malformed_list_returns_null_instead_of_partial_result(spark):
    valid = repr([{"name": "A ] B", "job": None}, {"name": "O'Neil }]"}])
    texts = [valid[:end] for end in range(len(valid))] + [
        valid[1:],
        f"{valid} x",
        valid * 2,
    ]
    texts += [
        None,
        "]",
        "5.5",
        "{'name': 'A'}",
        "[1]",
        "[None]",
        "[,]",
        "[{} {}]",
        "[{'name'}]",
    ]
    texts += [
        "[{'name': null}]",
        r"[{'name': '\xZZ'}]",
        "[{'name': 'a\nb'}]",
        "[[{}]]",
        "[{}]]",
    ]
    assert evaluate(spark, extract_record_values("x", "name"), texts) == [None] * len(
        texts
    )
    assert evaluate(spark, is_record_list("x"), [valid, *texts]) == [True] + [
        False
    ] * len(texts)


def test_long_lists_and_values_are_not_truncated(spark):
    names = [f"Extra {n}" for n in range(30_000)] + ["'\\\"" * 30_000]
    text = repr([{"name": name} for name in names])
    assert evaluate(spark, extract_record_values("x", "name"), [text]) == [names]


def test_edit_join_and_index_name_lists(spark):
    name_lists = [[], ["TV Movie"], ["Drama", "Science Fiction"], ["Drama", None], None]
    edited = edit_names("x", ["TV Movie"], {"Science Fiction": "Sci-Fi"})
    schema = "x array<string>"
    joined = evaluate(spark, join_names(edited, " "), name_lists, schema)
    assert joined == [" ", " ", "Drama Sci-Fi", None, None]
    second_names = evaluate(spark, nth_name("x", 1, " "), name_lists, schema)
    assert second_names == [" ", " ", "Science Fiction", None, None]


def test_extract_json_names_requires_single_valid_document(spark):
    valid = '{"é": [{"name": "🎬"}], "genres": [{"name": "Épée"}, {"name": null}, 3]}'
    invalid = [
        valid[:-1],
        f"{valid} x",
        f"{valid}]",
        valid.replace('"', "'"),
        "{}",
        "",
        None,
    ]
    cases = {
        valid: ["Épée", None, None],
        '{"genres": []}': [],
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, extract_json_names("x", "genres"), cases)


def test_parse_iso_date_rejects_invalid_dates_and_formats(spark):
    invalid = [
        "2001-02-29",
        "2001-2-3",
        "2001",
        " 2001-02-03",
        "2001-02-03\n",
        "0000-01-01",
        "",
        None,
    ]
    assert_maps(
        spark,
        parse_iso_date("x"),
        {"2000-02-29": parse_date("2000-02-29"), **dict.fromkeys(invalid)},
    )


def test_parse_numeric_id_requires_1_to_18_ascii_digits(spark):
    invalid = ["", "9" * 19, "-1", "1.0", " 1", "1\n", "١", None]
    assert_maps(
        spark,
        parse_numeric_id("x"),
        {"0042": 42, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid)},
    )


def test_truncate_to_integer_drops_fractional_part(spark):
    values = [2009.7, -1.5, float("nan"), float("inf"), None]
    assert evaluate(spark, truncate_to_integer("x"), values, "x double") == [
        2009,
        -1,
        None,
        None,
        None,
    ]


def test_drop_last_char_removes_one_code_point(spark):
    assert_maps(
        spark,
        drop_last_char("x"),
        {"ab\xa0": "ab", "a🎬": "a", "a": "", "": "", None: None},
    )


def test_split_tokens_uses_literal_delimiter_and_keeps_empty_tokens(spark):
    assert_maps(
        spark,
        split_tokens("x", "|"),
        {"a||b|": ["a", "", "b", ""], "": [""], None: None},
    )


def test_item_after_uses_last_marker(spark):
    cases = {
        "A (director); B (screenplay); C, D": "D",
        "A (screenplay); B, X (screenplay); C": " ",
        "A, B (directors); C, D": "B (directors); C",
        None: None,
    }
    assert_maps(spark, item_after("x", "screenplay); ", ", ", 1, " "), cases)


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\ \\n \\% \\u0041 \n \" `"
    assert evaluate(spark, F.expr(text_literal(text)), [None]) == [text]


def test_diabetes_types(spark):
    cases = {
        "Type 2 diabetes": "TYPE 2",
        "diabetes TYPE||": "TYPE 2",
        "Diabetes type 2": "OTHERS",
        "Diabetes type\xa02 x": "OTHERS",
        "Diabetes typeII": "TYPE 1",
        "Diabetes type II or unspecified type": "OTHERS",
        "Type 2 fracture": "OTHERS",
        None: "OTHERS",
    }
    assert_maps(spark, diabetes_type(), cases, "description string")


def test_age_bands(spark):
    cases = {
        0: "0-12",
        12: "0-12",
        13: "13-17",
        65: "56-65",
        66: "65+",
        None: "-",
        -1: None,
    }
    assert_maps(spark, age_band(), cases, "age int")
