"""Shared sample texts and tables. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "  leading,   inner and trailing  ",
    "It's he'll DON'T 'tis we've\n\n\nnew line\r\nend\n",
    "naïve Ünïcödé ẞ İ é ́ 日本語のテキスト 🙂🙂 \U0001f9ea",
    "no break   wide　   line\u0085 \x1c \x1f x \n",
    "marker ▁ in▁side ▁▁ text ▁",
    "a<|endoftext|>b \n\n<|endoftext|> <|endoftext|><|endoftext <s> </s> <unk>",
    "nul\x00 byte � ﻿ 12345 3.14159",
    " " * 70 + "x" + "\n" * 9,
    "z" * 20_000,
    "a long text that goes on and on\n" * 4000,
]


def random_texts(
    count: int, fragments: Sequence[str], max_fragments: int = 30, seed: int = 1
) -> list[str]:
    """Generate texts by concatenating randomly chosen fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def make_edge_case_rows(texts: Iterable[str | None] = ()) -> list[tuple]:
    """Build ``(id, text)`` rows: edge cases, ``texts``, a duplicate row, a reused ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    return [
        *rows,
        rows[6],
        (5, "another text under a used id"),
        (None, "a text without an id"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *colliding_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, plus the given dummy columns."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns(
        {name: F.lit("junk") for name in ("_computed", "a.b", *colliding_columns)}
    )


def read_sample_rows(folder: str, table: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
