"""Input helpers for corpus tables, tokenizer files and language labels."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.sources import files
from reelcare.sources.tables import repartition_small_scan

BYTE_BPE_FILE = "byte_bpe_50k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` with enough partitions to use all cores."""
    path = f"{data_dir.rstrip('/')}/{table_name}.parquet"
    return repartition_small_scan(
        spark.read.parquet(path), files.get_path_stats(spark, path)
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``.

    The file only needs to exist on the driver; its contents are sent to the executors.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise FileNotFoundError(
            f"name the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return Path(tokenizer_dir, filename)


def count_docs_by_language(docs_df: DataFrame, top_n: int) -> dict[str, int]:
    """Count documents for the ``top_n`` most frequent ``lang`` labels, breaking ties by label."""
    counts_df = (
        docs_df.select(F.col("lang").cast("string")).dropna().groupBy("lang").count()
    )
    return dict(counts_df.orderBy(F.desc("count"), "lang").take(top_n))
