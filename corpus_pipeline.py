"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All stages
except the last preserve their input columns, regardless of column names. Every stage processes
whole texts, so each text must fit in a single task. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.llm import language, packing, pii, quality, simhash
from reelcare.llm.inputs import BYTE_BPE_FILE, read_corpus_table, resolve_tokenizer_path
from reelcare.workspace import materialize

# Minimum per-word probability of the top language relative to the best dissimilar language.
MIN_LANGUAGE_CLARITY_SCORE = 0.55


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or not prose in any reference language.

    Labels may be null or wrong. Duplicate rows get the same result, and thresholds are inclusive.
    """
    scored_df = quality.with_quality(
        _nest_row_with_text(docs), quality.fit_reference_profiles(docs)
    )
    return scored_df.filter("kept").select("doc.*")


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently identified as one of the labelled languages.

    Null texts, texts without letters, and ties between dissimilar languages are dropped. Multiple
    labels for one language do not lower the score. If no document is labelled, only the null and
    letter checks apply. Duplicate rows get the same result.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = language.with_language(_nest_row_with_text(docs), model)
    return scored_df.filter(F.col("clarity") >= MIN_LANGUAGE_CLARITY_SCORE).select(
        "doc.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster of near-duplicates.

    Null ids sort last, and duplicate rows or ids keep one row. Null and blank texts form one cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates and null texts. Overlapping spans are merged.
    """
    redacted_df = pii.redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 1,024-token sequence.

    A null text yields only the EOS token. Duplicates are all packed; length ties are broken by id.
    """
    return packing.pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct so that operators cannot overwrite the input columns."""
    return docs.select("text", F.struct("*").alias("doc"))
