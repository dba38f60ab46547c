"""Job entry points that run each operator on a full table, given a session and input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.llm import (
    chat,
    language,
    packing,
    pieces,
    pii,
    prefix_trie,
    quality,
    rank_codec,
    repair,
    search,
    simhash,
    style_tree,
    token_counts,
)
from reelcare.llm.inputs import (
    BYTE_BPE_FILE,
    BYTE_RANKS_FILE,
    PIECE_MODEL_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from reelcare.llm.pii_rules import SEED_KINDS


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and hash the ids and decoded text."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    return pieces.encode(docs_df, model_path, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Split documents into chunks and bin-pack them into sequences of ``capacity`` tokens."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return packing.pack_documents(
        docs_df, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), capacity
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = language.fit_language_model(docs_df.filter("NOT held_out"))
    return language.with_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation with its loss spans, from an event log or from completed turns."""
    conversations_df = read_corpus_table(spark, data_dir, "conversations")
    is_event_log = {"message_id", "seq", "kind"} <= set(conversations_df.columns)
    return chat.render_transcripts(
        chat.replay_events(
            conversations_df if is_event_log else chat.turns_to_events(conversations_df)
        )
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality metrics against base rules and corpus reference profiles."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return quality.with_quality(
        docs_df, quality.fit_reference_profiles(docs_df)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "char_distance", "word_distance"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find each query's top ``k`` neighbours by inner product, excluding self-matches.

    The queries are the vectors whose id is divisible by ``query_every``.
    """
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return search.top_inner_products(
        vectors_df.filter(f"vec_id % {query_every} = 0"), vectors_df, k
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    counts_df = token_counts.with_token_count(
        docs_df, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    return counts_df.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {limit} AS over_limit",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts_df = style_tree.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.selectExpr("*", "bigint(length(text)) AS n_chars")


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's validated PII spans, and list all detected spans."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    validated_spans_expr = f"filter(spans, s -> s.kind IN {SEED_KINDS})"
    return pii.detect_pii(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) n_{kind}"
            for kind in SEED_KINDS
        ),
        f"sha2({format_spans(validated_spans_expr)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash the ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return rank_codec.encode(
        docs_df, ranks_path, packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every conversation with the minimum-cost edits that make its roles alternate."""
    conversations_df = read_corpus_table(spark, data_dir, "conversations")
    return repair.repair_conversations(conversations_df).turns.drop("part")


def conversation_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's error counts and the minimum-cost edits that would repair it."""
    return repair.repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    ).report


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trie of the conversations' opening turns, with prefix-sharing savings per subtree."""
    return prefix_trie.build_prefix_trie(
        read_corpus_table(spark, data_dir, "conversations")
    )
