"""Per-stage and end-to-end tests for the corpus pipeline. All injected texts are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelcare.llm.pii_rules import IDENTIFIER, find_mentions
from reelcare.workspace import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import make_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_leaves_clean_documents(spark, sample_dir):
    high_quality_ids = {
        label["doc_id"]
        for label in read_sample_rows(sample_dir, "labels")
        if label["quality"]
    }
    input_rows = [
        tuple(doc.values()) for doc in read_sample_rows(sample_dir, "documents")
    ]
    base_text = max(
        (text for doc_id, text, *_ in input_rows if doc_id in high_quality_ids), key=len
    )
    injected_texts = [
        base_text + " jo@mail.example.com",
        base_text + " again",
        base_text.upper(),
        *EDGE_CASE_TEXTS,
    ]
    input_rows += [
        (i - 100, text, None, None, None) for i, text in enumerate(injected_texts)
    ] * 2
    colliding_columns = {
        name: F.lit("junk")
        for name in ("kept", "score", "doc", "key", "spans", "length")
    }
    docs = source_df = make_df(spark, DOCUMENTS_SCHEMA, input_rows).withColumns(
        colliding_columns
    )

    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == source_df.dtypes
        texts_by_stage[name] = dict(rows(docs, "doc_id", "text"))

    assert {doc_id for doc_id in texts_by_stage["quality_rules"] if doc_id < 0} == {
        -100,
        -99,
    }
    assert len(high_quality_ids - texts_by_stage["language_id"].keys()) <= 0.03 * len(
        high_quality_ids
    )
    assert {
        doc_id for doc_id in texts_by_stage["simhash_near_dedup"] if doc_id < 0
    } == {-100}
    assert (
        len(set(texts_by_stage["pii"].values()))
        == len(texts_by_stage["simhash_near_dedup"])
        == docs.count()
    )
    assert texts_by_stage["pii"][-100].endswith(" [EMAIL]")
    for doc_id, original_text in texts_by_stage["simhash_near_dedup"].items():
        has_pii = any(
            mention.kind != IDENTIFIER for mention in find_mentions(original_text)
        )
        assert (texts_by_stage["pii"][doc_id] != original_text) == has_pii
        assert all(
            mention.kind == IDENTIFIER
            for mention in find_mentions(texts_by_stage["pii"][doc_id])
        )
    assert (
        docs.filter("n_chars IS DISTINCT FROM length(text) OR kept <> 'junk'").count()
        == 0
    )

    packed_df = corpus_pipeline.pack_sequences(spark, docs, sample_dir)
    assert {doc_id for (doc_id,) in rows(packed_df, "doc_id")} == texts_by_stage[
        "pii"
    ].keys()


@pytest.mark.parametrize("english", [["en"], ["en", "en-US", "en-GB"]])
def test_drops_unknown_languages_regardless_of_label_variants(
    spark, sample_dir, english
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    variant = F.lit(english)[F.expr(f"int(doc_id % {len(english)})")]
    docs = docs.withColumn(
        "lang", F.when(docs.lang == "en", variant).otherwise(docs.lang)
    )
    unknown_lang_rows = [
        (-1, "это текст на другом языке", None, None, 0),
        (-2, "12 34", "en", None, 0),
    ]
    filtered_df = corpus_pipeline.filter_language(
        spark, docs.union(make_df(spark, DOCUMENTS_SCHEMA, unknown_lang_rows)), ""
    )
    ids = [doc_id for (doc_id,) in rows(filtered_df, "doc_id")]
    assert min(ids) >= 0 and len(ids) >= 0.99 * docs.count()


@pytest.mark.parametrize("texts", [[], [" ".join(f"word{i}" for i in range(30))]])
def test_runs_end_to_end_on_empty_or_unlabelled_table(spark, tmp_path, texts):
    input_rows = [(1, text, None, None, None) for text in texts]
    make_df(spark, DOCUMENTS_SCHEMA, input_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows(packed_df, "doc_id", "sequence_id", "offset") == [(1, 0, 0)] * len(
        texts
    )
