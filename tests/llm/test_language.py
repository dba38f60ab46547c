"""Tests for language identification against a reference implementation and held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from reelcare.llm import jobs
from reelcare.llm.language import fit_language_model, with_language
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    random_texts,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df, rows

# Synthetic training sentences.
LABELLED_TEXTS = [
    ("The weather is nothing like the thing they thought. Walking and talking!", "en"),
    ("Die Zeitung und die Ordnung sind nicht schön, sagt der Schüler.", "de"),
    ("Les châteaux et les bateaux de la région sont très beaux", "fr"),
]
UNSEEN_PROBABILITY = 1 / 500_000


def fit(spark, labelled, **settings):
    return fit_language_model(
        make_df(spark, "text string, lang string", labelled), **settings
    )


def extract_words(text):
    return regex.findall(
        r"[\p{L}\p{M}]+", "".join(character.lower()[0] for character in text)
    )


def extract_char_ngrams(word, length):
    if length <= 1:
        return list(word) if length else [word]
    return [f" {word} "[i : i + length] for i in range(len(word) + 3 - length)]


def reference_predictor():
    counts = defaultdict(Counter)
    languages = sorted(lang for _, lang in LABELLED_TEXTS)
    for text, lang in LABELLED_TEXTS:
        for length in range(5):
            counts[lang, length].update(
                f for w in extract_words(text) for f in extract_char_ngrams(w, length)
            )

    def score_word(word, lang):
        for length in (0, 4, 3, 2, 1):
            lang_counts = counts[lang, length]
            log_probs = [
                math.log(
                    lang_counts[feature] / lang_counts.total() or UNSEEN_PROBABILITY
                )
                for feature in extract_char_ngrams(word, length)
                if any(
                    feature in counts[other_lang, length] for other_lang in languages
                )
            ]
            if log_probs:
                return sum(log_probs) / len(log_probs)
        return math.log(UNSEEN_PROBABILITY)

    def predict(text):
        if not regex.search(r"\p{L}", text or ""):
            return "und", 0.0
        word_counts = Counter(extract_words(text))
        likelihoods = [
            math.exp(
                sum(n * score_word(word, lang) for word, n in word_counts.items())
                / word_counts.total()
            )
            for lang in languages
        ]
        return languages[likelihoods.index(max(likelihoods))], max(likelihoods) / (
            sum(likelihoods) + UNSEEN_PROBABILITY
        )

    return predict


def test_scores_match_reference(spark):
    model = fit(
        spark,
        [
            *LABELLED_TEXTS,
            LABELLED_TEXTS[0],
            (None, "es"),
            ("no label", None),
            ("123", "xx"),
        ],
    )
    fragments = [
        "the",
        "ung",
        "eaux",
        "sch",
        "ing",
        "Die",
        "q",
        "é",
        "я",
        " ",
        " ",
        ", ",
        "-",
        "7",
    ]
    input_rows = make_edge_case_rows(random_texts(200, fragments))
    predict = reference_predictor()
    result = with_language(
        make_documents_df(spark, input_rows, "score", "lang_pred", "lang"), model
    )
    assert_same_rows(
        rows(result, "doc_id", "lang_pred", "score"),
        [(doc_id, *predict(text)) for doc_id, text in input_rows],
    )


def test_unseen_words_back_off_and_ties_resolve_to_first_label(spark):
    texts = ["Thinking", "Wohnung", "gâteaux", "яяя", "12 + 3"]
    result = with_language(
        make_documents_df(spark, enumerate(texts)), fit(spark, LABELLED_TEXTS)
    )
    predictions = rows(result, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in predictions] == ["en", "de", "fr", "de", "und"]
    assert predictions[3][2] == pytest.approx(1 / 4)


def test_model_respects_feature_limit(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    model = fit_language_model(docs, sample_documents=20, most_features=300)
    assert model.languages == ["de", "en", "es", "fr"]
    for features in model.features.values():
        assert max(Counter(features.languages).values()) <= 300


@pytest.mark.parametrize("sample_documents", [10, 100])
def test_duplicates_do_not_shrink_training_sample(spark, sample_documents):
    def fit_vocabulary(labelled):
        model = fit(spark, labelled, sample_documents=sample_documents)
        assert model.languages == ["de", "en", "fr", "xx"]
        return set(model.features[0].keys.to_pylist())

    # A synthetic language with one word per text.
    words = sorted(set(random_texts(60, "qxz")) - {""})
    labelled = [*LABELLED_TEXTS, *((word, "xx") for word in words)]
    vocabulary = fit_vocabulary([*labelled, *[(words[0], "xx")] * 20_000])
    assert vocabulary == fit_vocabulary(labelled)
    assert vocabulary.issuperset(words) == (sample_documents >= len(words))


@pytest.mark.parametrize("labelled", [[], [("123", "en")]])
def test_empty_model_predicts_undetermined(spark, labelled):
    model = fit(spark, labelled)
    assert rows(
        with_language(make_documents_df(spark, [(1, "text")]), model), "lang_pred"
    ) == [("und",)]
    assert rows(with_language(make_documents_df(spark, []), model)) == []


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    predictions = jobs.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_language_limit_keeps_most_frequent_labels(spark):
    rare_label_rows = [(f"rare{'x' * (i % 7)}", f"label {i}") for i in range(600)]
    labelled = [
        *LABELLED_TEXTS,
        *((text + " und", lang) for text, lang in LABELLED_TEXTS),
        *rare_label_rows,
    ]
    assert fit(spark, labelled, most_languages=3).languages == ["de", "en", "fr"]
    model = fit(spark, labelled)
    assert len(model.languages) == 512
    result = with_language(make_documents_df(spark, [(1, "les bateaux")]), model)
    assert rows(result, "lang_pred") == [("fr",)]
