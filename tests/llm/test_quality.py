"""Test quality metrics against a Python reference, and filter decisions against sample labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from reelcare.llm import jobs
from reelcare.llm.inputs import read_corpus_table
from reelcare.llm.quality import (
    jensen_shannon_distance,
    fit_reference_profiles,
    with_quality,
)
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    random_texts,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df, sort_rows, rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark, sample_dir):
    return fit_reference_profiles(spark.read.parquet(f"{sample_dir}/documents.parquet"))


def test_jensen_shannon_distance_matches_known_values():
    counts = np.array([[4, 0], [0, 3], [1, 1]])
    distances = jensen_shannon_distance(counts, np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, 0.3112781**0.5])


def test_metrics_match_reference_on_edge_cases(spark, references):
    input_rows = make_edge_case_rows(
        random_texts(300, ["a ", "a ", "é# ", "a\n", "\n", " \r", " "], 80)
    )
    quality_df = with_quality(
        make_documents_df(spark, input_rows, "n_words", "kept"), references
    )
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in input_rows]
    assert rows(quality_df, "doc_id", *BASE_METRIC_COLUMNS) == sort_rows(expected)
    assert rows(quality_df.filter("base_failed AND kept OR kept IS NULL")) == []


def test_reference_profiles_match_known_values(shuffling_spark):
    # Synthetic prose in two languages, plus low-quality text that resembles neither.
    english = "The walker and the painter visited the harbour and the market yesterday"
    french = "le boulanger regarde le jardin pendant que le voisin travaille"
    labelled = [
        *[(english, "en")] * 3,
        (english, "en-GB"),
        *[(french, None)] * 2,
        *[
            (english.upper(), "xx"),
            (english.replace(" ", " # "), None),
            ("buy " * 30, "yy"),
        ]
        * 20,
        (None, "fr"),
        (" ", "fr"),
    ]
    docs_df = make_df(shuffling_spark, "text string, lang string", labelled * 10)
    labelled, unlabelled = fit_reference_profiles(docs_df, common_words=3)
    assert (labelled.name, labelled.words) == ("en", ["the", "and", "harbour"])
    assert labelled.word_shares == pytest.approx([4 / 12, 2 / 12, 1 / 12, 5 / 12])
    assert labelled.class_shares == pytest.approx(
        np.array([59, 1, 0, 11, 0, 0]) / 71, abs=0.005
    )
    assert unlabelled.name == "commonest word: le"


def test_distances_and_filter_decisions_match_reference(spark, sample_dir, references):
    def reference_distance(counts, shares):
        observed_shares = [count / sum(counts) for count in counts]
        pairs = [
            (a, (a + b) / 2)
            for p, q in ((observed_shares, shares), (shares, observed_shares))
            for a, b in zip(p, q)
        ]
        return math.sqrt(sum(a * math.log2(a / mean) for a, mean in pairs if a) / 2)

    def reference_quality(text):
        patterns = [
            r"[\p{Ll}\p{Lo}\p{M}]",
            r"\p{Lu}",
            r"\p{N}+",
            r"\s",
            r"[-.,;:!?'\"()[\]{}]",
        ]
        class_counts = [len(regex.findall(pattern, text)) for pattern in patterns]
        class_counts.append(len(regex.sub("|".join(patterns), "", text)))
        word_counts = Counter(
            word.lower().strip(".,;:!?'\"()") for word in WORD_PATTERN.findall(text)
        )
        n_words, word_distances = word_counts.total(), []
        for profile in references:
            common_counts = [word_counts[word] for word in profile.words]
            word_distances.append(
                reference_distance(
                    [*common_counts, n_words - sum(common_counts)], profile.word_shares
                )
            )
        char_distance = min(
            reference_distance(class_counts, r.class_shares) for r in references
        )
        word_distance = min(word_distances)
        is_outlier = (
            char_distance**2 > 0.15**2 + 0.5 / n_words
            or n_words >= 50
            and word_distance**2 > 0.3**2 + 6 / n_words
        )
        return (
            char_distance,
            word_distance,
            not (is_outlier or reference_metrics(text)[-1]),
        )

    input_rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    quality_df = with_quality(make_documents_df(spark, input_rows), references)
    actual = rows(quality_df, "doc_id", "char_distance", "word_distance", "kept")
    assert_same_rows(
        actual, [(doc_id, *reference_quality(text)) for doc_id, text in input_rows]
    )


def test_char_and_word_histograms_detect_low_quality_text(
    spark, sample_dir, references
):
    good_ids = {
        label["doc_id"]
        for label in read_sample_rows(sample_dir, "labels")
        if label["quality"]
    }
    prose = next(
        doc["text"]
        for doc in read_sample_rows(sample_dir, "documents")
        if doc["doc_id"] in good_ids and len(doc["text"]) > 3000
    )
    keywords = [word for word in prose.split() if len(word) > 6]
    # Deliberately corrupted for the test: all caps, symbol spam, and two keyword lists.
    texts = [prose, prose.upper(), prose.replace(" ", " ### ")]
    texts += [" ".join(keywords), " ".join(keywords[:30])]
    quality_df = with_quality(make_documents_df(spark, enumerate(texts)), references)
    assert rows(quality_df, "doc_id", "kept") == list(
        enumerate([True, False, False, False, True])
    )
    assert not any(failed for (failed,) in rows(quality_df, "base_failed"))


def test_falls_back_to_base_rules_without_reference_profiles(spark):
    assert fit_reference_profiles(make_df(spark, "text string, lang string", [])) == []
    input_rows = [(1, " ".join(f"#{i}" for i in range(30))), (2, None)]
    quality_df = with_quality(make_documents_df(spark, input_rows), [])
    assert rows(quality_df, "doc_id", "char_distance", "kept") == [
        (1, None, True),
        (2, None, False),
    ]
    assert rows(with_quality(make_documents_df(spark, []), [])) == []


def assert_agreement(quality_df, data_dir):
    kept_by_id = dict(rows(quality_df.filter("n_words >= 20"), "doc_id", "kept"))
    labels = [
        label
        for label in read_sample_rows(data_dir, "labels")
        if label["doc_id"] in kept_by_id
    ]
    confusion_matrix = Counter(
        (label["quality"], kept_by_id[label["doc_id"]]) for label in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_filter_decisions_agree_with_labels(spark, large_sample_dir):
    assert_agreement(jobs.quality_report(spark, large_sample_dir), large_sample_dir)


@pytest.mark.parametrize(
    "label",
    [
        "if(doc_id IN ({ten_bad}), NULL, lang)",
        "if(doc_id IN ({all_bad}), 'junk', lang)",
        "string(NULL)",
        "concat(lang, '-', doc_id % 150)",
    ],
)
def test_filter_is_robust_to_noisy_language_labels(spark, large_sample_dir, label):
    bad_ids = [
        str(row["doc_id"])
        for row in read_sample_rows(large_sample_dir, "labels")
        if not row["quality"]
    ]
    lang = F.expr(
        label.format(ten_bad=",".join(bad_ids[:10]), all_bad=",".join(bad_ids))
    )
    docs_df = read_corpus_table(spark, large_sample_dir, "documents").withColumn(
        "lang", lang
    )
    assert_agreement(
        with_quality(docs_df, fit_reference_profiles(docs_df)), large_sample_dir
    )
