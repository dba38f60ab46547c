"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

Follows Jauhiainen, Lindén and Jauhiainen (2016). A word in any language's vocabulary is scored by
its log frequency in each language. Any other word gets the mean score of its longest known
n-grams. A text's score is the mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.functions.sql import text_literal
from reelcare.llm.batches import (
    TextSegments,
    to_binary_keys,
    counts_to_offsets,
    to_code_points,
    dictionary_encode_segments,
    parent_indices,
    concat_ranges,
    iter_slices,
    split_words,
    sanitize_text,
    with_batch_columns,
)
from reelcare.llm.inputs import count_docs_by_language
from reelcare.operators.joins import skew_join
from reelcare.workspace import ScratchFolder, shuffle_partitions

UNDETERMINED = "und"

# Features are keyed by n-gram length; this key is reserved for whole words.
_WORD_FEATURE_KEY = 0
# Number of buckets in the word frequency vectors used to compare languages.
_PROFILE_WIDTH = 4096
# Number of (word, language) pairs scored per batch.
_GAINS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class Features:
    """Sparse feature-by-language gain matrix for whole words or for n-grams of one length.

    A gain is the log ratio of a feature's frequency to the frequency assumed for unseen features,
    so unseen features need no entry.
    """

    keys: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their features, keyed by n-gram length in backoff order.

    ``likeness`` holds the pairwise cosine similarity of the languages' word frequencies.
    """

    languages: list[str]
    features: dict[int, Features]
    likeness: np.ndarray | None = None


def fit_language_model(
    docs: DataFrame,
    sample_documents: int = 2000,
    max_ngram_length: int = 4,
    most_features: int = 50_000,
    most_languages: int = 512,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows where either is null.

    Languages with more than ``sample_documents`` distinct texts are downsampled by text hash to
    about that many, so duplicates have no effect. A feature is kept if its relative frequency for
    its language and length is at least 1 / ``most_features``, so at most ``most_features`` are
    collected per language and length. Only the ``most_languages`` labels with the most distinct
    texts are used; the rest are treated as null. Input with no labelled words gives an empty model.
    """
    labelled = docs.select("text", F.col("lang").cast("string")).dropna()
    doc_counts = count_docs_by_language(
        labelled.select("lang", F.xxhash64("text")).distinct(), most_languages
    )
    if not doc_counts:
        return LanguageModel([], {})
    map_entries = ", ".join(
        f"{text_literal(lang)}, {count}L" for lang, count in doc_counts.items()
    )
    doc_count = F.expr(f"map({map_entries})[lang]")
    sample = labelled.filter(F.pmod(F.xxhash64("text"), doc_count) < sample_documents)
    num_partitions = shuffle_partitions(docs.sparkSession)
    word_counts = (
        sample.select(sanitize_text(), "lang")
        .distinct()
        .mapInArrow(_count_words, "lang string, word string, n long")
        .repartition(num_partitions, "lang", "word")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    lengths_sql = (
        f"sequence({_WORD_FEATURE_KEY}, least({max_ngram_length}, length(word) + 2))"
    )
    starts_sql = (
        f"sequence(1, if(length = {_WORD_FEATURE_KEY}, 1, length(word) + 3 - length))"
    )
    feature_sql = f"if(length = {_WORD_FEATURE_KEY}, word, substr(concat(' ', word, ' '), start, length))"
    with ScratchFolder(docs.sparkSession) as scratch:
        feature_counts = scratch.keep(
            word_counts.selectExpr("*", f"explode({lengths_sql}) AS length")
            .selectExpr("*", f"explode({starts_sql}) AS start")
            .withColumn("feature", F.expr(feature_sql))
            .filter("feature <> ' '")
            .groupBy("lang", "length", "feature")
            .agg(F.sum("n").alias("n"))
        )
        totals = feature_counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
        # Unseen features are assumed to be ten times rarer than the frequency cutoff.
        gain_sql = f"ln({10 * most_features}D * n / total) AS gain"
        gain_table = (
            skew_join(feature_counts, totals, ["lang", "length"])
            .filter(f"n * {most_features}D >= total")
            .selectExpr("lang", "length", "feature", gain_sql)
            .toArrow()
        )
    return _build_model(
        gain_table.sort_by([("feature", "ascending"), ("lang", "ascending")])
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``clarity``, using only the full ``text``.

    ``score`` is the predicted language's per-word likelihood, normalized over all trained languages
    plus an empty baseline model. Labels for the same language, such as 'en' and 'en-US', split the
    score. ``clarity`` therefore compares the prediction only with the baseline and the strongest
    alternative, weighted by its dissimilarity to the prediction. It is near 1 for unambiguous text
    and about 0.5 for evenly mixed text or an unknown script.

    Ties resolve to the first label. Texts that are null or have no letters get ``und`` and zero
    scores, as do all texts if the model is empty. Each text must fit in a single task. All rows are
    preserved, including duplicates, empty input gives empty output, and no shuffle is needed.
    """
    predict_fn = partial(_predict, model)
    schema = "lang_pred string, score double, clarity double"
    return with_batch_columns(docs, lambda: predict_fn, schema, sanitize_text())


def _build_model(gain_table: pa.Table) -> LanguageModel:
    languages = sorted(gain_table["lang"].unique().to_pylist())
    lengths = sorted(
        gain_table["length"].unique().to_pylist(),
        key=lambda n: (n != _WORD_FEATURE_KEY, -n),
    )
    features = {}
    for length in lengths:
        entries = gain_table.filter(pc.field("length") == length)
        encoded = entries["feature"].combine_chunks().dictionary_encode()
        keys = encoded.dictionary
        features[length] = Features(
            (
                keys
                if length == _WORD_FEATURE_KEY
                else to_binary_keys(to_code_points(keys)[0].reshape(-1, length))
            ),
            counts_to_offsets(np.bincount(encoded.indices.to_numpy())),
            pc.index_in(entries["lang"], pa.array(languages))
            .to_numpy()
            .astype(np.int64),
            entries["gain"].to_numpy(),
        )
    if not languages:
        return LanguageModel([], {})
    return LanguageModel(
        languages,
        features,
        _language_similarity(features.get(_WORD_FEATURE_KEY), len(languages)),
    )


def _language_similarity(
    word_features: Features | None, num_languages: int
) -> np.ndarray:
    profiles = np.zeros((num_languages, _PROFILE_WIDTH))
    if word_features:
        buckets = parent_indices(np.diff(word_features.bounds)) % _PROFILE_WIDTH
        np.add.at(
            profiles, (word_features.languages, buckets), np.exp(word_features.gains)
        )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True).clip(min=1)
    return np.maximum(profiles @ profiles.T, np.eye(num_languages)).clip(max=1)


def _extract_words(texts: pa.StringArray) -> TextSegments:
    """Extract lowercase runs of letters and marks, applying the regex once per distinct token."""
    tokens = dictionary_encode_segments(*split_words(texts))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+", " "
    )
    words = dictionary_encode_segments(*split_words(normalized))
    counts = words.counts[tokens.slots]
    word_ids = words.slots[concat_ranges(words.bounds[tokens.slots], counts)]
    return TextSegments(
        words.distinct, word_ids, counts_to_offsets(counts)[tokens.bounds]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (docs for batch in batches for docs in iter_slices(batch)):
        words = _extract_words(docs.column(0))
        langs = docs.column(1).dictionary_encode()
        word_lang_ids = np.repeat(
            langs.indices.to_numpy().astype(np.int64), words.counts
        )
        keys, counts = np.unique(word_lang_ids << 32 | words.slots, return_counts=True)
        lang_ids, word_ids = np.divmod(keys, 1 << 32)
        columns = [
            langs.dictionary.take(lang_ids),
            words.distinct.take(word_ids),
            counts,
        ]
        yield pa.record_batch(columns, ["lang", "word", "n"])


def _predict(model: LanguageModel, texts: pa.StringArray) -> list:
    if not model.languages:
        return [[UNDETERMINED] * len(texts), *np.zeros((2, len(texts)))]
    words = _extract_words(texts)
    batch_size = max(_GAINS_PER_STEP // len(model.languages), 1)
    starts = range(0, max(len(words.distinct), 1), batch_size)
    gain_matrix = np.hstack(
        [
            _word_gains(model, words.distinct.slice(start, batch_size))
            for start in starts
        ]
    )
    total_gains = np.array([words.totals(gains) for gains in gain_matrix])
    mean_gains = total_gains / np.maximum(words.counts, 1)
    odds = np.exp(mean_gains)
    predicted_ids = mean_gains.argmax(0)
    alternative_odds = (odds * (1 - model.likeness[:, predicted_ids])).max(0)
    scores = odds.max(0) / (odds.sum(0) + 1), odds.max(0) / (
        odds.max(0) + alternative_odds + 1
    )
    has_letter = pc.match_substring_regex(texts, r"\pL")
    labels = pc.if_else(
        has_letter, pa.array(model.languages).take(predicted_ids), UNDETERMINED
    )
    return [labels, *(pc.if_else(has_letter, score, 0.0) for score in scores)]


def _word_gains(model: LanguageModel, words: pa.StringArray) -> np.ndarray:
    """Return language-by-word mean gains, using each word's first backoff level with a match."""
    gains = np.zeros((len(model.languages), len(words)))
    code_points, padded_lengths = to_code_points(
        pc.binary_join_element_wise("", words, "", " ")
    )
    offsets = counts_to_offsets(padded_lengths)
    unscored = np.arange(len(words))
    for length, features in model.features.items():
        if length == _WORD_FEATURE_KEY:
            keys, word_ids = words, unscored
        else:
            counts = np.maximum(padded_lengths[unscored] - length + 1, 0)
            keys = to_binary_keys(
                code_points[
                    concat_ranges(offsets[unscored], counts)[:, None]
                    + np.arange(length)
                ]
            )
            word_ids = unscored[parent_indices(counts)]
        feature_ids = pc.index_in(keys, features.keys).fill_null(-1).to_numpy()
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        match_counts = np.bincount(word_ids, minlength=len(words))
        entry_counts = np.diff(features.bounds)[feature_ids]
        entries = concat_ranges(features.bounds[feature_ids], entry_counts)
        word_ids = np.repeat(word_ids, entry_counts)
        flat_indices = features.languages[entries] * len(words) + word_ids
        np.add.at(
            gains.reshape(-1),
            flat_indices,
            features.gains[entries] / match_counts[word_ids],
        )
        unscored = unscored[match_counts[unscored] == 0]
    return gains
