"""Quality filters: length and repetition thresholds, and divergence from language profiles.

Prose in a given language has a fairly stable distribution of character classes and common words.
Menus, keyword lists, all-caps text and symbol spam do not. Each document's two histograms are
compared with those of the corpus's languages by Jensen-Shannon distance, which ranges from 0 to 1.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.llm.batches import (
    TextSegments,
    to_binary_keys,
    to_object_array,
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
from reelcare.workspace import ScratchFolder

CHARACTER_CLASSES = ("letter", "capital", "number", "space", "punctuation", "symbol")
# Punctuation used in prose, other than dashes, brackets and typographic quotes.
_SENTENCE_PUNCTUATION = ".,;:!?'\"¡¿…。、，！？।،"
# The characters that n_symbols counts.
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 8
# A character class's share of a document is rounded to a multiple of 1 / _SHARE_BINS.
_SHARE_BINS = 500

# Prose thresholds: minimum letter share and maximum symbol share; the share of all words that are
# repeats of the most frequent ones; and the maximum ratio of their mean length to the overall mean.
_PROSE_LETTERS, _PROSE_SYMBOLS = 0.6, 0.02
_LEADING_WORDS = 10
_PROSE_REPEATS = (0.05, 0.5)
_PROSE_BREVITY = 0.75
_MAX_INVERSE_WORD_FREQUENCY = 500
# Groups whose word histograms are within this distance are treated as the same language.
_SAME_LANGUAGE_MAX_DISTANCE = 0.15
# The name prefix for unlabelled groups, and the sentinel key for a group's total word count.
_UNLABELLED, _ALL_WORDS = "commonest word: ", ""

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``with_quality``.

    Histograms of short texts are noisy, so a distance check needs at least ``*_test_words`` words,
    and the squared distance may exceed the squared threshold by ``*_noise`` over the word count.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.15
    char_noise: float = 0.5
    char_test_words: int = 20
    max_word_distance: float = 0.3
    word_noise: float = 6.0
    word_test_words: int = 50


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's expected distributions. The last ``word_shares`` entry covers unlisted words."""

    name: str
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


DEFAULT_RULES = QualityRules()


def fit_reference_profiles(
    docs: DataFrame, common_words: int = 24, max_labels: int = 128
) -> list[ReferenceProfile]:
    """Fit a reference profile for each language in the corpus's prose, largest first.

    All documents are scanned, and language-independent heuristics detect prose. Prose documents are
    grouped by ``lang``, or by their most frequent word if the label is null or not among the top
    ``max_labels``. Twice as many groups are candidates, and one whose word distribution matches a
    larger group's is skipped. Non-prose text produces no profile, regardless of its label.

    A character class's share is the median over a group's texts. Common words have a frequency of
    at least 1 in 500, with ties broken by code point order. Duplicate rows are each counted.
    Input that is empty or contains no prose produces no profiles.
    """
    labels = list(count_docs_by_language(docs, max_labels))
    texts = docs.select(sanitize_text(), F.col("lang").cast("string"))
    candidates = _find_heavy_hitters(texts, labels, 2 * max_labels)
    if not candidates:
        return []
    schema = "group string, char_class long, step long, word string, n long"
    stats = texts.mapInArrow(partial(_count_group_stats, labels, candidates), schema)
    bin_counts = defaultdict(
        lambda: np.zeros((len(CHARACTER_CLASSES), _SHARE_BINS + 1), np.int64)
    )
    word_counts = defaultdict(dict)
    for *key, count in stats.groupBy(*stats.columns[:-1]).sum("n").collect():
        group, char_class, share_bin, word = key
        if word is None:
            bin_counts[group][char_class, share_bin] = count
        else:
            word_counts[group][word] = count

    references = []
    for group in sorted(
        word_counts, key=lambda group: (-word_counts[group][_ALL_WORDS], group)
    ):
        total = word_counts[group].pop(_ALL_WORDS)
        common = {
            word: n
            for word, n in word_counts[group].items()
            if n * _MAX_INVERSE_WORD_FREQUENCY >= total
        }
        if not any(_matches_reference(common, total, other) for other in references):
            vocab = sorted(common, key=lambda word: (-common[word], word))[
                :common_words
            ]
            shares = _histogram(common, total, vocab) / total
            references.append(
                ReferenceProfile(
                    group, _median_shares(bin_counts[group]), vocab, shares
                )
            )
    return references


def with_quality(
    docs: DataFrame,
    references: Sequence[ReferenceProfile],
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Add quality metrics over the full ``text``, and the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the
    words covered by a repeated 8-gram. ``char_distance`` and ``word_distance`` are measured to
    the nearest reference, so a wrong or missing language label has no effect.

    Null or blank texts have no words, get null distances and fail. Without references the distances
    are null, indicating that only the base rules were applied. Each text must fit in a single task.
    All rows are preserved, including duplicates, empty input gives empty output, and existing
    columns with these names are replaced. No shuffle is required.
    """

    def exceeds_threshold(
        distance_col: str, threshold: float, noise: float, min_words: int
    ) -> str:
        adjusted_threshold = f"sqrt({threshold**2}D + {noise}D / greatest(n_words, 1))"
        return f"n_words >= {min_words} AND {distance_col} > {adjusted_threshold}"

    char_outlier = exceeds_threshold(
        "char_distance",
        rules.max_char_distance,
        rules.char_noise,
        rules.char_test_words,
    )
    word_outlier = exceeds_threshold(
        "word_distance",
        rules.max_word_distance,
        rules.word_noise,
        rules.word_test_words,
    )
    repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics_fn = partial(_compute_metrics, list(references))
    return (
        with_batch_columns(docs, lambda: metrics_fn, _METRICS_SCHEMA, sanitize_text())
        .withColumn(
            "base_failed", F.expr(f"n_words < {rules.min_words} OR {repetitive}")
        )
        .withColumn(
            "kept",
            F.expr(f"(base_failed OR {char_outlier} OR {word_outlier}) IS NOT TRUE"),
        )
    )


def jensen_shannon_distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row's histogram to ``shares``."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(-1)

    observed = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    divergence = (
        entropy((observed + shares) / 2) - (entropy(observed) + entropy(shares)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _histogram(counts: dict[str, int], total: int, vocab: Sequence[str]) -> np.ndarray:
    vocab_counts = [counts.get(word, 0) for word in vocab]
    return np.array([*vocab_counts, total - sum(vocab_counts)])


def _matches_reference(
    counts: dict[str, int], total: int, reference: ReferenceProfile
) -> bool:
    histogram = _histogram(counts, total, reference.words)
    (distance,) = jensen_shannon_distance(histogram[None], reference.word_shares)
    return (
        distance**2 <= _SAME_LANGUAGE_MAX_DISTANCE**2 + DEFAULT_RULES.word_noise / total
    )


def _median_shares(bin_counts: np.ndarray) -> np.ndarray:
    cumulative = bin_counts.cumsum(1)
    medians = (2 * cumulative >= cumulative[:, -1:]).argmax(1)
    return medians / medians.sum()


def _find_heavy_hitters(
    texts: DataFrame, labels: list[str], max_groups: int
) -> dict[str, list[str]]:
    """For each of the largest groups, return a superset of its common words, at most 1,000 long.

    A slice emits only words whose local frequency is at least half the common-word threshold.
    This captures at least half of a common word's occurrences and avoids shuffling rare words.
    """
    max_inverse_freq = 2 * _MAX_INVERSE_WORD_FREQUENCY

    def emit_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group, _, words, counts in _iter_prose_groups(labels, batches):
            indices = np.flatnonzero(counts * max_inverse_freq >= counts[0])
            columns = [[group] * len(indices), words.take(indices), counts[indices]]
            yield pa.record_batch(columns, ["group", "word", "n"])

    partial_counts = texts.mapInArrow(
        emit_frequent_words, "group string, word string, n long"
    )
    with ScratchFolder(texts.sparkSession) as scratch:
        word_counts = scratch.keep(
            partial_counts.groupBy("group", "word").agg(F.sum("n").alias("n"))
        )
        totals = word_counts.filter(F.col("word") == _ALL_WORDS).selectExpr(
            "group", "n AS total"
        )
        top_groups = totals.orderBy(F.desc("total"), "group").limit(max_groups)
        heavy_hitters = word_counts.join(top_groups, "group").filter(
            f"n * {max_inverse_freq} >= total"
        )
        candidates = defaultdict(list)
        for group, word in heavy_hitters.select("group", "word").collect():
            candidates[group].append(word)
    return dict(candidates)


def _count_group_stats(
    labels: list[str],
    candidates: dict[str, list[str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Per candidate group, count texts by class and share bin, and candidate words exactly."""
    names = ["group", "char_class", "step", "word", "n"]
    for group, class_counts, words, counts in _iter_prose_groups(labels, batches):
        if group not in candidates:
            continue
        share_bins = np.rint(
            _SHARE_BINS * class_counts / class_counts.sum(1, keepdims=True)
        ).astype(int)
        cells = np.reshape(
            np.broadcast_arrays(range(share_bins.shape[1]), share_bins), (2, -1)
        )
        cells, doc_counts = np.unique(cells, axis=1, return_counts=True)
        null_words = pa.nulls(len(doc_counts), pa.string())
        yield pa.record_batch(
            [[group] * len(doc_counts), *cells, null_words, doc_counts], names
        )

        indices = np.flatnonzero(
            to_object_array(pc.is_in(words, pa.array(candidates[group])))
        )
        nulls = pa.nulls(len(indices), pa.int64())
        yield pa.record_batch(
            [
                [group] * len(indices),
                nulls,
                nulls,
                words.take(indices),
                counts[indices],
            ],
            names,
        )


def _iter_prose_groups(
    labels: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield (name, per-text class counts, words, word counts) for each prose group in each slice.

    The first word is the ``_ALL_WORDS`` sentinel.
    """
    for docs in (docs for batch in batches for docs in iter_slices(batch)):
        texts = docs.column(0)
        langs = docs.column(1).cast(pa.string())
        class_counts = _count_character_classes(*to_code_points(texts))
        tokens = _normalise_words(dictionary_encode_segments(*split_words(texts)))
        is_word = to_object_array(pc.utf8_is_alpha(tokens.distinct))
        is_prose, top_words = _detect_prose(class_counts, tokens, is_word)
        fallback_names = pc.binary_join_element_wise(_UNLABELLED, top_words, "")
        names = pc.if_else(
            pc.is_in(langs, pa.array(labels, pa.string())), langs, fallback_names
        )
        groups = names.filter(is_prose).dictionary_encode()
        for group_index, group in enumerate(groups.dictionary.to_pylist()):
            group_rows = np.flatnonzero(is_prose)[
                groups.indices.to_numpy() == group_index
            ]
            word_ids = tokens.slots[
                concat_ranges(tokens.bounds[group_rows], tokens.counts[group_rows])
            ]
            unique_ids, counts = np.unique(
                word_ids[is_word[word_ids]], return_counts=True
            )
            words = pa.concat_arrays(
                [pa.array([_ALL_WORDS]), tokens.distinct.take(unique_ids)]
            )
            yield group, class_counts[group_rows], words, np.concatenate(
                [[len(word_ids)], counts]
            )


def _detect_prose(
    class_counts: np.ndarray, tokens: TextSegments, is_word: np.ndarray
) -> tuple:
    """Return a language-independent prose flag and the most frequent repeated word for each text.

    Prose is mostly non-capital letters, has very few symbols, and often repeats a few short words.
    """
    n_docs = len(class_counts)
    lengths = pc.utf8_length(tokens.distinct).to_numpy().astype(np.int64)
    keys = tokens.rows << 32 | tokens.slots
    keys, counts = np.unique(keys[is_word[tokens.slots]], return_counts=True)
    (rows, word_ids), repeats = (
        np.divmod(keys[counts > 1], 1 << 32),
        counts[counts > 1] - 1,
    )
    sort_keys = pa.table(
        {"row": rows, "fewer": -repeats, "word": tokens.distinct.take(word_ids)}
    )
    order = pc.sort_indices(
        sort_keys, [(n, "ascending") for n in sort_keys.column_names]
    ).to_numpy()
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top = order[rank < _LEADING_WORDS]
    first = order[rank == 0]
    n_repeats = np.bincount(rows[top], repeats[top], n_docs)
    repeat_chars = np.bincount(rows[top], repeats[top] * lengths[word_ids[top]], n_docs)
    shares = dict(
        zip(
            CHARACTER_CLASSES,
            (class_counts / class_counts.sum(1, keepdims=True).clip(1)).T,
        )
    )
    is_prose = (
        (shares["letter"] >= _PROSE_LETTERS)
        & (shares["symbol"] <= _PROSE_SYMBOLS)
        & (n_repeats > _PROSE_REPEATS[0] * tokens.counts)
        & (n_repeats <= _PROSE_REPEATS[1] * tokens.counts)
        & (
            repeat_chars * tokens.counts
            <= _PROSE_BREVITY * n_repeats * tokens.totals(lengths)
        )
    )
    top_word_ids = np.full(n_docs, -1)
    top_word_ids[rows[first]] = word_ids[first]
    return is_prose, tokens.distinct.take(pa.array(top_word_ids, mask=top_word_ids < 0))


def _compute_metrics(references: list[ReferenceProfile], texts: pa.StringArray) -> list:
    words = dictionary_encode_segments(*split_words(texts))
    code_points, lengths = to_code_points(texts)
    symbol_positions = np.flatnonzero(np.isin(code_points, list(map(ord, _SYMBOLS))))
    class_counts = _count_character_classes(code_points, lengths)
    tokens = _normalise_words(words)

    def min_distance(distances: list[np.ndarray]) -> pa.Array:
        if not distances:
            return pa.nulls(len(texts), pa.float64())
        return pa.array(np.min(distances, axis=0), mask=words.counts == 0)

    word_histograms = zip(_iter_word_histograms(tokens, references), references)
    return [
        words.counts,
        words.totals(pc.utf8_length(words.distinct).to_numpy().astype(np.int64)),
        np.diff(np.searchsorted(symbol_positions, counts_to_offsets(lengths))),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
        min_distance(
            [
                jensen_shannon_distance(class_counts, ref.class_shares)
                for ref in references
            ]
        ),
        min_distance(
            [
                jensen_shannon_distance(hist, ref.word_shares)
                for hist, ref in word_histograms
            ]
        ),
    ]


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if category[0] in "LM":
        return "capital" if category in ("Lu", "Lt") else "letter"
    if category[0] == "N":
        return "number"
    is_punctuation = character in _SENTENCE_PUNCTUATION or category in (
        "Pd",
        "Ps",
        "Pe",
        "Pi",
        "Pf",
    )
    return "punctuation" if is_punctuation else "symbol"


def _count_character_classes(
    code_points: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count classes per text. A digit run counts once, so long numbers do not skew the result."""
    class_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = CHARACTER_CLASSES.index(
            _classify_character(chr(code_point))
        )
    n_classes = len(CHARACTER_CLASSES)
    classes = class_lookup.astype(np.int8)[code_points]
    cells = n_classes * parent_indices(lengths) + classes
    digits = 1 + np.flatnonzero(classes[1:] == CHARACTER_CLASSES.index("number"))
    cells = np.delete(cells, digits[cells[digits] == cells[digits - 1]])
    return np.bincount(cells, minlength=n_classes * len(lengths)).reshape(-1, n_classes)


def _normalise_words(words: TextSegments) -> TextSegments:
    """Lowercase words and strip surrounding punctuation."""
    tokens = pc.utf8_trim(
        pc.utf8_lower(words.distinct), _SENTENCE_PUNCTUATION + "()"
    ).dictionary_encode()
    return TextSegments(
        tokens.dictionary, tokens.indices.to_numpy()[words.slots], words.bounds
    )


def _iter_word_histograms(
    tokens: TextSegments, references: list[ReferenceProfile]
) -> Iterator[np.ndarray]:
    """Yield per-text histograms over each reference's words, plus an out-of-vocabulary bin."""
    vocab = sorted({word for reference in references for word in reference.words})
    n_bins = len(vocab) + 1
    word_bins = pc.index_in(tokens.distinct, pa.array(vocab, pa.string())).fill_null(
        len(vocab)
    )
    cells = n_bins * tokens.rows + word_bins.to_numpy()[tokens.slots]
    counts = np.bincount(cells, minlength=n_bins * len(tokens.counts)).reshape(
        -1, n_bins
    )
    for reference in references:
        common = counts[:, np.searchsorted(vocab, reference.words)]
        yield np.column_stack([common, tokens.counts - common.sum(1)])


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    split = pc.split_pattern(texts, "\n")
    lines = dictionary_encode_segments(
        split.flatten(), counts_to_offsets(pc.list_value_length(split).to_numpy())
    )
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    keys = np.sort((lines.rows << 32 | lines.slots)[has_word[lines.slots]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: TextSegments) -> np.ndarray:
    rows = words.rows.astype(np.int32)
    covered = np.zeros(len(rows), bool)
    starts = np.flatnonzero(rows[: 1 - _REPEAT_WINDOW] == rows[_REPEAT_WINDOW - 1 :])
    if len(starts):
        windows = sliding_window_view(words.slots, _REPEAT_WINDOW)[starts]
        keys = to_binary_keys(
            np.column_stack([rows[starts], windows])
        ).dictionary_encode()
        ngram_ids = keys.indices.to_numpy()
        repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        covered[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(rows[covered], minlength=len(words.counts))
