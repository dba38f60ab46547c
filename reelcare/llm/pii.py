"""Detect and redact PII by bootstrapping (Brin, 1998; Agichtein and Gravano, 2000).

The seeds are validated email addresses, IP addresses, card numbers and phone numbers. The words
around each seed or other identifier-like token form context patterns, such as ``call _``. Spark
scores the pattern-instance graph iteratively: a pattern is trusted if enough of its distinct
instances are known, regardless of kind. Its other instances then become known and inherit its
score, provided their shape matches a known one. Each occurrence is an ``identifier`` span.

Instances are deduplicated, so duplicate texts add no support. The graph and the discovered
instances are DataFrames that are only accessed through joins, with hot patterns split to limit skew.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.llm.batches import to_object_array, sanitize_text, with_batch_columns
from reelcare.llm.identity import nest_with_row_key, row_key
from reelcare.llm.pii_rules import (
    IDENTIFIER,
    MIN_DIGITS,
    SEED_KINDS,
    digits_needed,
    find_mentions,
    instance_of,
    build_prefilter_pattern,
    redact_text,
)
from reelcare.operators.joins import skew_join
from reelcare.operators.mapping import make_arrow_udf
from reelcare.workspace import ScratchFolder, materialize

logger = logging.getLogger(__name__)

_MENTION_SCHEMA = (
    "struct<kind string, start long, end long, instance long, patterns array<string>,"
    " refuted boolean, shape string>"
)
# Prior confidence in an unknown candidate, per word of the pattern. Single-word patterns are weak
# evidence, as they are usually common words such as "from" that precede many unrelated tokens.
_CONFIDENCE_PER_WORD = 0.25


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting patterns and limits on confidence propagation.

    A pattern needs ``min_support`` known instances of any kind. Its score is the total confidence
    of its instances divided by (instance count + 2), so confidence decays as it propagates. An
    unknown candidate contributes 0.5 to a two-word pattern, 0.25 to a single-word pattern, and 0
    if it fails card or IP address validation. To override failed validation, the known instances
    of a single kind must meet the support and score thresholds on their own.

    A low ``iterations`` limit curbs semantic drift; a warning is logged if the last iteration
    still finds new instances. A token without "@" needs ``least_digits`` digits to be a candidate.
    ``seeds`` may add identifiers that no rule validates, such as customer numbers, as rows of
    ``kind`` and ``value``. Each must be a single token, and is detected regardless of digit count.
    """

    min_support: int = 5
    min_score: float = 0.6
    iterations: int = 3
    seeds: DataFrame | None = None
    least_digits: int = MIN_DIGITS


DEFAULT_BOOTSTRAP_CONFIG = BootstrapConfig()


def detect_pii(
    docs: DataFrame, settings: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``) of each full ``text``.

    Offsets are zero-based code points with an exclusive end. Spans are ordered by kind (email, ip,
    card, phone, number, identifier), then by start, and may overlap. A ``number`` is a card or
    phone number adjacent to another number. Null or empty text has no spans. Each input row
    produces one output row, even with a null or duplicate id, so empty input returns no rows.
    Other columns are ignored. Each text, however long, must fit in one task.
    """
    return _detect_spans(docs, settings, _min_candidate_digits(settings)).drop("key")


def redact(
    docs: DataFrame, settings: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG
) -> DataFrame:
    """Replace each PII span with ``[KIND]``, keeping all rows and columns. Null text stays null.

    Texts that cannot contain a span bypass the join and Python, so most are never shuffled.
    """
    floor = _min_candidate_digits(settings)
    spans = (
        _detect_spans(docs, settings, floor)
        .filter("size(spans) > 0")
        .select("key", "spans")
        .distinct()
    )
    may_contain_pii = sanitize_text().rlike(build_prefilter_pattern(floor))
    joined = skew_join(
        nest_with_row_key(docs.filter(may_contain_pii)),
        materialize(spans),
        ["key"],
        "left",
    )

    def redact_batch(texts: pa.StringArray, span_lists: pa.ListArray) -> list:
        pairs = zip(to_object_array(texts), span_lists.to_pylist())
        return [
            [
                redact_text(text, text_spans) if text_spans else None
                for text, text_spans in pairs
            ]
        ]

    text_to_redact = F.when(F.isnotnull("spans"), sanitize_text("doc.text")).otherwise(
        ""
    )
    redacted = with_batch_columns(
        joined, lambda: redact_batch, "redacted string", text_to_redact, F.col("spans")
    )
    doc = F.col("doc").withField("text", F.coalesce("redacted", "doc.text"))
    return (
        redacted.select(doc.alias("doc"))
        .select("doc.*")
        .union(docs.filter(~may_contain_pii))
    )


def bootstrap_instances(
    mentions: DataFrame, settings: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG
) -> DataFrame:
    """Return each known ``instance`` with its ``kind``, ``confidence`` and source ``pattern``.

    Seeds have confidence 1 and a null pattern. Ties go to the pattern that sorts last.
    """
    seeds = mentions.filter(F.col("kind").isin(*SEED_KINDS)).select("instance", "kind")
    if settings.seeds is not None:
        instance = make_arrow_udf(instance_of, "long")("value")
        seeds = seeds.union(settings.seeds.select(instance, "kind").dropna())
    known = seeds.groupBy("instance").agg(F.min("kind").alias("kind"))
    known = known.selectExpr("*", "1D AS confidence", "string(NULL) AS pattern")
    edges = (
        mentions.select(
            "instance", "refuted", "shape", F.explode("patterns").alias("pattern")
        )
        .groupBy("instance", "pattern", "shape")
        .agg(F.expr("every(refuted) AS refuted"))
        .selectExpr(
            "*",
            f"if(refuted, 0, {_CONFIDENCE_PER_WORD}D * regexp_count(pattern, ' ')) prior",
        )
    )
    pattern_stats = edges.groupBy("pattern").agg(
        F.expr("count(*) AS count"), F.expr("sum(prior) priors")
    )
    # A pattern needs more than min_support instances to discover a new one.
    pattern_stats = pattern_stats.filter(f"count > {settings.min_support}")
    with ScratchFolder(mentions.sparkSession) as scratch:
        edges = scratch.keep(skew_join(edges, pattern_stats, ["pattern"]))
        for _ in range(settings.iterations):
            candidate_edges = skew_join(
                edges, known.select("instance"), ["instance"], "left_anti"
            )
            new_instances = materialize(
                skew_join(
                    candidate_edges,
                    _select_trusted_patterns(edges, known, settings),
                    ["pattern"],
                )
                .selectExpr("*", "if(refuted, one_kind_score, score) AS confidence")
                .filter(
                    f"confidence >= {settings.min_score} AND array_contains(shapes, shape)"
                )
                .groupBy("instance")
                .agg(F.expr("max(struct(confidence, pattern, kind)) AS best"))
                .select("instance", "best.*")
            )
            if new_instances.isEmpty():
                break
            known = known.unionByName(new_instances)
        else:
            logger.warning(
                "bootstrapping stopped unfinished at %d iterations", settings.iterations
            )
    return known


def _select_trusted_patterns(
    edges: DataFrame, known: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return each trusted ``pattern`` with its dominant ``kind``, known ``shapes`` and scores."""
    # Sum as decimal, because a sum of doubles would depend on row order.
    total_confidence = F.expr("sum(CAST(confidence AS decimal(10, 9))) AS mass")
    shapes = F.expr("collect_set(shape) AS shapes")
    max_kind_confidence = f"max(if(support >= {settings.min_support}, mass, NULL))"
    return (
        skew_join(edges, known.drop("pattern"), ["instance"])
        .groupBy("pattern", "count", "priors", "kind")
        .agg(
            F.expr("count(*) AS support"),
            total_confidence,
            F.expr("sum(prior) AS known_priors"),
            shapes,
        )
        .groupBy("pattern", "count", "priors")
        .agg(
            F.expr("sum(support) AS support"),
            F.expr("array_distinct(flatten(collect_set(shapes))) AS shapes"),
            F.expr("max(struct(mass, kind)).kind AS kind"),
            F.expr(
                "double(sum(mass) + priors - sum(known_priors)) / (count + 2) AS score"
            ),
            F.expr(f"double({max_kind_confidence}) / (count + 2) AS one_kind_score"),
        )
        .filter(f"support >= {settings.min_support} AND score >= {settings.min_score}")
        .select("pattern", "kind", "shapes", "score", "one_kind_score")
    )


def _min_candidate_digits(settings: BootstrapConfig) -> int:
    """Return the minimum digit count for candidates, lowered as needed to cover custom seeds."""
    if settings.seeds is None:
        return settings.least_digits
    seed_digits = settings.seeds.select(
        make_arrow_udf(digits_needed, "int")("value").alias("digits")
    )
    return seed_digits.agg(
        F.least(F.min("digits"), F.lit(settings.least_digits))
    ).first()[0]


def _detect_spans(docs: DataFrame, settings: BootstrapConfig, floor: int) -> DataFrame:
    scan = partial(_scan_mentions, settings.least_digits, floor)
    scanned = with_batch_columns(
        docs, lambda: scan, f"mentions array<{_MENTION_SCHEMA}>", sanitize_text()
    )
    doc_mentions = materialize(
        scanned.select("doc_id", row_key().alias("key"), "mentions")
    )
    mentions = doc_mentions.select("key", F.inline("mentions"))
    known = bootstrap_instances(mentions, settings).select("instance")
    identifier_spans = (
        skew_join(
            mentions.filter(F.col("kind") == IDENTIFIER),
            known,
            ["instance"],
            "left_semi",
        )
        .groupBy("key")
        .agg(F.expr("sort_array(collect_set(struct(kind, start, end))) AS added"))
    )
    seeds_sql = f"filter(mentions, m -> m.kind <> '{IDENTIFIER}')"
    spans_sql = f"transform({seeds_sql}, m -> struct(m.kind, m.start, m.end)) || coalesce(added, array())"
    return skew_join(doc_mentions, identifier_spans, ["key"], "left").selectExpr(
        "doc_id", "key", f"{spans_sql} AS spans"
    )


def _scan_mentions(least_digits: int, floor: int, texts: pa.StringArray) -> list:
    prefiltered = pc.if_else(
        pc.match_substring_regex(texts, build_prefilter_pattern(floor)), texts, ""
    )
    return [
        [
            find_mentions(t, least_digits, floor) if t else []
            for t in to_object_array(prefiltered)
        ]
    ]
