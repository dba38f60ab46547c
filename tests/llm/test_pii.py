"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest

from reelcare.llm import jobs
from reelcare.llm.pii import BootstrapConfig, bootstrap_instances, detect_pii, redact
from reelcare.llm.pii_rules import (
    IDENTIFIER,
    SEED_KINDS,
    find_mentions,
    build_prefilter_pattern,
    redact_text,
)
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    random_texts,
    read_sample_rows,
)
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    rows,
    count_shuffled_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PHONES = [f"+1 202 555 01{i:02d}" for i in range(100)]
EMAILS = [f"user{i}@mail.example.com" for i in range(20)]


def reference_seed_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in (
            re.finditer(pattern, text) if re.search("[0-9@]", text or "") else ()
        ):
            digits = re.findall("[0-9]", match[0])
            luhn_digits = "".join(
                str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 13 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def reference_number_spans(text):
    masked_chars = list(text or "")
    for _, start, end in reference_seed_spans(text):
        masked_chars[start:end] = "#" * (end - start)
    delimited_text = re.sub(
        r" ?[0-9]{13,} ?",
        lambda match: match[0].replace(" ", "#"),
        "".join(masked_chars),
    )
    return sorted(
        ("number", start, end) for _, start, end in reference_seed_spans(delimited_text)
    )


def test_seed_mentions_match_reference_patterns():
    fragments = [
        *"a_@@...+- ()é٣",
        "b.c",
        "1",
        "0",
        "25",
        "256",
        "0007",
        "4111",
        "1111 1111",
        "1.2.3",
    ]
    kinds = set()
    for text in random_texts(20_000, fragments, 14):
        actual = [
            mention[:3] for mention in find_mentions(text) if mention.kind in SEED_KINDS
        ]
        assert actual == list(reference_seed_spans(text)), text
        kinds.update(kind for kind, _, _ in actual)
    assert kinds == set(REFERENCE_PATTERNS)


@pytest.mark.parametrize("floor", [3, 6])
def test_prefilter_has_no_false_negatives(floor):
    fragments = [
        *"aZ_/@..++--  ()é\n",
        ") (",
        "1",
        "2",
        "3",
        "25",
        "0007",
        "4111 1111",
        "1.2.3",
    ]
    matches_prefilter = re.compile(build_prefilter_pattern(floor)).search
    skipped = [
        text
        for text in random_texts(50_000, fragments, 12)
        if not matches_prefilter(text)
    ]
    assert len(skipped) > 10_000 and not any(
        find_mentions(text, floor) for text in skipped
    )


def redact_by_rules(text):
    spans = [
        mention._asdict()
        for mention in find_mentions(text)
        if mention.kind != IDENTIFIER
    ]
    return redact_text(text, spans)


def test_adjacent_values_are_all_redacted():
    values = [
        "4111111111111111",
        "+1 (202) 555-0143",
        "192.0.2.17",
        "7jo@mail.example.com",
    ]
    for adjacent_values in [*product(values, repeat=2), *product(values, repeat=3)]:
        redacted = redact_by_rules(f"see {' '.join(adjacent_values)} now")
        assert re.fullmatch(r"see( \[[A-Z]+\])+ now", redacted), adjacent_values


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111111111111112 4111111111111111", "4111111111111112 [NUMBER]"),
        ("+1 (202) 555-0143 4111111111111112", "[NUMBER] 4111111111111112"),
        ("4111 1111 1111 1111 192.0.2.17", "[NUMBER] [IP]"),
        ("in 1991 1992 1993 1994 1995 1996", "in 1991 1992 1993 1994 1995 1996"),
    ],
)
def test_adjacent_values_are_redacted_only_if_valid(text, expected):
    assert redact_by_rules(text) == expected


def test_redacted_sample_has_no_seed_matches(large_sample_dir):
    texts = [
        doc["text"] or "" for doc in read_sample_rows(large_sample_dir, "documents")
    ]
    for text in filter(re.compile("[0-9@]").search, texts):
        assert list(reference_seed_spans(redact_by_rules(text))) == []


@pytest.mark.parametrize("run", ["7", "a", "1.", "a@", "+1", "1 "])
def test_very_long_runs_take_linear_time(run):
    assert all(
        mention.end <= 400_008 for mention in find_mentions(run * 200_000 + ".1.1.1 @")
    )


def test_bootstrapping_discovers_identifiers_iteratively(shuffling_spark):
    local_numbers = [f"555-01{i:02d}" for i in range(8)]
    texts = [
        *(f"Please ring +1 202 555 01{i:02d}" for i in range(50)),
        *(f"Please ring {number}" for number in local_numbers),
        *(f"Extension: {number}" for number in local_numbers),
        "Extension: X9988776",
        "I wrote down X9988776 once.",
        *(f"Order 770000{i} has shipped" for i in range(20)),
        *["Fax +1 202 555 0199"] * 50,
        "Fax 1234567",
    ]
    docs = make_documents_df(shuffling_spark, enumerate(texts))

    def detect_identifiers(config):
        detections = rows(detect_pii(docs, config))
        identifier_spans = [
            (doc_id, span)
            for doc_id, spans in detections
            for span in spans
            if span.kind == IDENTIFIER
        ]
        return [
            texts[doc_id][span.start : span.end] for doc_id, span in identifier_spans
        ]

    assert detect_identifiers(BootstrapConfig(iterations=1)) == local_numbers * 2
    assert detect_identifiers(BootstrapConfig()) == [
        *local_numbers,
        *local_numbers,
        "X9988776",
        "X9988776",
    ]
    order_ids = [f"770000{i}" for i in range(20)]
    seeds_df = make_df(
        shuffling_spark,
        "kind string, value string",
        [("order", n) for n in order_ids[:15]],
    )
    assert detect_identifiers(BootstrapConfig(iterations=1, seeds=seeds_df)) == [
        *local_numbers,
        *local_numbers,
        *order_ids,
    ]


def detect_identifiers_by_context(spark, values_by_context):
    texts = [
        f"{context} {value}"
        for context, values in values_by_context.items()
        for value in values
    ]
    detections = rows(detect_pii(make_documents_df(spark, enumerate(texts))))
    identifier_spans = [
        (doc_id, span)
        for doc_id, spans in detections
        for span in spans
        if span.kind == IDENTIFIER
    ]
    return [texts[doc_id][span.start : span.end] for doc_id, span in identifier_spans]


def test_unknown_candidates_do_not_determine_pattern_acceptance(spark):
    local_numbers = [f"555-01{i:02d}" for i in range(70)]
    dates = [f"{year}-01-05" for year in range(1900, 2000)]
    values_by_context = {
        "call me at": PHONES + local_numbers,
        "on": PHONES[:10] + dates,
    }
    assert detect_identifiers_by_context(spark, values_by_context) == local_numbers


def test_generic_context_or_mismatched_shape_yields_no_identifiers(spark):
    dates = [f"{year}-01-05" for year in range(1900, 1970)]
    amounts = [str(1_250_000 + i) for i in range(70)]
    values_by_context = {
        "from": [*EMAILS, *PHONES[:5], *dates],
        "received": [*PHONES[:25], *amounts],
        "reach us": [*PHONES, "05/01/1999", "1914-1918", "jo@intranet"],
        "The bridge opened on": dates[:1],
    }
    assert detect_identifiers_by_context(spark, values_by_context) == []


def test_all_seeds_are_detected_and_min_digits_is_configurable(spark, caplog):
    texts = [*(f"my pin {4710 + i}" for i in range(9)), "ask Zorblat", "in 1999"]
    texts += [f"ring {number}" for number in [*PHONES[:20], "55501"]]
    docs = make_documents_df(spark, enumerate(texts))

    def find_texts_with_identifiers(**settings):
        redacted_rows = rows(
            redact(docs, BootstrapConfig(**settings)), "doc_id", "text"
        )
        return [
            texts[doc_id] for doc_id, text in redacted_rows if "[IDENTIFIER]" in text
        ]

    seeds = [
        *(("pin", str(4710 + i)) for i in range(8)),
        ("name", "zorblat"),
        ("none", None),
    ]
    assert (
        find_texts_with_identifiers(
            seeds=make_df(spark, "kind string, value string", seeds)
        )
        == texts[:10]
    )
    assert "unfinished" not in caplog.text
    assert (
        find_texts_with_identifiers(least_digits=5, iterations=1) == ["ring 55501"]
        and "unfinished" in caplog.text
    )


def test_pattern_scores_match_reference(spark):
    rng = random.Random(4)
    edges = {(rng.randrange(60), f"p{i} _" + " q" * (i % 2)) for i in [*range(16)] * 14}
    known_scores, instances_by_pattern = dict.fromkeys(range(22), 1.0), defaultdict(set)
    for instance, pattern in edges:
        instances_by_pattern[pattern].add(instance)
    input_rows = [
        ("ip" if i in known_scores else IDENTIFIER, i, [p], False, "number")
        for i, p in edges
    ]
    for _ in range(3):
        new_scores = defaultdict(float)
        for pattern, instances in instances_by_pattern.items():
            score = sum(
                known_scores.get(i, pattern.count(" ") / 4) for i in instances
            ) / (len(instances) + 2)
            if score >= 0.6 and len(instances & known_scores.keys()) >= 5:
                new_scores |= {
                    i: max(new_scores[i], score)
                    for i in instances - known_scores.keys()
                }
        known_scores |= new_scores
    schema = "kind string, instance long, patterns array<string>, refuted boolean, shape string"
    actual = rows(
        bootstrap_instances(make_df(spark, schema, input_rows)),
        "instance",
        "confidence",
    )
    assert len(set(known_scores.values())) > 4
    assert_same_rows(actual, known_scores.items())


@pytest.mark.parametrize("each", [3, 20])
def test_known_instances_of_all_kinds_support_a_pattern(spark, each):
    candidates = ["555-0100", "jo@intranet"]
    assert (
        detect_identifiers_by_context(
            spark, {"contact": PHONES[:each] + EMAILS[:each] + candidates}
        )
        == candidates
    )


def test_value_failing_validation_requires_single_kind_pattern(spark):
    values_by_context = {
        "the": [*PHONES[:20], *EMAILS[:20], "4111111111111112", "192.0.2.300"],
        "host": [*(f"192.0.2.{i}" for i in range(20)), "192.0.2.256"],
        "build": [*PHONES[:10], *(f"10.0.300.{i}" for i in range(10)), "20240105"],
    }
    assert detect_identifiers_by_context(spark, values_by_context) == ["192.0.2.256"]


def test_edge_case_rows_are_reported_and_redacted(spark):
    redactions = {
        "🙂 jo@mail.example.com, 10.0.0.256 or 10.0.0.1": "🙂 [EMAIL], 10.0.0.256 or [IP]",
        "4111 1111 1111 1111, not 4111 1111 1111 1112": "[CARD], not 4111 1111 1111 1112",
        "overlap +192.168.100.200 here": "overlap [PHONE] here",
        "beside +1 (202) 555-0143 192.0.2.17": "beside [NUMBER] [IP]",
        "x " * 50_000 + "a@b.example": "x " * 50_000 + "[EMAIL]",
    }
    texts = list(redactions)
    input_rows = [
        *make_edge_case_rows(texts),
        (None, texts[0]),
        (5, texts[1]),
        (5, texts[1]),
        (5, texts[2]),
    ]
    docs = make_documents_df(
        spark, input_rows, "spans", "mentions", "key", "doc", "redacted"
    )
    expected = [
        (doc_id, [*reference_seed_spans(text), *reference_number_spans(text)])
        for doc_id, text in input_rows
    ]
    assert rows(detect_pii(docs)) == sort_rows(expected)
    redacted_df = redact(docs)
    assert redacted_df.columns == docs.columns
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text in input_rows]
    assert rows(redacted_df, "doc_id", "text") == sort_rows(expected)


def test_documents_without_pii_candidates_are_not_shuffled(shuffling_spark):
    clean_rows = [(i, f"In 1999 part {i} cost 12.50") for i in range(2000)]
    redacted_df = redact(
        make_df(
            shuffling_spark, "doc_id long, text string", [*clean_rows, (-1, "a@b.c")]
        )
    )
    actual = []
    assert (
        count_shuffled_rows(shuffling_spark, lambda: actual.extend(rows(redacted_df)))
        <= 2
    )
    assert actual == [(-1, "[EMAIL]"), *clean_rows]


def test_empty_input_returns_no_rows(spark):
    assert rows(detect_pii(make_documents_df(spark, []))) == []


def test_non_seed_spans_do_not_affect_counts_or_digest(spark, tmp_path):
    input_rows = [(1, "+1 (202) 555-0143 192.0.2.17")]
    make_documents_df(spark, input_rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = (1, 0, 1, 0, 0, sha256(b"ip:18:28").hexdigest(), "ip:18:28,number:0:17")
    assert rows(jobs.pii_report(spark, str(tmp_path))) == [expected]


def test_sample_report_matches_reference(spark, sample_dir):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc):
        spans = list(reference_seed_spans(doc["text"]))
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        digest = sha256(format_spans(spans).encode()).hexdigest()
        return (
            doc["doc_id"],
            *counts,
            digest,
            format_spans(spans + reference_number_spans(doc["text"])),
        )

    report = jobs.pii_report(spark, sample_dir)
    assert rows(report) == sort_rows(
        map(build_expected_row, read_sample_rows(sample_dir, "documents"))
    )
