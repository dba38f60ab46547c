"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelcare.llm import jobs
from reelcare.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.samples import make_documents_df, make_edge_case_rows, read_sample_rows
from tests.support import make_df, sort_rows, rows, count_shuffled_bytes


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    hash_array = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hash_array >> bit & 1).sum() > len(hashes)
    )


def signed(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_groups(input_rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in input_rows
    ]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_near_duplicate_pairs_form_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < 120:
        flipped_bits = rng.sample([*range(20), 63], rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    edges = rows(
        find_near_duplicate_pairs(
            make_df(spark, "fingerprint long", zip(fingerprints)), distance
        )
    )
    close_pairs = find_close_pairs(fingerprints, distance)
    assert set(map(frozenset, edges)) <= set(map(frozenset, close_pairs))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )


def test_grouping_and_deduplication_match_reference_on_edge_cases(shuffling_spark):
    words = [f"w{i}" for i in range(2000)]
    overlapping_texts = [" ".join(words[i : i + 1500]) for i in range(0, 80, 2)]
    input_rows = make_edge_case_rows(
        [*overlapping_texts, "TWO\twords", *["one text many times"] * 50]
    )
    docs_df = make_documents_df(
        shuffling_spark, input_rows, "fingerprint", "component_id", "key", "doc", "copy"
    )
    expected = [
        (doc_id, signed(fingerprint), min_id)
        for doc_id, fingerprint, min_id in reference_groups(input_rows)
    ]
    assert rows(near_duplicate_groups(docs_df)) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    canonical_rows = {
        row
        for row, (doc_id, _, min_id) in zip(input_rows, expected)
        if doc_id == min_id
    }
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(canonical_rows)


def test_dropping_few_duplicates_does_not_shuffle_unique_texts(shuffling_spark):
    rng = random.Random(1)
    texts = [rng.randbytes(20_000).hex(" ", 50) for _ in range(200)]
    docs_df = make_df(
        shuffling_spark, "doc_id long, text string", enumerate([*texts, *texts[:3]])
    )

    def deduplicate_and_check():
        assert rows(drop_near_duplicates(docs_df)) == list(enumerate(texts))

    assert count_shuffled_bytes(shuffling_spark, deduplicate_and_check) < 0.1 * sum(
        map(len, texts)
    )


def test_simhash_groups_job_matches_reference(spark, sample_dir):
    input_rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_groups(input_rows)
    ]
    assert rows(jobs.simhash_groups(spark, sample_dir)) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicate_groups(make_documents_df(spark, []))) == []
