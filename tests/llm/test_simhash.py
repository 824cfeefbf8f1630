"""Tests that anchor-based pair search and SimHash grouping match an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows_equal
from wardbook.llm.anchors import (
    COVERING_RADIUS,
    find_pairs_within_distance,
    build_flip_masks_by_syndrome,
)
from wardbook.llm.simhash import drop_near_duplicates, near_duplicate_groups


def to_signed_int64(value):
    return int.from_bytes(value.to_bytes(8), signed=True)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


@pytest.fixture(scope="module")
def grouped():
    """Expected (id, text, fingerprint, component) rows. Variants of one text match transitively."""
    words = prose(77, 1500).split()
    variants = [(200 - n, " ".join(words[2 * n :])) for n in range(40)]
    rows = [
        *make_edge_case_documents(),
        *variants,
        (300, "TWO\nWORDS"),
        (4, "two words"),
        (None, "ONE"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if distance(fingerprints[a], fingerprints[b]) <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    assert any(
        distance(fingerprints[a], fingerprints[b]) > 2
        for a, group in enumerate(groups)
        for b in group
    )
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (*row, *rest)
        for row, *rest in zip(rows, fingerprints, component_ids, strict=True)
    ]


def test_covering_code_is_perfect():
    assert [len(masks) for masks in build_flip_masks_by_syndrome(COVERING_RADIUS)] == [
        1
    ] * 64


@pytest.mark.parametrize(
    ("bits", "meet_halfway"), [(1, False), (2, False), (2, True), (3, True)]
)
def test_pairs_within_hamming_distance_match_brute_force(spark, bits, meet_halfway):
    rng = random.Random(bits)
    fingerprints = {0, 1, -1, -(2**63), 2**63 - 1}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= 1 << rng.choice([0, 63, *range(64)])
            fingerprints.add(to_signed_int64(fingerprint))
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    pairs_df = find_pairs_within_distance(df, bits, meet_halfway)
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= bits
    ]
    assert_rows_equal(pairs_df.distinct() if meet_halfway else pairs_df, expected)


def test_groups_match_brute_force(spark, grouped):
    groups_df = near_duplicate_groups(documents(spark, (row[:2] for row in grouped)))
    assert_rows_equal(groups_df, [(doc_id, *rest) for doc_id, _, *rest in grouped])


def test_dedup_keeps_one_row_per_group(spark, grouped):
    docs = documents(spark, (row[:2] for row in grouped))
    deduped_df = drop_near_duplicates(docs)
    expected = {
        (doc_id, fingerprint)
        for doc_id, _, fingerprint, component_id in grouped
        if doc_id == component_id
    }
    assert_rows_equal(
        [(row.doc_id, reference_simhash(row.text)) for row in deduped_df.collect()],
        expected,
    )
    assert_preserves_columns(deduped_df, docs)


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert_rows_equal(operator(documents(spark, [])), [])
