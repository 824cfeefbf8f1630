"""Tests that Order MinHash matches its definition and, unlike sets, detects order and repetition."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import assert_rows_equal, get_physical_plan
from wardbook.llm.order_minhash import (
    signature_to_hex,
    fingerprint_documents,
    signature_similarity,
    signature,
)


def compute_similarities(spark, pairs, **signature_kwargs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    similarity = signature_similarity(
        signature("a", **signature_kwargs), signature("b", **signature_kwargs)
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


def test_signature_matches_python_reference(spark):
    words = prose(1, 300, letters="a").split()
    kmer_counts, kmer_rows = Counter(), []
    for position, kmer in enumerate(zip(words, words[1:], strict=False)):
        kmer_rows.append((position, *kmer, kmer_counts[kmer]))
        kmer_counts[kmer] += 1
    uint32_mask = f"& {2**32 - 1}"
    ranks_df = spark.createDataFrame(
        kmer_rows, "position int, a string, b string, occurrence int"
    )
    ranks_df = ranks_df.selectExpr(
        f"hash(hash(a, b) {uint32_mask}, occurrence)", "position"
    )
    slots = defaultdict(list)
    for rank, position in sorted(ranks_df.collect()):
        slots[rank >> 29].append((position, rank))
    hash_exprs = []
    for slot_entries in slots.values():
        hash_expr = "0"
        for _, rank in sorted(slot_entries[:3]):
            hash_expr = f"hash({hash_expr}, {rank} {uint32_mask})"
        hash_exprs.append(hash_expr)
    signature_col = signature(F.lit(" ".join(words)), slot_bits=3, tuple_size=3)
    actual, expected = (
        spark.range(1)
        .select(signature_col, F.expr(f"array({', '.join(hash_exprs)})"))
        .first()
    )
    assert actual == expected and max(kmer_counts.values()) > 5


def test_similarity_decreases_with_edit_rate(spark):
    words = prose(2, 2000).split()
    rng = random.Random(0)
    edit_rates = (0, 0.02, 0.1, 0.3, 1)
    edited_texts = [
        " ".join("edit" if rng.random() < rate else w for w in words)
        for rate in edit_rates
    ]
    scores = compute_similarities(
        spark, [(" ".join(words), edited) for edited in edited_texts]
    )
    assert (
        scores[0] == 1
        and scores[-1] == 0
        and scores == sorted(set(scores), reverse=True)
    )


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    words = [f"w{n}" for n in range(1000)]
    text = " ".join(words)
    variants = [" ".join(reversed(words)), " ".join(words * 3), "\n\t".join(words)]
    reordered, tripled, respaced = compute_similarities(
        spark, [(text, variant) for variant in variants], k=1
    )
    assert reordered == 0 and tripled < 0.3 and respaced == 1


def test_empty_and_short_texts(spark):
    pairs = [(None, " "), ("", "one"), ("one", "one"), ("one", "two"), ("a b", "b a")]
    assert compute_similarities(spark, pairs) == [1, 0, 1, 0, 0]


def test_fingerprints_edge_cases_without_python_udf_or_shuffle(spark):
    rows = make_edge_case_documents()
    signatures_df = fingerprint_documents(documents(spark, rows)).select(
        "doc_id", signature_to_hex("signature")
    )
    result = signatures_df.collect()
    assert [doc_id for doc_id, _ in result] == [doc_id for doc_id, _ in rows]
    assert {len(hex_signature) for _, hex_signature in result} == {512}
    distinct_texts = {tuple((text or "").encode().split()) for _, text in rows}
    assert len({hex_signature for _, hex_signature in result}) == len(distinct_texts)
    assert "Exchange" not in get_physical_plan(
        signatures_df
    ) and "Python" not in get_physical_plan(signatures_df)
    assert_rows_equal(fingerprint_documents(documents(spark, [])), [])
