"""Tests that top-k search with norm and coordinate pruning matches brute force."""

import math

import numpy as np
import pytest

from tests.llm.corpus import documents
from tests.support import assert_rows_equal
from wardbook.llm import norm_buckets
from wardbook.llm.norm_buckets import NO_SCORE, VectorBlock, products, search
from wardbook.llm.top_k import quantize, top_k_inner_products

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (
                -min(
                    sum(a * b for a, b in zip(query, vector, strict=False)), 2**63 - 1
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def make_clustered_vectors(count, length_spread):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20, 6))[rng.integers(20, size=count)] + rng.normal(
        0, 0.1, (count, 6)
    )
    norms = 60 * rng.lognormal(0, length_spread, (count, 1))
    return (values / np.linalg.norm(values, axis=1, keepdims=True) * norms).astype(
        np.int64
    )


@pytest.mark.parametrize("length_spread", [0, 1], ids=["by coordinates", "by length"])
def test_pruning_skips_most_products_and_matches_brute_force(
    monkeypatch, length_spread
):
    values = make_clustered_vectors(3000, length_spread)
    block = VectorBlock(np.arange(3000), values, np.linalg.norm(values, axis=1))
    product_counts = []

    def products_spy(queries, candidates):
        product_counts.append(len(queries) * len(candidates))
        return products(queries, candidates)

    monkeypatch.setattr(norm_buckets, "products", products_spy)
    monkeypatch.setattr(norm_buckets, "MAX_BUCKET", 256)
    scores, ids = search(block[:40], np.full(40, NO_SCORE), block, 3)
    rows = list(enumerate(values.tolist()))
    actual = [
        (q, rank + 1, ids[q, rank], scores[q, rank]) for q, rank in np.ndindex(40, 3)
    ]
    assert actual == list(brute_force_top_k(rows[:40], rows, 3))
    assert sum(product_counts) < 0.3 * 40 * 3000


def test_edge_case_vectors_match_brute_force_across_blocks(spark):
    valid = list(enumerate(make_clustered_vectors(400, 0.7).tolist()))
    valid += [(500 + n, [90, 0, 0, 0, 0, 1]) for n in range(200)]
    valid += [
        (-10, [0] * 6),
        (800, []),
        (810, [3, -4]),
        (20, [1] * 9),
        valid[30],
        valid[7],
    ]
    valid += [(820, [0] * 7 + [2**31, 1]), (830, [0] * 7 + [2**31 - 1, 3])]
    valid += [(840, [0] * 9 + [2**62]), (850, [0] * 9 + [2**40]), (860, [0] * 9 + [1])]
    invalid = [(900, None), (910, [1, None]), (None, [999] * 6)]
    vectors_df = documents(spark, valid + invalid, SCHEMA)
    actual_df = top_k_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        block_candidates=60,
        block_queries=25,
    )
    assert_rows_equal(
        actual_df,
        brute_force_top_k([row for row in valid if row[0] % 10 == 0], valid, 5),
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_fewer_candidates_than_k_and_negative_scores(spark, count):
    rows = [(1, [-9]), (2, [5]), (3, [2]), (4, [1])][:count]
    vectors_df = documents(spark, rows, SCHEMA)
    actual_df = top_k_inner_products(vectors_df, vectors_df, 5, block_candidates=1)
    assert_rows_equal(actual_df, brute_force_top_k(rows, rows, 5))


def test_quantize_floors_and_returns_null_for_unrepresentable_values(spark):
    vector = [0.5, -0.001, None, math.nan, -math.inf, 1e30]
    df = spark.createDataFrame([(vector,), (None,)], "embedding array<float>")
    assert_rows_equal(
        df.select(quantize("embedding", 256)), [([128, -1, *[None] * 4],), (None,)]
    )
