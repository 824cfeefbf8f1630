"""Tests that sequence packing preserves all tokens, respects capacity, and wastes little space."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_rows_equal
from wardbook.llm.packing import (
    assemble_sequences,
    best_two_fit,
    cut_pieces,
    place_pieces,
)
from wardbook.llm.steps import store
from wardbook.llm.tokenizing import Encoder, resolve_tokenizer_path

CAPACITY = 512


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, resolve_tokenizer_path("byte_bpe_50k.json"), 0)


def test_swapping_smallest_piece_for_two_saves_a_bin_over_greedy():
    assert list(best_two_fit([5, 4, 4, 3, 2, 2], 10)) == [[5, 3, 2], [4, 4, 2]]


def test_every_length_is_packed_once():
    rng = random.Random(0)
    for _ in range(500):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 25))]
        bins = list(best_two_fit(lengths, 40))
        assert sorted(
            length for bin_lengths in bins for length in bin_lengths
        ) == sorted(lengths)
        assert all(0 < sum(bin_lengths) <= 40 for bin_lengths in bins)


def test_bin_count_is_near_lower_bound_for_typical_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1, 5000).astype(int) % 2048 + 1
    ).tolist()
    assert len(list(best_two_fit(lengths, 2048))) <= 1.002 * math.ceil(
        sum(lengths) / 2048
    )


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        list(best_two_fit([length], 10))


def test_sequences_contain_all_pieces_of_edge_case_documents(spark, encoder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    rows = make_edge_case_documents() + [
        (100 + n, " the" * (CAPACITY + n)) for n in (-2, -1, 0)
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -CAPACITY))):
            start = max(0, stop - CAPACITY)
            expected.append(
                (doc_id, piece_index, start, stop - start, ids[start:stop].tobytes())
            )

    pieces_df = cut_pieces(documents(spark, rows), encoder, CAPACITY)
    packed_df = store(place_pieces(pieces_df, CAPACITY, pool_pieces=150))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    sequences = defaultdict(bytes)
    for row in packed_df.orderBy("offset").collect():
        assert (
            len(sequences[row.sequence_id])
            == 4 * row.offset
            <= 4 * (CAPACITY - row.length)
        )
        sequences[row.sequence_id] += row.ids
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), sequences.items()
    )


def test_duplicate_rows_are_distributed_across_pools(spark):
    duplicates_df = spark.range(900).selectExpr("10L AS length", "'old' AS offset")
    packed_df = place_pieces(duplicates_df, capacity=10, pool_pieces=100)
    assert packed_df.columns == ["length", "offset", "sequence_id"]
    pool_counts = (
        packed_df.selectExpr("sequence_id % 9 AS pool")
        .groupBy("pool")
        .count()
        .collect()
    )
    assert len(pool_counts) == 9 and max(count for _, count in pool_counts) < 150


def test_empty_input_returns_no_pieces(spark, encoder):
    assert_rows_equal(
        place_pieces(cut_pieces(documents(spark, []), encoder, CAPACITY), CAPACITY), []
    )
