"""Tests that sparse suffix array deduplication matches a brute-force word n-gram comparison."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows_equal, settings_applied
from wardbook.llm.sparse_suffixes import MinimiserSampler, hash_words
from wardbook.llm.suffix_dedup import MAX_BUCKET, find_repeats, remove_repeats


def split_words(text):
    return (text or "").encode().split()


def brute_force_dedup(rows, min_words):
    """Yield the id, remaining words and removed word positions for each row."""

    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        )

    ranked_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(t))
        for doc_id, t in rows
    ]
    min_rank = {}
    for _, rank, words in ranked_docs:
        for _, ngram in enumerate_ngrams(words):
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    for doc_id, rank, words in ranked_docs:
        removed = {
            pos + i
            for pos, ngram in enumerate_ngrams(words)
            if min_rank[ngram] < rank
            for i in range(min_words)
        }
        yield doc_id, [
            word for pos, word in enumerate(words) if pos not in removed
        ], sorted(removed)


def assert_matches_brute_force(spark, rows, min_words, **options):
    results = find_repeats(documents(spark, rows), min_words, **options).collect()
    actual = []
    for row in results:
        removed = [pos for span in row.spans for pos in range(span.start, span.stop)]
        assert row.removed_words == len(removed)
        actual.append((row.doc_id, split_words(row.text), removed))
    assert_rows_equal(actual, brute_force_dedup(rows, min_words))
    assert {(row.doc_id, row.text) for row in results if not row.spans} <= set(rows)
    return results


def test_suffix_sample_is_sparse_and_covers_every_window():
    _, positions, _ = MinimiserSampler(50).choose(hash_words(prose(1, 40_000).encode()))
    assert len(positions) < 0.06 * 40_000 and np.diff(positions).max() <= 50 - 12 + 1


def test_finds_injected_passages_among_edge_case_documents(spark):
    passage = prose(500, 50)
    short_passage = prose(501, 49)
    rows = make_edge_case_documents() + [
        (100 + n, f"{prose(600 + n, n)} x{n} {passage} y{n} {short_passage} z{n}")
        for n in range(30)
    ]
    rows += [
        (200, passage.replace(" ", "\n")),
        (None, passage),
        (201, f"new {prose(0, 70_000)}"),
    ]
    results_by_id = {
        row.doc_id: row for row in assert_matches_brute_force(spark, rows, 50)
    }
    assert results_by_id[100].spans == [] and results_by_id[103].spans == [(4, 54, 100)]
    assert results_by_id[200].text == "" and results_by_id[201].text == "new "


@pytest.mark.parametrize("max_bucket", [MAX_BUCKET, 20, 0])
def test_partial_suffix_matches_with_two_word_vocabulary(spark, max_bucket):
    rng = random.Random(0)
    rows = [
        (n % 70, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(80)
    ]
    rows += [(90, "a " * 40), (91, "a " * 13), (92, "a b " * 30), (93, "b a " * 9)]
    large_scale_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_applied(spark, large_scale_conf):
        results = assert_matches_brute_force(spark, rows, 13, max_bucket=max_bucket)
    assert sum(bool(row.spans and row.text) for row in results) > 20


def test_removal_preserves_whitespace_and_drops_only_emptied_rows(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc y\n"), (3, " a b c "), (4, None), (5, "")]
    docs = documents(spark, [*rows, rows[1]])
    deduped_df = remove_repeats(docs, min_words=3)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [rows[0], *[(2, " x\ty\n")] * 2, *rows[3:]]
    )
    assert_preserves_columns(deduped_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_repeats(documents(spark, [])), [])
