"""Tests that source mixing meets each source's word budget and respects the epoch limit."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows_equal, get_physical_plan
from wardbook.llm.mixing import plan_mix

SCHEMA = "doc_id long, text string, source string"


def count_words(text):
    return len((text or "").encode().split())


def compute_water_filling_targets(sizes, weights, total, max_epochs):
    targets, limits = {}, {source: max_epochs * size for source, size in sizes.items()}
    while remaining := {
        source: w for source, w in weights.items() if source not in targets
    }:
        level = (total - sum(targets.values())) / sum(remaining.values())
        capped = {s: limits[s] for s, w in remaining.items() if level * w > limits[s]}
        targets |= capped or {source: level * w for source, w in remaining.items()}
    return targets


def test_mix_meets_word_targets_on_edge_cases(spark):
    sorted_sources = ["B", "a", "blank", "é", "\uffff", "😀", None]
    nonblank_sources = [source for source in sorted_sources if source != "blank"]
    rows = [
        (*row, nonblank_sources[n % 6])
        for n, row in enumerate(make_edge_case_documents())
    ]
    rows += [(100 + n, prose(n, 300), nonblank_sources[n % 2]) for n in range(100)] + [
        (999, " ", "blank")
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = compute_water_filling_targets(sizes, weights, sizes.total(), 3)

    docs = documents(spark, rows, SCHEMA)
    mix = plan_mix(docs, (5, 2, 1))
    allocation = mix.allocation().collect()
    assert_rows_equal(
        [(row.doc_id, row.size, row.source_size, row.target) for row in allocation],
        [
            (doc_id, count_words(text), sizes[s], float(targets[s]))
            for doc_id, text, s in rows
        ],
    )
    rows_by_source = defaultdict(list)
    for row in allocation:
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], abs=0.5
        )
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(e % 1 > 0 for e in epochs) <= 1
        )

    mixed_df = mix.documents()
    actual_counts = Counter()
    planned_counts = Counter()
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += count_words(row.text)
        original_texts = [
            text or "" for doc_id, text, _ in rows if doc_id == row.doc_id
        ]
        assert any(text.startswith(row.text or "") for text in original_texts)
    for row in allocation:
        planned_counts[row.doc_id] += row.taken
    assert +actual_counts == +planned_counts
    assert_preserves_columns(mixed_df, docs)
    assert "EvalPython" not in get_physical_plan(mixed_df)

    reordered_df = documents(spark, reversed(rows), SCHEMA).repartition(2)
    assert_rows_equal(plan_mix(reordered_df, (5, 2, 1)).allocation(), allocation)


def test_applies_named_weights_and_truncates_duplicates_equally(spark):
    rows = [(1, "a\tb\nc d", "web")] * 3 + [
        (2, "e f g h", "spam"),
        (3, "i j k l", None),
    ]
    mix = plan_mix(documents(spark, rows, SCHEMA), {"web": 3, None: 2}, share=0.5)
    assert_rows_equal(
        mix.documents().select("doc_id", "text"), [(1, "a\tb")] * 3 + [(3, "i j k l")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_input_returns_no_documents(spark, rows):
    mix = plan_mix(documents(spark, rows, SCHEMA), (5, 2, 1))
    assert_rows_equal(mix.allocation(), [(1, 0, 0, 0.0, 0, None)] * len(rows))
    assert_rows_equal(mix.documents(), [])
