"""Tests for the quality classifier: gradients, full-text coverage, and training from labels alone."""

from dataclasses import astuple

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows_equal
from wardbook.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    ByteNetwork,
    split_into_chunks,
)
from wardbook.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from wardbook.llm.queries import quality_scores, read_table


def junk(seed, num_words):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, num_words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model():
    texts = [
        make_text(seed, 80).encode()
        for seed in range(20)
        for make_text in (junk, prose)
    ]
    return ByteNetwork.fit(texts, [0, 1] * 20, steps=60)


@pytest.mark.parametrize("size", [FILTER_WIDTH, 255, 256, 257, 496, 497, 2000])
def test_chunks_cover_every_filter_window(size):
    def get_windows(symbols):
        return set(
            zip(*(symbols[offset:] for offset in range(FILTER_WIDTH)), strict=False)
        )

    text = np.random.default_rng(size).bytes(size)
    assert get_windows(text) <= set().union(
        *map(get_windows, split_into_chunks(text).tolist())
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(0, 0.2, weight.shape)
        for weight in astuple(ByteNetwork.untrained(rng))
    ]
    texts = [rng.bytes(CHUNK_BYTES + 100) for _ in range(3)]
    labels = np.array([0, 1, 1])

    def compute_loss(index, delta):
        perturbed = [
            weight + delta if i == index else weight for i, weight in enumerate(weights)
        ]
        scores = ByteNetwork(*perturbed).predict(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    chunks = np.stack([split_into_chunks(text) for text in texts])
    for index, gradient in enumerate(ByteNetwork(*weights).gradients(chunks, labels)):
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (
            compute_loss(index, step) - compute_loss(index, -step)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )


def test_end_of_long_text_affects_score(model):
    clean_text = prose(1, 20_000)
    clean_score, corrupted_score = model.predict(
        [clean_text.encode(), (clean_text + junk(2, 60_000)).encode()]
    )
    assert clean_score > 0.9 and corrupted_score < 0.3


def test_scores_and_filters_edge_case_documents(spark, model):
    rows = [*make_edge_case_documents(), (99, junk(5, 50))]
    docs = documents(spark, rows)
    scores = [model.predict([(text or "").encode()])[0].item() for _, text in rows]
    scored_rows = [(*row, score) for row, score in zip(rows, scores, strict=True)]
    assert_rows_equal(
        score_quality(docs, model).select("doc_id", "text", "score"), scored_rows
    )
    filtered_df = filter_by_quality_score(docs, model, 0.5)
    assert scores[-1] < 0.5
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [row[:2] for row in scored_rows if row[2] >= 0.5],
    )
    assert_preserves_columns(filtered_df, docs)


def test_training_sample_is_bounded_and_skips_unusable_rows(spark, monkeypatch):
    monkeypatch.setattr(
        ByteNetwork, "fit", lambda *columns: sorted(zip(*columns, strict=True))
    )
    rows = [
        (1, "a"),
        (1, "b"),
        (2, None),
        (3, "c"),
        (4, "d"),
        (None, "e"),
        (5, "too long" * 9),
    ]
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (5, 1), (6, 1)]
    docs = documents(spark, rows)
    labels_df = documents(spark, label_rows, "doc_id long, quality int")
    assert fit_quality_model(docs, labels_df, max_bytes=50) == [(b"", 0), (b"b", 0.5)]
    assert len(fit_quality_model(docs, labels_df, max_rows=1)) == 1


def test_empty_training_set_produces_neutral_scores(spark):
    empty_df = documents(spark, [], "doc_id long, text string, quality int")
    untrained_model = fit_quality_model(empty_df, empty_df)
    assert untrained_model.predict([b"", b"anything"]).tolist() == [0.5, 0.5]
    assert_rows_equal(score_quality(empty_df, untrained_model), [])


def test_held_out_accuracy(spark, medium_dir):
    held_out_df = quality_scores(spark, medium_dir).where("held_out")
    predictions = held_out_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert len(predictions) > 50 and predictions.quality.mean() < 0.93
    assert (predictions.predicted == predictions.quality).mean() >= 0.96
