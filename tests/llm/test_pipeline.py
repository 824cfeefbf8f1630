"""End-to-end tests of each pipeline stage, using injected defects and edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
)
from wardbook.llm import queries
from wardbook.llm.steps import store

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JUNK, COPY, QUOTING = 9001, 9002, 9003


@pytest.fixture(scope="module", autouse=True)
def train_once(spark, medium_dir):
    """Train once on the medium dataset: the small one has too few negative examples (about ten)."""
    model = queries.quality_model(spark, medium_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "quality_model", lambda *_: model)
        yield


def test_each_stage_handles_injected_defects(spark, small_dir):
    labels_df = queries.read_table(spark, small_dir, "labels").filter("quality = 1")
    high_quality_df = queries.read_table(spark, small_dir, "documents").join(
        labels_df, "doc_id", "semi"
    )
    rows = [
        (1000 + row.doc_id, row.text)
        for row in high_quality_df.orderBy(F.desc("n_chars")).collect()
    ]
    (original_id, text), words = rows[0], rows[0][1].split()
    unique_prefix = " ".join(reversed(words))
    # Deliberately corrupt the text to resemble the classifier's low-quality training examples.
    corrupted_text = " ".join(word + 3 * "#$%&*"[i % 5] for i, word in enumerate(words))
    injected_rows = [
        (JUNK, corrupted_text),
        (COPY, f"{text} "),
        (QUOTING, f"{unique_prefix} {text[:900]}"),
    ]
    docs = documents(
        spark,
        [
            (doc_id, text, None, ["a", "b", "c", None][n % 4], text and len(text) or 0)
            for n, (doc_id, text) in enumerate(
                rows + injected_rows + make_edge_case_documents()
            )
        ],
        SCHEMA,
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(store(stage(spark, outputs[-1], small_dir)))
    for output_df in outputs[1:-1]:
        assert_preserves_columns(output_df, docs)
    filtered, near_deduped, suffix_deduped, mixed = (
        output_df.select("doc_id", "text", "n_chars").collect()
        for output_df in outputs[1:-1]
    )

    def count_by_id(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert JUNK not in count_by_id(filtered) and {COPY, QUOTING, *dict(rows)} <= set(
        count_by_id(filtered)
    )
    assert COPY not in count_by_id(near_deduped) and original_id in count_by_id(
        near_deduped
    )
    text_by_id = {row.doc_id: row.text for row in suffix_deduped}
    assert (
        text_by_id[QUOTING].startswith(unique_prefix)
        and text[:300] not in text_by_id[QUOTING]
    )
    assert all(
        row.n_chars == len(row.text)
        for row in suffix_deduped + mixed
        if row.text is not None
    )
    assert max(count_by_id(mixed).values()) > 1 and set(count_by_id(mixed)) < set(
        count_by_id(suffix_deduped)
    )
    assert count_by_id(outputs[-1].filter("piece = 0").collect()) == count_by_id(mixed)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"sequence_id", "offset", "ids_crc32"} <= set(
        packed_df.columns
    )
