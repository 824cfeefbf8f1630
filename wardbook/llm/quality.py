"""Train a byte-level convolutional network and use it to score document quality."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.byte_network import ByteNetwork
from wardbook.llm.segments import slice_batches
from wardbook.llm.shipping import ship_library
from wardbook.llm.steps import store, to_utf8_bytes, wrap_rows_in_struct

MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 64 << 20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ByteNetwork:
    """Train on a sample of untruncated labelled texts, capped at `max_rows` and `max_bytes` total.

    Rows are sampled by a hash of the id, so training is deterministic. The text is the only
    feature. Null ids and labels other than 0 or 1 are ignored. Rows are deduplicated by id, using
    the mean label and the lexicographically greatest text. With no examples, every score is 0.5.
    """
    texts = docs.select(docs[id_col].alias("id"), to_utf8_bytes(text_col).alias("text"))
    label_value = labels[label_col].cast("double")
    numeric_labels = labels.select(
        labels[id_col].alias("id"), label_value.alias("mark")
    )
    sampled_labels = (
        numeric_labels.filter("mark IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("mark").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .withColumn("draw", F.xxhash64("id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    labelled_texts = texts.join(F.broadcast(sampled_labels), "id")
    sample = store(
        labelled_texts.groupBy("draw", "label").agg(F.max("text").alias("text"))
    )
    excluded_hashes, remaining_bytes = [], max_bytes
    for id_hash, num_bytes in sorted(sample.select("draw", F.length("text")).collect()):
        if num_bytes <= remaining_bytes:
            remaining_bytes -= num_bytes
        else:
            excluded_hashes.append(id_hash)
    examples = sorted(sample.filter(~F.col("draw").isin(excluded_hashes)).collect())
    return ByteNetwork.fit(
        [row.text for row in examples], [row.label for row in examples]
    )


def score_quality(
    docs: DataFrame,
    model: ByteNetwork,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add or replace `score_col` with the predicted probability of label 1.

    Every row is scored on its full text, and null is treated as empty text. No shuffle is needed,
    and the model has only a few thousand weights, so it is serialized in the task closure.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            yield pa.array(model.predict(batch["text"].to_pylist()))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a score filter.
    return docs.withColumn(
        score_col, score.asNondeterministic()(to_utf8_bytes(text_col))
    )


def filter_by_quality_score(
    docs: DataFrame, model: ByteNetwork, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, with all columns unchanged."""
    scored = score_quality(wrap_rows_in_struct(docs, text=docs[text_col]), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")
