"""Cross-document substring deduplication using a sparse suffix array.

1. Count the minimiser seeds of all texts. A suffix can match only if its seed is repeated.
2. Extract those suffixes and deduplicate them before the shuffle.
3. Bucket them by seed and sort, then compare adjacent suffixes to extend matches right and left.
4. Join the matches back to the documents and remove them from all but the first.

Barring hash collisions, this is equivalent to comparing all n-grams of `min_words` words pairwise,
but only about 5% of the suffixes are counted and far fewer are sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.segments import PACKED_DTYPE, slice_batches
from wardbook.llm.shipping import ship_library
from wardbook.llm.sparse_suffixes import MinimiserSampler, extend_matches, hash_words
from wardbook.llm.steps import (
    shuffle_partitions,
    store,
    to_utf8_bytes,
    wrap_rows_in_struct,
    with_field,
)
from wardbook.operators.joins import salted_lookup

# A seed's distinct suffixes are sorted in one task, at about 300 bytes each. A seed is skewed if
# their count exceeds `MAX_BUCKET`, or both the average partition size and `_SMALL_BUCKET`.
MAX_BUCKET = 50_000
_SMALL_BUCKET = 256

_TEXT_KEY = ["doc", "text_hash"]
_SPANS = "array<struct<start: long, stop: long, first_doc: long>>"
_MAX_DOC_ID = 2**63 - 1
_WORD_WITH_SPACE = re.compile(rb"\S+\s*")
_SUFFIX_BATCH_SIZE = 20_000
_SUFFIXES = pa.struct(
    {
        "doc": pa.int64(),
        "text_hash": pa.int64(),
        "seed": pa.int64(),
        "position": pa.int64(),
        "left": pa.binary(),
        "right": pa.binary(),
    }
)


def find_repeats(
    docs: DataFrame,
    min_words: int = 50,
    max_bucket: int = MAX_BUCKET,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_words` and removed `spans` for each row.

    A word is removed if it belongs to an n-gram of `min_words` words that also occurs in a document
    with a smaller id, ignoring whitespace differences. Each span covers the zero-based word range
    [`start`, `stop`) and records the `first_doc` it duplicates.

    Null, empty and short texts are unchanged. Rows that share an id count as one document and are
    not deduplicated against each other; null ids sort last. Other columns are ignored.
    """
    return _remove_repeated_spans(docs, min_words, max_bucket, id_col, text_col).select(
        F.col("row")[id_col].alias("doc_id"),
        "text",
        F.expr(
            "aggregate(spans, 0L, (sum, span) -> sum + span.stop - span.start) removed_words"
        ),
        "spans",
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    max_bucket: int = MAX_BUCKET,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by `find_repeats`, dropping rows that have all their words removed."""
    deduplicated = _remove_repeated_spans(docs, min_words, max_bucket, id_col, text_col)
    remaining = deduplicated.filter("size(spans) = 0 OR text != ''")
    return remaining.select(with_field("row", text_col, F.col("text"))).select("row.*")


def _remove_repeated_spans(
    docs: DataFrame, min_words: int, max_bucket: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each original `row` as a struct, with its deduplicated `text` and removed `spans`."""
    ship_library(docs.sparkSession)
    sampler = MinimiserSampler(min_words)
    doc_id = F.coalesce(docs[id_col].cast("long"), F.lit(_MAX_DOC_ID))
    keyed_docs = wrap_rows_in_struct(
        docs, doc=doc_id, text_hash=F.xxhash64(docs[text_col])
    )
    text = F.col("row")[text_col]
    texts = keyed_docs.select(*_TEXT_KEY, to_utf8_bytes(text).alias("text"))

    seeds = store(_compute_seeds(texts, sampler))
    shared_seeds = store(_find_shared_seeds(seeds))
    candidate_texts = salted_lookup(texts, shared_seeds, _TEXT_KEY, "inner", like=seeds)
    suffixes = store(_extract_suffixes(candidate_texts, sampler))
    repeats = store(
        _collect_repeated_spans(
            suffixes, store(_match_suffixes(suffixes, min_words, max_bucket))
        )
    )

    @F.arrow_udf(f"text binary, spans {_SPANS}")
    def strip_repeats(texts: pa.Array, repeats_per_text: pa.Array) -> pa.Array:
        merged_spans = [
            _merge_spans(repeats.as_py() or ()) for repeats in repeats_per_text
        ]
        cleaned_texts = [
            _remove_spans(text.as_py(), spans)
            for text, spans in zip(texts, merged_spans, strict=True)
        ]
        span_type = pa.struct(dict.fromkeys(("start", "stop", "first_doc"), pa.int64()))
        columns = [
            pa.array(cleaned_texts, pa.binary()),
            pa.array(merged_spans, pa.list_(span_type)),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "spans"])

    # Send only texts with repeats to Python. The UDF is marked nondeterministic so that a
    # downstream filter does not evaluate it again.
    text_to_clean = F.when(F.isnotnull("repeats"), to_utf8_bytes(text))
    return (
        salted_lookup(keyed_docs, repeats, _TEXT_KEY, like=seeds)
        .withColumn("cut", strip_repeats.asNondeterministic()(text_to_clean, "repeats"))
        .select(
            "row",
            F.nvl(F.col("cut.text").cast("string"), text).alias("text"),
            "cut.spans",
        )
    )


def _compute_seeds(texts: DataFrame, sampler: MinimiserSampler) -> DataFrame:
    """Compute the minimiser `seeds` of each text."""

    def sample_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            seeds = [
                sampler.choose(hash_words(text))[0]
                for text in batch["text"].to_pylist()
            ]
            seed_lists = pa.array(seeds, pa.list_(pa.int64()))
            yield batch.select(_TEXT_KEY).append_column("seeds", seed_lists)

    return texts.mapInArrow(sample_seeds, "doc long, text_hash long, seeds array<long>")


def _find_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Collect each text's seeds that occur more than once in the corpus, omitting texts with none."""
    occurrences = seeds.select(*_TEXT_KEY, F.explode("seeds").alias("seed"))
    repeated_seeds = store(
        occurrences.groupBy("seed").count().filter("count > 1").select("seed")
    )
    shared_occurrences = salted_lookup(occurrences, repeated_seeds, "seed", "inner")
    return shared_occurrences.groupBy(_TEXT_KEY).agg(
        F.collect_set("seed").alias("shared")
    )


def _extract_suffixes(
    candidate_texts: DataFrame, sampler: MinimiserSampler
) -> DataFrame:
    """Extract the suffixes at shared seeds. Within a seed, identical ones share a `suffix` id."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (row["doc"], row["text_hash"], *suffix)
            for batch in slice_batches(batches)
            for row in batch.to_pylist()
            for suffix in sampler.suffixes(hash_words(row["text"]), set(row["shared"]))
        )
        while chunk := list(islice(rows, _SUFFIX_BATCH_SIZE)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _SUFFIXES))

    schema = (
        "doc long, text_hash long, seed long, position long, left binary, right binary"
    )
    return candidate_texts.mapInArrow(extract, schema).withColumn(
        "suffix", F.xxhash64("left", "right")
    )


def _match_suffixes(suffixes: DataFrame, min_words: int, max_bucket: int) -> DataFrame:
    """Return one row per distinct suffix, with `matches` giving the first document for each span."""
    grouped = suffixes.groupBy("seed", "suffix", "left", "right")
    distinct_suffixes = store(grouped.agg(F.min("doc").alias("first_doc")))
    skew_threshold = max(
        distinct_suffixes.count() // shuffle_partitions(distinct_suffixes),
        _SMALL_BUCKET,
    )
    bucket_sizes = distinct_suffixes.groupBy("seed").count()
    skewed_seeds = store(
        bucket_sizes.filter(F.col("count") > min(skew_threshold, max_bucket)).select(
            "seed"
        )
    )
    if skewed_seeds.isEmpty():
        return _match_in_buckets(distinct_suffixes, min_words)
    return _match_in_buckets(
        salted_lookup(distinct_suffixes, skewed_seeds, "seed", "anti"), min_words
    ).union(
        _match_by_ngram(
            store(salted_lookup(distinct_suffixes, skewed_seeds, "seed", "semi")),
            min_words,
        )
    )


def _match_in_buckets(suffixes: DataFrame, min_words: int) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            extend_matches(batch, min_words)
            for batch in _align_batches_to_buckets(batches)
        )

    sorted_suffixes = suffixes.repartition("seed").sortWithinPartitions("seed", "right")
    return sorted_suffixes.mapInArrow(
        match_partition, f"seed long, suffix long, matches {_SPANS}"
    )


def _match_by_ngram(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Match suffixes of skewed seeds by joining on n-gram hashes, spreading the work across tasks."""
    itemsize = PACKED_DTYPE.itemsize
    lookbacks_sql = f"sequence({min_words} - length(right) div {itemsize}, length(left) div {itemsize})"
    ngram_sql = f"substr(left, 1, back * {itemsize}), substr(right, 1, ({min_words} - back) * {itemsize})"
    ngrams = suffixes.selectExpr("*", f"explode({lookbacks_sql}) AS back").selectExpr(
        "seed", "suffix", "first_doc", "back", f"xxhash64({ngram_sql}) AS stretch"
    )
    first_docs = store(
        ngrams.groupBy("seed", "stretch").agg(F.min("first_doc").alias("first_doc"))
    )
    match = F.expr(f"(-back AS start, {min_words} - back AS stop, first_doc)")
    matched_ngrams = salted_lookup(
        ngrams.drop("first_doc"), first_docs, ["seed", "stretch"], "inner"
    )
    return matched_ngrams.groupBy("seed", "suffix").agg(
        F.collect_list(match).alias("matches")
    )


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by seed so that no bucket is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        seeds = batch["seed"].to_numpy()
        if last_bucket_start := np.searchsorted(seeds, seeds[-1]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_bucket_start)])
            buffered = []
        buffered.append(batch.slice(last_bucket_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _collect_repeated_spans(suffixes: DataFrame, matches: DataFrame) -> DataFrame:
    """Collect each text's word spans that also occur in an earlier document.

    Spans may overlap. Texts with no such spans are omitted.
    """
    earlier_matches_sql = "filter(matches, m -> m.first_doc < doc)"
    to_absolute_sql = "m -> (position + m.start AS start, position + m.stop AS stop, m.first_doc first_doc)"
    return (
        salted_lookup(
            suffixes.drop("left", "right"), matches, ["seed", "suffix"], "inner"
        )
        .groupBy(_TEXT_KEY)
        .agg(
            F.expr(
                f"flatten(collect_set(transform({earlier_matches_sql}, {to_absolute_sql}))) AS repeats"
            )
        )
        .filter("size(repeats) > 0")
    )


def _merge_spans(repeats: Iterable[dict]) -> list[dict]:
    """Merge overlapping or adjacent spans."""
    spans: list[dict] = []
    for repeat in sorted(repeats, key=lambda repeat: repeat["start"]):
        if spans and repeat["start"] <= (last := spans[-1])["stop"]:
            last["stop"] = max(last["stop"], repeat["stop"])
            last["first_doc"] = min(last["first_doc"], repeat["first_doc"])
        else:
            spans.append(repeat)
    return spans


def _remove_spans(text: bytes | None, spans: list[dict]) -> bytes | None:
    """Remove the given word spans and their trailing whitespace from a text."""
    if not spans:
        return text
    words = _WORD_WITH_SPACE.findall(text)
    for span in reversed(spans):
        del words[span["start"] : span["stop"]]
    return text[: len(text) - len(text.lstrip())] + b"".join(words) if words else b""
