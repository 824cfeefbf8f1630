"""Near-duplicate detection with SimHash (Charikar, 2002), using anchor points to find pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardbook.llm.anchors import find_pairs_within_distance
from wardbook.llm.shipping import ship_library
from wardbook.llm.steps import (
    require_at_least,
    store,
    to_utf8_bytes,
    wrap_rows_in_struct,
)
from wardbook.operators.graphs import connected_components
from wardbook.operators.joins import salted_lookup

SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a fingerprint by bitwise majority vote over the XXH64 hashes of word shingles.

    Only ASCII letters are lowercased, and repeated shingles count once per occurrence. A text
    shorter than `shingle_words` forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words, strict=False)), repeat(SEED)
    )
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    meet_halfway: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed integer) and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` share an edge (see
    `find_pairs_within_distance`), and each connected component is labelled with its smallest id.
    Identical fingerprints form a single node, so exact duplicates add no edges.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows
    and ids are preserved. `component_id` is null only if all ids in the component are null. Other
    columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    members = _assign_components(fingerprints, max_distance, meet_halfway)
    component_ids = store(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return salted_lookup(members, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    meet_halfway: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by a hash of the text.
    """
    fingerprints = _compute_fingerprints(
        docs, shingle_words, id_col, text_col, _text_hash(docs, text_col)
    )
    candidates = _assign_components(fingerprints, max_distance, meet_halfway).groupBy(
        "root", "doc_id", "text_hash"
    )
    min_candidate = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "count")
    ).alias("first")
    representatives = candidates.count().groupBy("root").agg(min_candidate)
    retained_keys = store(
        representatives.select("first.doc_id", "first.text_hash", "first.count")
    )
    keyed_docs = wrap_rows_in_struct(
        docs, doc_id=docs[id_col], text_hash=_text_hash(docs, text_col)
    )

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return salted_lookup(
            keyed_docs, keys, ["text_hash", "doc_id"], "semi", True, like=fingerprints
        )

    result = filter_by_keys(retained_keys.filter("count = 1"))
    if not (duplicate_keys := retained_keys.filter("count > 1")).isEmpty():
        result = result.union(
            filter_by_keys(duplicate_keys).dropDuplicates(["text_hash", "doc_id"])
        )
    return result.select("row.*")


def _text_hash(docs: DataFrame, text_col: str) -> Column:
    return F.xxhash64(docs[text_col]).alias("text_hash")


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    require_at_least(1, shingle_words=shingle_words)
    ship_library(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
            )

    projected = docs.select(
        docs[id_col].alias("doc_id"), to_utf8_bytes(text_col).alias("text"), *extra_cols
    )
    return store(projected.withColumn("fingerprint", fingerprint("text")).drop("text"))


def _assign_components(
    fingerprints: DataFrame, max_distance: int, meet_halfway: bool
) -> DataFrame:
    """Add a `root` column holding the smallest fingerprint in each row's connected component."""
    nodes = store(fingerprints.select("fingerprint").distinct())
    roots = connected_components(
        store(find_pairs_within_distance(nodes, max_distance, meet_halfway))
    )
    with_roots = salted_lookup(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return store(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))
