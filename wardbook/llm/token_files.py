"""On-disk storage for a tokenized corpus, with random access to individual tokens.

A corpus is a directory. `shards/*.dac` store the token ids as directly addressable codes; sorting
the shards by file name gives the documents in ascending id order. `manifest` is a Parquet table
with one row per shard: its `file`, its `start` offset in the corpus, and its `doc_ids` and their
`lengths`. The manifest is written last, so its presence marks the corpus as complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.addressable_codes import CHUNK_WIDTHS, CodeFile, encode
from wardbook.llm.files import as_uri, open_file, publish, resolve_new_output_uri
from wardbook.llm.segments import PACKED_DTYPE, repack, unpack
from wardbook.llm.shipping import ship_library
from wardbook.llm.steps import (
    with_running_totals,
    shuffle_partitions,
    store,
    to_utf8_bytes,
)
from wardbook.llm.tokenizing import Encoder
from wardbook.operators.frames import estimated_bytes
from wardbook.operators.joins import salted_lookup
from wardbook.sources.storage import write_parquet

SHARD_TOKENS = 2_000_000
# Each task encodes a distinct word once, so tasks with less input than this duplicate a lot of work.
_TASK_BYTES = 16 << 20


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    shard_tokens: int = SHARD_TOKENS,
    widths: Sequence[int] = CHUNK_WIDTHS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize all rows into a new corpus directory, closing each shard at `shard_tokens` or more.

    Null or empty text is stored as just the end token, and a document is never split across
    shards. Null ids sort first. Rows with duplicate ids are all kept, ordered by text hash and then
    text. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    shards_uri = resolve_new_output_uri(spark, f"{path}/shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, shard in enumerate(
            _batch_into_shards(encoder.encode(batches), shard_tokens)
        ):
            file_name = f"{TaskContext.get().partitionId():07d}-{index:05d}.dac"
            data, offsets = unpack(shard["ids"])
            with publish(shards_uri, file_name) as file:
                file.write(encode(np.frombuffer(data, PACKED_DTYPE), widths))
            list_offsets = [0, len(shard)]
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_tokens": [len(data) // PACKED_DTYPE.itemsize],
                    "doc_ids": pa.ListArray.from_arrays(list_offsets, shard["doc_id"]),
                    "lengths": pa.ListArray.from_arrays(
                        list_offsets, np.diff(offsets) // PACKED_DTYPE.itemsize
                    ),
                }
            )

    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"), to_utf8_bytes(text_col).alias("text")
    )
    tasks_by_size = math.ceil(estimated_bytes(docs) / _TASK_BYTES)
    num_tasks = min(
        max(tasks_by_size, spark.sparkContext.defaultParallelism),
        shuffle_partitions(docs),
    )
    # Salt with the source partition id so range partitioning can split a large group of duplicates.
    sorted_texts = (
        texts.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(num_tasks, "doc_id", F.hash("text"), "origin")
        .drop("origin")
        .sortWithinPartitions("doc_id", F.hash("text"), "text")
    )
    schema = "file string, n_tokens long, doc_ids array<long>, lengths array<long>"
    shards = store(sorted_texts.mapInArrow(write_shards, schema))
    write_parquet(
        with_running_totals(shards, ["file"], start=F.col("n_tokens")),
        f"{path}/manifest",
    )


def _batch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    remaining_bytes = shard_tokens * PACKED_DTYPE.itemsize
    for batch in batches:
        while len(batch):
            _, offsets = unpack(batch["ids"])
            num_rows = min(np.searchsorted(offsets, remaining_bytes), len(batch))
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - offsets[num_rows]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer = []
                remaining_bytes = shard_tokens * PACKED_DTYPE.itemsize
    if buffer:
        yield pa.concat_batches(buffer)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as `doc_id`, `start` offset in the corpus, `n_tokens` and binary `ids`."""
    ship_library(spark)
    shards_uri = as_uri(spark, f"{path}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            with open_file(f"{shards_uri}/{shard['file']}") as file:
                ids = pa.py_buffer(CodeFile(file).read_all())
            offsets = np.cumulative_sum(
                shard["lengths"].values.to_numpy(), include_initial=True
            )
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values,
                    "start": shard["start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": repack(ids, offsets * PACKED_DTYPE.itemsize).cast(
                        pa.binary()
                    ),
                }
            )

    manifest = spark.read.parquet(f"{path}/manifest")
    shards = manifest.repartitionByRange(shuffle_partitions(manifest), "file")
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Look up the `token_id` at each `doc_id` and `position` without decoding adjacent tokens.

    Positions not in the corpus are dropped. A duplicated `doc_id` returns one row per match.
    """
    ship_library(positions.sparkSession)
    shards_uri = as_uri(positions.sparkSession, f"{path}/shards")

    def list_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            lengths = shard["lengths"].values.to_numpy()
            files = pa.repeat(shard["file"], len(lengths))
            columns = [
                shard["doc_ids"].values,
                files,
                np.cumsum(lengths) - lengths,
                lengths,
            ]
            yield pa.record_batch(columns, ["doc_id", "file", "first", "length"])

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = []
            for file_name, rows in groupby(batch.to_pylist(), itemgetter("file")):
                with open_file(f"{shards_uri}/{file_name}") as file:
                    codes = CodeFile(file)
                    tokens += [codes[row["first"] + row["position"]] for row in rows]
            batch_keys = batch.select(["doc_id", "position"])
            yield batch_keys.append_column("token_id", pa.array(tokens, pa.int64()))

    documents = positions.sparkSession.read.parquet(f"{path}/manifest").mapInArrow(
        list_documents, "doc_id long, file string, first long, length long"
    )
    lookup_keys = positions.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(position) AS position"
    )
    return (
        salted_lookup(lookup_keys, documents, "doc_id", "inner")
        .filter("position >= 0 AND position < length")
        .sortWithinPartitions("file")
        .mapInArrow(fetch_tokens, "doc_id long, position long, token_id long")
    )
