"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record has `headers`, an ordered list of `name` and `value` pairs, and a binary `block`.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from itertools import chain, pairwise
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.files import open_file, publish, resolve_new_output_uri
from wardbook.llm.shipping import ship_library

RECORD_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"
# Fastest level. Records are small and compressed individually, so higher levels gain little.
GZIP_LEVEL = 1

# By convention, crawl metadata (WAT) and extracted text (WET) have their own file extensions.
_EXTENSIONS = {"metadata": "warc.wat.gz", "conversion": "warc.wet.gz"}
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 31
_BATCH_BYTES = 4 << 20

Headers = list[tuple[str, str]]


class Record(NamedTuple):
    """In-memory representation of a WARC record within a task."""

    headers: Headers
    block: bytes


def header(name: str) -> Column:
    """Return the first value of the named header (case-insensitive), or null if it is absent."""
    matches = F.filter("headers", lambda field: F.lower(field["name"]) == name.lower())
    return F.get(matches, 0)["value"]


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def parse_headers(lines: Iterable[bytes]) -> Headers:
    """Parse header fields up to the first empty line, unfolding continuation lines."""
    headers: Headers = []
    for raw_line in lines:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip(" \t")))
    return headers


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse records from an uncompressed stream, raising ValueError on a malformed record."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, but found {line[:40]!r}")
        headers = parse_headers(stream)
        length = headers_to_dict(headers).get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"a record does not have its Content-Length of {length!r}")
        yield Record(headers, block)


def serialize(record: Record) -> bytes:
    """Serialize a record as WARC 1.1, recomputing Content-Length and escaping CR/LF in headers."""
    fields = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in record.headers
        if name.lower() != "content-length"
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(record.block)}"]
    )
    return b"\r\n\r\n".join([header_text.encode(), record.block, b""])


def from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Convert Arrow batches to records, dropping null headers and treating null blocks as empty."""
    for batch in batches:
        columns = batch["headers"].values.flatten()
        names, values = (column.to_numpy(zero_copy_only=False) for column in columns)
        fields = list(zip(names, values, strict=True))
        bounds = pairwise(batch["headers"].offsets.to_pylist())
        for (start, stop), block in zip(bounds, batch["block"], strict=True):
            headers = [field for field in fields[start:stop] if None not in field]
            yield Record(headers, block.as_py() or b"")


def to_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of a few megabytes each."""
    header_type = pa.struct({"name": pa.string(), "value": pa.string()})
    record_type = pa.struct({"headers": pa.list_(header_type), "block": pa.binary()})
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record.block) + 64 * len(record.headers)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, record_type))
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, record_type))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read gzipped or uncompressed WARC records from a file, directory or glob pattern.

    Files are distributed across tasks and streamed in batches, never loaded fully into memory.
    """
    return _list_files(spark, path).mapInArrow(
        lambda files: to_batches(_read_records(files)), RECORD_SCHEMA
    )


def write_warc(records: DataFrame, path: str, level: int = GZIP_LEVEL) -> int:
    """Write individually gzipped records to a new directory and return the record count.

    Each task writes metadata records to a `.warc.wat.gz`, conversion records to a `.warc.wet.gz`
    and all others to a `.warc.gz`. Columns other than `headers` and `block` are ignored.
    """
    return _write_records(records.select("headers", "block"), from_batches, path, level)


def rewrite_warc(
    spark: SparkSession,
    input_path: str,
    convert: Callable[[Record], Iterable[Record]],
    output_path: str,
    level: int = GZIP_LEVEL,
) -> int:
    """Read, convert and write records within each task, so that they never pass through the JVM."""

    def read_and_convert(files: Iterable[pa.RecordBatch]) -> Iterator[Record]:
        return chain.from_iterable(map(convert, _read_records(files)))

    return _write_records(
        _list_files(spark, input_path), read_and_convert, output_path, level
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    ship_library(spark)
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS uri")
    )


def _read_records(files: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in files):
        with open_file(uri) as file:
            is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
            file.seek(0)
            stream = pa.CompressedInputStream(file, "gzip") if is_gzip else file
            try:
                yield from parse_records(io.BufferedReader(stream, 1 << 20))
            except (ValueError, OSError) as error:
                raise ValueError(f"cannot read {uri}: {error}") from error


def _write_records(
    df: DataFrame,
    to_records: Callable[[Iterable[pa.RecordBatch]], Iterable[Record]],
    path: str,
    level: int,
) -> int:
    ship_library(df.sparkSession)
    output_uri = resolve_new_output_uri(df.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, files = 0, {}
        with ExitStack() as stack:
            for record in to_records(batches):
                extension = _EXTENSIONS.get(
                    headers_to_dict(record.headers).get("warc-type"), "warc.gz"
                )
                if extension not in files:
                    file_name = (
                        f"part-{TaskContext.get().partitionId():07d}.{extension}"
                    )
                    files[extension] = stack.enter_context(
                        publish(output_uri, file_name)
                    )
                files[extension].write(
                    zlib.compress(serialize(record), level, _GZIP_FORMAT)
                )
                count += 1
        yield pa.record_batch({"count": [count]})

    return (
        df.mapInArrow(write_partition, "count long").agg(F.sum("count")).first()[0] or 0
    )
