"""Derive metadata and plain-text conversion records from a crawl's WARC response records."""

from __future__ import annotations

import json
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardbook.llm import warc
from wardbook.llm.shipping import ship_library
from wardbook.llm.warc import Record
from wardbook.llm.web_pages import extract_page, parse_response


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC header format, `sha1:<base32>`."""
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def derivatives_of(source: Record) -> Iterator[Record]:
    """Yield a metadata record for a response, plus a conversion record if it contains a page.

    Other record types yield nothing. Both derived records refer to the response, link to each
    other through `WARC-Concurrent-To`, and copy its target URI and date. The metadata is JSON with
    all WARC and HTTP headers of the response, the digests of its unmodified block and payload, and
    the page title and links. Record ids are deterministic, so task retries write identical bytes.
    """
    source_headers = warc.headers_to_dict(source.headers)
    if source_headers.get("warc-type") != "response":
        return
    response = parse_response(source.block)
    page = extract_page(response)
    block_digest = digest(source.block)
    metadata = {
        "warc_headers": source.headers,
        "http_status": response.status_line,
        "http_headers": response.headers,
        "block_digest": block_digest,
        "payload_digest": digest(response.payload),
        "payload_length": len(response.payload),
        "title": page.title if page else None,
        "links": page.links if page else [],
    }
    contents = {
        "metadata": ("application/json", json.dumps(metadata, ensure_ascii=False))
    }
    if page:
        contents["conversion"] = ("text/plain; charset=utf-8", page.text)
    source_id = source_headers.get("warc-record-id")
    record_ids = {
        kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {block_digest} {kind}')}>"
        for kind in contents
    }
    for kind, (content_type, content) in contents.items():
        block = content.encode(errors="replace")
        headers = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", record_ids[kind]),
            ("WARC-Date", source_headers.get("warc-date")),
            ("WARC-Target-URI", source_headers.get("warc-target-uri")),
            ("WARC-Refers-To", source_id),
            *(
                ("WARC-Concurrent-To", record_ids[other])
                for other in record_ids
                if other != kind
            ),
            ("WARC-Block-Digest", digest(block)),
            ("Content-Type", content_type),
            ("Content-Length", str(len(block))),
        ]
        yield Record([header for header in headers if header[1] is not None], block)


def derive_records(records: DataFrame) -> DataFrame:
    """Apply `derivatives_of` to every record without a shuffle.

    Headers missing from the response are omitted, and a null or empty block produces only a
    metadata record. Pages are never truncated. Duplicate responses produce duplicate derived
    records, and other columns are ignored.
    """
    ship_library(records.sparkSession)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = warc.from_batches(batches)
        return warc.to_batches(
            record for source in sources for record in derivatives_of(source)
        )

    return records.select("headers", "block").mapInArrow(
        convert_batches, warc.RECORD_SCHEMA
    )


def build_derivatives(spark: SparkSession, crawl_path: str, output_path: str) -> int:
    """Write the records derived from a crawl's files to a new folder and return their count."""
    return warc.rewrite_warc(spark, crawl_path, derivatives_of, output_path)
