"""Tests for WARC round trips and for linking derived records to their source responses.

All URLs, pages and malformed records are synthetic.
"""

import gzip
import io
import json
import zlib

import pytest

from tests.llm.corpus import documents
from tests.support import assert_rows_equal
from wardbook.llm.derivatives import (
    build_derivatives,
    derivatives_of,
    derive_records,
    digest,
)
from wardbook.llm.warc import (
    RECORD_SCHEMA,
    Record,
    headers_to_dict,
    header,
    parse_records,
    read_warc,
    serialize,
    write_warc,
)
from wardbook.llm.web_pages import extract_page, parse_html, parse_response

PAGE = (
    '<!DOCTYPE html><head><TITLE>Caf&eacute;</TITLE><script>var t="</p>";</script></head>'
    "<!-- <p>hidden --><p class='a>b'>One <b>bo</b>ld\n word, 1 < 2 &lt;p&gt;<br>"
    '<a data-href=no href="/x?a=1&amp;b=2">link</a><style>p{}'
)


def response(record_id, payload, *http_headers):
    http_head = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode()
    warc_headers = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", f"<urn:test:{record_id}>"),
        ("WARC-Date", "2026-01-01T00:00:00Z"),
        ("WARC-Target-URI", f"https://example.invalid/{record_id}"),
        ("WARC-Payload-Digest", digest(payload)),
    ]
    return Record(warc_headers, http_head + payload)


def test_parse_html_extracts_title_links_and_visible_text():
    assert parse_html(PAGE) == (
        "Café",
        ["/x?a=1&b=2"],
        "Café\nOne bold word, 1 < 2 <p>\nlink",
    )


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<script>", '<a b="', "<"])
def test_parses_unclosed_markup_in_linear_time(opening):
    assert parse_html("text" + opening * 200_000).text.startswith("text")


@pytest.mark.parametrize(
    ("payload", "http_header", "text"),
    [
        (b"caf\xe9", "content-type: TEXT/HTML; charset=ISO-8859-1", "café"),
        (b"<meta charset='latin1'>caf\xe9", "Server: test", "café"),
        (b"caf\xe9", "Content-Type: text/html; charset=nonesuch", "caf�"),
        (b"<b>as it is", "Content-Type: text/plain", "<b>as it is"),
        (
            b"3\r\none\r\n4;x\r\n two\r\n0\r\n\r\n",
            "Transfer-Encoding: chunked",
            "one two",
        ),
        (gzip.compress(b"<p>packed", mtime=0), "Content-Encoding: gzip", "packed"),
        (b"not gzip", "Content-Encoding: gzip", None),
        (b"\x89PNG", "Content-Type: image/png", None),
    ],
)
def test_decodes_payload_according_to_headers(payload, http_header, text):
    page = extract_page(parse_response(response(1, payload, http_header).block))
    assert (page and page.text) == text


def test_derivatives_are_linked_and_preserve_source_headers_and_digests():
    source = response(1, PAGE.encode(), "Set-Cookie: a", "Set-Cookie: b,", " folded")
    metadata, conversion = derivatives_of(source)
    for record, other in ((metadata, conversion), (conversion, metadata)):
        fields = headers_to_dict(record.headers)
        assert fields["warc-refers-to"] == "<urn:test:1>"
        assert fields["warc-target-uri"] == "https://example.invalid/1"
        assert (
            fields["warc-concurrent-to"]
            == headers_to_dict(other.headers)["warc-record-id"]
        )
        assert fields["warc-block-digest"] == digest(record.block)
    parsed_metadata = json.loads(metadata.block)
    assert list(map(tuple, parsed_metadata["warc_headers"])) == source.headers
    assert parsed_metadata["http_headers"] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, folded"],
    ]
    assert (
        parsed_metadata["payload_digest"]
        == headers_to_dict(source.headers)["warc-payload-digest"]
    )
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize(
    "damaged",
    [b"<html>", b"WARC/1.0\r\n\r\n", b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_rejects_malformed_record(damaged):
    with pytest.raises(ValueError, match="record"):
        list(parse_records(io.BytesIO(damaged)))


def test_serialize_prevents_crlf_header_injection():
    serialized = serialize(
        Record([("WARC-Target-URI", "a\r\nContent-Length: 0")], b"block")
    )
    assert [record.block for record in parse_records(io.BytesIO(serialized))] == [
        b"block"
    ]


def test_builds_derivatives_from_edge_case_crawl(spark, tmp_path):
    pages = [PAGE.encode(), b"", b"WARC/1.1\r\n\r\n\0\xff", b"<p>long" * 700_000]
    records = [response(record_id, page) for record_id, page in enumerate(pages)]
    records += [records[0], Record([("warc-type", "request")], b"GET /")]
    rows_with_nulls = [
        ([("WARC-Type", "response"), ("WARC-Date", None), None], None),
        (None, None),
    ]
    crawl_dir = str(tmp_path / "the crawl")
    output_dir = str(tmp_path / "derived")
    assert (
        write_warc(
            documents(spark, records + rows_with_nulls, RECORD_SCHEMA), crawl_dir
        )
        == 8
    )

    def read_serialized_records(path):
        rows = read_warc(spark, path).collect()
        return sorted(serialize(Record(row.headers, row.block)) for row in rows)

    records += [Record([("WARC-Type", "response")], b""), Record([], b"")]
    assert read_serialized_records(crawl_dir) == sorted(map(serialize, records))

    assert build_derivatives(spark, crawl_dir, output_dir) == 11
    parsed = parse_records(io.BytesIO(b"".join(map(serialize, records))))
    assert read_serialized_records(output_dir) == sorted(
        serialize(d) for r in parsed for d in derivatives_of(r)
    )
    wet_types_df = (
        read_warc(spark, f"{output_dir}/*.wet.gz")
        .select(header("warc-type"))
        .distinct()
    )
    assert_rows_equal(wet_types_df, [("conversion",)])
    for file in (tmp_path / "derived").iterdir():
        first_member = zlib.decompressobj(31).decompress(file.read_bytes())
        assert len(list(parse_records(io.BytesIO(first_member)))) == 1


def test_reads_uncompressed_third_party_warc(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"WARC/1.0\ncontent-length:2\n\nhi\n\n" * 2)
    assert_rows_equal(read_warc(spark, str(tmp_path)).select("block"), [(b"hi",)] * 2)


def test_empty_crawl_produces_no_records(spark, tmp_path):
    assert (
        write_warc(
            derive_records(documents(spark, [], RECORD_SCHEMA)), str(tmp_path / "none")
        )
        == 0
    )
    assert_rows_equal(read_warc(spark, str(tmp_path / "none")), [])
