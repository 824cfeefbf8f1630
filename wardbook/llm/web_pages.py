"""Extract a page's title, links and visible text from an archived HTTP response."""

from __future__ import annotations

import re
import zlib
from html import unescape
from typing import NamedTuple

from wardbook.llm.warc import Headers, headers_to_dict, parse_headers

# Inline elements. Any other tag starts a new line.
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong "
    "sub sup time tt u var wbr".split()
)
# Unclosed markup matches to the end of the page, which keeps matching linear-time.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|template|noscript|title)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_HREF = re.compile(
    r"""(?<![\w-])href\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
# The HTML spec requires the encoding declaration to appear within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
_ZLIB_OR_GZIP = 47


class Response(NamedTuple):
    """An HTTP response with its raw archived payload."""

    status_line: str
    headers: Headers
    payload: bytes


class Page(NamedTuple):
    """The title, links and visible text of a web page."""

    title: str | None
    links: list[str]
    text: str


def parse_response(block: bytes) -> Response:
    """Split a response into status line, headers and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return Response("", [], block)
    head, *payload = _HEADER_TERMINATOR.split(block, maxsplit=1)
    status_line, *lines = head.split(b"\n")
    status = status_line.decode(errors="replace").strip()
    return Response(status, parse_headers(lines), b"".join(payload))


def extract_page(response: Response) -> Page | None:
    """Extract the page from a response, or return None if it has no decodable HTML or plain text."""
    headers = {
        name: value.lower() for name, value in headers_to_dict(response.headers).items()
    }
    content_type = headers.get(
        "content-type", "text/html" if response.status_line else ""
    )
    is_html = "html" in content_type
    if not is_html and not content_type.startswith("text/plain"):
        return None
    body = response.payload
    if "chunked" in headers.get("transfer-encoding", ""):
        body = _decode_chunked(body)
    if headers.get("content-encoding", "identity") != "identity":
        try:
            body = zlib.decompress(body, _ZLIB_OR_GZIP)
        except zlib.error:
            return None
    charset_match = _CHARSET.search(
        content_type.encode() + b";" + body[:_CHARSET_SNIFF_BYTES]
    )
    try:
        content = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        content = body.decode(errors="replace")
    return parse_html(content) if is_html else Page(None, [], content)


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Many crawlers decode it but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def parse_html(html: str) -> Page:
    """Parse HTML in one pass, dropping scripts, styles and comments and unescaping entities."""
    title, links = None, []
    parts = _MARKUP.split(html.replace("\n", " "))
    text_parts = parts[:1]
    for hidden_tag, content, tag, attributes, tail in zip(
        *[iter(parts[1:])] * 5, strict=True
    ):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") not in _INLINE:
                text_parts.append("\n")
            elif tag == "a" and (href_match := _HREF.search(attributes)):
                links.append(unescape(href_match[href_match.lastindex]))
        elif title is None and hidden_tag and hidden_tag.lower() == "title":
            title = _normalize_whitespace(content)
            text_parts += ["\n", content, "\n"]
        text_parts.append(tail)
    lines = (
        _normalize_whitespace(line) for line in "".join(text_parts).split("\n") if line
    )
    return Page(title, links, "\n".join(filter(None, lines)))


def _normalize_whitespace(text: str) -> str:
    text = unescape(text)
    has_single_spaces = text.isprintable() and "  " not in text
    return text.strip() if has_single_spaces else " ".join(text.split())
