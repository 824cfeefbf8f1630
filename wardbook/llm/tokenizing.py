"""Encode text with a `tokenizers` file into little-endian unsigned 32-bit token ids."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardbook.llm.segments import PACKED_DTYPE, SegmentCache, slice_batches
from wardbook.llm.shipping import ship_library

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
# Covers every type of segment boundary and every letter allowed in a plain word.
_PROBE_TEXT = (
    'It\'s a  "Test", of\ncafé  \n\n words... (and) more?! 12.5% A&B; x:y #1 e.g. $5 a*b '
    f"camelCase {_LATIN_LETTERS}\n"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Tokenizes full texts on executors, appending `end_id` but adding no other special tokens.

    The tokenizer file (a few megabytes) is read on the driver and broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        ship_library(spark)
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end = end_id.to_bytes(PACKED_DTYPE.itemsize, "little")

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the binary `text` column with a binary `ids` column of packed token ids."""
        tokenizer = _load(self._definition.value)
        encode = (
            SegmentCache(tokenizer.segment_ids)
            if tokenizer.is_by_word
            else tokenizer.text_ids
        )
        end_token, separator = (
            pa.scalar(value, pa.large_binary()) for value in (self._end, b"")
        )
        for batch in slice_batches(batches):
            ids = pc.binary_join_element_wise(
                encode(batch["text"]), end_token, separator
            )
            yield batch.drop_columns("text").append_column("ids", ids)


class _LoadedTokenizer:
    """Wraps a tokenizer, setting `is_by_word` if per-segment and full-text encoding match.

    This holds for byte-level BPE, where per-segment encoding is about ten times faster. It does not
    hold for tokenizers that add a prefix space.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = {
            ord(letter): self._spell(letter) for letter in _LATIN_LETTERS
        }
        self._spellings[ord(" ")] = self._spell(" a")[:-1] or None
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array(
            [_PROBE_TEXT, *(f"a {token} b\n\n{token}." for token in added_tokens)],
            pa.binary(),
        )
        self.is_by_word = SegmentCache(self.segment_ids)(probes).equals(
            self.text_ids(probes)
        )

    def text_ids(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each binary text."""
        ids = [
            self._encode(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.large_binary())

    def segment_ids(self, segments: list[str]) -> list[bytes]:
        """Return the packed token ids for each segment. Plain words need no pre-tokenizer pass."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings
        return [
            (
                array(
                    "I", [token.id for token in tokenize(segment.translate(char_map))]
                ).tobytes()
                if _PLAIN_WORD.fullmatch(segment)
                else self._encode(segment)
            )
            for segment in segments
        ]

    def _encode(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _spell(self, text: str) -> str:
        """Normalize and pre-tokenize text into the form the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text


_load = lru_cache(maxsize=1)(_LoadedTokenizer)
