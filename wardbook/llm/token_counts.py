"""Linear-time counting of greedy WordPiece tokens, without materializing them.

Implements the LinMaxMatch automaton (Song et al., "Fast WordPiece Tokenization", 2021), storing
only the number of failure pops for each node rather than the full list.
"""

from __future__ import annotations

import re
import string
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wardbook.llm.segments import PACKED_DTYPE, SegmentCache, slice_batches, unpack
from wardbook.llm.shipping import ship_library
from wardbook.llm.steps import to_utf8_bytes

CONTINUATION = "##"

_MARKS = re.escape(string.punctuation)
_WORD = re.compile(rf"[{_MARKS}]|[^\x20\x09-\x0D{_MARKS}]+")
_START, _INSIDE, _NO_LINK = 0, 1, -1


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file (one per line) or a SentencePiece `.model` file.

    Continuation pieces are prefixed with `##`. Single-character pieces from a SentencePiece model
    are valid at any position in a word.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    continuation_pieces = [piece for piece in pieces if "▁" not in piece]
    return [
        *(piece[1:] for piece in pieces if piece.rfind("▁") == 0 and len(piece) > 1),
        *(piece for piece in continuation_pieces if len(piece) == 1),
        *(CONTINUATION + piece for piece in continuation_pieces),
    ]


class PieceCounter:
    """A vocabulary trie with failure links that counts a word's pieces in a single pass.

    When a node has no edge for the next character, greedy matching emits pieces from the start of
    the node's string and continues with the remainder. `_pops` stores the number of pieces emitted
    (failure pops), and `_links` stores the node for the remainder (failure link).
    """

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._links = [_NO_LINK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                failure = (
                    (_INSIDE, 1)
                    if node in terminal_nodes
                    else self._fail(parent, character)
                )
                self._links[node], self._pops[node] = failure
                queue.append(node)

    def _insert(self, piece: str) -> int:
        is_continuation = piece.startswith(CONTINUATION) and piece != CONTINUATION
        node = _INSIDE if is_continuation else _START
        for character in piece.removeprefix(CONTINUATION) if is_continuation else piece:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _fail(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` matches, and return the next node and pop count."""
        num_pops = 0
        while True:
            num_pops += self._pops[node]
            node = self._links[node]
            if node == _NO_LINK:
                return _NO_LINK, 0
            if character in self._edges[node]:
                return self._edges[node][character], num_pops

    def count(self, word: str) -> int:
        """Return a word's longest-match-first piece count, or 0 if it cannot be tokenized."""
        edges, node, num_pieces = self._edges, _START, 0
        for character in word:
            child = edges[node].get(character)
            if child is None:
                child, num_pops = self._fail(node, character)
                if child == _NO_LINK:
                    return 0
                num_pieces += num_pops
            node = child
        while node not in (_INSIDE, _NO_LINK):
            num_pieces += self._pops[node]
            node = self._links[node]
        return num_pieces if node == _INSIDE else 0

    def count_words(self, texts: list[str]) -> list[bytes]:
        """Return the packed per-word piece counts for each text."""
        return [
            array("I", map(self.count, _WORD.findall(text))).tobytes() for text in texts
        ]


def count_tokens(
    docs: DataFrame,
    vocabulary: Iterable[str],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each input row.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. A word
    that cannot be tokenized counts as one unknown token. Words and texts may be of any length.
    Null or empty texts have zero counts; null ids and duplicate rows are preserved, and other
    columns are ignored. No shuffle is needed, and only the automaton is broadcast.
    """
    ship_library(docs.sparkSession)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        PieceCounter(vocabulary)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_count_cache = SegmentCache(broadcast_counter.value.count_words)
        for batch in slice_batches(batches):
            data, byte_offsets = unpack(piece_count_cache(batch["text"]))
            piece_counts = np.frombuffer(data, PACKED_DTYPE)
            offsets = byte_offsets // PACKED_DTYPE.itemsize
            n_unknown = _sum_slices(piece_counts == 0, offsets)
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    np.diff(offsets),
                    _sum_slices(piece_counts, offsets) + n_unknown,
                    n_unknown,
                ],
                ["doc_id", "n_words", "n_tokens", "n_unknown"],
            )

    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"), to_utf8_bytes(text_col).alias("text")
    )
    return texts.mapInArrow(
        count_partition_tokens,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )


def _sum_slices(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(
        np.cumulative_sum(values, dtype=np.int64, include_initial=True)[offsets]
    )
