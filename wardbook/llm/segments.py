"""Text segmentation and caching, so that per-word work runs once per distinct word.

Natural language repeats words heavily, so each task splits its texts into word-sized segments,
computes results only for cache misses, and gathers the rest from the cache with Arrow.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
MAX_REMEMBERED = 500_000
MAX_CACHED_SEGMENT_BYTES = 64

PACKED_DTYPE = np.dtype("<u4")


def _build_byte_flag_table(flags: Mapping[bytes, int]) -> bytes:
    return bytes(
        sum(flag for charset, flag in flags.items() if byte in charset)
        for byte in range(256)
    )


# A segment starts at a space or newline that follows a visible character, or at a punctuation
# mark that follows a letter. Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
_AT_SPACE, _AT_MARK = 1, 2
_SEGMENT_START_FLAGS = _build_byte_flag_table(
    {b" \n": _AT_SPACE, b'!"#$%&()*,.:;?': _AT_MARK}
)
_SEGMENT_END_FLAGS = _build_byte_flag_table(
    {bytes(range(33, 127)): _AT_SPACE, string.ascii_letters.encode(): _AT_MARK}
)
_UTF8_LEAD_FLAGS = _build_byte_flag_table({bytes(range(0xC3, 0xE0)): _AT_SPACE})


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into chunks of about `SLICE_BYTES` of `text`."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def unpack(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return a binary array's data buffer and zero-based offsets, ending with the total length."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def repack(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. Zero-copy inverse of `unpack`."""
    buffers = [None, pa.py_buffer(offsets), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all segments in order and each text's offset into them, ending with the total count."""
    data, text_offsets = unpack(texts)
    raw = data.to_pybytes() + b" "
    start_flags, end_flags, lead_flags = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (_SEGMENT_START_FLAGS, _SEGMENT_END_FLAGS, _UTF8_LEAD_FLAGS)
    )
    is_start = np.zeros(len(raw), np.uint8)
    is_start[1:] = end_flags[:-1]
    is_start[2:] |= lead_flags[:-2]
    is_start &= start_flags
    is_start[text_offsets] = 1
    segment_offsets = np.flatnonzero(is_start != 0)
    return repack(data, segment_offsets), np.searchsorted(segment_offsets, text_offsets)


class SegmentCache:
    """Maps each text to the concatenated results of its segments, packed as `PACKED_DTYPE`.

    `compute` takes a list of segments and returns the packed result for each. At most
    `MAX_REMEMBERED` short segments are cached; the rest are recomputed in every batch they occur in.
    """

    def __init__(self, compute: Callable[[list[str]], list[bytes]]) -> None:
        self._compute = compute
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments, text_offsets = split_segments(texts)
        encoded = segments.dictionary_encode()
        results = self._look_up(encoded.dictionary.to_numpy(zero_copy_only=False))
        data, byte_offsets = unpack(
            pa.array(results, pa.large_binary()).take(encoded.indices)
        )
        return repack(data, byte_offsets[text_offsets])

    def _look_up(self, distinct_segments: np.ndarray) -> np.ndarray:
        results = np.fromiter(
            map(self._known.get, distinct_segments), object, len(distinct_segments)
        )
        is_miss = np.equal(results, None)
        misses = distinct_segments[is_miss]
        computed = self._compute(
            [segment.decode(errors="replace") for segment in misses]
        )
        results[is_miss] = np.array(computed, object)
        entries = zip(misses, computed, strict=True)
        cacheable = (
            entry for entry in entries if len(entry[0]) <= MAX_CACHED_SEGMENT_BYTES
        )
        self._known.update(islice(cacheable, MAX_REMEMBERED - len(self._known)))
        return results
