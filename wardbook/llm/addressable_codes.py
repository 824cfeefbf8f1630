"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): compression with random access.

Each ID is split into chunks, least significant bits first. Level 0 holds the first chunk of every
ID, and each later level holds the next chunk of only the IDs that need one. A level's continuation
bitmap flags the IDs with more chunks, and an ID's rank (the number of set bits before it) is its
position in the next level.

The file layout is little-endian:

    "DAC1", number of levels (u32)
    per level: chunk width in bits (u32), number of chunks (u32)
    per level: the chunks, least significant bits first
               except in the last level: the bitmap, padded to 512-bit blocks
                                         the rank directory: set bits before each block (u32)
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardbook.llm.segments import PACKED_DTYPE

# BPE vocabularies order their tokens roughly by frequency, so most IDs need only the first levels.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_MAGIC = b"DAC1"
_HEADER = struct.Struct("<4sI")
_LEVEL = struct.Struct("<II")
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


def encode(ids: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    """Encode unsigned 32-bit IDs as the bytes of a DAC file, omitting unused levels."""
    if sum(widths) < 32 or not set(widths) <= {1, 2, 4, 8}:
        raise ValueError("chunk widths must be 1, 2, 4 or 8 and cover 32 bits")
    level_headers, sections = [], []
    for width in widths:
        level_headers.append(_LEVEL.pack(width, len(ids)))
        sections.append(_pack_chunks(ids.astype(np.uint8) & (1 << width) - 1, width))
        has_next_chunk = ids >= 1 << width
        if not has_next_chunk.any():
            break
        blocks = _pad_and_reshape(
            np.packbits(has_next_chunk, bitorder="little"), _BLOCK_BYTES
        )
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        sections += [
            blocks.tobytes(),
            (np.cumsum(popcounts) - popcounts).astype(PACKED_DTYPE).tobytes(),
        ]
        ids = np.compress(has_next_chunk, ids) >> width
    return b"".join(
        [_HEADER.pack(_MAGIC, len(level_headers)), *level_headers, *sections]
    )


def _pad_and_reshape(values: np.ndarray, row_length: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % row_length)).reshape(-1, row_length)


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    columns = _pad_and_reshape(chunks, 8 // width).T
    return sum(
        column << index * width for index, column in enumerate(columns)
    ).tobytes()


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class CodeFile:
    """A random-access DAC file reader. Indexing decodes just one ID, reading a few bytes per level."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        magic, num_levels = _HEADER.unpack(file.read_at(_HEADER.size, 0))
        if magic != _MAGIC:
            raise ValueError("not a file of directly addressable codes")
        level_headers = file.read_at(num_levels * _LEVEL.size, _HEADER.size)
        self._levels: list[_Level] = []
        chunks_offset = _HEADER.size + len(level_headers)
        for width, count in _LEVEL.iter_unpack(level_headers):
            num_blocks = -(-count // _BLOCK_BITS)
            bitmap_offset = chunks_offset + -(-count * width // 8)
            ranks_offset = bitmap_offset + num_blocks * _BLOCK_BYTES
            self._levels.append(
                _Level(width, count, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = ranks_offset + num_blocks * PACKED_DTYPE.itemsize

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = shift = 0
        for level in self._levels:
            byte_offset, bit_offset = divmod(position * level.width, 8)
            chunk = (
                self._integer(level.chunks_at + byte_offset, 1) >> bit_offset
                & (1 << level.width) - 1
            )
            value |= chunk << shift
            shift += level.width
            if level is self._levels[-1]:
                break
            block_index, bit_index = divmod(position, _BLOCK_BITS)
            block_bitmap = self._integer(
                level.bitmap_at + block_index * _BLOCK_BYTES, _BLOCK_BYTES
            )
            if not block_bitmap >> bit_index & 1:
                break
            block_rank = self._integer(
                level.ranks_at + block_index * PACKED_DTYPE.itemsize,
                PACKED_DTYPE.itemsize,
            )
            position = block_rank + (block_bitmap & (1 << bit_index) - 1).bit_count()
        return value

    def read_all(self) -> np.ndarray:
        """Decode all IDs, working from the last level to the first."""
        ids = self._chunks(self._levels[-1]).astype(PACKED_DTYPE)
        for level in reversed(self._levels[:-1]):
            bitmap = self._bytes(level.bitmap_at, level.ranks_at)
            has_next_chunk = np.unpackbits(
                bitmap, count=level.count, bitorder="little"
            ).view(bool)
            high_bits = np.zeros(level.count, PACKED_DTYPE)
            high_bits[np.flatnonzero(has_next_chunk)] = ids << level.width
            ids = high_bits | self._chunks(level)
        return ids

    def _chunks(self, level: _Level) -> np.ndarray:
        packed = self._bytes(level.chunks_at, level.bitmap_at)
        columns = [
            packed >> bit & (1 << level.width) - 1 for bit in range(0, 8, level.width)
        ]
        return np.stack(columns, axis=1).ravel()[: level.count]

    def _bytes(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(stop - start, start), np.uint8)

    def _integer(self, start: int, size: int) -> int:
        return int.from_bytes(self._file.read_at(size, start), "little")
