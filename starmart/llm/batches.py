"""Whole-batch text arithmetic for Arrow-based operators.

The texts of an Arrow batch lie end to end in one byte buffer.  Word spans,
word hashes and hashes of word runs come from a few numpy passes over that
buffer, so no operator loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

#: Bytes of text worked on at once; a single longer text is still taken whole.
SLICE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pack_sorted(values: np.ndarray, dropped: int) -> bytes:
    """Sorted 64-bit hashes without their lowest ``dropped`` bits, as compressed differences."""
    steps = np.diff(values >> np.uint64(dropped), prepend=np.uint64(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_sorted(packed: bytes, dropped: int) -> np.ndarray:
    """The hashes of ``pack_sorted``, with zeros for the dropped bits."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(8, len(planes) // 8).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64) << np.uint64(dropped)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = np.full(size, _BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class TextBatch:
    """The texts of one Arrow column as one byte array; NULL is an empty text."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        self.bounds = ends - ends[0]
        self.data = (np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None and ends[-1] > ends[0]
                     else np.zeros(0, np.uint8))
        self.rows = len(column)
        self._prefix = None

    def lower(self) -> "TextBatch":
        """Replace A-Z by a-z; every other character stays as it is."""
        self.data, self._prefix = LOWER[self.data], None
        return self

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of bytes with ``inside``; runs end with their text."""
        step = np.zeros(len(inside) + 1, bool)
        step[1:-1] = inside[1:] != inside[:-1]
        step[self.bounds] = True
        cuts = np.flatnonzero(step)
        if not len(inside):
            return cuts[:0], cuts[:0]
        keep = inside[cuts[:-1]]
        return cuts[:-1][keep], cuts[1:][keep]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row whose text holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal spans hash alike wherever they stand."""
        size = 1 << max(21, int(len(self.data) + 1).bit_length())
        up, down = _powers(size)
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[:len(self.data)], out=self._prefix[1:])
        return mix((self._prefix[ends] - self._prefix[starts]) * down[starts])

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.bounds])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes (by its first word)."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * _BASE + words[k:k + count]
    return mix(out)
