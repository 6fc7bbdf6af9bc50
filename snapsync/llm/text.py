"""Whole texts as byte arrays: slicing Arrow columns, finding words and hashing spans without Python loops.

Texts arrive in Arrow batches whose UTF-8 bytes already lie end to end in one
buffer. The functions here cut that buffer into slices of bounded size and find
and hash spans of it with numpy, so that per-word work never creates a string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Spare bytes after a slice, so that eight bytes can be read from any position.
PADDING = 8
# Spans above this many bytes are hashed one by one instead of eight bytes a round.
LONG_SPAN = 256


@dataclass
class Slice:
    """Consecutive texts of a batch: their bytes end to end, and where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def size(self) -> int:
        return int(self.bounds[-1])


def slices(column: pa.Array, max_bytes: int = 4 << 20, max_rows: int = 30_000) -> Iterator[Slice]:
    """Cut a string column into slices of whole texts; a null text is empty.

    A slice exceeds ``max_bytes`` only if it is a single text.
    """
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    raw = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(column))
        start, stop = offsets[row], offsets[end]
        data = np.zeros(stop - start + PADDING, np.uint8)
        data[: stop - start] = raw[start:stop]
        yield Slice(row, data, offsets[row : end + 1] - start)
        row = end


def lower_ascii(data: np.ndarray) -> None:
    """Lower-case A to Z in place."""
    data += ((data - np.uint8(65)) < 26).view(np.uint8) << np.uint8(5)


def is_space(data: np.ndarray) -> np.ndarray:
    """True at a space and at the characters 0x09 to 0x0D."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def words(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of the runs without white space, and each text's first word (one entry more than texts).

    No word reaches over the end of its text.
    """
    n = part.size
    solid = ~is_space(part.data[:n])
    inner = part.bounds[(part.bounds > 0) & (part.bounds < n)]
    before = np.zeros(n, bool)
    before[1:] = solid[:-1]
    before[inner] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.zeros(n, bool)
    after[:-1] = solid[1:]
    after[inner - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends - starts, np.searchsorted(starts, part.bounds)


_K1 = np.uint64(0x9E3779B97F4A7C15)
_K2 = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; distinct values stay distinct."""
    h = (h ^ (h >> _HALF)) * _K2
    h = (h ^ (h >> _HALF)) * _K2
    return h ^ (h >> _HALF)


# What to keep of eight bytes when so many belong to the span.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def _absorb(h: np.ndarray, chunk: np.ndarray, left: np.ndarray) -> np.ndarray:
    h = (h ^ (chunk & _KEEP[np.minimum(left, 8)])) * _K1
    return h ^ (h >> _HALF)


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes. ``data`` carries ``PADDING`` spare bytes."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    h = _absorb(lengths.astype(np.uint64) * _K1, eight[starts], lengths)
    live = np.flatnonzero((lengths > 8) & (lengths <= LONG_SPAN))
    at, left = starts[live] + 8, lengths[live] - 8
    while len(live):
        h[live] = _absorb(h[live], eight[at], left)
        more = np.flatnonzero(left > 8)
        live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > LONG_SPAN):
        h[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]].tobytes())
    return mix(h)
