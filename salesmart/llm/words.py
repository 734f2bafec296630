"""Words of whole texts as 64-bit hashes, computed on the bytes of an Arrow string column.

A word is a run of characters other than space and the control characters
tab to carriage return; A-Z count as a-z.  All of these are single bytes in
UTF-8, so the work is done by numpy on the column's buffer, without a Python
object per word.  Texts are taken in slices of a few megabytes to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
#: Bytes are hashed so many at a time, as a hash takes eight times the memory of its byte.
BYTES_AT_ONCE = 1 << 17

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[IS_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h = h * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for consecutive rows of a string column; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start, and the index of each text's first word (with the end)."""
    space = IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = ~space[firsts]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per word: a polynomial over its lower-cased bytes."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    spans = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(int(spans.max()), _BASE, np.uint64))
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(starts[0], starts[-1] + 1, BYTES_AT_ONCE)))
    for first, last in zip(cuts, np.append(cuts[1:], len(starts))):
        begin, end = starts[first], starts[last] if last < len(starts) else len(data)
        place = np.arange(begin, end) - np.repeat(starts[first:last], spans[first:last])
        values = _BYTE_VALUES[LOWER[data[begin:end]]] * powers[place]
        hashes[first:last] = np.add.reduceat(values, starts[first:last] - begin)
    return mix(hashes)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_slices(column):
        starts, bounds = word_starts(data, offsets)
        words = word_hashes(data, starts)
        full = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for j in range(width):
            full += words[j : j + len(full)] * factors[j]
        full = mix(full)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            n = last - first
            if n >= width:
                yield np.unique(full[first : last - width + 1])
            elif n:
                yield mix((words[first:last] * factors[:n]).sum(keepdims=True) + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)
