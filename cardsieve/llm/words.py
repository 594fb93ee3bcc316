"""Words and word shingles of many texts at once, as 64-bit hashes in NumPy arrays.

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. A word's hash is a polynomial of
its UTF-8 bytes modulo 2**64, taken from running sums, so the cost per byte
does not depend on the number of words. Equal words have equal hashes
everywhere; different words collide with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds the working memory to some 60 times as much.
SLICE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Finds and hashes the words of byte slices; keeps the tables of powers between calls."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def words(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start offsets and hashes of the words in ``data``; no word spans one of ``text_starts``."""
        n = len(data)
        if n == 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        if len(self._up) <= n:
            self._up, self._down = _powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1)
        inside = (data != 0x20) & (data - np.uint8(9) > 4)
        breaks = np.zeros(n + 1, dtype=bool)
        breaks[text_starts] = True
        breaks[[0, n]] = True
        starts = np.flatnonzero(inside & (breaks[:-1] | ~np.concatenate(([False], inside[:-1]))))
        ends = np.flatnonzero(inside & (breaks[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[:n], out=sums[1:])
        return starts, mix((sums[ends] - sums[starts]) * self._down[starts])


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into ``(first row, bytes, offsets of its rows in the bytes)``; nulls count as empty."""
    texts = texts.fill_null("")
    n = len(texts)
    if n == 0:
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset : texts.offset + n + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(n, max(end, row + 1))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingles(hashes: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a group, and their groups.

    ``group`` holds each word's group in ascending order. A group of fewer
    words gives one shingle of all its words.
    """
    n = len(hashes)
    if n == 0:
        return hashes, group
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    count = np.diff(np.append(first, n))
    left = np.repeat(first + count, count) - np.arange(n)  # words from here to the group's end
    padded = np.concatenate((hashes, np.zeros(size, dtype=np.uint64)))
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        word = np.where(left > k, padded[k : k + n], np.uint64(0))
        out = out * np.uint64(0xD6E8FEB86659FD93) + word + np.uint64(1)
    start = np.arange(n) - np.repeat(first, count)
    keep = (left >= size) | (start == 0)
    return mix(out[keep]), group[keep]
