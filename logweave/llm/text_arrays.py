"""Texts as numpy arrays: slices of bounded size, word hashes and shingle sets.

The functions work on Arrow string columns inside a task.  A column is cut
into slices of a bounded number of bytes (a single longer text is a slice of
its own), so memory does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Hashing takes some 60 bytes of memory for each byte of a slice.
SLICE_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_codes() -> np.ndarray:
    """A random 64-bit code per byte, the same for both cases of A-Z."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix(folded + np.uint64(1))


_CODES = _letter_codes()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SPACES)] = False


class Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            steps = np.full(size, _BASE, dtype=np.uint64)
            back = np.full(size, _INVERSE, dtype=np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.multiply.accumulate(steps), np.multiply.accumulate(back)
        return self.up, self.down


POWERS = Powers()


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Yield (first row, part of the column) with at most ``limit`` bytes, or one row.

    Nulls become empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = np.zeros(len(column) + 1, dtype=np.int64)
    np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), out=ends[1:])
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield first, column.slice(first, last - first).cast(pa.large_string()).fill_null("")
        first = last


def text_bytes(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large-string array without nulls, and the offset of each text."""
    offsets = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset : part.offset + len(part) + 1]
    data = part.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of each text, A-Z lower-cased.

    Words are runs of anything but ASCII white space.  Returns the hashes of
    all texts in a row and the number of words before each text (one more
    entry than texts).
    """
    data, offsets = text_bytes(part)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(part) + 1, dtype=np.int64)
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    inner = borders[borders > 0] - 1
    ends[inner] = inside[inner]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = POWERS.get(len(data) + 1)
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=prefix[1:])
    return mix((prefix[stop] - prefix[start]) * down[start]), np.searchsorted(start, offsets)


def shingle_sets(part: pa.Array, words: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words, but not none, has its whole word sequence as its
    one shingle; a text without words has an empty set.
    """
    hashes, bounds = word_hashes(part)
    runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i in range(words):
        runs = runs * _BASE + hashes[i : i + len(runs)]
    runs = mix(runs)
    found = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo >= words:
            found.append(np.unique(runs[lo : hi - words + 1]))
        elif hi > lo:
            whole = np.uint64(hi - lo)
            for h in hashes[lo:hi]:
                whole = np.uint64((int(whole) * int(_BASE) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            found.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            found.append(np.zeros(0, dtype=np.uint64))
    return found
