"""Edit distance of many string pairs at once, in a narrow band and bit-parallel.

For a bound k only the 2k + 1 diagonals around the main one matter.  Their
vertical differences fit into the bits of one machine word, so a column of
the distance matrix costs a few word operations, done for all pairs together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all strings in a row, and where each string begins (one more entry)."""
    lengths = pc.utf8_length(column).to_numpy(zero_copy_only=False)
    starts = np.zeros(len(column) + 1, dtype=np.int64)
    np.cumsum(lengths, out=starts[1:])
    return np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), dtype=np.uint32), starts


def within(left: pa.Array, right: pa.Array, edits: int) -> np.ndarray:
    """Whether each pair of strings is at most ``edits`` insertions, deletions and substitutions apart."""
    return sequences_within(code_points(left), code_points(right), edits)


def sequences_within(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], edits: int) -> np.ndarray:
    """``within`` for sequences of numbers, each side given as all numbers in a row and where each sequence begins."""
    (one, at_one), (two, at_two) = left, right
    n_one, n_two = np.diff(at_one), np.diff(at_two)
    swap = n_one < n_two  # the longer string is the pattern, down the rows
    chars = np.concatenate([one, two])
    long_at = np.where(swap, at_two[:-1] + len(one), at_one[:-1])
    short_at = np.where(swap, at_one[:-1], at_two[:-1] + len(one))
    rows, columns = np.maximum(n_one, n_two), np.minimum(n_one, n_two)
    close = rows - columns <= edits
    found = np.zeros(len(rows), dtype=bool)
    order = np.flatnonzero(close)[np.argsort(-columns[close], kind="stable")]
    if not len(order):
        return found
    rows, columns, long_at, short_at = rows[order], columns[order], long_at[order], short_at[order]
    goal = (rows - columns).astype(np.uint64)  # the diagonal of the last cell
    distance = (rows - columns).copy()
    band = 2 * edits + 1
    full = np.uint64((1 << band) - 1)
    up = np.full(len(rows), full ^ np.uint64((1 << edits) - 1), dtype=np.uint64)
    down = np.zeros(len(rows), dtype=np.uint64)
    live, shift = len(rows), np.uint64(edits)
    alive = np.searchsorted(-columns, -np.arange(1, columns[0] + 2), side="right")  # pairs with that many columns
    for j in range(int(columns[0])):
        live = int(alive[j])
        char = chars[short_at[:live] + j]
        match = np.zeros(live, dtype=np.uint64)
        for b in range(band):
            row = j - edits + b
            if row >= 0:
                inside = row < rows[:live]
                match |= ((chars[np.where(inside, long_at[:live] + row, 0)] == char) & inside).astype(np.uint64) << np.uint64(b)
        p, m = up[:live], down[:live]
        diagonal = ((((match & p) + p) ^ p) | match | m) & full
        right_up = (m | ~(diagonal | p)) & full
        right_down = diagonal & p
        distance[:live] += ((diagonal >> (goal[:live] + shift)) & np.uint64(1)) == 0
        lower = diagonal >> np.uint64(1)
        up[:live] = (right_down | ~(lower | right_up)) & full
        down[:live] = lower & right_up
    found[order] = distance <= edits
    return found
