"""A compressed set of places in a text that answers "where is the n-th of them?".

As in a roaring bitmap, the places are dealt to chunks of 65,536, and each chunk is held in the form
that is smallest for it: a list of places, a bitmap, or a list of runs. Plain English text makes one
run a chunk, other scripts make bitmaps, and lines make lists. A running count over the chunks
leads to the chunk that holds the n-th place, which is then looked up in that chunk alone.
"""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 16
BITMAP_BYTES = CHUNK // 8


class Places:
    """The n-th place of an ordered list, as 16-bit numbers."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, n: int) -> int:
        return int(self.low[n])


class Runs:
    """Runs of neighbouring places, with how many come before each."""

    def __init__(self, low: np.ndarray, first: np.ndarray):
        self.starts, self.before = low[first].astype(np.uint16), first.astype(np.uint16)

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, side="right")) - 1
        return int(self.starts[run]) + n - int(self.before[run])


class Bitmap:
    """One bit for each place of the chunk, with how many are set before each block of 512."""

    BLOCK = 64

    def __init__(self, low: np.ndarray):
        marks = np.zeros(CHUNK, dtype=bool)
        marks[low] = True
        self.bits = np.packbits(marks)
        ones = marks.reshape(-1, 8 * self.BLOCK).sum(axis=1)
        self.before = (np.cumsum(ones) - ones).astype(np.uint16)

    def select(self, n: int) -> int:
        block = int(np.searchsorted(self.before, n, side="right")) - 1
        bits = np.unpackbits(self.bits[block * self.BLOCK : (block + 1) * self.BLOCK])
        return block * 8 * self.BLOCK + int(np.flatnonzero(bits)[n - int(self.before[block])])


def _container(low: np.ndarray) -> Places | Runs | Bitmap:
    first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(first) <= min(2 * len(low), BITMAP_BYTES):
        return Runs(low, first)
    return Places(low) if 2 * len(low) <= BITMAP_BYTES else Bitmap(low)


class BoundarySet:
    """An ascending, non-empty array of places."""

    def __init__(self, places: np.ndarray):
        chunk = places >> 16
        first = np.flatnonzero(np.diff(chunk, prepend=-1))
        ends = np.append(first[1:], len(places))
        self.bases = chunk[first] << 16
        self.containers = [_container(places[a:b] - base) for a, b, base in zip(first, ends, self.bases)]
        self.before = first
        self.size = len(places)

    def select(self, n: int) -> int:
        """The place with ``n`` others before it."""
        k = int(np.searchsorted(self.before, n, side="right")) - 1
        return int(self.bases[k]) + self.containers[k].select(n - int(self.before[k]))


def character_boundaries(text: np.ndarray) -> BoundarySet:
    """Where a UTF-8 text can be cut: before each character, and at its end."""
    return BoundarySet(np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text)))


def line_boundaries(text: np.ndarray) -> BoundarySet:
    """Where a text can be cut between lines: at its start, after each line feed, and at its end."""
    return BoundarySet(np.unique(np.concatenate([[0], np.flatnonzero(text == 0x0A) + 1, [len(text)]])))
