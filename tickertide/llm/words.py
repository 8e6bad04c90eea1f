"""Splitting and hashing the words of many texts at once.

Texts are handled as the UTF-8 bytes of an Arrow string column, in slices of about a megabyte, so
that one numpy operation covers thousands of texts and a task's memory does not depend on how many
rows it reads. Only A-Z are lower-cased; every byte of a non-ASCII character belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on every input bit."""
    h = h + np.uint64((seed * _MULTIPLIER + 0x632BE59BD9B4E019) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lower_ascii() -> np.ndarray:
    """Byte table that maps A-Z to a-z and all else to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


#: What a byte adds to a hash; the second table reads A-Z as a-z.
EXACT_BYTES = mix(np.arange(256, dtype=np.uint64), 1)
LOWER_BYTES = EXACT_BYTES[lower_ascii()]


def non_space_bytes() -> np.ndarray:
    """Words are runs of anything but the six ASCII white-space characters."""
    table = np.ones(256, dtype=bool)
    table[list(SPACES)] = False
    return table


def letter_digit_bytes() -> np.ndarray:
    """Words are runs of ASCII letters, ASCII digits and all non-ASCII characters."""
    table = np.zeros(256, dtype=bool)
    for first, last in ((48, 57), (65, 90), (97, 122), (128, 255)):
        table[first : last + 1] = True
    return table


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    base = 0xD6E8FEB86659FD93
    steps = np.full(size, base, dtype=np.uint64)
    back = np.full(size, pow(base, -1, 2**64), dtype=np.uint64)
    steps[0] = back[0] = 1
    return np.cumprod(steps), np.cumprod(back)


def text_slices(
    column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of the rows in them) of consecutive rows, ``slice_bytes`` or so each.

    A NULL text counts as empty. A text is never cut, so a longer one makes a slice by itself.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + slice_bytes, side="right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the texts' offsets into the words."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[1:-1][edges]  # a text's first byte never continues the text before it
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_values: np.ndarray = LOWER_BYTES) -> np.ndarray:
    """64-bit hash of each byte span, by default with A-Z read as a-z."""
    size = 1 << max(20, int(len(data)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(byte_values[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hashed_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the texts' offsets into them."""
    starts, ends, texts = word_bounds(data, offsets, in_word)
    return span_hashes(data, starts, ends), texts


def shingles(words: np.ndarray, texts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a text, and the texts' offsets into them.

    A text with fewer words, but not none, has its whole sequence as its one shingle.
    """
    counts = np.diff(texts)
    made = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    bounds = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - texts[:-1], made)
    length = np.repeat(np.minimum(counts, width), made)
    out = length.astype(np.uint64)
    for k in range(width):
        there = length > k
        part = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else out
        out = np.where(there, mix(out ^ part, k + 1), out)
    return out, bounds
