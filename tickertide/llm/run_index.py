"""Where a text repeats itself, from the runs of its Burrows-Wheeler transform.

Suffixes in lexicographic order, with the symbol before each, make the transform. Copies of a passage
lie side by side there and share that symbol, so the more a text repeats, the fewer runs it has. Only
at the ends of runs do suffixes have to be compared: inside a run, the match that begins at a
position is the match that began one position before, less its first symbol.
"""

from __future__ import annotations

import numpy as np


def dense_codes(data: np.ndarray) -> np.ndarray:
    """The bytes as codes from 1 in the order of the bytes, which leaves 0 for separators."""
    used = np.bincount(data, minlength=256) > 0
    return np.cumsum(used).astype(np.uint16)[data]


def packed(text: np.ndarray) -> tuple[np.ndarray, int]:
    """For each position, as many symbols from there on as fit in 62 bits, and how many those are."""
    bits = max(1, int(text.max(initial=0)).bit_length())
    width = 62 // bits
    padded = np.concatenate([text, np.zeros(width, dtype=text.dtype)]).astype(np.int64)
    out = np.zeros(len(text), dtype=np.int64)
    for k in range(width):
        out = (out << bits) | padded[k : k + len(text)]
    return out, width


def suffix_order(words: np.ndarray, width: int) -> np.ndarray:
    """Where the suffixes begin, in lexicographic order (prefix doubling on those still tied)."""
    n = len(words)
    order = np.argsort(words)
    slots, keys, depth = np.arange(n), words[order], width
    rank = np.zeros(n, dtype=np.int64)
    while True:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = np.flatnonzero(new)
        sizes = np.diff(np.concatenate([first, [len(keys)]]))
        rank[order[slots]] = np.repeat(slots[first], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return order
        tied = order[slots]
        after = tied + depth
        keys = (rank[tied] << 31) | np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(keys)
        order[slots], keys, depth = tied[by], keys[by], 2 * depth


def common_length(text: np.ndarray, words: np.ndarray, width: int, a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share; exact only from ``least`` on."""
    text = np.concatenate([text, [0]])
    words = np.concatenate([words, np.full(width, -1)])
    length = np.zeros(len(a), dtype=np.int64)
    live = np.flatnonzero(words[a] == words[b])
    while len(live):
        length[live] += width
        x, y = a[live] + length[live], b[live] + length[live]
        inside = np.maximum(x, y) < len(text) - 1
        live = live[inside & (words[np.minimum(x, len(words) - 1)] == words[np.minimum(y, len(words) - 1)])]
    live = np.flatnonzero(length > least - width)
    while len(live):
        x, y = a[live] + length[live], b[live] + length[live]
        inside = np.maximum(x, y) < len(text) - 1
        live = live[inside & (text[np.minimum(x, len(text) - 1)] == text[np.minimum(y, len(text) - 1)])]
        length[live] += 1
    return length


def match_lengths(text: np.ndarray, known: np.ndarray, least: int) -> np.ndarray:
    """How long a stretch from each position on also begins elsewhere; exact only from ``least`` on.

    ``known`` holds matches with what isn't in the text, by position.
    """
    words, width = packed(text)
    order = suffix_order(words, width)
    before = np.concatenate([[-1], text.astype(np.int64)])[order]  # nothing stands before the first symbol
    ends = np.flatnonzero(before[1:] != before[:-1]) + 1
    upper, lower = order[ends - 1], order[ends]
    shared = common_length(text, words, width, upper, lower, least)
    reach = known.astype(np.int64)
    reach[lower] = np.maximum(reach[lower], shared)
    reach[upper] = np.maximum(reach[upper], shared)
    place = np.arange(len(text))
    return np.maximum.accumulate(reach + place) - place
