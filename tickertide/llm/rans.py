"""Static range asymmetric numeral system over many interleaved lanes (Duda, 2013; Giesen, 2014).

A block's symbols are dealt to ``LANES`` coders in turn, so one numpy operation advances all of
them, and a shared frequency table says how many of 2**BITS slots each symbol has. Every ``MARK_STEPS``
steps the coders' states and the place in the output are noted: decoding can begin at any such mark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 2048
MARK_STEPS = 128
BITS = 20
FIELD = BITS + 1
_FIELD, _FIELDS, _IN_FIELD = np.uint64(FIELD), np.uint64(2 * FIELD), np.uint64((1 << FIELD) - 1)
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass(frozen=True)
class Model:
    """How the slots are shared out, packed so that coding a symbol looks up one number."""

    symbols: np.ndarray  # of each symbol: its number of slots, and in the low 32 bits the first one
    slots: np.ndarray  # of each slot: its symbol, the symbol's number of slots, and its place in them

    @classmethod
    def of(cls, counts: np.ndarray) -> Model:
        """From how often each symbol occurs; a symbol that occurs has at least one slot."""
        used = counts > 0
        free = (1 << BITS) - int(used.sum())
        size = np.where(used, 1 + counts.astype(object) * free // max(int(counts.sum()), 1), 0).astype(np.int64)
        if len(size):
            size[np.argmax(size)] += (1 << BITS) - size.sum()
        begin = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(begin, size)
        slots = np.repeat(np.arange(len(size)) << 2 * FIELD | size << FIELD, size) | place
        return cls((size << 32 | begin).astype(np.uint64), slots.astype(np.uint64))


@dataclass(frozen=True)
class Coded:
    """Output words, and for each mark the lanes' states and the words read before it."""

    size: int
    words: bytes
    states: bytes
    places: list[int]


def encode(symbols: np.ndarray, model: Model) -> Coded:
    """Code a block of symbols that all occur in the model."""
    state, symbols = np.full(LANES, _LOW), symbols.astype(np.int64)
    out, places, states, sent = [], [], [], 0
    for step in range(-(-len(symbols) // LANES) - 1, -1, -1):
        now = symbols[step * LANES : (step + 1) * LANES]
        x, entry = state[: len(now)], model.symbols.take(now)
        slots = entry >> _WORD
        full = x >= slots << np.uint64(63 - BITS)
        if full.any():
            out.append(x[full].astype(np.uint32))
            sent += len(out[-1])
            x[full] >>= _WORD
        high = x // slots
        x -= high * slots
        x += high << np.uint64(BITS)
        x += entry & np.uint64(2**32 - 1)
        if step % MARK_STEPS == 0:
            states.append(state.copy())
            places.append(sent)
    words = np.concatenate(out[::-1]) if out else np.zeros(0, dtype=np.uint32)
    return Coded(len(symbols), words.tobytes(), b"".join(s.tobytes() for s in states[::-1]), [sent - p for p in places[::-1]])


def decode(coded: Coded, model: Model, first: int = 0, count: int | None = None) -> np.ndarray:
    """The block's symbols, or ``count`` of them from ``first`` on, read from the nearest mark."""
    stop = coded.size if count is None else min(first + count, coded.size)
    if first >= stop:
        return np.zeros(0, dtype=np.uint32)
    mark = first // (LANES * MARK_STEPS)
    words = np.frombuffer(coded.words, dtype=np.uint32)
    state = np.frombuffer(coded.states, dtype=np.uint64).reshape(-1, LANES)[mark].copy()
    at, begin = coded.places[mark], mark * MARK_STEPS * LANES
    out = np.empty(stop - begin + LANES, dtype=np.uint32)
    for start in range(begin, stop, LANES):
        x = state[: min(LANES, coded.size - start)]
        slot = (x & np.uint64((1 << BITS) - 1)).view(np.int64)
        entry = model.slots.take(slot)
        out[start - begin : start - begin + len(x)] = entry >> _FIELDS
        x >>= np.uint64(BITS)
        x *= entry >> _FIELD & _IN_FIELD
        x += entry & _IN_FIELD
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[at : at + len(low)]
        at += len(low)
    return out[first - begin : stop - begin]
