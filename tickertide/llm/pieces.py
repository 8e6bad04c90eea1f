"""Fast exact encoding with a byte-level BPE tokenizer of the ``tokenizers`` library.

Such a tokenizer first splits a text into words, numbers, punctuation and white space, and encodes
each by itself; an added token's name, such as an end-of-text mark, is one piece. Texts are cut here at places where that split is certain to fall whatever lies
around them, the distinct pieces are encoded by the library once per worker, and the ids of each
text are put together from them. Pieces are told apart by 64-bit hashes, of which a worker keeps at
most ``MAX_PIECES``: a new piece is taken for a known one less than once in 10**12 times.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickertide.llm.words import EXACT_BYTES, span_hashes, text_slices

SLICE_BYTES = 4 << 20
MAX_PIECES = 1_500_000

_LETTER, _DIGIT, _MARK, _SPACE, _BREAK = 1, 2, 3, 4, 5


def _classes() -> np.ndarray:
    """Class of each ASCII byte; 0 where the tokenizer's own classes are not plain."""
    table = np.zeros(256, dtype=np.uint8)
    for code in range(33, 127):
        table[code] = _LETTER if chr(code).isalpha() else _DIGIT if chr(code).isdigit() else _MARK
    table[32] = _SPACE
    table[[9, 10, 13]] = _BREAK
    return table


_CLASS = _classes()


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin that the tokenizer encodes independently of their neighbours."""
    kind = np.zeros(len(data) + 2, dtype=np.uint8)
    kind[1:-1] = _CLASS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # Latin letters with accents, but for two signs
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead + 1] = kind[lead + 2] = _LETTER
    solid = (kind >= _LETTER) & (kind <= _MARK)
    here, before, after = kind[1:-1], kind[:-2], kind[2:]
    alone = solid[:-2] & solid[2:]  # between two bytes that are no white space
    starts = (here >= _SPACE) & alone
    starts |= (here == _MARK) & (before == _LETTER)
    starts[1:] |= ((here == _BREAK) & alone)[:-1]
    edges = offsets[:-1]
    starts[edges[edges < len(data)]] = True
    # White space at the end or start of a text has no neighbour on that side: leave it in its piece.
    for edge in (offsets[1:-1] - 1, offsets[1:-1] + 1):
        edge = edge[(edge > 0) & (edge < len(data))]
        odd = (here[edge] >= _SPACE) | (here[edge - 1] >= _SPACE)
        starts[edge[odd]] = np.isin(edge[odd], edges)
    return np.flatnonzero(starts)


class PieceEncoder:
    """Encodes text columns, remembering the ids of the pieces seen in a hash table of arrays."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = sorted(self.tokenizer.get_added_tokens_decoder().values(), key=lambda t: -len(t.content))
        if any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
        self.added = [t.content.encode() for t in added]
        self.any_added = re.compile(b"|".join(map(re.escape, self.added)))
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.rows = np.zeros(1 << 20, dtype=np.uint64), np.zeros(1 << 20, dtype=np.int32)
        self.ids, self.ends, self.known = np.zeros(1 << 16, dtype=np.uint32), np.zeros(1 << 16, dtype=np.int64), 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each piece, or -1."""
        rows, at = np.full(len(hashes), -1, dtype=np.int32), self._place(hashes)
        open_, wanted = np.arange(len(hashes)), hashes
        while len(open_):
            there = self.hashes[at]
            hit = there == wanted
            rows[open_[hit]] = self.rows[at[hit]]
            on = ~hit & (there != 0)
            open_, wanted, at = open_[on], wanted[on], (at[on] + 1) & (len(self.hashes) - 1)
        return rows

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(found), dtype=np.uint32)
        used = int(self.ends[self.known])
        if used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(flat), dtype=np.uint32)])
        self.ids[used : used + len(flat)] = flat
        last = self.known + len(pieces)
        if last >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(last + 1, dtype=np.int64)])
        self.ends[self.known + 1 : last + 1] = used + np.cumsum([len(ids) for ids in found])
        if 2 * last > len(self.hashes):
            old, size = np.flatnonzero(self.hashes), 1 << (4 * last).bit_length()
            before, self.hashes = (self.hashes[old], self.rows[old]), np.zeros(size, dtype=np.uint64)
            self.rows = np.zeros(size, dtype=np.int32)
            self._put(*before)
        self._put(hashes, np.arange(self.known, last, dtype=np.int32))
        self.known = last

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.hashes) - 1)).astype(np.int64)

    def _put(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        at = self._place(hashes)
        while len(rows):
            _, first = np.unique(at, return_index=True)
            first = first[self.hashes[at[first]] == 0]
            self.hashes[at[first]], self.rows[at[first]] = hashes[first], rows[first]
            on = np.ones(len(rows), dtype=bool)
            on[first] = False
            hashes, rows, at = hashes[on], rows[on], (at[on] + 1) & (len(self.hashes) - 1)

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin; the tokenizer treats what lies between added tokens like texts of their own."""
        raw = data.tobytes()
        if not any(name in raw for name in self.added):
            return piece_starts(data, offsets)
        ends = offsets.tolist()
        spans = np.array([m.span() for a, b in zip(ends[:-1], ends[1:]) for m in self.any_added.finditer(raw, a, b)], dtype=np.int64).reshape(-1, 2)
        starts = piece_starts(data, np.sort(np.concatenate([offsets, spans.ravel()])))
        last = np.searchsorted(spans[:, 0], starts) - 1  # the last added token that begins before
        return starts[(last < 0) | (starts >= np.append(spans[:, 1], 0)[last])]

    def encode(self, column: pa.Array, end_id: int):
        """(ids, offsets) slice by slice: each text's ids followed by ``end_id``; NULL counts as empty."""
        for _, data, offsets in text_slices(column, SLICE_BYTES):
            if self.known > MAX_PIECES:
                self._forget()
            starts = self._starts(data, offsets)
            stops = np.append(starts[1:], len(data))[: len(starts)]
            hashes = np.maximum(span_hashes(data, starts, stops, EXACT_BYTES), 1)
            rows = self._find(hashes)
            new = np.flatnonzero(rows < 0)
            if len(new):
                names, first = np.unique(hashes[new], return_index=True)
                raw, spans = data.tobytes(), zip(starts[new[first]].tolist(), stops[new[first]].tolist())
                self._learn(names, [raw[a:b].decode() for a, b in spans])
                rows[new] = self._find(hashes[new])
            begin = self.ends[rows]
            sizes = self.ends[rows + 1] - begin
            ends = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], sizes)]
            texts = ends[np.searchsorted(starts, offsets)]
            yield np.insert(ids, texts[1:], end_id), texts + np.arange(len(texts))


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder, kept from task to task."""
    return PieceEncoder(path)
