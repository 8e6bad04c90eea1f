"""Places of points along a Hilbert curve through a grid of any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Key of each row of grid cells (integers below 2**bits); near keys mean near cells.

    Skilling's method (2004): undo the turns and reflections of each level, from the coarsest on,
    then read the bits of all dimensions together. Needs dimensions * bits <= 63.
    """
    x = cells.T.astype(np.int64).copy()
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for axis in x:
            high = (axis & level) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap
        level >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key
