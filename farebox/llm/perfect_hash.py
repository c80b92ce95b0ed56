"""A minimal perfect hash: n distinct keys map to the numbers 0 to n - 1.

Built level by level (Limasset et al. 2017).  Each level is a bit array in
which a key that meets no other key at its place sets a bit; keys that meet
go on to the next level.  A key's number is the rank of its bit.
"""

from __future__ import annotations

import numpy as np

from farebox.llm.text_batches import mixed

#: Places per key that reaches a level.
ROOM = 2


def _places(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(first + second * np.uint64(0x9E3779B97F4A7C15), level + 1) % np.uint64(size)).astype(np.int64)


def build(first: np.ndarray, second: np.ndarray) -> dict[str, np.ndarray]:
    """The hash of distinct keys, each given as two unsigned 64-bit halves."""
    sizes, words = [], []
    while len(first):
        size = -(-len(first) * ROOM // 64) * 64
        place = _places(first, second, len(sizes), size)
        met = np.bincount(place, minlength=size)
        sizes.append(size)
        words.append(np.packbits(met == 1, bitorder="little").view(np.uint64))
        again = met[place] > 1
        first, second = first[again], second[again]
    bits = np.concatenate(words) if words else np.zeros(0, np.uint64)
    ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
    return {"sizes": np.array(sizes, np.int64), "bits": bits, "ranks": ranks}


def lookup(table: dict[str, np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Each key's number.  Other keys get the number of some key, or -1; the caller tells them apart."""
    out = np.full(len(first), -1, np.int64)
    left, base = np.arange(len(first)), 0
    for level, size in enumerate(table["sizes"].tolist()):
        if not len(left):
            break
        place = _places(first[left], second[left], level, size) + base
        word, bit = table["bits"][place >> 6], (place & 63).astype(np.uint64)
        here = (word >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        out[left[here]] = (table["ranks"][place >> 6] + below)[here]
        left = left[~here]
        base += size
    return out
