"""Run-length grammars by recompression, and common extensions of two positions in them.

A sequence is compressed level by level (Jez 2016).  Every second level
replaces each maximal block of one repeated symbol by a new symbol.  The
levels between deal the symbols into two classes and replace each symbol of
the first class together with a following one of the second.  Equal stretches
are then compressed alike except at their ends, so two positions are compared
by climbing some levels and descending again.

All steps work on whole arrays, for many positions at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from farebox.llm.text_batches import mixed

#: Compression ends when this share of the sequence is left, which is compared symbol by symbol.
LEAST_SHARE = 1 / 256
#: Or after so many levels, however little they have compressed.
MOST_LEVELS = 60


@dataclass
class Level:
    """Symbols of one level and their groups, each of which is a symbol of the next level.

    parents: the group of each symbol; firsts: the first symbol of each
    group, and the number of symbols at the end.
    """

    symbols: np.ndarray
    parents: np.ndarray
    firsts: np.ndarray

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], len(self.firsts) - 2 - self.parents[::-1], len(self.symbols) - self.firsts[::-1])


def _named(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs, from 0 on."""
    return pa.array(high << 32 | low).dictionary_encode().indices.to_numpy().astype(np.int64)


class Grammar:
    """The levels of a sequence of numbers from 0 to 2^31.

    ``ends`` marks elements between texts.  They are unlike each other and
    all else, so nothing extends beyond them.  The first and the last
    element must be marked.
    """

    def __init__(self, sequence: np.ndarray, ends: np.ndarray):
        texts = np.count_nonzero(ends)
        symbols = sequence.astype(np.int64)
        symbols[ends] = symbols.max(initial=0) + 1 + np.arange(texts)
        self.levels: list[Level] = []
        while len(symbols) - texts > LEAST_SHARE * len(sequence) and len(self.levels) < MOST_LEVELS:
            by_block = len(self.levels) % 2 == 0
            if by_block:
                begins = np.append(True, symbols[1:] != symbols[:-1])
            else:
                second = mixed(symbols.astype(np.uint64), len(self.levels)) & np.uint64(1) == 1
                begins = np.append(True, second[:-1] | ~second[1:] | ends[:-1] | ends[1:])
            firsts = np.append(np.flatnonzero(begins), len(symbols))
            self.levels.append(Level(symbols, np.cumsum(begins) - 1, firsts))
            sizes = np.diff(firsts)
            rest = sizes if by_block else np.where(sizes == 2, symbols[firsts[1:] - 1] + 1, 0)
            symbols, ends = _named(symbols[begins], rest), ends[begins]
        self.top = symbols

    def mirrored(self) -> Grammar:
        """The grammar of the sequence read backwards."""
        out = object.__new__(Grammar)
        out.levels, out.top = [level.mirrored() for level in self.levels], self.top[::-1]
        return out

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each k how many elements from a[k] on equal those from b[k] on; the two must differ."""
        begin, a, b = a, a.copy(), b.copy()
        met = np.full(len(a), len(self.levels))  # the level on which both stand before unlike symbols
        rising = np.arange(len(a))
        for height, level in enumerate(self.levels):
            at, other = a[rising], b[rising]
            over, beside = level.parents[at], level.parents[other]
            inside = (level.firsts[over] < at) | (level.firsts[beside] < other)
            equal = level.symbols[at] == level.symbols[other]
            left, right = level.firsts[over + 1] - at, level.firsts[beside + 1] - other
            step = np.where(inside & equal, np.minimum(left, right), 0)
            at, other = at + step, other + step
            unlike = inside & (~equal | (left != right))
            met[rising[unlike]] = height
            a[rising], b[rising] = at, other
            rising, at, other = rising[~unlike], at[~unlike], other[~unlike]
            a[rising], b[rising] = level.parents[at], level.parents[other]
        while len(rising):
            rising = rising[self.top[a[rising]] == self.top[b[rising]]]
            a[rising] += 1
            b[rising] += 1
        for height in range(len(self.levels) - 1, -1, -1):
            level, own = self.levels[height], np.flatnonzero(met > height)
            over, beside = a[own], b[own]
            at, other = level.firsts[over], level.firsts[beside]
            same = np.minimum(level.firsts[over + 1] - at, level.firsts[beside + 1] - other) if height % 2 == 0 else 1
            step = np.where(level.symbols[at] == level.symbols[other], same, 0)
            a[own], b[own] = at + step, other + step
        return a - begin
