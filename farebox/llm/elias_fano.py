"""Elias-Fano sequences: ascending integers in about two bits more than the logarithm of their mean gap.

The low bits of each value are stored as they are.  The high bits are a bit
array with a one for each value and a zero wherever the high part grows by
one.  All methods take and return arrays.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)
_BYTES = np.uint64(0x0101010101010101)
#: Position of the k-th set bit of a byte, at [byte, k].
_BIT_OF_BYTE = np.array([([b for b in range(8) if v >> b & 1] + [0] * 8)[:8] for v in range(256)], np.uint8)


def _pack_low(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value without gaps, and a spare word."""
    parts = []
    for i in range(0, len(values) if width else 0, 1 << 16):
        part = values[i : i + (1 << 16)]
        part = np.concatenate([part, np.zeros(-len(part) % 64, np.uint64)])
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little")
        parts.append(np.packbits(bits, bitorder="little").view(np.uint64))
    return np.concatenate([*parts, np.zeros(1, np.uint64)])


def _bit_in_word(words: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of the k-th set bit of each word."""
    each = np.bitwise_count(words.astype("<u8").view(np.uint8)).reshape(-1, 8)
    upto = np.cumsum(each, axis=1, dtype=np.uint8)
    byte = (upto <= k[:, None]).sum(axis=1)
    at = np.arange(len(words))
    rest = k - (upto[at, byte] - each[at, byte])
    return byte * 8 + _BIT_OF_BYTE[words.view(np.uint8).reshape(-1, 8)[at, byte], rest]


class EliasFano:
    """Build with :meth:`of`; the arrays can be written to a file and mapped again."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.meta, self.low, self.high, self.ones = (arrays[f"{name}.{k}"] for k in ("meta", "low", "high", "ones"))
        self.size, self.width = int(self.meta[0]), int(self.meta[1])

    @staticmethod
    def of(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        """The arrays for ascending values; names begin with ``name``."""
        values = np.asarray(values, np.uint64)
        top = int(values[-1]) if len(values) else 0
        width = max(0, (top // max(len(values), 1)).bit_length() - 1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros((len(values) + (top >> width) + 1 + 63) // 64 * 64, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        count = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        return {f"{name}.meta": np.array([len(values), width]), f"{name}.low": _pack_low(values, width), f"{name}.high": high, f"{name}.ones": count}

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), np.uint64)
        bit = at * self.width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        both = (self.low[word] >> shift) | ((self.low[word + 1] << _ONE) << (np.uint64(63) - shift))
        return both & np.uint64((1 << self.width) - 1)

    def at(self, index: np.ndarray) -> np.ndarray:
        """The values at these positions."""
        word = np.searchsorted(self.ones, index, side="right") - 1
        place = word * 64 + _bit_in_word(self.high[word], index - self.ones[word])
        return ((place - index).astype(np.uint64) << np.uint64(self.width)) | self._low(index)

    def _before_high(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part."""
        out, k = np.zeros(len(high), np.int64), high - 1
        some = np.flatnonzero(high > 0)
        k = k[some]
        first, last = k >> 6, np.minimum((k + self.size) >> 6, len(self.high) - 1)
        while (first < last).any():  # the last word with at most k zeros before it
            middle = (first + last + 1) >> 1
            fits = middle * 64 - self.ones[middle] <= k
            first, last = np.where(fits, middle, first), np.where(fits, last, middle - 1)
        place = first * 64 + _bit_in_word(~self.high[first], k - (first * 64 - self.ones[first]))
        out[some] = place - k
        return out

    def successor(self, target: np.ndarray) -> np.ndarray:
        """Position of the first value that is not less than each target; the size if there is none."""
        target = np.asarray(target, np.uint64)
        out = np.full(len(target), self.size, np.int64)
        if not self.size:
            return out
        top = self.at(np.array([self.size - 1]))[0]
        some = np.flatnonzero(target <= top)
        high = (target[some] >> np.uint64(self.width)).astype(np.int64)
        low = target[some] & np.uint64((1 << self.width) - 1)
        first, last = self._before_high(high), self._before_high(high + 1)
        open_ = np.flatnonzero(first < last)
        while len(open_):
            middle = (first[open_] + last[open_]) >> 1
            less = self._low(middle) < low[open_]
            first[open_[less]] = middle[less] + 1
            last[open_[~less]] = middle[~less]
            open_ = open_[first[open_] < last[open_]]
        out[some] = first
        return out
