"""Splitting Arrow batches of texts into words with vectorised steps.

The functions work on the bytes of a whole batch at once, so a word costs a
few array operations instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: Texts are worked on in slices of about this many bytes, whatever the size of the batch.
SLICE_BYTES = 4 << 20


def _byte_table(change) -> np.ndarray:
    return np.array([change(b) for b in range(256)], np.uint8)


#: Lower-cases A-Z and turns every white space byte into a blank.
LOWER = _byte_table(lambda b: 32 if b in WHITE_SPACE else b + 32 if 65 <= b <= 90 else b)
#: As LOWER, and every other ASCII byte that is no letter or digit becomes a blank too.
LOWER_ALNUM = _byte_table(lambda b: b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32)
#: Only turns white space into blanks.
AS_IS = _byte_table(lambda b: 32 if b in WHITE_SPACE else b)


@dataclass
class Texts:
    """The bytes of several texts in one buffer; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of several texts.

    codes: for each word its index in the vocabulary, text after text;
    starts: the first word of each text, and the number of words at the end;
    vocabulary: distinct words (and runs of blanks, which no code refers to).
    """

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def as_texts(column: pa.Array) -> Texts:
    """The column's bytes; NULL counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of the column with about ``most`` bytes of text each; a longer text is a part of its own."""
    ends = as_texts(column).offsets[1:]
    start = 0
    while start < len(column):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield column.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()  # workers live on and share the executor's memory


def split_words(texts: Texts, table: np.ndarray = LOWER) -> Words:
    """Words are what blanks separate once ``table`` has replaced each byte."""
    data, offsets = table[texts.data], texts.offsets
    if not len(data):
        return Words(np.zeros(0, np.int32), np.zeros(len(offsets), np.int64), pa.array([], pa.large_string()))
    blank = data == 32
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(blank[1:], blank[:-1], out=edge[1:-1])
    edge[offsets] = True
    at = np.flatnonzero(edge)
    is_word = ~blank[at[:-1]]
    runs = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data)).dictionary_encode()
    codes = runs.indices.to_numpy(zero_copy_only=False)[is_word]
    return Words(codes, np.searchsorted(at[:-1][is_word], offsets), runs.dictionary)


def hashes(words: pa.Array, seed: int = 42) -> np.ndarray:
    """XXH64 of each word."""
    of = xxhash.xxh64_intdigest
    return np.fromiter((of(w, seed) for w in words.cast(pa.large_binary()).to_pylist()), np.uint64, len(words))


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of unsigned 64-bit numbers."""
    x = values ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))
