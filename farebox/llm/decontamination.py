"""Finding passages of a benchmark in training documents.

A document's windows as long as a benchmark item are fingerprinted by
SimHash over shingles of five words.  Multi-index Hamming blocks return
every item within a bit distance of a window, and the similarity of the two
multisets of shingles then decides.

A window that shares no shingle with any item can't be similar to one, so
windows are only formed around shared shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.text_batches import LOWER_ALNUM, as_texts, hashes, mixed, slices, split_words

SHINGLE = 5
#: Bit distance up to which an item is compared in full.  Texts of similarity 0.8 differ in about 10 bits of 64, and in over 24 about once in a million cases.
MOST_BITS = 24
BLOCKS = 8
#: Windows whose starts lie this close are worked on together.
SPAN = 8192
#: Tasks hold so many benchmark items in memory; more are searched for part by part.
MOST_ITEMS = 200_000
#: As many pairs of a window and an item are looked at together, a byte each.
PAIRS_TOGETHER = 1 << 26

MATCHES = "array<struct<item_id: bigint, similarity: double, first_word: bigint, n_words: bigint>>"


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, and where those of each text begin.

    Words are letters and digits in any case; other ASCII characters separate them.
    """
    words = split_words(as_texts(column), LOWER_ALNUM)
    n = np.maximum(np.diff(words.starts) - SHINGLE + 1, 0)
    starts = np.concatenate([[0], np.cumsum(n)])
    if not starts[-1]:
        return np.zeros(0, np.uint64), starts
    word = hashes(words.vocabulary)[words.codes]
    gram = word[: len(word) - SHINGLE + 1].copy()
    for k in range(1, SHINGLE):
        gram *= np.uint64(0x9E3779B97F4A7C15)
        gram += word[k : len(word) - SHINGLE + 1 + k]
    whole = np.ones(len(word), bool)
    for k in range(1, SHINGLE):  # the last words of a text begin no shingle
        whole[np.maximum(words.starts[1:] - k, words.starts[:-1])[np.diff(words.starts) > 0]] = False
    return mixed(gram[whole[: len(gram)]]), starts


def _votes(shingles: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits.astype(np.int8) * 2 - 1, axis=0, dtype=np.int32)])


def _fingerprints(votes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` shingles at ``starts``, from running sums of votes."""
    ends = np.minimum(starts + size, len(votes) - 1)
    return np.packbits(votes[ends] > votes[starts], axis=1, bitorder="little").view(np.uint64)[:, 0]


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller counts over sum of the larger counts."""
    values, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    in_a = np.bincount(np.searchsorted(values, a), minlength=len(values))
    least = np.minimum(in_a, counts - in_a).sum()
    return float(least / (len(a) + len(b) - least))


class HammingBlocks:
    """Fingerprints by the values that lie near theirs in each of eight blocks of eight bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        own = prints.view(np.uint8).reshape(-1, BLOCKS)
        values = np.arange(256, dtype=np.uint8)
        self.near = [np.bitwise_count(values[:, None] ^ own[:, b]) <= MOST_BITS // BLOCKS for b in range(BLOCKS)]

    def within(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a given and a stored fingerprint that differ in at most MOST_BITS bits."""
        blocks = np.ascontiguousarray(prints).view(np.uint8).reshape(-1, BLOCKS)
        together, pairs = max(1, PAIRS_TOGETHER // len(self.prints)), []
        for start in range(0, len(prints), together):
            part = slice(start, start + together)
            found = self.near[0][blocks[part, 0]]
            for b in range(1, BLOCKS):
                found |= self.near[b][blocks[part, b]]
            given, stored = np.nonzero(found)
            close = np.bitwise_count(prints[part][given] ^ self.prints[stored]) <= MOST_BITS
            pairs.append((given[close] + start, stored[close]))
        return np.concatenate([g for g, _ in pairs]), np.concatenate([s for _, s in pairs])


class BenchmarkIndex:
    """The items of a benchmark by length, and which lengths each shingle occurs in."""

    def __init__(self, item_ids: list[int], texts: pa.Array):
        shingles, starts = _shingles(texts)
        sizes = np.diff(starts)
        self.items, self.blocks, keys, lengths = {}, {}, [], []
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            members = [(item_ids[i], shingles[starts[i] : starts[i + 1]]) for i in own.tolist()]
            self.items[size] = members
            self.blocks[size] = HammingBlocks(np.concatenate([_fingerprints(_votes(s), np.array([0]), size) for _, s in members]))
            keys.append(np.unique(np.concatenate([s for _, s in members])))
            lengths.append(np.full(len(keys[-1]), size))
        self.keys = np.concatenate([np.zeros(0, np.uint64), *keys])
        self.lengths = np.concatenate([np.zeros(0, np.int64), *lengths])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.lengths = self.keys[order], self.lengths[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def shared(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of shingles that items have too, once for each length of such items."""
        at = np.flatnonzero(self.seen[shingles >> np.uint64(44)])
        first, last = (np.searchsorted(self.keys, shingles[at], side) for side in ("left", "right"))
        n = last - first
        entry = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(at, n), self.lengths[entry]

    def matches(self, shingles: np.ndarray, at: np.ndarray, lengths: np.ndarray, least: float) -> list[tuple]:
        """The best window of one text for each item that reaches the similarity; ``at``: its shared shingles."""
        best: dict[int, tuple[float, int, int]] = {}
        for size in np.unique(lengths).tolist():
            own = at[lengths == size]
            starts = np.unique((own[:, None] - np.arange(min(size, len(shingles)))).clip(0, max(len(shingles) - size, 0)))
            for part in np.split(starts, np.flatnonzero(np.diff(starts // SPAN)) + 1):
                near = shingles[part[0] : part[-1] + size]
                window, item = self.blocks[size].within(_fingerprints(_votes(near), part - part[0], size))
                for w, i in zip((part[window]).tolist(), item.tolist()):
                    item_id, wanted = self.items[size][i]
                    found = shingles[w : w + size]
                    similarity = _overlap(found, wanted)
                    if similarity >= least and similarity > best.get(item_id, (0.0,))[0]:
                        best[item_id] = (similarity, w, len(found) + SHINGLE - 1)
        return [(item_id, *found) for item_id, found in sorted(best.items())]


def benchmark_matches(text: Column | str, benchmark: DataFrame, least: float = 0.8) -> Column:
    """For each text the benchmark items it contains: an array of item_id, similarity, first_word and n_words.

    ``benchmark`` has the columns item_id and text.  Items of fewer than five
    words, and NULL texts, have no shingle and match nothing; a text shorter
    than an item is compared as a whole.  Of several passages like one item
    the most similar is given, at a tie the first.
    """
    items = benchmark.selectExpr("cast(item_id AS bigint) item_id", "text").where("text IS NOT NULL AND item_id IS NOT NULL")
    parts = -(-items.count() // MOST_ITEMS)
    if parts > 1:
        share = F.pmod(F.xxhash64("item_id"), F.lit(parts))
        return F.array_sort(F.concat(*(_matches(text, items.where(share == k), least) for k in range(parts))))
    return _matches(text, items, least)


def _matches(text: Column | str, items: DataFrame, least: float) -> Column:
    items = items.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    item_ids, texts = items["item_id"].to_pylist(), pa.array(items["text"].to_pylist(), pa.string())
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))

    @arrow_udf(MATCHES)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = BenchmarkIndex(item_ids, texts)
        for batch in batches:
            out = []
            for part in slices(batch):
                shingles, starts = _shingles(part)
                at, lengths = index.shared(shingles)
                found: list[list] = [[] for _ in range(len(part))]
                owner = np.searchsorted(starts, at, side="right") - 1
                cuts = np.searchsorted(owner, np.arange(len(part) + 1))
                for k in np.unique(owner).tolist():
                    own = slice(cuts[k], cuts[k + 1])
                    found[k] = index.matches(shingles[starts[k] : starts[k + 1]], at[own] - starts[k], lengths[own], least)
                out += found
            names = ("item_id", "similarity", "first_word", "n_words")
            yield pa.array([[dict(zip(names, m)) for m in own] for own in out], kind)

    return search(text)
