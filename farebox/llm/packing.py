"""Packing tokenized documents into sequences of bounded length.

Whole sequences are cut off long documents first.  What is left of each
document is dealt to windows by the Karmarkar-Karp method of multiway
differencing: every document starts as a partition with one filled window,
and the two partitions with the largest imbalance are merged again and
again, the fullest windows of one with the emptiest of the other.  The
windows come out nearly equal.  There are as many as the tokens need: one
more whenever they exceed the capacity of the windows so far.  What a single
window holds beyond its capacity is cut off and moved to one with room.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_batches import slices
from farebox.llm.token_ids import BatchTokenizer

#: So many windows are filled together.
TOGETHER = 256
#: Shorter rests of documents are dealt out in bundles of about this share of a window.
BUNDLE = 1 / 8
#: Bytes of text to encode at a time.
TEXT_BYTES = 8 << 20


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Deal items to windows with nearly equal sums; returns each item's window."""
    n = len(sizes)
    parent = np.arange(n)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, heads = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], heads[-1] = size, i
        heap.append((-size, i, sums, heads))
    heapq.heapify(heap)
    while len(heap) > 1:  # sums are in ascending order; heads name one item of each window
        _, _, sums, heads = heapq.heappop(heap)
        _, order, more, others = heapq.heappop(heap)
        more, others = more[::-1], others[::-1]
        both = (heads >= 0) & (others >= 0)
        parent[others[both]] = heads[both]
        sums, heads = sums + more, np.maximum(heads, np.where(heads < 0, others, -1))
        by = np.argsort(sums, kind="stable")
        sums, heads = sums[by], heads[by]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), order, sums, heads))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    window = np.empty(n, np.int64)
    heads = heap[0][3]
    window[heads[heads >= 0]] = np.flatnonzero(heads >= 0)
    return window[parent]


def _level(pieces: list[list[list[int]]], capacity: int) -> None:
    """Cut what exceeds the capacity off the last pieces of a window and put it where there is room.

    A piece is [document, start, length].
    """
    room = [capacity - sum(p[2] for p in window) for window in pieces]
    free = sorted((k for k, r in enumerate(room) if r > 0), key=lambda k: room[k])
    for k, window in enumerate(pieces):
        while room[k] < 0:
            piece, to = window[-1], free[-1]
            size = min(-room[k], room[to], piece[2])
            piece[2] -= size
            pieces[to].append([piece[0], piece[1] + piece[2], size])
            room[k] += size
            room[to] -= size
            if not piece[2]:
                window.pop()
            if not room[to]:
                free.pop()


def windows_of(lengths: np.ndarray, capacity: int) -> list[list[list[int]]]:
    """Windows of pieces [document, start, length] that hold all tokens of documents with these lengths."""
    whole = lengths // capacity
    out = [[[i, k * capacity, capacity]] for i in np.flatnonzero(whole).tolist() for k in range(whole[i])]
    rests = np.flatnonzero(lengths % capacity)
    ends = np.cumsum(lengths[rests] % capacity)
    for low in range(0, int(ends[-1]) if len(ends) else 0, TOGETHER * capacity):
        # A rest that reaches into the next windows is cut, so that all but the last ones can be filled.
        high = min(low + TOGETHER * capacity, int(ends[-1]))
        first, last = np.searchsorted(ends, [low, high - 1], "right")
        own, stop = rests[first : last + 1], ends[first : last + 1]
        begin = stop - lengths[own] % capacity
        start = whole[own] * capacity + np.maximum(low - begin, 0)
        size = np.minimum(stop, high) - np.maximum(begin, low)
        short = size < BUNDLE * capacity
        bundle = np.where(short, np.cumsum(size * short) // int(BUNDLE * capacity + 1) * 2, 2 * np.arange(len(size)) + 1)
        _, bundle = np.unique(bundle, return_inverse=True)
        count = -(-(high - low) // capacity)
        window = differencing(np.bincount(bundle, size).astype(np.int64), count)[bundle]
        pieces: list[list[list[int]]] = [[] for _ in range(count)]
        for k, *piece in zip(window.tolist(), own.tolist(), start.tolist(), size.tolist()):
            pieces[k].append(piece)
        _level(pieces, capacity)
        out += [p for p in pieces if p]
    return out


def _rebatched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows with about TEXT_BYTES of text at a time, so that short texts fill many windows."""
    rest, held = [], 0
    for batch in batches:
        done = 0
        for texts in slices(batch.column(1), TEXT_BYTES):
            rest.append(batch.slice(done, len(texts)))
            done += len(texts)
            held += texts.nbytes
            if held >= TEXT_BYTES:
                yield pa.Table.from_batches(rest)
                rest, held = [], 0
    if rest:
        yield pa.Table.from_batches(rest)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file; each text's ids are
    followed by ``end_id``.  Returns a row per piece of a document: doc_id,
    start (in the document's ids), length, doc_tokens, sequence_id, offset
    (in the sequence) and ids, as little-endian unsigned 32-bit integers.  A
    NULL or empty text is its end id alone.  Repeated rows and rows without
    an id are packed like others.

    Documents are packed where they are read, without a shuffle; sequence
    ids are unique but not consecutive.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = BatchTokenizer(tokenizer), TaskContext.get().partitionId() << 33
        for docs in _rebatched(batches):
            docs = docs.combine_chunks()
            ids, starts = encoder.encode_with_end(docs["text"].chunk(0), end_id)
            rows, lengths = [], np.diff(starts)
            for window in windows_of(lengths, capacity):
                offset = 0
                for i, start, length in window:
                    rows.append((i, start, length, number, offset))
                    offset += length
                number += 1
            at, start, length, sequence, offset = np.array(rows, np.int64).reshape(-1, 5).T
            raw, first = ids.astype("<u4", copy=False), starts[at] + start
            columns = {
                "doc_id": docs["doc_id"].chunk(0).take(pa.array(at)),
                "start": pa.array(start), "length": pa.array(length), "doc_tokens": pa.array(lengths[at]),
                "sequence_id": pa.array(sequence), "offset": pa.array(offset),
                "ids": pa.array([raw[a : a + n].tobytes() for a, n in zip(first.tolist(), length.tolist())], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)
