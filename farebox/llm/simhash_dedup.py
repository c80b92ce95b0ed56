"""Near-duplicate documents by SimHash and multi-index hashing.

A fingerprint is the bitwise majority over the hashes of a text's word
shingles (Charikar 2002).  Two texts are linked if few bits differ, and
links join documents into groups.

Linked pairs are found without comparing all fingerprints (Norouzi et al.
2012): the 64 bits are cut into so many segments that linked fingerprints
differ in at most two bits of some segment.  Every fingerprint is entered,
per segment, under its own value and under all values one bit away.  Linked
fingerprints then share an entry, and only those that share one are compared
in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.components import smallest_reachable
from farebox.session import ensure_checkpoint_dir

#: A table entry shared by more fingerprints than this is split over several tasks.
ENTRY_MEMBERS = 1 << 15
#: Shingles are added up in parts of this many.
PART = 1 << 14


def _fingerprint(text: bytes, words_per_shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - words_per_shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    of = xxhash.xxh64_intdigest
    hashes = np.fromiter((of(joined[a:b], 42) for a, b in zip(starts, ends[-n:].tolist())), "<u8", n)
    ones = sum(
        np.unpackbits(hashes[i : i + PART].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for i in range(0, n, PART)
    )
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def simhash(text: Column | str, words_per_shingle: int) -> Column:
    """The 64-bit SimHash of a text as a long.

    Words are runs of anything but ASCII white space, with A-Z in lower
    case.  Each shingle is joined by blanks and hashed by XXH64 with seed 42;
    repeats count.  A text with fewer words is one shingle; one without words
    (or NULL) has the fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t or b"", words_per_shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return fingerprints(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of the segments: as many as leave at most two differing bits to one of them."""
    n = max_bits // 3 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _own_values(segments: list[tuple[int, int]]) -> list[Column]:
    """A fingerprint's value in each segment, told apart from those in other segments by a constant.

    Values of two segments may still coincide; that only adds a comparison.
    """
    masks = [((1 << width) - 1) << first for first, width in segments]
    return [F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).bitwiseXOR(F.lit(_signed((i * 0x9E3779B97F4A7C15) % (1 << 64)))) for i, m in enumerate(masks)]


def _near_values(segments: list[tuple[int, int]]) -> Column:
    own = _own_values(segments)
    return F.array(*own, *(own[i].bitwiseXOR(F.lit(_signed(1 << bit))) for i, (first, width) in enumerate(segments) for bit in range(first, first + width)))


def _spread_entries(entries: DataFrame, prints: DataFrame, segments: list[tuple[int, int]]) -> DataFrame:
    """Give each entry a ``part``; entries that very many fingerprints share get several.

    The members of such an entry are dealt into blocks, and there is a part
    for every two blocks, so any two members still meet.
    """
    width = max(w for _, w in segments) + 1
    crowded = (
        prints.select(F.explode(F.array(*_own_values(segments))).alias("entry"))
        .groupBy("entry").count().where(F.col("count") > ENTRY_MEMBERS // width)
        .checkpoint()
    )
    if crowded.isEmpty():
        return entries.withColumn("part", F.lit(0))
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << bit)) for bit in range(64)))
    blocks = (
        crowded.select(F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("entry")))).alias("entry"), "count")
        .groupBy("entry")
        .agg((F.sum("count") / ENTRY_MEMBERS + 2).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.least(j, own) * F.col("blocks") + F.greatest(j, own))
    return entries.join(blocks, "entry", "left").withColumn("part", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(parts))).drop("blocks")


def _tree(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect what is connected among the fingerprints, one per fingerprint at most."""
    left, a, b = np.arange(len(prints)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            found = left[near]
            a += [at] * len(found)
            b += found.tolist()
            queue += found.tolist()
            left = left[~near]
    return a, b


def _links(max_bits: int, small: int = 8):
    """For rows sorted by entry and part: pairs of documents whose fingerprints are linked."""

    def whole_groups(key: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)]))
        sizes = np.diff(np.append(starts, len(key)))
        in_small = np.repeat(sizes <= small, sizes)
        a, b = [], []
        for step in range(1, small):  # pairs within groups of a few
            same = (key[step:] == key[:-step]).all(axis=1) & in_small[step:]
            at = np.flatnonzero(same)
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
            a.append(at)
            b.append(at + step)
        for k in np.flatnonzero(sizes > small):
            x, y = _tree(prints[starts[k] : starts[k] + sizes[k]], max_bits)
            a.append(starts[k] + np.array(x, np.int64))
            b.append(starts[k] + np.array(y, np.int64))
        a, b = ids[np.concatenate(a)], ids[np.concatenate(b)]
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([batch.column(i).cast(pa.int64()).to_numpy(zero_copy_only=False) for i in range(4)], axis=1)
            rows = rows if rest is None else np.concatenate([rest, rows])
            if not len(rows):
                continue
            last = int(np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))[-1]) + 1 if (rows[0, :2] != rows[-1, :2]).any() else 0
            rest = rows[last:]
            if last:
                yield whole_groups(rows[:last, :2], rows[:last, 2].view(np.uint64), rows[:last, 3])
        if rest is not None and len(rest):
            yield whole_groups(rest[:, :2], rest[:, 2].view(np.uint64), rest[:, 3])

    return run


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the ``doc_id`` of distinct ``fingerprint`` rows that differ in at most ``max_bits`` bits.

    Enough links are returned to connect all that is connected, not every
    pair of a large group of near copies.
    """
    segments = _segments(max_bits)
    entries = prints.select("fingerprint", "doc_id", F.explode(_near_values(segments)).alias("entry"))
    entries = _spread_entries(entries, prints, segments).select("entry", "part", "fingerprint", "doc_id")
    met = entries.repartition("entry", "part").sortWithinPartitions("entry", "part")
    return met.mapInArrow(_links(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest id reachable over links.

    Texts without words are linked to each other like any other equal texts.
    Repeated rows fall into one group.  Rows without an id get a group's
    component_id too, but never name one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col("doc_id").cast("long"), simhash("text", words_per_shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    groups = smallest_reachable(linked_fingerprints(distinct.where("doc_id IS NOT NULL"), max_bits))
    by_print = distinct.join(groups, distinct["doc_id"] == groups["node"], "left")
    by_print = by_print.select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; rows that share that id all stay."""
    groups = near_duplicate_groups(docs, words_per_shingle, max_bits)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(others, docs["doc_id"] == others["dropped_id"], "left_anti")
