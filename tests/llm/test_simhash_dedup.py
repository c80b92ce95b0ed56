"""Near-duplicate groups against a comparison of all pairs, on invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from farebox.llm import simhash_dedup


def plain_fingerprint(text: str | None, k: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    left, out = sorted(prints), {}
    while left:
        first = left.pop(0)
        queue, group = [first], {first}
        while queue:
            at = queue.pop()
            near = [i for i in left if (prints[i] ^ prints[at]).bit_count() <= max_bits]
            left = [i for i in left if i not in near]
            queue += near
            group |= {*near}
        out |= dict.fromkeys(group, first)
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None, str]]:
    """Random texts with near copies, plus odd rows; all invented."""
    rng, rows = random.Random(3), []
    words = [f"w{i}" for i in range(300)]
    for _ in range(60):
        text = rng.choices(words, k=rng.choice([1, 3, 30, 200]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = text[:]
            for _ in range(rng.choice([0, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "One", "oNE", "é É ß", "long " * 40_000]
    return [(i * 7 % 1009, t, "x") for i, t in enumerate(rows)]


@pytest.mark.parametrize("max_bits", [0, 4, 7])
def test_groups_equal_those_of_all_pairs(spark, texts, max_bits):
    docs = spark.createDataFrame(texts, "doc_id long, text string, fingerprint string").repartition(5)
    got = {r.doc_id: r for r in simhash_dedup.near_duplicate_groups(docs, 4, max_bits).collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t, _ in texts}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints, max_bits)


def test_crowded_entries_are_split_without_losing_links(spark, monkeypatch):
    rng = np.random.default_rng(5)
    center, prints = int(rng.integers(1 << 62)), {}
    for i in range(400):  # one dense cloud, and far ones
        flips = rng.choice(64, rng.integers(0, 5), replace=False)
        prints[i] = center ^ sum(1 << int(b) for b in flips) if i % 4 else int(rng.integers(1 << 62))
    distinct = {v: k for k, v in reversed(prints.items())}
    rows = [(k, v - (1 << 64) if v >> 63 else v) for v, k in distinct.items()]
    monkeypatch.setattr(simhash_dedup, "ENTRY_MEMBERS", 40)
    links = simhash_dedup.linked_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint long"), 4)
    groups = simhash_dedup.smallest_reachable(links)
    got = {k: k for _, k in distinct.items()} | {r.node: r.component for r in groups.collect()}
    assert got == plain_groups({k: v for v, k in distinct.items()}, 4)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e f"), (2, "A B c d e f"), (9, "something else here now"), (None, "a b c d e f"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash_dedup.drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 9, 7, None}
    assert simhash_dedup.drop_near_duplicates(docs.limit(0), 4, 4).count() == 0
