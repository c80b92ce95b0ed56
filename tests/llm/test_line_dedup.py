"""Removal of shared lines against a plain count over all lines; texts are invented."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from farebox.llm import line_dedup, perfect_hash


def plain_removal(rows: list[tuple[int, str | None]], min_chars: int, min_docs: int) -> dict[int, tuple[str, int, int]]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(lower)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_equals_a_plain_count(spark, monkeypatch):
    rng = random.Random(1)
    pool = ["Shared line %d " % i + "é" * (i % 9) + " with Some words" for i in range(40)]
    rows = []
    for i in range(200):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str.lower, str])(rng.choice(pool)) + rng.choice(["", "\r", " "]) for _ in range(rng.randrange(6))]
        rows.append((i * 13 % 1009, "\n".join(lines + [f"own line {i}"] * rng.randrange(3))))
    rows += [(2000, None), (2001, ""), (2002, "\n\n"), (2003, "x" * 100_000)]
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 7)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, n_lines string").repartition(7)
    got = line_dedup.drop_repeated_lines(docs, min_chars=26, min_docs=5)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == plain_removal(rows, 26, 5)


def test_without_rows_and_without_ids(spark):
    line = "the very same line in each of these documents"
    docs = spark.createDataFrame([(None, line)] * 3 + [(4, line), (4, line), (1, line)], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
    got = [(r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, "")] * 3 + [(4, line), (4, line), (1, "")], key=str)


def test_repeated_rows_are_one_document(spark):
    line = "the very same line in each of these documents"
    rows = [(1, line)] * 7 + [(2, line), (3, line), (4, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r)[:2] for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == rows
    more = docs.union(spark.createDataFrame([(5, line)], docs.schema))
    assert line_dedup.drop_repeated_lines(more).where("text != ''").select("doc_id").collect() == [(5,)]


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(0).integers(0, 1 << 63, (50_000, 2)).astype(np.uint64)
    keys[:10, 0] = 7  # one half alone need not tell keys apart
    table = perfect_hash.build(keys[:, 0], keys[:, 1])
    assert np.array_equal(np.sort(perfect_hash.lookup(table, keys[:, 0], keys[:, 1])), np.arange(len(keys)))
    assert table["bits"].nbytes * 8 < 5 * len(keys)
