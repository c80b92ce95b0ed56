"""Periodic runs against a search of every period, on invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from farebox.llm.periodic_runs import periodic_runs
from farebox.llm.recompression import Grammar


def plain_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(least, 2 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_text(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def invented_texts() -> list[str | None]:
    rng, out = random.Random(11), [None, "", " \n", "one", "a " * 40, "a b " * 3, "A a " * 6 + "A", "x y " * 12, "y " * 5000 + "z " * 7]
    for size in [3, 12, 13, 30, 80, 300, 2000]:
        for letters in (1, 2, 3, 50):
            for _ in range(6):
                words = [f"w{rng.randrange(letters)}" for _ in range(size)]
                for _ in range(rng.randrange(3)):  # a passage repeated once or more, perhaps not whole
                    at, period = rng.randrange(size), rng.randrange(1, size + 1)
                    for i in range(at + period, min(size, at + int(period * rng.uniform(1.5, 6)))):
                        words[i] = words[i - period]
                out.append(rng.choice([" ", "\n", " \t "]).join(words) + rng.choice(["", " "]))
    return out


@pytest.mark.parametrize("least", [2, 7, 12])
def test_runs_and_text_equal_a_search_of_every_period(spark, least):
    texts = invented_texts()
    docs = spark.createDataFrame([(i % 150, i, t) for i, t in enumerate(texts)], "doc_id int, row int, text string").repartition(3)
    got = {r.row: r.found for r in docs.select("row", periodic_runs("text", least).alias("found")).collect()}
    assert len(got) == len(texts)
    for row, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words, least)
        assert [(r.start, r.length, r.period) for r in got[row].runs] == [(s, n, q) for s, n, q in sorted(want, key=lambda x: (x[0], x[2]))], text[:80]
        assert got[row].text == plain_text(words, want)


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([], "text string, runs int")
    assert docs.select("*", periodic_runs("text").alias("found")).collect() == []

def test_common_extensions_equal_a_plain_comparison():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 4):
        sequence = np.tile(rng.integers(0, letters, 150), 4)
        ends = rng.random(600) < 0.01
        ends[[0, -1]] = True
        marked = np.where(ends, 1000 + np.arange(600), sequence)
        a, b = rng.integers(0, 600, (2, 3000))
        a, b = a[a != b], b[a != b]
        for grammar, plain in ((Grammar(sequence, ends), marked), (Grammar(sequence, ends).mirrored(), marked[::-1])):
            want = [next(k for k in range(600) if max(i, j) + k == 600 or plain[i + k] != plain[j + k]) for i, j in zip(a, b)]
            assert grammar.common_extension(a, b).tolist() == want
