"""Hard negatives against a plain search with Python's integers, on invented vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farebox.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain(rows: list[tuple], wanted: set[int]) -> list[tuple]:
    known = {}
    for i, label, vector, _ in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and len(vector) == 8:
            known[i] = (label, [math.floor(float(np.float32(x)) * 256) for x in vector])
    out = []
    for a in wanted & known.keys():
        label, own = known[a]
        score = {i: sum(x * y for x, y in zip(own, v)) for i, (_, v) in known.items()}
        order = sorted(known.keys() - {a}, key=lambda i: (-score[i], i))
        for p in [i for i in order if known[i][0] == label][:5]:
            near = [i for i in order if known[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(near[:10])]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 3000.0, 5e5])
def test_equals_a_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(H, "VECTORS", 90)
    monkeypatch.setattr(H, "ANCHORS", 7)
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(4)), (rng.normal(size=8) * size).tolist(), "x") for i in range(300)]
    rows += [(i, label, v, t) for (_, label, v, t), i in zip(rows[:40], range(400, 440))]  # ties
    rows += [rows[20], (500, None, [1.0] * 8, "x"), (520, 1, None, "x"), (540, 1, [], "x"), (None, 1, [1.0] * 8, "x"),
             (560, 1, [1.0, None] * 4, "x"), (580, 1, [math.nan] * 8, "x"), (600, 1, [math.inf] * 8, "x"), (620, 1, [1.0] * 3, "x"), (640, 1, [0.0] * 8, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = H.hard_negatives(vectors, vectors.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, got.collect())) == plain(rows, {i for i, *_ in rows if i is not None and i % 20 == 0})


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(vectors, vectors).count() == 0


def test_products_beyond_64_bits_are_cut_off():
    big = np.array([[2.0**40, -(2.0**40)]])
    assert H.packed_products(big, np.concatenate([big, -big, big * 0])).tolist() == [[2**63 - 1, -(2**63), 0]]
