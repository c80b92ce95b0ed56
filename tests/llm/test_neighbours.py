"""Neighbours by inner product against a comparison with all vectors."""

from __future__ import annotations

import numpy as np

from farebox.llm import neighbours


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 1500)
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(4000, 24)).astype(np.float32) * rng.uniform(0.5, 2, (4000, 1)).astype(np.float32)
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0]), (9005, []), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    assert (got.groupby("query_id").size() == 10).all() and got.query_id.nunique() == 200
    exact, hits = vectors.astype(np.float64), 0
    for query_id, own in got.sort_values("rank").groupby("query_id"):
        scores = (exact * exact[query_id]).sum(axis=1)
        assert np.allclose(own.score, scores[own.vec_id], rtol=1e-12) and query_id not in set(own.vec_id)
        assert [*zip(-own.score, own.vec_id)] == sorted(zip(-own.score, own.vec_id))
        scores[query_id] = -np.inf
        hits += len(set(np.lexsort((np.arange(4000), -scores))[:10]) & set(own.vec_id))
    assert hits / 2000 > 0.95


def test_a_search_sees_less_than_half_of_a_tree():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(50_000, 32)) @ rng.normal(size=(32, 32)) * rng.uniform(0.5, 1, (50_000, 1))
    longest = (vectors * vectors).sum(axis=1).max()
    tree, hits = neighbours.ProjectedTree(neighbours.tree_arrays(np.arange(50_000), vectors, longest), longest), 0
    for i in range(0, 50_000, 500):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(tree.nearest(i, vectors[i], 20, 0.05)[0]))
    assert tree.compared < 0.5 * 100 * 50_000 and hits >= 0.9 * 100 * 20


def test_a_repeated_row_counts_once(spark):
    table = spark.createDataFrame([(i % 5, [float(i % 5 + 1), 1.0]) for i in range(10)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id = 0"), k=3)
    assert [(r.rank, r.vec_id) for r in got.orderBy("rank").collect()] == [(1, 4), (2, 3), (3, 2)]


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(3)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table, k=20)
    assert [(r.query_id, r.vec_id) for r in got.orderBy("query_id", "rank").collect()] == [(0, 2), (0, 1), (1, 2), (1, 0), (2, 1), (2, 0)]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
    assert neighbours.nearest_neighbours(table, table.limit(0)).count() == 0
