"""Vectors with the largest inner product, found through a few random projections.

Following SRS (Sun et al. 2014), vectors are projected to sixteen dimensions by
Gaussian directions and put into a kd-tree.  A query walks the tree's leaves
in the order of their projected distance and computes true inner products of
what they hold.  Squared projected over squared true distances follow a
chi-square distribution, so the walk stops once a vector nearer than the
k-th best so far would very likely have been met.

Inner products are turned into distances by one more coordinate that gives
all vectors the same length (Bachrach et al. 2014).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.shared_files import new_folder, read_arrays, write_arrays

PROJECTIONS = 16
#: Vectors in a leaf of the tree.
LEAF = 32
#: Vectors in a tree, and queries that one task looks up in it.  The larger a tree, the smaller the part of it that a query sees.
BLOCK, QUERIES = 1 << 16, 1 << 9


def _chi_square(x: float) -> float:
    """Share of a chi-square distribution with PROJECTIONS degrees of freedom below x."""
    half, term, total = x / 2, 1.0, 1.0
    for i in range(1, PROJECTIONS // 2):
        term *= half / i
        total += term
    return 1 - math.exp(-half) * total


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """The kd-tree's leaves: cut at the median of the widest dimension until few points are left."""
    todo, out = [np.arange(len(points))], []
    while todo:
        own = todo.pop()
        if len(own) <= LEAF:
            out.append(own)
            continue
        widest = np.argmax(np.ptp(points[own], axis=0))
        own = own[np.argpartition(points[own, widest], len(own) // 2)]
        todo += [own[: len(own) // 2], own[len(own) // 2 :]]
    return out


def _directions(length: int) -> np.ndarray:
    return np.random.default_rng(20140701).normal(size=(length + 1, PROJECTIONS))


def tree_arrays(ids: np.ndarray, vectors: np.ndarray, longest: float) -> dict[str, np.ndarray]:
    """The tree of one block: its vectors, leaf by leaf, and the box of each leaf in projected space.

    ``longest`` is the largest squared length of all vectors.
    """
    rest = np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))
    points = np.column_stack([vectors, rest]) @ _directions(vectors.shape[1])
    leaves = _leaves(points)
    order = np.concatenate(leaves)
    low, high = (np.stack([edge(points[x], axis=0) for x in leaves]).ravel() for edge in (np.min, np.max))
    return {"ids": ids[order], "vectors": vectors[order].ravel(), "starts": np.cumsum([0, *map(len, leaves)]), "low": low, "high": high}


class ProjectedTree:
    """Searches the arrays of a tree."""

    def __init__(self, arrays: dict[str, np.ndarray], longest: float):
        self.ids, self.starts, self.longest = arrays["ids"], arrays["starts"], longest
        self.vectors = arrays["vectors"].reshape(len(self.ids), -1)
        self.low, self.high = (arrays[edge].reshape(-1, PROJECTIONS) for edge in ("low", "high"))
        self.directions = _directions(self.vectors.shape[1])
        self.compared = 0

    def nearest(self, query_id: int, query: np.ndarray, k: int, certainty: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best found, best first, without the query's own row."""
        point = query @ self.directions[:-1]
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        distance = (gap * gap).sum(axis=1)
        order = np.argsort(distance)
        rows, scores, done, step = [], [], 0, 8
        while done < len(order):
            for leaf in order[done : done + step].tolist():
                a, b = self.starts[leaf], self.starts[leaf + 1]
                rows.append(np.arange(a, b))
                scores.append(self.vectors[a:b] @ query)
            done, step = done + step, max(step, done // 4)
            found = np.concatenate(scores)
            if done < len(order) and len(found) > k:
                worst = np.partition(found, -k - 1)[-k - 1]  # one more, as the query itself may be among them
                squared = query @ query + self.longest - 2 * worst
                if squared <= 0 or _chi_square(distance[order[done]] / squared) >= certainty:
                    break
        rows = np.concatenate(rows)
        self.compared += len(rows)
        rows, found = rows[self.ids[rows] != query_id], found[self.ids[rows] != query_id]
        if len(found) > k:
            rows = rows[found >= np.partition(found, -k)[-k] - 1e-9 * self.longest]
        exact = (self.vectors[rows] * query).sum(axis=1)  # the same for equal vectors, wherever they stand
        best = np.lexsort((self.ids[rows], -exact))[:k]
        return self.ids[rows][best], exact[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of vectors with a direction.

    Left out are vectors that are NULL, all zero or hold a NULL or non-finite
    component, rows without an id, and vectors of another length than most.
    Of rows that share an id the smallest vector counts.
    """
    numbers = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = numbers.where(F.col("vec_id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0))
    length = whole.agg(F.mode(F.size("embedding"))).first()[0]
    return whole.where(F.size("embedding") == (length or 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, certainty: float = 0.05) -> DataFrame:
    """For each row of ``queries`` the ``k`` vectors with the largest inner product: query_id, rank, vec_id, score.

    Both have the columns vec_id and embedding; a query's own id is no
    neighbour of it.  Ties go to the smaller id.  ``certainty`` bounds from
    below how likely a vector nearer than those found would have been met
    when the search stops; as most are met much earlier, 0.05 finds about 95 %.

    Vectors are dealt into trees, which are built once and stored in the
    shared folder.  Only the queries are sent to every tree.
    """
    spark = vectors.sparkSession
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = vectors.agg(F.count(F.lit(1)), F.max(size)).first()
    blocks, parts = (max(1, -(-n // most)) for n, most in ((count, BLOCK), (queries.count(), QUERIES)))
    folder = new_folder(spark, "neighbour-trees")

    def build(key: tuple, block: pa.Table) -> pa.Table:
        arrays = tree_arrays(block["vec_id"].to_numpy(), _matrix(block["embedding"]), longest)
        return pa.table({"block": [key[0].as_py()], "file": [write_arrays(folder, arrays)]})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    files = dict(dealt.groupBy("block").applyInArrow(build, "block long, file string").collect())

    def search(key: tuple, part: pa.Table) -> pa.Table:
        tree, found = ProjectedTree(read_arrays(files[key[0].as_py()]), longest), []
        for query_id, query in zip(part["vec_id"].to_pylist(), _matrix(part["embedding"])):
            ids, scores = tree.nearest(query_id, query, k, certainty)
            found.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    met = queries.withColumns({"block": F.explode(F.array(*(F.lit(b).cast("long") for b in files)) if files else F.array().cast("array<long>")), "part": F.pmod(F.xxhash64("vec_id"), F.lit(parts))})
    found = met.groupBy("block", "part").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
