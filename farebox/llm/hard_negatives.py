"""Hard negatives for contrastive training: unlike vectors that lie close to an anchor, but not too close.

Components are scaled to integers.  To get an anchor's exact inner products
with many vectors, the components of several vectors are made non-negative
and put side by side into one wide integer (Kronecker substitution).  One
multiplication for each of the anchor's components then serves all of them,
and their products are read off the integer's fields.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, and anchors, that one task compares.
VECTORS, ANCHORS = 1 << 14, 1 << 12
#: Anchors whose products are held in memory at a time.
TOGETHER = 128
#: A double holds whole numbers of so many bits, and multiplies matrices of them fastest.
DOUBLE_BITS = 53
#: Vectors side by side in an integer that is too wide for a double.
WIDE_FIELDS = 16


def packed_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of every anchor with every vector; both hold whole numbers.

    Products beyond 64 bits are given as the nearest 64-bit number.
    """
    low, least = anchors.min(), vectors.min()
    own, others = anchors - low, vectors - least
    width = max(1, int(np.ceil(np.log2((own @ others.max(axis=0)).max() + 1) + 1e-9)))
    exact = max(np.abs(anchors).max(), np.abs(vectors).max()) < 1 << 31 and width <= DOUBLE_BITS
    fields = DOUBLE_BITS // width if exact else WIDE_FIELDS
    if not exact:  # Python's integers have any width
        whole = np.vectorize(int, otypes=[object])
        anchors, vectors = whole(anchors), whole(vectors)
        low, least = anchors.min(), vectors.min()
        own, others = anchors - low, vectors - least
        width = int((own @ others.max(axis=0)).max()).bit_length() + 1
    room = np.zeros((-len(others) % fields, others.shape[1]), others.dtype)
    packed = np.concatenate([others, room]).reshape(fields, -1, others.shape[1])
    wide = sum(part * (1 << k * width) for k, part in enumerate(packed))
    products = own @ wide.T
    if exact:
        own, others, low, least, products = (np.asarray(x).astype(np.int64) for x in (own, others, low, least, products))
    mask = (1 << width) - 1
    found = np.concatenate([products >> k * width & mask for k in range(fields)], axis=1)[:, : len(others)]
    found = found + low * others.sum(axis=1) + (least * own.sum(axis=1))[:, None] + low * least * others.shape[1]
    return found if exact else np.clip(found, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return np.floor(flat.astype(np.float64) * scale).reshape(len(column), -1)


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    """One row per id with a label and a whole vector."""
    numbers = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x * scale) == float("inf")))
    whole = numbers.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~odd & (F.size("embedding") > 0))
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")


def _compared(vectors: DataFrame, anchors: DataFrame, choose, schema: str, scale: int) -> DataFrame:
    """``choose`` for each anchor of a block and all vectors of a block, by ascending id; every two blocks meet in a task."""
    blocks, parts = (max(1, -(-rows.count() // most)) for rows, most in ((vectors, VECTORS), (anchors, ANCHORS)))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        met = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))
        return rows.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(n)), other: met}).groupBy("block", "part")

    names = [field.split()[0] for field in schema.split(", ")]

    def compare(block: pa.Table, part: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * len(names)]
        if len(block) and len(part):
            block = block.sort_by("vec_id")
            ids, labels, candidates = block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block["embedding"], scale)
            for a in range(0, len(part), TOGETHER):
                own = part.slice(a, TOGETHER)
                products = packed_products(_matrix(own["embedding"], scale), candidates)
                for anchor, scores in zip(own.drop_columns("embedding").to_pylist(), products):
                    found += choose(anchor, ids, labels, scores)
        return pa.table({name: np.concatenate(column) for name, column in zip(names, zip(*found))})

    return dealt(vectors, "block", blocks, "part", parts).cogroup(dealt(anchors, "part", parts, "block", blocks)).applyInArrow(compare, schema)


def _first(rows: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """The rows with the highest scores, at a tie the first."""
    if len(rows) > most:
        rows = rows[scores[rows] >= np.partition(scores[rows], -most)[-most]]
    return rows[np.argsort(-scores[rows], kind="stable")[:most]]


def hard_negatives(vectors: DataFrame, anchors: DataFrame, scale: int = 256, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its positives the closest unlike vectors within a share of the positive's score.

    Both tables have the columns vec_id, label and embedding.  A score is the
    inner product after each component x has become floor(scale * x).  An
    anchor's ``positives`` are the other vectors of its label with the highest
    scores.  Its negatives for one of them are the ``negatives`` vectors of
    other labels with the highest scores among those from ``least_percent`` to
    ``most_percent`` of the positive's.  Ties go to the smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows without an id or a label, and vectors that are
    NULL, empty or hold a NULL or non-finite component, take no part.  Of
    rows that share an id the smallest counts.  Vectors of another length
    than most are left out.  Scores beyond 64 bits count as the nearest
    64-bit number.
    """
    vectors, anchors = _usable(vectors, scale), _usable(anchors, scale)
    length = F.size("embedding") == (vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 0)
    vectors, anchors = vectors.where(length), anchors.where(length)

    def like(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[list[np.ndarray]]:
        best = _first(np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), scores, positives)
        return [[np.full(len(best), anchor["vec_id"]), ids[best], scores[best]]]

    def unlike(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[list[np.ndarray]]:
        others, out = np.flatnonzero(labels != anchor["label"]), []
        for positive in anchor["positives"]:
            least, most = -(-least_percent * positive["score"] // 100), most_percent * positive["score"] // 100
            best = _first(others[(scores[others] >= least) & (scores[others] <= most)], scores, negatives)
            known = [np.full(len(best), x) for x in (anchor["vec_id"], positive["positive_id"], positive["score"])]
            out.append([*known, ids[best], scores[best]])
        return out

    found = _compared(vectors, anchors, like, "anchor_id long, positive_id long, score long", scale)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    chosen = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    anchors = anchors.join(chosen, anchors["vec_id"] == chosen["anchor_id"]).drop("anchor_id")
    found = _compared(vectors, anchors, unlike, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", scale)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
