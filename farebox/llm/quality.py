"""Quality classifier: a support vector machine on Naive Bayes features.

Following Wang and Manning (2012), a text is a set of n-gram indicators,
each scaled by the log ratio of its frequency in the two classes, and a
linear model with hinge loss is fitted on them by dual coordinate descent
(Hsieh et al. 2008).

The n-grams run over word shapes, not words, so that they hold in any
language: a shape keeps the kinds of characters of a word in order ("Aa."
for a capitalised word that ends a sentence) and how far back the same word
stood in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.text_batches import AS_IS, as_texts, hashes, mixed, slices, split_words

#: N-grams are hashed to this many bits.
FEATURE_BITS = 18
#: Longest n-gram of word shapes.
LONGEST = 3


def _shape_table() -> np.ndarray:
    kinds = np.arange(256, dtype=np.uint8)
    kinds[128:] = ord("a")
    for b in range(128):
        c = chr(b)
        kinds[b] = ord("A") if c.isupper() else ord("a") if c.islower() else ord("0") if c.isdigit() else b
    return kinds


def _shapes(words: pa.Array) -> np.ndarray:
    """A hash of each word's kinds of characters, runs of one kind counted once."""
    texts = as_texts(words)
    if not len(texts.data):
        return np.zeros(len(words), np.uint64)
    kinds = _shape_table()[texts.data]
    first = np.ones(len(kinds), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=first[1:])
    first[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    ends = np.concatenate([[0], np.cumsum(first)])[texts.offsets]
    shapes = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(kinds[first])).dictionary_encode()
    return hashes(shapes.dictionary)[shapes.indices.to_numpy(zero_copy_only=False)]


def _steps_back(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word how far back it last stood in its text, as a power of two; 63 if nowhere."""
    order = np.argsort((text.astype(np.int64) << 32) | codes, kind="stable")
    same = (codes[order][1:] == codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    back = np.full(len(codes), 63, np.uint64)
    back[order[1:][same]] = np.log2((order[1:] - order[:-1])[same]).astype(np.uint64)
    return back


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, text after text, and where each text's begin."""
    found = [_features(part) for part in slices(column)]
    sizes = [np.diff(starts) for _, starts in found]
    grams = np.concatenate([np.zeros(0, np.int32), *(grams for grams, _ in found)])
    return grams, np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(as_texts(column), AS_IS)
    text = words.text_of_word()
    if not len(text):
        return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
    token = mixed(_shapes(words.vocabulary)[words.codes] ^ (_steps_back(words.codes, text) << np.uint64(40)))
    grams, owners, gram = [], [], token
    for n in range(1, LONGEST + 1):
        if n > 1:
            gram = mixed(gram[:-1] * np.uint64(31) + token[n - 1 :], n)
        whole = text[: len(gram)] == text[n - 1 :]
        grams.append(gram[whole] >> np.uint64(64 - FEATURE_BITS))
        owners.append(text[: len(gram)][whole])
    keys = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(FEATURE_BITS)) | np.concatenate(grams))
    starts = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), starts


@dataclass
class QualityModel:
    """Weights per n-gram, and the slope and offset that turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[grams], dtype=np.float64)])
        size = np.sqrt(np.maximum(np.diff(starts), 1))
        return (sums[starts[1:]] - sums[starts[:-1]]) / size + self.bias

    def probabilities(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(grams, starts) + self.offset, -500, 500)))


def _log_ratios(grams: np.ndarray, starts: np.ndarray, good: np.ndarray) -> np.ndarray:
    each = np.repeat(good, np.diff(starts))
    p = 1 + np.bincount(grams[each], minlength=1 << FEATURE_BITS)
    q = 1 + np.bincount(grams[~each], minlength=1 << FEATURE_BITS)
    return np.log(p / p.sum()) - np.log(q / q.sum())


def _hinge_fit(grams, starts, good, scale, cost: float, passes: int, seed: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent on the squared hinge loss; texts are scaled by the root of their n-gram count."""
    rows = [(i, grams[a:b], scale[grams[a:b]] / np.sqrt(max(b - a, 1))) for i, (a, b) in enumerate(zip(starts[:-1], starts[1:]))]
    sign, alpha = np.where(good, 1.0, -1.0), np.zeros(len(rows))
    share = np.where(good, good.mean(), 1 - good.mean())
    slack = share / cost  # both classes weigh the same in all
    norm = [float(x @ x) + 1 for _, _, x in rows]
    w, bias, order = np.zeros(len(scale)), 0.0, np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            i, ids, x = rows[k]
            gradient = sign[i] * (w[ids] @ x + bias) - 1 + slack[i] * alpha[i]
            new = max(alpha[i] - gradient / (norm[i] + slack[i]), 0.0)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                w[ids] += step * x
                bias += step
                alpha[i] = new
    return w * scale, bias


def _logistic_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best (Platt scaling, by Newton steps)."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    at, line = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ at, -30, 30)))
        step = np.linalg.solve((at * (p * (1 - p))) @ at.T + 1e-3 * np.eye(2), at @ (target - p) - 1e-3 * line)
        line = line + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def fit_quality(texts: pa.Array, good: np.ndarray, cost: float = 1.0, passes: int = 8, seed: int = 0) -> QualityModel:
    """Fit on texts held in memory; ``good`` marks those of the wanted class.

    A fifth of the texts only calibrates the probabilities.  With labels of
    one class alone, or none, every text gets the same probability.
    """
    good = np.asarray(good, bool)
    grams, starts = features(texts)
    calibrate = np.arange(len(good)) % 5 == 4
    if min(good[~calibrate].sum(), (~good[~calibrate]).sum()) == 0:
        known = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0, 0.0, float(np.log(known / (1 - known))))
    each = np.repeat(~calibrate, np.diff(starts))
    own, own_starts = grams[each], np.concatenate([[0], np.cumsum(np.diff(starts)[~calibrate])])
    scale = _log_ratios(own, own_starts, good[~calibrate])
    weights, bias = _hinge_fit(own, own_starts, good[~calibrate], scale, cost, passes, seed)
    model = QualityModel(weights.astype(np.float32), bias, 1.0, 0.0)
    if calibrate.any():
        model.slope, model.offset = _logistic_line(model.margins(grams, starts)[calibrate], good[calibrate])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], most: int) -> pa.Table:
    """Texts and labels of at most ``most`` labelled documents, taken in the order of a hash of their id.

    The labels are cut to the sample first, so the documents are only
    filtered by a broadcast list of bounded length and never shuffled.
    Rows without an id or one of the labels don't count; of repeated ids the
    highest label counts.
    """
    numbers = [F.col(c).cast("double").alias(c) for c in columns]
    ids = (
        labels.select(F.col("doc_id").alias("sampled_id"), *numbers)
        .where(" AND ".join(f"`{c}` IS NOT NULL AND NOT isnan(`{c}`)" for c in columns) + " AND sampled_id IS NOT NULL")
        .groupBy("sampled_id")
        .agg(*(F.max(c).alias(c) for c in columns))
        .orderBy(F.xxhash64("sampled_id"), "sampled_id")
        .limit(most)
    )
    texts = docs.select("doc_id", "text")
    found = texts.join(F.broadcast(ids), texts["doc_id"] == ids["sampled_id"])
    return found.select("doc_id", "text", *(ids[c] for c in columns)).toArrow().sort_by("doc_id")


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 8_000, **settings) -> QualityModel:
    """Fit on a sample of at most ``most`` labelled documents (``labels``: doc_id, quality 1 for wanted texts)."""
    sample = labelled_sample(docs, labels, ["quality"], most)
    return fit_quality(pa.array(sample["text"].to_pylist(), pa.string()), sample["quality"].to_numpy() > 0, **settings)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability that a text is of the wanted class; NULL and empty texts get that of a text without n-grams."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [model.probabilities(*features(part)) for part in slices(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)
