"""Toxicity categories by a classifier chain.

Each category has a logistic model on the words of a text.  Models come in a
fixed order, and each also sees the probabilities that those before it give
(Read et al. 2011).  For training, these are out-of-fold predictions, so a
later model learns how far it can trust them on texts never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from farebox.llm.quality import labelled_sample
from farebox.llm.text_batches import LOWER_ALNUM, as_texts, hashes, slices, split_words

#: Words are hashed to this many bits.
FEATURE_BITS = 18
FOLDS = 3
#: A word counts if it stands in so many texts and its share differs between the classes by so many standard errors.
LEAST_TEXTS, LEAST_Z = 5, 6.0
_LIMIT = 12.0


@dataclass
class Grams:
    """Distinct hashed words of texts, text after text, and where those of each text begin."""

    words: np.ndarray
    starts: np.ndarray

    def of(self, texts: np.ndarray) -> Grams:
        sizes = np.diff(self.starts)
        return Grams(self.words[np.repeat(texts, sizes)], np.concatenate([[0], np.cumsum(sizes[texts])]))


def word_indicators(column: pa.Array) -> Grams:
    parts = [_word_indicators(part) for part in slices(column)]
    sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(p.starts) for p in parts)])
    return Grams(np.concatenate([np.zeros(0, np.int64), *(p.words for p in parts)]), np.concatenate([[0], np.cumsum(sizes)]))


def _word_indicators(column: pa.Array) -> Grams:
    words = split_words(as_texts(column), LOWER_ALNUM)
    hashed = hashes(words.vocabulary) >> np.uint64(64 - FEATURE_BITS)
    keys = np.unique((words.text_of_word().astype(np.uint64) << np.uint64(FEATURE_BITS)) | hashed[words.codes])
    starts = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return Grams((keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), starts)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -_LIMIT, _LIMIT)))


@dataclass
class Link:
    """A logistic model: a weight per word, one per earlier category, and a bias."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(self, grams: Grams, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(_sums(self.words[grams.words], grams.starts) + earlier @ self.earlier + self.bias)


def _telling_words(grams: Grams, target: np.ndarray) -> np.ndarray:
    """Words whose share of texts differs between the classes by LEAST_Z standard errors."""
    each = np.repeat(target, np.diff(grams.starts))
    positive, all_ = (np.bincount(w, minlength=1 << FEATURE_BITS) for w in (grams.words[each], grams.words))
    n, n1 = len(target), target.sum()
    share = all_ / n
    error = np.sqrt(share * (1 - share) * (1 / n1 + 1 / (n - n1)))
    apart = np.abs(positive / n1 - (all_ - positive) / (n - n1))
    return np.flatnonzero((all_ >= LEAST_TEXTS) & (apart > LEAST_Z * error))


def _fit(grams: Grams, earlier: np.ndarray, target: np.ndarray, ridge: float = 1.0) -> Link:
    """Logistic regression by Newton steps on the words that tell the classes apart."""
    n, positive = len(target), int(target.sum())
    if not 0 < positive < n:
        share = (positive + 0.1) / (n + 1)
        return Link(np.zeros(1 << FEATURE_BITS), np.zeros(earlier.shape[1]), float(np.log(share / (1 - share))))
    words = _telling_words(grams, target)
    column = np.full(1 << FEATURE_BITS, -1)
    column[words] = np.arange(len(words))
    place = column[grams.words]
    x = np.zeros((n, len(words) + earlier.shape[1] + 1))
    x[np.repeat(np.arange(n), np.diff(grams.starts))[place >= 0], place[place >= 0]] = 1
    x[:, len(words) : -1], x[:, -1] = earlier, 1
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    weights = np.zeros(1 << FEATURE_BITS)
    weights[words] = w[: len(words)]
    return Link(weights, w[len(words) : -1], float(w[-1]))


def fit_chain(texts: pa.Array, targets: np.ndarray) -> list[Link]:
    """A model per column of ``targets`` (texts by categories, 0 or 1), in this order.

    A category with texts of one kind only gets its share as probability.
    """
    grams, folds = word_indicators(texts), np.arange(len(texts)) % FOLDS
    earlier, chain = np.zeros((len(texts), 0)), []
    for target in targets.astype(bool).T:
        chain.append(_fit(grams, earlier, target))
        unseen = np.zeros(len(texts))
        for fold in range(FOLDS):
            own = folds == fold
            unseen[own] = _fit(grams.of(~own), earlier[~own], target[~own]).probabilities(grams.of(own), earlier[own])
        earlier = np.column_stack([earlier, unseen])
    return chain


def chain_probabilities(chain: list[Link], texts: pa.Array) -> np.ndarray:
    grams = word_indicators(texts)
    earlier = np.zeros((len(texts), 0))
    for link in chain:
        earlier = np.column_stack([earlier, link.probabilities(grams, earlier)])
    return earlier


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], most: int = 8_000) -> list[Link]:
    """Fit on a sample of at most ``most`` documents whose ``categories`` are all labelled 0 or 1."""
    sample = labelled_sample(docs, labels, categories, most)
    targets = np.column_stack([sample[c].to_numpy() > 0 for c in categories])
    return fit_chain(pa.array(sample["text"].to_pylist(), pa.string()), targets)


def toxicity(text: Column | str, chain: list[Link], categories: list[str]) -> Column:
    """A struct with the probability of each category; NULL and empty texts are judged as texts without words."""

    @arrow_udf(", ".join(f"`{c}` double" for c in categories))
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.concatenate([np.zeros((0, len(chain))), *(chain_probabilities(chain, part) for part in slices(batch))])
            yield pa.StructArray.from_arrays([pa.array(found[:, i].copy()) for i in range(len(chain))], categories)

    return judge(text)
