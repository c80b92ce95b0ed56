"""The compressed bigram model against plain counts, on invented texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from farebox.llm import language_model
from farebox.llm.language_model import text_log_probability, train_language_model


def plain_scores(train: list[str | None], texts: list[str | None], m: float):
    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    words, pairs = Counter(), Counter()
    for text in train:
        own = tokens(text)
        words.update(own)
        pairs.update(zip([None, *own], own))
    n, kinds, out = sum(words.values()), len(words), []
    for text in texts:
        own, score, base = tokens(text), 0.0, 0.0
        for v, w in zip([None, *own], own):
            p = (words[w] + 1) / (n + kinds + 1)
            base += math.log10(p)
            score += math.log10((pairs[v, w] + m * p) / (words[v] + m))
        out.append((len(own), sum(words[w] > 0 for w in own), base, score))
    return n, out


@pytest.mark.parametrize("shard_tokens", [1 << 25, 3000])
def test_same_probabilities_as_plain_counts(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    rng = random.Random(6)
    pool = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["É", "é", "The", "the"]
    train = [rng.choice([" ", "\n", "\t "]).join(rng.choices(pool, k=rng.randrange(60))) for _ in range(800)] + [None, "", "the " * 50_000]
    texts = [*train[::5], None, "", "never seen words", *(" ".join(rng.choices(pool, k=40)) for _ in range(50))]
    docs = spark.createDataFrame([(t, 1) for t in train], "text string, score int").repartition(5)
    model = train_language_model(docs, weight=10.0)
    n, want = plain_scores(train, texts, 10.0)
    assert model.vocabulary.tokens == n
    rows = spark.createDataFrame([*enumerate(texts)], "i int, text string").repartition(3)
    got = {r.i: r.found for r in rows.select("i", text_log_probability("text", model).alias("found")).collect()}
    for i, (size, known, base, score) in enumerate(want):
        assert (got[i].n_tokens, got[i].n_known) == (size, known)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert abs(got[i].score - score) <= size * 2e-4


def test_model_of_no_text(spark):
    empty = spark.createDataFrame([], "text string")
    model = train_language_model(empty)
    got = spark.createDataFrame([("a b",)], "text string").select(text_log_probability("text", model).alias("found")).first().found
    assert (got.n_tokens, got.n_known, got.base_score, got.score) == (3, 0, 0.0, 0.0)
    assert empty.select(text_log_probability("text", model)).count() == 0
