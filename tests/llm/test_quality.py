"""The quality classifier on invented texts: clean sentences against symbols, lists and repetition."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from farebox.llm import quality


def sentences(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefgéö", k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 120))]
    if good:
        return " ".join(w if i % 9 else w.capitalize() for i, w in enumerate(words)) + "."
    return rng.choice([" ".join(w + "%%" for w in words), " | ".join(words), " ".join(words[:1] * len(words)), " ".join(words).upper() + "!!"])


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentences(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(1200)]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:800]] + [(None, 1), (3, None), (5, 1)], "doc_id long, quality int")
    odd = [(5000, None), (5001, ""), (5002, "\n"), (5003, "word " * 100_000), (None, "no id")]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + odd, "doc_id long, text string").repartition(4)
    model = quality.train_quality(docs, labels)
    got = docs.select("doc_id", quality.quality_score("text", model).alias("score")).toPandas().set_index("doc_id")["score"]
    assert len(got) == len(rows) + len(odd) and got.between(0, 1).all()
    right = [(got[i] >= 0.5) == bool(y) for i, _, y in rows[800:]]
    assert np.mean(right) > 0.97
    assert got[5000] == got[5001] == got[5002]


def test_labels_of_one_class_or_none_give_one_probability():
    texts = pa.array(["a b", "c", None])
    for good in ([True] * 3, [False] * 3):
        p = quality.fit_quality(texts, np.array(good)).probabilities(*quality.features(texts))
        assert len(set(p)) == 1 and (p[0] > 0.5) == good[0]
    none = quality.fit_quality(pa.array([], pa.string()), np.zeros(0, bool))
    assert none.probabilities(*quality.features(texts))[0] == 0.5
