"""The classifier chain on invented texts; the rude words are placeholders."""

from __future__ import annotations

import random

from farebox.llm.toxicity import toxicity, train_toxicity

RUDE, THREAT = ["insultone", "insulttwo"], ["threatone", "threattwo"]


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(7)
    plain, rows = [f"w{int(rng.paretovariate(0.8))}" for _ in range(4000)], []
    for i in range(1500):
        words = rng.choices(plain, k=rng.randrange(5, 150))
        insult, threat = i % 5 == 0, i % 10 == 0
        for chosen in [rng.choice(RUDE)] * insult + [rng.choice(THREAT)] * threat:
            words.insert(rng.randrange(len(words)), chosen.upper() + "!")
        rows.append((i, " ".join(words), int(insult), int(threat)))
    odd = [(5000, None), (5001, ""), (5002, "w1 " * 100_000), (None, "w1")]
    docs = spark.createDataFrame([*((i, t) for i, t, *_ in rows), *odd], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, a, b) for i, _, a, b in rows[:1000]] + [(None, 1, 1), (2, None, 1)], "doc_id long, insult int, threat int")
    chain = train_toxicity(docs, labels, ["insult", "threat"])
    got = {r.doc_id: r.p for r in docs.select("doc_id", toxicity("text", chain, ["insult", "threat"]).alias("p")).collect()}
    assert len(got) == len(rows) + len(odd)
    wrong = sum((got[i].insult >= 0.5) != bool(a) or (got[i].threat >= 0.5) != bool(b) for i, _, a, b in rows[1000:])
    assert wrong <= 5
    assert got[5000] == got[5001] and max(got[5000]) < 0.5
    assert chain[1].earlier[0] > 0  # a threat is likelier in an insulting text


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    chain = train_toxicity(docs, spark.createDataFrame([], "doc_id long, x int"), ["x"])
    assert docs.select(toxicity("text", chain, ["x"]).alias("p")).first().p.x < 0.5
