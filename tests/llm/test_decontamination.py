"""Benchmark passages in invented documents, against a comparison of every window with every item."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from farebox.llm import decontamination
from farebox.llm.decontamination import benchmark_matches


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def plain_matches(text: str, items: dict[int, str]) -> dict[int, float]:
    words, out = text.lower().replace(".", " ").split(), {}
    for i, item in items.items():
        wanted = item.lower().split()
        want = shingles(wanted)
        for at in range(max(1, len(words) - len(wanted) + 1)):
            have = shingles(words[at : at + len(wanted)])
            least = sum((have & want).values())
            if want and least >= 0.8 * sum((have | want).values()):
                out[i] = max(out.get(i, 0), least / sum((have | want).values()))
    return out


@pytest.mark.parametrize("items_together", [200_000, 15])
def test_equals_comparing_all_windows(spark, monkeypatch, items_together):
    monkeypatch.setattr(decontamination, "MOST_ITEMS", items_together)
    monkeypatch.setattr(decontamination, "PAIRS_TOGETHER", items_together)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    items = {i: " ".join(rng.choices(words, k=rng.randrange(5, 60))) for i in range(40)} | {90: "too short", 91: ""}
    rows = []
    for i in range(250):
        text = rng.choices(words, k=rng.randrange(0, 80))
        if i % 2:  # a passage, whole or with a few words changed, cut or put in
            passage = items[rng.randrange(40)].split()
            for _ in range(rng.randrange(3)):
                at = rng.choice([0, 1, len(passage) - 1, rng.randrange(len(passage))])
                passage[at : at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
                passage = passage or ["w1"]
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
        rows.append((i, " ".join(text).title().replace(" W1 ", ". W1 "), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, items[3] + " w1" * 100_000, "x"), (902, items[3], "x")]
    benchmark = spark.createDataFrame([*items.items(), (92, None), (None, "w1 w2 w3 w4 w5 w6")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string").repartition(4)
    got = docs.select("doc_id", "item_id", benchmark_matches("text", benchmark).alias("found")).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: {m.item_id: round(m.similarity, 9) for m in r.found} for r in got}
    want = {i: {k: round(v, 9) for k, v in plain_matches(t, items).items()} for i, t, _ in rows[:250]}
    assert {i: found[i] for i in want} == want and sum(map(bool, want.values())) > 80
    assert found[900] == found[901] == {} and 3 in found[902]
    none = docs.select(benchmark_matches("text", benchmark.limit(0)).alias("found"))
    assert none.where("size(found) > 0").count() == 0
