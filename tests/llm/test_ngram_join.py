"""Groups of similar documents against a comparison of all pairs, on invented texts."""

from __future__ import annotations

import random
import re

import pytest

from farebox.llm import ngram_join


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(sets: dict[int, set], percent: int) -> dict[int, int]:
    left, out = sorted(sets), {}
    while left:
        first = left.pop(0)
        queue, group = [first], [first]
        while queue:
            own = sets[queue.pop()]
            near = [i for i in left if own and 100 * len(own & sets[i]) >= percent * len(own | sets[i])]
            left = [i for i in left if i not in near]
            queue += near
            group += near
        out |= dict.fromkeys(group, first)
    return out


def invented_texts() -> list[str | None]:
    rng, out = random.Random(8), []
    common = [[f"c{rng.randrange(90)}" for _ in range(40)] for _ in range(6)]
    for _ in range(45):
        text = [f"w{rng.randrange(500)}" for _ in range(rng.choice([2, 5, 6, 12, 40, 150]))]
        if rng.random() < 0.5:
            text += rng.choice(common)
        for _ in range(rng.choice([1, 1, 2, 5, 25])):
            copy = text[:]
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(500)}"
            out.append(" ".join(copy))
    return [*out, None, "", " \n", "ONE", "one", "One two", "one\ttwo", "é É", "many " * 30_000, "many " * 9]


@pytest.mark.parametrize(("percent", "limits"), [(80, {}), (80, {"GROUP_NGRAMS": 300, "BROADCAST_ROWS": 0}), (60, {"BUCKETS": 1 << 14})])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, percent, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ngram_join, name, value)
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(invented_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, 5, percent).collect()}
    sets = {i: shingles(t, 5) for i, t, _ in rows}
    want = plain_components(sets, percent)
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_filters_lose_no_link(spark, monkeypatch):
    led = ngram_join._leaders  # without leaders, all links are found through single pairs
    monkeypatch.setattr(ngram_join, "_leaders", lambda shared, percent: led(shared, percent).where("false"))
    rows = [(i, t) for i, t in enumerate(invented_texts())]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.component_id for r in got.collect()} == plain_components({i: shingles(t, 5) for i, t in rows}, 80)


def test_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f g h"
    rows = [(4, text), (4, text), (4, "other words stand here now"), (9, text), (None, text), (None, "no such text at all"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, ngram_join.similar_documents(docs).collect()), key=str)
    assert got == sorted([(4, 4, 4), (4, 4, 4), (4, 1, 4), (9, 4, 4), (None, 4, 4), (None, 1, None), (None, 0, None), (2, 0, 2)], key=str)
    assert ngram_join.similar_documents(docs.limit(0)).collect() == []
