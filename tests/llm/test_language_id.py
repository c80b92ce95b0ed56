"""Languages of invented texts from text, markup and hosts."""

from __future__ import annotations

import random

from farebox.llm.language_id import identify_languages


def test_text_decides_and_pages_help_where_it_says_little(spark):
    rng = random.Random(5)
    letters = {"aa": "abcde", "bb": "defgh", "cc": "hijkl"}
    docs, pages = [], []
    for i in range(600):
        lang = [*letters][i % 3]
        text = " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))
        docs.append((i, text, lang if i < 400 else None, "s1"))
        pages.append((i, lang, f"www.{lang}.example"))
    docs += [(700, "", None, None), (701, None, None, "s1"), (702, None, None, None), (703, "12", None, None), (703, "12", None, None)]
    pages += [(700, "bb", "www.bb.example"), (702, None, "www.cc.example"), (None, "aa", "x"), (5, "", ""), (5, None, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").repartition(4)
    pages = spark.createDataFrame(pages, "doc_id long, declared string, host string")
    got = identify_languages(docs, pages).collect()
    assert len(got) == 605 and all(0 < r.probability <= 1 for r in got)
    found = {r.doc_id: r.language for r in got}
    assert all(found[i] == [*letters][i % 3] for i in range(600))
    assert (found[700], found[702]) == ("bb", "cc")
    unknown = identify_languages(docs.withColumn("lang", docs["lang"].substr(0, 0)), pages)
    assert {r.language for r in unknown.collect()} == {None}
    assert identify_languages(docs.limit(0), pages).count() == 0


def test_a_text_is_judged_by_itself():
    import numpy as np
    import pyarrow as pa

    from farebox.llm.language_id import NO_TRIGRAM, _trigrams
    from farebox.llm.text_batches import as_texts

    texts = ["abcd", "", "x", "abc", "zz", "abcd"]
    together = _trigrams(as_texts(pa.array(texts)))
    alone = np.concatenate([_trigrams(as_texts(pa.array([t]))) for t in texts])
    assert (together == alone).all() and np.count_nonzero(alone != NO_TRIGRAM) == 5
