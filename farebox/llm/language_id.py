"""Language of a document from several pieces of evidence.

By Bayes' rule the probabilities of a language given the text, the language
that the page's markup declares, and its host with the ending of its address
are multiplied.  All of them are counted over the whole corpus by grouped
aggregation:

- the text's likelihood comes from the byte trigrams of texts of known
  language;
- the others come from how often a declared language or a host goes with the
  language that the text alone suggests;
- a host's shares are drawn towards those of its site, these towards those
  of its address ending, and these towards the shares of all documents, the
  more so the fewer documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.text_batches import LOWER, Texts, as_texts, slices
from farebox.session import ensure_checkpoint_dir

#: Trigrams are hashed to this many bits.
TRIGRAM_BITS = 16
NO_TRIGRAM = 1 << TRIGRAM_BITS
#: Trigrams of one text depend on each other: this many count as one independent observation.
TRIGRAMS_PER_OBSERVATION = 8
#: A level of the host hierarchy weighs as much as so many documents of the level below.
PRIOR_DOCUMENTS = 10.0


def _trigrams(texts: Texts) -> np.ndarray:
    """The hashed trigram that begins at each byte; NO_TRIGRAM at the last two bytes of a text."""
    data = np.append(LOWER[texts.data], np.array([32, 32], np.uint8)).astype(np.uint32)
    gram = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    gram = (gram * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)
    for back in (1, 2):
        gram[np.maximum(texts.offsets[1:] - back, texts.offsets[:-1])[np.diff(texts.offsets) > 0]] = NO_TRIGRAM
    return gram


def trigram_likelihoods(docs: DataFrame, most_languages: int = 500) -> tuple[list[str], np.ndarray]:
    """The languages in column ``lang`` and, for each, the logarithm of every trigram's share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.column(1).filter(pa.array(langs.indices.to_numpy(zero_copy_only=False) == k))
                for part in slices(own):
                    found = np.bincount(_trigrams(as_texts(part)), minlength=NO_TRIGRAM + 1)[:NO_TRIGRAM]
                    totals[lang] = totals.get(lang, 0) + found
        yield pa.RecordBatch.from_arrays([pa.array([*totals], pa.string()), pa.array([t.astype("<i8").tobytes() for t in totals.values()], pa.binary())], ["lang", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, "<i8") for c in group["counts"].to_pylist())
        return pa.table({"lang": group["lang"].slice(0, 1), "counts": [total.tobytes()]})

    known = docs.where("lang IS NOT NULL AND lang <> ''").select("lang", "text")
    if known.select("lang").distinct().limit(most_languages + 1).count() > most_languages:
        raise ValueError(f"lang holds more than {most_languages} languages")
    rows = known.mapInArrow(count, "lang string, counts binary").groupBy("lang").applyInArrow(add, "lang string, counts binary").collect()
    rows.sort()
    counts = np.array([np.frombuffer(r["counts"], "<i8") for r in rows]).reshape(len(rows), 1 << TRIGRAM_BITS) + 0.5
    return [r["lang"] for r in rows], np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(text: Column | str, likelihoods: np.ndarray) -> Column:
    """Per language the logarithm of the text's likelihood; zeros for NULL and empty texts."""
    shifted = likelihoods - likelihoods.mean(axis=0) if len(likelihoods) else likelihoods
    shifted = np.pad(shifted, ((0, 0), (0, 1)))  # NO_TRIGRAM says nothing

    @arrow_udf("array<double>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.zeros((0, len(shifted)))]
            for part in slices(batch):
                texts = as_texts(part)
                grams = _trigrams(texts)
                sums = [np.concatenate([[0.0], np.cumsum(own[grams])])[texts.offsets] for own in shifted]
                parts.append(np.stack([np.diff(s) for s in sums], axis=1) if sums else np.zeros((len(part), 0)))
            found = np.concatenate(parts) / TRIGRAMS_PER_OBSERVATION
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * len(shifted), pa.int32()), pa.array(found.ravel()))

    return weigh(text)


def _counts(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Per value of ``keys`` how many rows the text alone gives to each language."""
    each = [F.count(F.when(F.col("likeliest") == i, 1)).cast("double") for i in range(n)]
    return rows.groupBy(*keys).agg(F.array(*each).alias("n"))


def _drawn(own: Column, above: Column) -> Column:
    """Shares of ``own`` counts after adding PRIOR_DOCUMENTS in the shares ``above``."""
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x) + PRIOR_DOCUMENTS
    return F.zip_with(own, above, lambda x, p: (x + PRIOR_DOCUMENTS * p) / total)


def _host_priors(rows: DataFrame, overall: Column, n: int) -> DataFrame:
    """Shares of the languages per host, each level drawn towards the one above."""
    endings = _counts(rows, ["ending"], n).select("ending", _drawn(F.col("n"), overall).alias("above"))
    sites = _counts(rows, ["ending", "site"], n).join(endings, "ending").select("site", _drawn(F.col("n"), F.col("above")).alias("above"))
    hosts = _counts(rows, ["site", "host"], n).join(sites, "site")
    return hosts.select("host", _drawn(F.col("n"), F.col("above")).alias("host_prior"))


def _given_language(rows: DataFrame, column: str, totals: list[float]) -> DataFrame:
    """How likely each language's documents carry a value of ``column``."""
    found = _counts(rows.where(F.col(column).isNotNull()), [column], len(totals))
    sizes = F.array(*(F.lit(t + PRIOR_DOCUMENTS) for t in totals))
    return found.select(column, F.zip_with("n", sizes, lambda x, t: (x + 0.5) / t).alias(f"{column}_likelihood"))


def identify_languages(docs: DataFrame, pages: DataFrame, most_languages: int = 500) -> DataFrame:
    """doc_id, language, probability and text_language (what the text alone suggests) of every document.

    ``docs``: doc_id, text, lang (known languages, NULL if unknown) and
    source.  ``pages``: doc_id, declared and host of the web page a document
    was taken from; of several pages the first in order counts.  A document
    without a page has its source as host.  Missing evidence is left out.
    Without any known language the language is NULL.  More than
    ``most_languages`` are taken for a mistake in ``lang`` and raise ValueError.  Ties go to the first
    language in alphabetical order.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    languages, likelihoods = trigram_likelihoods(docs, most_languages)
    if not languages:
        return docs.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_language"))
    names, n = F.array(*map(F.lit, languages)), len(languages)
    page = pages.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(F.struct("host", "declared")).alias("page"))
    texts = docs.select("doc_id", "source", text_evidence("text", likelihoods).alias("evidence"))
    host = F.lower(F.coalesce(F.nullif("page.host", F.lit("")), F.col("source"), F.lit("")))
    rows = (
        texts.join(page, "doc_id", "left")
        .withColumn("likeliest", F.array_position("evidence", F.array_max("evidence")) - 1)
        .withColumns({"host": host, "declared": F.lower(F.nullif("page.declared", F.lit("")))})
        .withColumns({"ending": F.substring_index("host", ".", -1), "site": F.substring_index("host", ".", -2)})
        .drop("page", "source")
        .checkpoint()
    )
    totals = _counts(rows, [], n).first()["n"]
    overall = F.array(*(F.lit((t + 1) / (sum(totals) + n)) for t in totals))
    fused = rows.join(_host_priors(rows, overall, n), "host", "left").join(_given_language(rows, "declared", totals), "declared", "left")
    score = F.col("evidence")
    for part in ("host_prior", "declared_likelihood"):
        known = F.coalesce(F.col(part), F.array_repeat(F.lit(1.0), n))
        score = F.zip_with(score, known, lambda a, p: a + F.log(p))
    fused = fused.withColumn("score", score).withColumn("best", F.array_max("score"))
    spread = F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    return fused.select(
        "doc_id",
        F.element_at(names, F.array_position("score", F.col("best")).cast("int")).alias("language"),
        (1 / spread).alias("probability"),
        F.element_at(names, (F.col("likeliest") + 1).cast("int")).alias("text_language"),
    )
