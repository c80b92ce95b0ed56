"""Each operator applied to the tables of a folder (documents, labels, embeddings, ...) as Parquet.

Scores and fingerprints are returned per document; long outputs such as
texts and token ids are reduced to counts and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontamination, language_id, language_model, line_dedup, neighbours, ngram_join, packing, quality, simhash_dedup, token_files, toxicity
from farebox.llm.shared_files import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id, folds: int):
    """The id's fold: the CRC-32 of its decimal digits, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, learned from the labels of four folds of five."""
    docs, held_out = _table(spark, folder, "documents"), _fold("doc_id", 5) == 0
    model = quality.train_quality(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document over shingles of four words, and its group at four or fewer differing bits."""
    groups = simhash_dedup.near_duplicate_groups(_table(spark, folder, "documents"), words_per_shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to boilerplate removal, and a digest of what stays."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read these back: position, length and checksum of each document's ids."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), new_folder(spark, "token-files"), tokenizer_file())
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a passage like a benchmark item, with the item and the place."""
    found = decontamination.benchmark_matches("text", _table(spark, folder, "benchmark"))
    leaks = _table(spark, folder, "documents").select("doc_id", F.explode(found).alias("match"))
    return leaks.select("doc_id", "match.*")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document under a bigram model trained on six folds of seven."""
    docs, held_out = _table(spark, folder, "documents"), _fold("doc_id", 7) == 2
    model = language_model.train_language_model(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), language_model.text_log_probability("text", model).alias("found"))
    tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", "held_out", "found.n_tokens", "found.n_known", tokens, "found.base_score", "found.score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents judged toxic, with the probability of each category.

    The chain first tells toxic prose and toxic junk apart and then decides
    whether a document is toxic at all.
    """
    docs, categories = _table(spark, folder, "documents"), ["toxic_prose", "toxic_junk", "toxic"]
    known = _table(spark, folder, "labels").select(
        "doc_id", "toxic",
        (F.col("toxic") * F.col("quality")).alias("toxic_prose"),
        (F.col("toxic") * (1 - F.col("quality"))).alias("toxic_junk"),
    )
    chain = toxicity.train_toxicity(docs, known, categories)
    judged = docs.select("doc_id", toxicity.toxicity("text", chain, categories).alias("p"))
    return judged.where("p.toxic >= 0.5").select("doc_id", F.lit(True).alias("is_toxic"), *(F.col(f"p.{c}").alias(f"p_{c}") for c in categories))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from its text, its source and the web page it was taken from, if there is one."""
    pages = _table(spark, folder, "pages").select(
        F.regexp_extract("url", r"/(\d+)(?:[./?#]|$)", 1).try_cast("long").alias("doc_id"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1).alias("declared"),
        F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1).alias("host"),
    )
    return language_id.identify_languages(_table(spark, folder, "documents"), pages)
