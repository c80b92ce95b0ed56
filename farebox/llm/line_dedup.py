"""Removing lines that many documents share.

Every long line is counted by its hash.  The hashes that reach the limit are
split into shards; for each, a minimal perfect hash points into arrays with
a fingerprint, the number of documents and the document that keeps the line.
The arrays lie in the shared folder.  Documents look their lines up there,
so neither texts nor lines are joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm import perfect_hash
from farebox.llm.shared_files import new_folder, read_arrays, write_arrays
from farebox.llm.text_batches import WHITE_SPACE
from farebox.session import ensure_checkpoint_dir

#: About as many line hashes go into a shard.
SHARD_LINES = 1 << 20


def _keys(text: bytes, min_chars: int) -> tuple[list[int], bytes]:
    """Which lines are long enough to count, and their 128-bit hashes one after the other.

    A line's key is the line without white space at its ends and with A-Z in lower case.
    """
    at, found, digest = [], [], xxhash.xxh3_128_digest
    for i, line in enumerate(text.lower().split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip(WHITE_SPACE)
            if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars):
                at.append(i)
                found.append(digest(key))
    return at, b"".join(found)


def _line_counts(docs: DataFrame, min_chars: int) -> DataFrame:
    """In how many documents each long line is, and the largest id of these.

    Rows that share an id are one document; each row without an id is one.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, owners = [], []
            for k, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                found = _keys(text or b"", min_chars)[1]
                if found:
                    own = np.unique(np.frombuffer(found, "V16"))
                    hashes.append(own)
                    owners.append(np.full(len(own), k))
            pairs = np.concatenate(hashes).view(np.int64).reshape(-1, 2) if hashes else np.zeros((0, 2), np.int64)
            ids = batch.column(0).take(pa.array(np.concatenate(owners) if owners else [], pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()), ids], ["first", "second", "doc_id"])

    lines = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "first long, second long, doc_id long")
    return lines.groupBy("first", "second").agg(
        (F.count_distinct("doc_id") + F.count_if(F.col("doc_id").isNull())).alias("documents"), F.max("doc_id").alias("keeper")
    )


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> list[str]:
    """Write the lookup arrays for lines of ``min_chars`` code points found in ``min_docs`` documents.

    Returns the shards' files; shard k holds the lines whose hash leaves
    remainder k.  There is one name for about a million lines.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_folder(spark, "repeated-lines")
    lines = _line_counts(docs, min_chars).where(F.col("documents") >= min_docs).checkpoint()
    shards = max(1, -(-lines.count() // SHARD_LINES))

    def build(group: pa.Table) -> pa.Table:
        first, second = (group[c].to_numpy().view(np.uint64) for c in ("first", "second"))
        table = perfect_hash.build(first, second)
        order = np.argsort(perfect_hash.lookup(table, first, second))
        table |= {
            "fingerprints": second[order],
            "documents": group["documents"].to_numpy()[order],
            "keepers": group["keeper"].fill_null(np.iinfo(np.int64).min).to_numpy()[order],
        }
        return pa.table({"shard": group["shard"].slice(0, 1), "file": [write_arrays(folder, table)]})

    shard = F.pmod("first", F.lit(shards)).cast("int")
    built = lines.withColumn("shard", shard).groupBy("shard").applyInArrow(build, "shard int, file string").collect()
    files = {row["shard"]: row["file"] for row in built}
    return [files.get(k, "") for k in range(shards)]


def without_repeated_lines(doc_id: Column | str, text: Column | str, files: list[str], min_chars: int = 40) -> Column:
    """A struct of the text without its repeated lines, ``n_lines`` before and ``n_dropped``.

    A repeated line stays only in the document with the largest id that
    holds it.  NULL and empty texts are one empty line and stay empty.
    Rows without an id keep a repeated line only if no row that holds it has
    an id; rows that share an id are treated alike.
    """

    @arrow_udf("text string, n_lines long, n_dropped long")
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = [read_arrays(f) if f else None for f in files]
        for ids, texts in batches:
            own = ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
            lines = [_keys(t, min_chars) for t in raw]
            pairs = np.frombuffer(b"".join(k for _, k in lines), np.int64).reshape(-1, 2)
            counts = np.array([len(at) for at, _ in lines], np.int64)
            drop = _found_elsewhere(tables, pairs, np.repeat(own, counts))
            ends, n_lines, n_dropped = np.cumsum(counts), [], []
            for k, (at, _) in enumerate(lines):
                n_lines.append(raw[k].count(b"\n") + 1)
                gone = {at[j] for j in np.flatnonzero(drop[ends[k] - counts[k] : ends[k]])}
                n_dropped.append(len(gone))
                if gone:
                    raw[k] = b"\n".join(line for i, line in enumerate(raw[k].split(b"\n")) if i not in gone)
            kept = pa.array(raw, pa.binary()).cast(pa.string())
            yield pa.StructArray.from_arrays([kept, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    return clean(doc_id, text)


def _found_elsewhere(tables: list[dict | None], pairs: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which lines are repeated ones that another document keeps."""
    out, shard = np.zeros(len(pairs), bool), pairs[:, 0] % len(tables)
    for k in np.unique(shard):
        if tables[k] is None:
            continue
        here = np.flatnonzero(shard == k)
        first, second = (pairs[here, i].copy().view(np.uint64) for i in (0, 1))
        number = perfect_hash.lookup(tables[k], first, second)
        known = (number >= 0) & (tables[k]["fingerprints"][number] == second)
        out[here] = known & (tables[k]["keepers"][number] != own[here])
    return out


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents with shared lines removed from ``text``; ``n_lines`` and ``n_dropped`` are added (or replaced)."""
    files = repeated_lines(docs, min_chars, min_docs)
    found = without_repeated_lines("doc_id", "text", files, min_chars)
    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    marked = docs.select(*rest, found.alias("__cleaned"))
    return marked.withColumn("text", F.col("__cleaned.text")).withColumns({c: F.col(f"__cleaned.{c}") for c in ("n_lines", "n_dropped")}).drop("__cleaned")
