"""Token ids, record files and packed sequences against the tokenizer called text by text; texts are invented."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from farebox.llm import packing, token_files
from farebox.llm.shared_files import new_folder
from farebox.llm.token_ids import BatchTokenizer


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    parts = [*"aZ é×÷ñ'  \n\t\r.!,-12 　\u0085—“日 😀\x1c\x00", "'s", " '", " the", "<|endoftext|>", "don't"]
    rows = ["".join(rng.choices(parts, k=rng.choice([0, 1, 5, 40, 3000]))) for _ in range(600)]
    return [None, "", "word " * 30_000, *rows]


def test_same_ids_as_text_by_text(path, plain, texts):
    import pyarrow as pa

    ids, starts = BatchTokenizer(path).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [plain(t) for t in texts]


def test_names_of_special_tokens_can_be_text(path):
    import pyarrow as pa
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    text = "a <|endoftext|> b<|endoftext|>"
    assert BatchTokenizer(path).encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer.encode_special_tokens = True
    assert BatchTokenizer(path, names_are_text=True).encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_missing_and_repeated_ids(spark, path):
    docs = spark.createDataFrame([(None, "a b"), (-1, "c"), (3, "d"), (3, "d"), (None, None)], "doc_id long, text string")
    files = token_files.write_token_files(docs, new_folder(spark, "test-token-files"), path)
    assert [r.doc_id for r in token_files.read_token_files(spark, files).orderBy("start").collect()] == [None, None, -1, 3, 3]


def test_short_texts_fill_their_windows(spark, path):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'a few short words that make ten tokens' AS text").coalesce(1)
    pieces = packing.pack_documents(docs, path).drop("ids").toPandas()
    assert pieces.length.groupby(pieces.doc_id).sum().nunique() == 1
    assert pieces.length.sum() / (2048 * pieces.sequence_id.nunique()) > 0.99


def test_files_read_back_in_order(spark, path, plain, texts):
    rows = [(i * 17 % 4001, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    files = token_files.write_token_files(docs, new_folder(spark, "test-token-files"), path)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, files).collect()}
    start = 0
    for i, text in sorted(rows):
        want = plain(text) + [2]
        assert (got[i].start, got[i].n_tokens, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    empty = token_files.write_token_files(docs.limit(0), new_folder(spark, "test-token-files"), path)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_damaged_records_are_refused():
    record = token_files.framed(b"12345678")
    assert token_files.unframed(record, 0) == b"12345678"
    for at in range(len(record)):
        damaged = record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :]
        with pytest.raises(ValueError):
            token_files.unframed(damaged, 0)


def test_every_token_lies_in_one_piece_and_windows_are_full(spark, path, plain, texts):
    rows = [*enumerate(texts), (7, "same id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs, path).toPandas()
    for i, text in rows[20:60]:
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert sum((np.frombuffer(x, "<u4").tolist() for x in own.ids), []) == plain(text) + [1]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == own.length.sum()).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 2048
    assert pieces.length.sum() == sum(len(plain(t)) + 1 for _, t in rows)
    assert pieces.length.sum() / (2048 * pieces.sequence_id.nunique()) > 0.98
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_differencing_is_nearly_equal():
    sizes = np.random.default_rng(1).integers(1, 1000, 500)
    sums = np.bincount(packing.differencing(sizes, 20), sizes)
    assert len(sums) == 20 and sums.max() - sums.min() <= 2
