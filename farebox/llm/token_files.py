"""Token ids as files of length-delimited records, with an index for shuffled reads.

A record is the payload's length (8 bytes), a masked checksum of these 8
bytes, the payload and a masked checksum of the payload, as in TensorFlow's
record files, but with CRC-32.  All numbers are little-endian.  The payload
is the token ids of one document in 2 bytes each, or 4 if the vocabulary
needs them.

Beside each data file stands an index file with the document's id (and
whether it has one), the position of its record and its number of tokens, so readers can fetch
records in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.shared_files import read_arrays, read_file, write_arrays, write_file
from farebox.llm.text_batches import slices
from farebox.llm.token_ids import BatchTokenizer

#: Bytes of a record around its payload.
FRAME = 16
#: Bytes of text to encode at a time; more text holds more repeated words, which are encoded once.
TEXT_BYTES = 20 << 20


@dataclass(frozen=True)
class TokenFile:
    """One data file with its index: ``start`` counts the ids in all files before it."""

    data: str
    index: str
    start: int
    id_bytes: int


def masked_crc(data: bytes) -> int:
    """A CRC-32 rotated right by 15 bits plus a constant, so that a checksum of data that holds checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))])


def unframed(data: memoryview | bytes, at: int) -> bytes:
    """The payload of the record at a position; raises ValueError if a checksum doesn't match."""
    size = bytes(data[at : at + 8])
    end = at + 12 + struct.unpack("<Q", size)[0]
    if len(size) < 8 or masked_crc(size) != struct.unpack("<I", data[at + 8 : at + 12])[0]:
        raise ValueError(f"damaged record length at byte {at}")
    payload = bytes(data[at + 12 : end])
    if end + 4 > len(data) or masked_crc(payload) != struct.unpack("<I", data[end : end + 4])[0]:
        raise ValueError(f"damaged record at byte {at}")
    return payload


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, id_bytes: int = 2) -> list[TokenFile]:
    """Write the ids of all texts of ``docs`` (doc_id, text) in ascending order of doc_id; returns the files in order.

    ``end_id`` follows each text; a NULL or empty text is its end id alone.
    Rows without an id come first, and rows that share an id follow each
    other.  There is one pair of files per partition.
    """
    schema = "part int, data string, index string, tokens long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, known, sizes = BatchTokenizer(tokenizer), [], [], []

        def records() -> Iterator[bytes]:
            for batch in batches:
                doc_ids.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
                known.append(batch.column(0).is_valid().to_numpy(zero_copy_only=False))
                for texts in slices(batch.column(1), TEXT_BYTES):
                    ids, starts = encoder.encode_with_end(texts, end_id)
                    if len(ids) and int(ids.max()) >> 8 * id_bytes:
                        raise ValueError(f"token ids don't fit into {id_bytes} bytes")
                    raw, cuts = ids.astype(f"<u{id_bytes}").tobytes(), (starts * id_bytes).tolist()
                    sizes.append(np.diff(starts))
                    yield b"".join(framed(raw[a:b]) for a, b in zip(cuts, cuts[1:]))

        data = write_file(folder, records())
        tokens = np.concatenate([np.zeros(0, np.int64), *sizes])
        ends = np.cumsum(tokens * id_bytes + FRAME)
        index = {"doc_ids": np.concatenate([np.zeros(0, np.int64), *doc_ids]), "known": np.concatenate([np.zeros(0, bool), *known]), "positions": ends - tokens * id_bytes - FRAME, "tokens": tokens}
        row = [[TaskContext.get().partitionId()], [data], [write_arrays(folder, index)], [int(tokens.sum())]]
        yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), *map(pa.array, row[1:])], ["part", "data", "index", "tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files, start = [], 0
    for row in sorted(ordered.mapInArrow(write, schema).collect()):
        files.append(TokenFile(row["data"], row["index"], start, id_bytes))
        start += row["tokens"]
    return files


def read_token_files(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """A row per record: doc_id, start (the ids in all records before it), n_tokens and ids as unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                index, data = read_arrays(file["index"]), memoryview(read_file(file["data"]))
                starts = file["start"] + np.cumsum(index["tokens"]) - index["tokens"]
                for a in range(0, len(starts), 4096):
                    ids = [np.frombuffer(unframed(data, at), f"<u{file['id_bytes']}").astype("<u4").tobytes() for at in index["positions"][a : a + 4096].tolist()]
                    own = pa.array(index["doc_ids"][a : a + 4096], mask=~index["known"][a : a + 4096])
                    yield pa.RecordBatch.from_arrays([own, *(pa.array(x[a : a + 4096]) for x in (starts, index["tokens"])), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    listed = spark.createDataFrame([(f.data, f.index, f.start, f.id_bytes) for f in files], "data string, index string, start long, id_bytes int")
    return listed.repartition(max(1, len(files))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
