"""Binary files in the folder that all machines share.

Tasks write arrays there and other tasks map them into memory, so that a
large structure costs an executor page cache and no heap, and outlives the
executor that built it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from farebox.session import shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The address of a fresh folder under ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_file(folder: str, parts: Iterable[bytes | np.ndarray]) -> str:
    """Write one file and return its address.

    Each attempt of a task writes a file of its own name, so a repeated or
    speculative attempt never touches a file that is already being read.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{path}/{name}") as out:
        for part in parts:
            out.write(np.ascontiguousarray(part) if isinstance(part, np.ndarray) else part)
    return f"{folder}/{name}"


def read_file(address: str) -> np.ndarray:
    """A file's bytes; mapped into memory where the shared folder is mounted, else read."""
    store, path = fs.FileSystem.from_uri(address)
    if isinstance(store, fs.LocalFileSystem):
        return np.frombuffer(pa.memory_map(path).read_buffer(), np.uint8)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), np.uint8)


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays one after the other, each at a multiple of eight bytes, behind a header that names them."""
    head, at, body = [], 0, []
    for name, array in arrays.items():
        head.append(f"{name} {array.dtype.str} {len(array)} {at}")
        body += [array, b"\0" * (-array.nbytes % 8)]
        at += array.nbytes + -array.nbytes % 8
    text = "\n".join(head).encode()
    text += b" " * (-len(text) % 8)
    return write_file(folder, [np.array([len(text)], "<u8"), text, *body])


def read_arrays(address: str) -> dict[str, np.ndarray]:
    """The arrays of :func:`write_arrays`, without copying them."""
    raw = read_file(address)
    size = int(raw[:8].view("<u8")[0])
    out = {}
    for line in raw[8 : 8 + size].tobytes().decode().split("\n"):
        name, kind, count, at = line.split()
        start = 8 + size + int(at)
        out[name] = raw[start : start + int(count) * np.dtype(kind).itemsize].view(kind)
    return out
