"""Files that tasks write and read on storage shared by the whole cluster."""

from __future__ import annotations

import io
import pickle
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

#: Bytes buffered in front of remote reads and writes.
BUFFER = 1 << 20


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs one re-read, not a recomputation.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _unpacked(size: int, data: bytes) -> object:
    return pickle.loads(pa.decompress(data, size, "zstd"))


class Compressed:
    """Is pickled in compressed form, and loaded as the bare ``value``."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        data = pickle.dumps(self.value, pickle.HIGHEST_PROTOCOL)
        return _unpacked, (len(data), pa.compress(data, "zstd", asbytes=True))


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


@contextmanager
def new_file(uri: str) -> Iterator[io.IOBase]:
    """Write a file under a temporary name and rename it once it is complete.

    A task that dies leaves no half-written file under ``uri``, and a repeated
    task replaces the file with the same bytes.
    """
    store, path = _resolve(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part, compression=None, buffer_size=BUFFER) as out:
        yield out
    store.move(part, path)


def open_file(uri: str):
    """Open a file for sequential reading."""
    store, path = _resolve(uri)
    return store.open_input_stream(path, compression=None, buffer_size=BUFFER)
