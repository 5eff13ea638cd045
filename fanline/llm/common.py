"""Helpers the training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fanline.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps never recompute it."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Session setting ``name`` as ``value`` for the jobs run inside, then as it was."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches cut into short ones, which bounds what a step holds besides its input."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null is an empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


class WordHashes(dict):
    """64-bit hash of each word (bytes), remembered; forgets all beyond ``capacity`` words."""

    def __init__(self, capacity: int = 1_000_000):
        super().__init__()
        self.capacity = capacity

    def __missing__(self, word: bytes | str) -> int:
        if len(self) >= self.capacity:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``uri`` and the path there, for files Spark has no format for."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)
