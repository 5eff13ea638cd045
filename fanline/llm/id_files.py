"""Token ids in compact files: canonical length-limited Huffman codes, decoded by table in blocks.

A dataset is a folder with

* ``codes``: one row per id with its code length; canonical codes follow from the lengths,
* ``records``: runs of whole documents in ascending doc_id order.  ``shard`` and
  ``first_id`` place a run, ``bits`` holds its codes, ``block_bits`` the bit
  offset of each block of ``BLOCK`` ids, from which a block decodes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanline.llm.common import slices, staged
from fanline.llm.token_ids import text_encoder

#: Ids in a block that decodes alone, and in a record before it is closed at the end of a document.
BLOCK, RECORD = 512, 1 << 20
RECORDS = ("shard bigint, first_id bigint, n_ids bigint, doc_ids binary, doc_tokens binary, "
           "bits binary, block_bits binary")
RECORD_TYPES = [pa.int64()] * 3 + [pa.binary()] * 4
RECORD_NAMES = [x.split()[0] for x in RECORDS.split(", ")]


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths, at most ``limit``, of an optimal prefix code for ``counts`` in ascending order (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} ids need codes of more than {limit} bits")
    packages, leaves = np.empty(0, np.int64), []
    for _ in range(limit):
        weights = np.concatenate([counts, packages])
        order = np.argsort(weights, kind="stable")
        leaves.append(order < n)
        weights = weights[order][:len(order) // 2 * 2]
        packages = weights[::2] + weights[1::2]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(leaves):
        own = int(leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    return lengths


class Codes:
    """Canonical codes of ``ids`` with ``lengths``: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids, np.int64)[order], np.asarray(lengths, np.int64)[order]
        self.width = int(lengths.max(initial=1))
        span = np.int64(1) << (self.width - lengths)
        self.code = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.length = np.zeros(len(self.code), np.int64)
        self.code[ids] = (np.cumsum(span) - span) >> (self.width - lengths)
        self.length[ids] = lengths
        # The next `width` bits of a stream name an id and its length; unused entries step on by a bit.
        self.next_id, self.step = np.zeros(1 << self.width, np.uint32), np.ones(1 << self.width, np.int64)
        self.next_id[:span.sum()], self.step[:span.sum()] = np.repeat(ids, span), np.repeat(lengths, span)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes' bits, and the bit offset of each block."""
        if not len(ids):
            return b"", np.empty(0, np.int64)
        lengths, codes = self.length[ids], self.code[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        word, room = at >> 6, 64 - (at & 63) - lengths
        out = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
        over = room < 0
        shifted = np.where(over, codes >> np.where(over, -room, 0).astype(np.uint64), codes << np.where(over, 0, room).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(shifted, first)
        out[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return out.astype(">u8").tobytes(), at[::BLOCK]

    def decode(self, bits: bytes, block_bits: np.ndarray, n: int) -> np.ndarray:
        """All blocks side by side, an id of each at a time."""
        words = np.frombuffer(bits, ">u8").astype(np.uint64)
        at, out = block_bits.copy(), np.empty((min(BLOCK, n), len(block_bits)), np.uint32)
        last, shift, one = max(len(words) - 2, 0), np.uint64(64 - self.width), np.uint64(1)
        for row in out:
            word, skip = np.minimum(at >> 6, last), (at & 63).astype(np.uint64)
            ahead = ((words[word] << skip) | ((words[word + 1] >> one) >> (np.uint64(63) - skip))) >> shift
            row[:] = self.next_id[ahead]
            at += self.step[ahead]
        return out.T.reshape(-1)[:n] if n >= BLOCK else out.T.reshape(-1)


def narrow(ids: list[bytes]) -> list[bytes]:
    """Unsigned 32-bit ids of documents in 16 bits each if they all fit, as those of most vocabularies do."""
    joined, ends = np.frombuffer(b"".join(ids), "<u4"), np.cumsum([len(x) // 2 for x in ids])
    if joined.max(initial=0) >= 1 << 16:
        return ids
    short = joined.astype("<u2").tobytes()
    return [short[end - len(x) // 2:end] for x, end in zip(ids, ends.tolist())]


def widened(ids: list[bytes], n: list[int]) -> np.ndarray:
    """All ids of documents with ``n`` ids each, stored by :func:`narrow`."""
    return np.concatenate([np.frombuffer(x, "<u2" if len(x) == 2 * k else "<u4") for x, k in zip(ids, n)] or [np.empty(0, "<u4")])


def codes_of(rows: list) -> Codes:
    return Codes(np.array([r.id for r in rows], np.int64), np.array([r.length for r in rows], np.int64))


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, limit: int = 18) -> None:
    """Encode texts by the file ``tokenizer``, end each document with ``end_id`` and store all ids at ``path``.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text is
    empty.  Repeated rows are stored each; a null doc_id comes first.  Only the
    counts, a row for each id of the vocabulary, reach the driver.
    """
    end = end_id.to_bytes(4, "little")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in slices(batches):
            ids = [x + end for x in encoder.encode([x or "" for x in batch["text"].to_pylist()])]
            n = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], n, pa.array(narrow(ids), pa.binary())], ["doc_id", "n", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in slices(batches):
            found = np.bincount(widened(batch["ids"].to_pylist(), batch["n"].to_pylist()), minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    spark = docs.sparkSession
    tokens = staged(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tokenize, "doc_id bigint, n bigint, ids binary"), "ids")
    counts = sorted((r.n, r.id) for r in tokens.select("n", "ids").mapInArrow(count, "id bigint, n bigint")
                    .groupBy("id").agg(F.sum("n").alias("n")).collect())
    lengths = code_lengths(np.array([n for n, _ in counts], np.int64), limit)
    rows = [(id_, int(length)) for (_, id_), length in zip(counts, lengths)]
    spark.createDataFrame(rows, "id bigint, length int").coalesce(1).write.parquet(f"{path}/codes")
    coded = spark.sparkContext.broadcast(rows)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Codes(*np.array(coded.value, np.int64).reshape(-1, 2).T)
        shard, first, docs_, parts, sizes, n = TaskContext.get().partitionId(), 0, [], [], [], 0

        def record() -> pa.RecordBatch:
            bits, blocks = table.encode(widened(parts, sizes))
            ids = pa.array(docs_, pa.int64())
            row = (shard, first, n, pack_longs(ids), np.array(sizes, "<i8").tobytes(), bits, blocks.astype("<i8").tobytes())
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, RECORD_TYPES)], RECORD_NAMES)

        for batch in slices(batches):
            for doc, size, ids in zip(*(batch[name].to_pylist() for name in ("doc_id", "n", "ids"))):
                docs_.append(doc)
                parts.append(ids)
                sizes.append(size)
                n += size
                if n >= RECORD:
                    yield record()
                    first, docs_, parts, sizes, n = first + n, [], [], [], 0
        if parts:
            yield record()

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, RECORDS).write.option("compression", "none").parquet(f"{path}/records"))


def pack_longs(values: pa.Array) -> bytes:
    """An Arrow stream of one column, which keeps nulls."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("v", pa.int64())])) as out:
        out.write_batch(pa.RecordBatch.from_arrays([values], ["v"]))
    return sink.getvalue().to_pybytes()


def unpack_longs(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(data).read_all()["v"].combine_chunks()


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    codes = spark.sparkContext.broadcast([tuple(r) for r in spark.read.schema("id bigint, length int").parquet(f"{path}/codes").collect()])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Codes(*np.array(codes.value, np.int64).reshape(-1, 2).T)
        for batch in slices(batches, 1):
            row = {name: batch[name][0].as_py() for name in batch.schema.names}
            ids = table.decode(row["bits"], np.frombuffer(row["block_bits"], "<i8"), row["n_ids"]).astype("<u4").tobytes()
            n = np.frombuffer(row["doc_tokens"], "<i8")
            ends = np.cumsum(n)
            yield pa.RecordBatch.from_arrays([
                unpack_longs(row["doc_ids"]), pa.array(row["before"] + row["first_id"] + ends - n), pa.array(n),
                pa.array([ids[4 * a:4 * b] for a, b in zip(ends - n, ends)], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    records = spark.read.schema(RECORDS).parquet(f"{path}/records")
    # One row for each task that wrote, so the window and the broadcast stay small.
    shards = (records.groupBy("shard").agg(F.sum("n_ids").alias("total"))
              .select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before")))
    return records.join(F.broadcast(shards), "shard").mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
