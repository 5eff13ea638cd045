"""Sampling of documents towards the distribution of a target text.

Runs of words fall into hashed buckets.  A bucket's gain is the log ratio of
its shares in the target and in the documents, a document's weight the mean
gain of its runs.  Gumbel noise added to the weights turns the highest scores
into a draw without replacement.

Each batch of texts interns its runs in an open-addressed table, so that a run
is hashed into its bucket once, however often it occurs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanline.llm.common import staged
from fanline.llm.word_arrays import Words, byte_table, text_slices

#: Words are runs of ASCII digits, lower-cased ASCII letters and all other characters beyond ASCII.
LETTERS = byte_table(bytes([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]), lower=True)
ROW_BITS = 33  # of an id from monotonically_increasing_id; the partition is above them


class Runs:
    """All runs of 1 to ``most`` words in some texts, interned: ``slot`` names each occurrence's table slot.

    ``bucket`` and ``count`` hold, for each slot in use, the run's bucket and occurrences.
    """

    def __init__(self, texts: pa.Array, most: int, buckets: int):
        self.words = words = Words(texts, LETTERS)
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        starts, ends, self.text = [], [], []
        for n in range(most):
            whole = text[n:] == text[:len(text) - n]
            starts.append(words.start[:len(text) - n][whole])
            ends.append(words.end[n:][whole])
            self.text.append(text[n:][whole])
        self.start, self.end, self.text = map(np.concatenate, (starts, ends, self.text))
        self.slot, owner = self.interned(words.hashes(self.start, self.end))
        data = memoryview(words.bytes)
        used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(len(owner), np.int64)
        self.bucket[used] = [zlib.crc32(data[a:b]) % buckets for a, b in zip(self.start[owner[used]], self.end[owner[used]])]
        self.count = np.bincount(self.slot, minlength=len(owner))

    def interned(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slot of each occurrence, and the occurrence whose bytes each slot stands for (-1: free)."""
        owner = np.full(1 << (2 * len(hashes)).bit_length(), -1, np.int64)
        last = len(owner) - 1
        slot = (hashes & np.uint64(last)).astype(np.int64)
        todo = np.arange(len(hashes))
        while len(todo):
            free = todo[owner[slot[todo]] < 0]
            owner[slot[free]] = free
            held = owner[slot[todo]]
            same = hashes[held] == hashes[todo]
            same[same] = self.same_bytes(held[same], todo[same])
            todo = todo[~same]
            slot[todo] = (slot[todo] + 1) & last
        return slot, owner

    def same_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = self.end[a] - self.start[a]
        same = size == self.end[b] - self.start[b]
        left = np.flatnonzero(same & (a != b))
        skip = 0
        while len(left):
            differ = self.words.eight(self.start[a[left]] + skip) ^ self.words.eight(self.start[b[left]] + skip)
            unused = np.maximum(8 - (size[left] - skip), 0) << 3
            equal = (differ << unused.astype(np.uint64)) == 0
            same[left[~equal]] = False
            skip += 8
            left = left[equal & (size[left] > skip)]
        return same


def bucket_counts(docs: DataFrame, most: int, buckets: int) -> np.ndarray:
    """Occurrences of runs in each bucket over all rows; one row per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches):
            runs = Runs(batch["text"], most, buckets)
            total += np.bincount(runs.bucket, runs.count, buckets).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in all documents, rounded down."""
    n, all_target, all_every = len(every), float(target.sum() + len(target)), float(every.sum() + len(every))
    return np.array([floor(1000 * log((t + 1.0) * all_every / ((s + 1.0) * all_target))) for t, s in zip(target.tolist(), every.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the document."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def ranked(rows: DataFrame, *order: F.Column) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3... in the given order, which should leave no long ties.

    Rows are dealt out by ranges and sorted there; only the size of each range is summed up.
    """
    placed = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", ROW_BITS).alias("part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return (placed.select("*", part).join(F.broadcast(before), "part")
            .withColumn("rank", F.col("before") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1) + 1).drop("part", "place", "before"))


def sample_towards(docs: DataFrame, target: DataFrame, percent: int = 10, most: int = 1, buckets: int = 10_000,
                   least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_features, weight, score, rank.

    Features are the runs of 1 to ``most`` words.  Of the documents with at
    least ``least_words`` words, ``percent`` in a hundred are drawn: those of
    highest score, which ``rank`` counts from 1 (ties: smaller doc_id first);
    it is null for all others.  ``target`` needs only a column text.

    Null and empty texts have no features and weight 0.  Repeated rows get the
    same score and ranks that follow each other.  Texts are read whole, however
    long; a null doc_id draws the noise of an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(target, most, buckets), bucket_counts(docs, most, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs = Runs(batch["text"], most, buckets)
            n = np.bincount(runs.text, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, runs.text, gains.value[runs.bucket][runs.slot])
            weight = total // np.maximum(n, 1)
            score = weight + np.array([noise(x, seed) for x in batch["doc_id"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (n, weight, score, np.diff(runs.words.first)))], ["doc_id", "n_features", "weight", "score", "n_words"])

    weighed = staged(docs.mapInArrow(weigh, "doc_id bigint, n_features bigint, weight bigint, score bigint, n_words bigint")
                     .withColumn("row", F.monotonically_increasing_id()), "weighed")
    able = F.col("n_words") >= least_words
    k = weighed.filter(able).count() * percent // 100
    drawn = ranked(weighed.filter(able), F.desc("score"), F.asc("doc_id"), F.asc("row")).withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return drawn.unionByName(weighed.filter(~able).withColumn("rank", F.lit(None).cast("bigint"))).select("doc_id", "n_features", "weight", "score", "rank")
