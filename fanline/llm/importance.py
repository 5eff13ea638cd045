"""Quality classification by importance resampling.

Two generative models of hashed n-grams, one of labelled good documents and one
of all documents, give each document the log ratio of its probabilities.  The
documents are then sampled without replacement by Gumbel top-k on that weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanline.llm.common import WordHashes, slices, staged

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Stands for a token equal to the one before it, so that repetition is an n-gram of its own.
AGAIN = np.uint64(0xA0761D6478BD642F)
BUCKETS = 1 << 16
#: How many documents a corpus run draws, as a share of those that look like the target.
SHARE = 0.98


def buckets(text: str, hashes: WordHashes) -> np.ndarray:
    """Hash buckets of the single tokens and of the pairs of neighbours."""
    tokens = TOKEN.findall(text)
    h = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    if len(h) > 1:
        h[1:][h[1:] == h[:-1]] = AGAIN
    pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (h[1:] * np.uint64(0xBF58476D1CE4E5B9))
    pairs ^= pairs >> np.uint64(32)
    return (np.concatenate([h, pairs]) & np.uint64(BUCKETS - 1)).astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all documents (text, good) and in the good ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = WordHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            for text, good in zip(batch["text"].to_pylist(), batch["good"].to_pylist()):
                found = np.bincount(buckets(text or "", hashes), minlength=BUCKETS)
                totals[0] += found
                if good:
                    totals[1] += found
        at = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[0][at]), pa.array(totals[1][at])], ["bucket", "n", "n_good"])

    rows = (docs.select("text", "good").mapInArrow(count, "bucket bigint, n bigint, n_good bigint")
            .groupBy("bucket").agg(F.sum("n"), F.sum("n_good")).collect())
    counts = np.zeros((2, BUCKETS))
    for bucket, n, n_good in rows:
        counts[:, bucket] = n, n_good
    return counts


def log_ratio(found: np.ndarray, is_good: bool, counts: np.ndarray, share: float, pseudo: float = 3.0) -> float:
    """Mean log ratio of an n-gram's probabilities by the two models, each without the text itself."""
    own = np.bincount(found, minlength=BUCKETS)[found]
    every, good = counts[0][found] - own, counts[1][found] - own * is_good
    return float(np.log((good + pseudo) / (every * share + pseudo)).mean())


def smallest_kept(rows: DataFrame, key: str, k: int) -> float:
    """The k-th largest value of ``key``, narrowed down by counts of 4096 ranges at a time."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    above = 0
    while low < high:
        width = (high - low) / 4096
        if low + width == low or high - width == high:
            break
        part = F.least(F.floor((F.col(key) - low) / width), F.lit(4095))
        counts = dict(rows.filter(F.col(key).between(low, high)).groupBy(part).agg(F.count(F.lit(1))).collect())
        for n in sorted(counts, reverse=True):
            if above + counts[n] >= k:
                break
            above += counts[n]
        inside = rows.filter(F.col(key).between(low, high) & (part == n))
        if counts[n] <= 4096:
            return sorted((r[0] for r in inside.select(key).collect()), reverse=True)[k - above - 1]
        low, high = inside.agg(F.min(key), F.max(key)).first()
    return low


def with_gumbel(log_weight: Column, doc_id: Column, seed: Column) -> Column:
    """The weight with Gumbel noise: the k largest are a draw of k documents without replacement."""
    uniform = (F.pmod(F.xxhash64(F.coalesce(doc_id, F.lit(-1)), seed), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return log_weight - F.log(-F.log(uniform))


def resample(docs: DataFrame, labels: DataFrame, max_target: int = 100_000, length: int = 20,
             least: float = -0.2, share: float = 1.0, seed: int = 0, key: str | None = None) -> DataFrame:
    """Per document (doc_id, text): ``log_weight`` and ``kept``.

    The target model learns from at most ``max_target`` documents that
    ``labels`` (doc_id, quality, toxic) call good and not toxic, chosen by hash;
    the other model from all documents.  The weight is the log ratio of a text's
    probabilities, brought to a length of ``length`` n-grams, as the models'
    errors would otherwise decide on long texts.  Texts whose n-grams have a
    mean log ratio of at least ``least`` look like the target.  A ``share`` of
    their number is drawn from all documents, by weight; the smaller it is, the
    more chance decides.  The draw depends on ``seed`` and doc_id alone, so
    repeated rows stay or go together.  Texts without tokens, nulls included,
    have no weight and are rejected.  Without good labels all weights are one.
    ``key`` names a bigint column of ``docs`` to return with each verdict.
    """
    keys = [key] if key else []
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *keys)
    target = (labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("bigint")).distinct()
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_target))
    docs = docs.join(F.broadcast(target.withColumn("good", F.lit(True))), "doc_id", "left").withColumn("good", F.coalesce("good", F.lit(False)))
    counts = bucket_counts(docs)
    model = docs.sparkSession.sparkContext.broadcast((counts, float(counts[1].sum() / max(counts[0].sum(), 1))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            found = [buckets(text or "", hashes) for text in batch["text"].to_pylist()]
            weights = [length * log_ratio(x, good, *model.value) if len(x) else None for x, good in zip(found, batch["good"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(weights, pa.float64()), *(batch[k] for k in keys)], ["doc_id", "log_weight", *keys])

    weighed = staged(docs.mapInArrow(weigh, "doc_id bigint, log_weight double" + "".join(f", {k} bigint" for k in keys))
                     .withColumn("draw", with_gumbel(F.col("log_weight"), F.col("doc_id"), F.lit(seed + 1))), "weights")
    k = round(share * weighed.filter(F.col("log_weight") >= length * least).count())
    drawn = smallest_kept(weighed.filter("draw is not null"), "draw", k) if k else float("inf")
    return weighed.select(*keys, "doc_id", "log_weight", F.coalesce(F.col("draw") >= drawn, F.lit(False)).alias("kept"))
