"""Removal of passages that occur more than once in a corpus, whatever surrounds them.

A window of words that occurs twice has the same phrase of smallest hash both
times.  So each document is cut into sections of neighbouring windows that
share such a phrase; every window lies in exactly one section, and equal windows
in sections of equal phrases.  Sections whose phrase occurs once are done with.
The others meet in shards by phrase, each with a compressed full-text index of
its distinct sections, over which the same sections are run backwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.llm.common import staged
from fanline.llm.word_arrays import Words, byte_table, text_slices
from fanline.llm.word_index import WordIndex

SEPARATORS = byte_table(b"\t\n\v\f\r ")
PHRASE = 8  # words whose hash picks the section
#: Words of a shard's index, and distinct sections of one phrase above which windows are spread one by one.
SHARD_WORDS, CROWDED = 400_000, 5_000
FACTOR = 0x9E3779B97F4A7C15
SECTION = "phrase bigint, content bigint, start bigint, length int"
CUT = "phrase bigint, content bigint, copies bigint, of array<bigint>, words binary"


class RunHashes:
    """Hashes of any runs of words, from sums over word hashes times powers of an odd number."""

    def __init__(self, hashes: np.ndarray):
        back = pow(FACTOR, -1, 1 << 64)
        n = len(hashes) + 1
        self.power = np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, FACTOR, np.uint64)))
        self.sum = np.append(np.uint64(0), np.cumsum(hashes * np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, back, np.uint64)))[:n - 1], dtype=np.uint64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sum[end] - self.sum[start]) * self.power[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def sections(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Phrase, content, text, first word and end of each section of ``words``."""
    n = len(hashes) - window + 1
    if n <= 0:
        return tuple(np.zeros((5, 0), np.int64))
    size = min(PHRASE, window)
    runs, at = RunHashes(hashes), np.arange(len(hashes) - size + 1)
    phrase = runs.of(at, at + size)
    width, spread = window - size + 1, 1
    while spread < width:  # the place of the smallest hash among the next `spread` ones, the first of equals
        step = min(spread, width - spread)
        a, b = at[:-step], at[step:]
        at, spread = np.where(phrase[a] <= phrase[b], a, b), spread + step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.flatnonzero(text[:n] == text[window - 1:])
    first = np.flatnonzero(np.diff(at[starts], prepend=-1))
    start, end = starts[first], starts[np.append(first[1:], len(starts)) - 1] + window
    return phrase[at[start]].view(np.int64), runs.of(start, end).view(np.int64), text[start], start, end


def sections_of(docs: DataFrame, window: int) -> DataFrame:
    """(doc, text_hash, SECTION) of all sections; ``start`` counts words from 0."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(batch["text"], SEPARATORS)
            phrase, content, text, start, end = sections(words, words.hashes(words.start, words.end), window)
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(text)), batch["text_hash"].take(pa.array(text)), pa.array(phrase), pa.array(content),
                                              pa.array(start - words.first[text]), pa.array((end - start).astype(np.int32))], ["doc", "text_hash", *(x.split()[0] for x in SECTION.split(", "))])

    return docs.mapInArrow(cut, f"doc bigint, text_hash bigint, {SECTION}")


def words_of_sections(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The word hashes of distinct sections; those of crowded phrases window by window, under hashes of their own.

    ``wanted`` has for each document a list of (phrase, content, start, length, copies, crowded).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(batch["text"], SEPARATORS)
            hashes = words.hashes(words.start, words.end)
            runs, out = RunHashes(hashes), []
            for first, rows in zip(words.first, batch["wanted"].to_pylist()):
                for row in rows:
                    start, end = first + row["start"], first + row["start"] + row["length"]
                    if not row["crowded"]:
                        out.append((row["phrase"], row["content"], row["copies"], None, hashes[start:end].tobytes()))
                        continue
                    at = np.arange(start, end - window + 1)
                    # Two hashes, of all words and of all but the last, name the window.
                    names = runs.of(at, at + window).view(np.int64).tolist(), runs.of(at, at + window - 1).view(np.int64).tolist()
                    out += [(a, b, row["copies"], [row["phrase"], row["content"], i], hashes[x:x + window].tobytes()) for i, (x, a, b) in enumerate(zip(at, *names))]
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()))], ["phrase", "content", "copies", "of", "words"])

    return docs.join(wanted, ["doc", "text_hash"]).select("text", "wanted").mapInArrow(cut, CUT)


def repeated_windows(rows: pa.Table, window: int) -> pa.Table:
    """Which windows of a shard's sections count twice or more; of a section repeated throughout, the first and last."""
    words = [np.frombuffer(x, np.uint64) for x in rows["words"].to_pylist()]
    lengths = np.array([len(x) for x in words])
    index = WordIndex(np.concatenate(words), lengths, rows["copies"].to_numpy(), window)
    ends = index.starts + lengths
    whole = (index.matching(index.starts + window, window) == window) & (index.matching(ends, window) == window)
    n = lengths - window + 1
    section = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(section)) - np.repeat(np.cumsum(n) - n, n)
    ask = np.flatnonzero(~whole[section])
    found = whole[section] & ((at == 0) | (at == n[section] - 1))
    found[ask] = index.matching(index.starts[section[ask]] + at[ask] + window, window) == window
    cuts = np.searchsorted(section[found], np.arange(len(n) + 1)).astype(np.int32)
    result = pa.table([rows["phrase"], rows["content"], pa.ListArray.from_arrays(pa.array(cuts), pa.array(at[found].astype(np.int32)))], ["phrase", "content", "windows"])
    return result.filter(pa.array(np.diff(cuts) > 0))


def repeats(docs: DataFrame, window: int) -> DataFrame:
    """(doc, text_hash, windows): where each document's repeated windows start, as lists (start, offsets)."""
    name = ["phrase", "content"]
    every = staged(sections_of(docs, window), "sections")
    # Written first, so that the join after it can split a phrase of many sections over tasks.
    again = staged(every.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("phrase"), "again")
    shared = staged(every.join(again, "phrase"), "shared")
    distinct = staged(shared.groupBy(name).agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "text_hash", "start", "length")).alias("one"))
                      .select(*name, "copies", "one.*"), "distinct")
    crowded = distinct.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWDED).select("phrase", F.lit(True).alias("crowded"))
    wanted = (distinct.join(crowded, "phrase", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False))).groupBy("doc", "text_hash")
              .agg(F.collect_list(F.struct("phrase", "content", "start", "length", "copies", "crowded")).alias("wanted")))
    cut = staged(words_of_sections(docs.dropDuplicates(["doc", "text_hash"]), wanted, window), "cut")
    single = cut.filter("of is not null")
    indexed = cut.filter("of is null").select(*name, "copies", "words").unionAll(
        single.groupBy(name).agg(F.sum("copies").alias("copies"), F.min("words").alias("words")))
    size = cut.agg(F.sum(F.length("words"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("phrase"), F.lit(1 + size // (8 * SHARD_WORDS))).alias("shard")
    found = staged(indexed.groupBy(shard).applyInArrow(lambda rows: repeated_windows(rows, window), "phrase bigint, content bigint, windows array<int>"), "found")
    apart = single.join(found, name, "left_semi").select(F.col("of")[0].alias("phrase"), F.col("of")[1].alias("content"), F.array(F.col("of")[2].cast("int")).alias("windows"))
    found = found.join(single.select(name).distinct(), name, "left_anti").unionAll(apart)
    return shared.join(found, name).groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "windows")).alias("windows"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, kept (text).

    Every word goes that lies in ``window`` consecutive words of its document
    that also start anywhere else in the corpus, the same document included.
    The first copy goes as well.  ``kept`` joins the other words by one space.

    Null and empty texts have no words; texts shorter than a window stay whole.
    A repeated row repeats all its windows.  Texts are read whole, however long.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(batch["text"], SEPARATORS)
            goes = np.zeros(words.first[-1] + 1, np.int64)
            for first, found in zip(words.first, batch["windows"].to_pylist()):
                for row in found or ():
                    at = first + row["start"] + np.array(row["windows"])
                    np.add.at(goes, at, 1)
                    np.add.at(goes, at + window, -1)
            goes = np.cumsum(goes)[:-1] > 0
            keep = np.repeat(~goes, words.length + 1)
            n, removed, kept = np.diff(words.first), np.diff(np.append(0, np.cumsum(goes))[words.first]), []
            ends = np.append(0, words.end + 1)[words.first]
            for a, b in zip(ends[:-1], ends[1:]):
                kept.append(words.bytes[a:b][keep[a:b]].tobytes()[:-1])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return (docs.join(repeats(docs.drop("doc_id"), window), ["doc", "text_hash"], "left").select("doc_id", "text", "windows")
            .mapInArrow(clean, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))
