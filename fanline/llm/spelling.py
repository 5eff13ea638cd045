"""Groups of spelling variants: words one letter apart, the rare one led back to the frequent one.

Words meet in groups that share half of their letters, at the start or at the
end, as one error leaves one half whole.  Within a group a bit-sliced index
holds, for each position and letter, the set of words with that letter there.
Running a word over it with AND and OR gives at once the words that match
without an error and those that match with one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.llm.common import slices, staged

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}
#: Words in an index block, words run over it at a time, and words of a group above which it is split over tasks.
BLOCK, QUERIES, CROWDED = 2048, 1024, 50_000
FOUND = "word string, n_near bigint, near_n bigint, near string"


def word_counts(docs: DataFrame, drop_one_in: int, least_length: int) -> DataFrame:
    """(word, n) of the lower-cased letter runs of whole texts, each worker summing its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, n in Counter(RUN.findall((text or "").translate(LOWER))).items():
                    h = zlib.crc32(run.encode(), start) if drop_one_in else 1
                    if drop_one_in and h % drop_one_in == 0:
                        run = run[:h % len(run)] + run[h % len(run) + 1:]
                    if len(run) >= least_length:
                        total[run] += n
            if len(total) > 500_000:
                yield counted()
                total.clear()
        yield counted()

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


#: What tells groups apart: the shorter length of a pair, which half is shared, and which parts of a large group meet.
GROUP = ["least", "at_start", "half", "indexed_part", "asked_part"]
#: Each part of a large group meets every part, once as the index and once as the words run over it.
MEETINGS = """flatten(transform(sequence(0, parts - 1), p -> if(p = own,
    array(struct(own AS indexed_part, own AS asked_part, true AS indexed, true AS asked)),
    array(struct(own AS indexed_part, p AS asked_part, true AS indexed, false AS asked),
          struct(p AS indexed_part, own AS asked_part, false AS indexed, true AS asked)))))"""


def grouped(words: DataFrame, least_length: int) -> DataFrame:
    """Each word under every GROUP where a near word can be; groups of one word go."""
    length = F.length("word")
    routes = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("least")).filter(F.col("least") >= least_length)
    routes = routes.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("at_start"))
    routes = routes.withColumn("half", F.expr("if(at_start, left(word, least div 2), right(word, least div 2))"))
    key = GROUP[:3]
    sizes = routes.groupBy(key).agg(F.count(F.lit(1)).alias("size")).filter("size > 1").select(*key, F.ceil(F.col("size") / CROWDED).alias("parts"))
    return (routes.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")))
            .select("word", "n", *key, F.inline(F.expr(MEETINGS))))


class LetterIndex:
    """Sets of words, as bits, by position and letter; ``letters`` is 0 beyond a word's end."""

    def __init__(self, letters: np.ndarray, alphabet: int):
        n, width = letters.shape
        has = np.zeros((width + 2, alphabet, -(-n // 64) * 64), bool)
        has[np.arange(width)[None, :], letters, np.arange(n)[:, None]] = True
        has[width:, 0, :n] = True
        self.sets = np.packbits(has, axis=2, bitorder="little").view(np.uint64)
        self.n = n

    def one_error(self, queries: np.ndarray) -> np.ndarray:
        """Whether (query, word) differ by exactly one letter put in, left out or replaced; queries have equal lengths."""
        sets, length = self.sets, queries.shape[1]
        whole = np.full((len(queries), sets.shape[2]), ~np.uint64(0))
        replaced, longer, shorter = np.zeros((3, *whole.shape), np.uint64)
        for i in range(length):
            letter = queries[:, i]
            here = sets[i, letter]
            longer = (longer | whole) & sets[i + 1, letter]
            shorter = (shorter & sets[i - 1, letter] if i else shorter) | whole
            replaced = (replaced & here) | whole
            whole = whole & here
        ended = sets[:, 0]
        found = replaced & ~whole & ended[length] & ~ended[length - 1]
        found |= (longer | whole) & ended[length + 1] & ~ended[length]
        found |= shorter & ended[length - 1] & ~(ended[length - 2] if length > 1 else np.uint64(0))
        return np.unpackbits(found.view(np.uint8), axis=1, bitorder="little", count=self.n).view(bool)


def near_words(rows: pa.Table) -> pa.Table:
    """Near words of each word of some whole groups: how many, and the most frequent one."""
    rows = rows.sort_by([(k, "ascending") for k in GROUP]).combine_chunks()
    new = np.ones(len(rows), bool)
    new[1:] = np.logical_or.reduce([pc.not_equal(rows[k][1:], rows[k][:-1]).to_numpy() for k in GROUP])
    classes = np.flatnonzero(np.diff(rows["least"].to_numpy(), prepend=-1))
    found = [row for a, b in zip(classes, [*classes[1:], len(rows)]) for row in near_in_class(rows.slice(a, b - a), np.flatnonzero(new[a:b]))]
    types = pa.string(), pa.int64(), pa.int64(), pa.string()
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, types)], [x.split()[0] for x in FOUND.split(", ")])


def near_in_class(rows: pa.Table, starts: np.ndarray) -> Iterator[tuple[str, int, int, str]]:
    """The near words among rows of one ``least`` length, whose groups begin at ``starts``."""
    least, words, counts = rows["least"][0].as_py(), rows["word"].to_pylist(), rows["n"].to_numpy()
    at_start, asked, indexed = (rows[k].to_numpy() for k in ("at_start", "asked", "indexed"))
    indexed = np.flatnonzero(indexed)
    points = np.frombuffer("".join(w.ljust(least + 1, "\0") for w in words).encode("utf-32-le"), "<u4")
    known, letters = np.unique(np.append(points, 0), return_inverse=True)
    letters = letters[:-1].reshape(len(words), least + 1)
    short = letters[:, least] == 0
    ends = np.append(starts[1:], len(words))
    group = np.repeat(np.arange(len(starts)), ends - starts)
    block = max(64, min(BLOCK, (1 << 27) // ((least + 3) * len(known))))
    for at in range(0, len(indexed), block):
        inside = indexed[at:at + block]
        index = LetterIndex(letters[inside], len(known))
        span = np.arange(starts[group[inside[0]]], ends[group[inside[-1]]])
        for own_length, width in ((True, least), (False, least + 1)):
            run = span[asked[span] & (short[span] == own_length)]
            for of in range(0, len(run), QUERIES):
                queries = run[of:of + QUERIES]
                q, w = np.nonzero(index.one_error(letters[queries, :width]))
                q, w = queries[q], inside[w]
                # Each pair counts once: under its shorter length, and at the end only if the starts differ.
                once = (group[q] == group[w]) & (short[q] | short[w])
                q, w = q[once], w[once]
                once = at_start[q] | (letters[q, :least // 2] != letters[w, :least // 2]).any(axis=1)
                q, w = q[once], w[once]
                for i in np.split(np.arange(len(q)), np.flatnonzero(np.diff(q)) + 1) if len(q) else ():
                    best = counts[w[i]].max()
                    yield words[q[i[0]]], len(i), int(best), min(words[j] for j in w[i] if counts[j] == best)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of ``forms`` (word, form): the last word that its forms lead to, in doubling steps."""
    now = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(now.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        now = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return now


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5, drop_one_in: int = 0) -> DataFrame:
    """One row per frequent word of ``docs`` (doc_id, text): word, form, root, n, n_near, form_n.

    Words are letter runs (``A-Z`` lower-cased) of at least ``least_length``
    letters and ``least_count`` occurrences ``n``.  ``n_near`` counts the other
    words that differ by one letter.  The most frequent of them (ties: the
    first in code-point order) is a word's ``form`` if it occurs at least
    ``factor`` times as often; ``root`` follows the forms to the last.

    ``drop_one_in`` plants errors to measure the grouping by: that share of the
    (document, word) pairs loses a letter, chosen by crc32 of ``doc_id:word``.
    Null texts have no words, a null doc_id counts as an empty one, repeated
    rows count each, and texts of any length are read whole.
    """
    if least_length < 2:
        raise ValueError("words of fewer than two letters share no half with their near words")
    words = staged(word_counts(docs, drop_one_in, least_length).filter(F.col("n") >= least_count), "words")
    groups = staged(grouped(words, least_length), "groups")
    shard = F.pmod(F.xxhash64(*GROUP), F.lit(1 + groups.count() // (2 * CROWDED)))
    near = (groups.groupBy(shard.alias("shard")).applyInArrow(near_words, FOUND)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    found = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.n") >= factor * F.col("n"), F.col("best")).alias("best"))
        .select("word", F.col("best.near").alias("form"), "n", "n_near", (-F.col("best.n")).alias("form_n")), "variants")
    return (found.join(roots(found.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
