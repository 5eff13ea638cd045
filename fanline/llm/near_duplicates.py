"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

The elements of a text arrive by Poisson processes with their weights as rates.
Each arrival falls on a random register, which keeps the element that came
first, and elements drop out once they come later than what all registers hold.
Two texts agree in a register with the probability Jaccard similarity.  Texts
that share a band of registers are compared with a few pivots of that band first,
which joins most groups; then all pairs that are still in different groups are settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.llm.common import WordHashes, slices, staged, texts_of
from fanline.llm.components import components

#: Bits of the map of wanted documents: 8 MB, in pieces as large as Spark's bitmap functions build.
MAP_BITS, PIECE_BITS = 1 << 26, 1 << 15


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: equal inputs give equal, others unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[bytes], hashes: WordHashes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words and how often each occurs; a shorter text is one shingle."""
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(h))
    out = np.zeros(len(h) - size + 1, np.uint64)
    for i in range(size):
        out = mixed(out + h[i:len(h) - size + 1 + i])
    return np.unique(out, return_counts=True)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """ProbMinHash registers of each text, given as its shingles and their weights."""
    element = np.concatenate([x for x, _ in texts])
    weight = np.concatenate([w for _, w in texts]).astype(float)
    text = np.repeat(np.arange(len(texts)), [len(x) for x, _ in texts])
    first = np.full((len(texts), registers), np.inf)
    holder = np.zeros((len(texts), registers), np.uint64)
    time, turn = np.zeros(len(element)), 0
    while len(element):
        turn += 1
        draw = mixed(element + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(24)).astype(float) + 0.5) / (1 << 40)) / weight
        at = text * registers + ((draw & np.uint64(0xFFFFFF)) * np.uint64(registers) >> np.uint64(24)).astype(np.int64)
        np.minimum.at(first.reshape(-1), at, time)
        won = first.reshape(-1)[at] == time
        holder.reshape(-1)[at[won]] = element[won]
        active = time < first.max(axis=1)[text]
        element, weight, text, time = element[active], weight[active], text[active], time[active]
    return holder


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets; the ordinary one if all weights are equal."""
    every = np.union1d(a[0], b[0])
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, a[0])], y[np.searchsorted(every, b[0])] = a[1], b[1]
    with np.errstate(divide="ignore"):
        ratio = y / x
    order = np.argsort(ratio, kind="stable")
    x, y = x[order], y[order]
    # For each element, x counts where its share is the larger one, else y.
    below, above = np.cumsum(x), y.sum() - np.cumsum(y)
    both = (x > 0) & (y > 0)
    return float((1 / (below[both] / x[both] + above[both] / y[both])).sum())


def most_similar(texts: list[tuple[np.ndarray, np.ndarray]], split: int, columns: int = 4096) -> np.ndarray:
    """Upper bounds of the similarity of each of the first ``split`` texts to each text; exact if no shingle repeats in its text."""
    element = np.concatenate([x for x, _ in texts])
    weight = np.concatenate([w for _, w in texts]).astype(np.float32)
    text = np.repeat(np.arange(len(texts)), [len(x) for x, _ in texts])
    total = np.bincount(text, weight, len(texts))
    _, at, n = np.unique(element, return_inverse=True, return_counts=True)
    # Only shingles of several texts count; each gets a column.
    column = (np.cumsum(n > 1) - 1)[at]
    shared = np.flatnonzero(n[at] > 1)
    shared = shared[np.argsort(column[shared], kind="stable")]
    column, text, weight = column[shared], text[shared], weight[shared]
    both, larger = np.zeros((split, len(texts))), np.zeros((split, len(texts)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        part = slice(*np.searchsorted(column, [start, start + columns]))
        width = int(column[part][-1]) - start + 1
        has, more = np.zeros((len(texts), width), np.float32), np.zeros((len(texts), width), np.float32)
        has[text[part], column[part] - start] = 1
        more[text[part], column[part] - start] = weight[part] - 1
        both += has[:split] @ has.T
        if (repeats := more.any(axis=0)).any():
            has, more = has[:, repeats], more[:, repeats]
            larger += more[:split] @ has.T + has[:split] @ more.T
    # A shared element adds at most its larger weight over the sum of all larger weights.
    return (both + larger) / (total[:split, None] + total - both)


def links_between(texts: list[tuple[np.ndarray, np.ndarray]], groups: np.ndarray, split: int, threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that connect all ``groups`` which such pairs connect; one is of the first ``split`` texts."""
    groups, found = groups.copy(), []
    for i, row in enumerate(most_similar(texts, split) >= threshold - 1e-6):
        for j in np.flatnonzero(row & (groups != groups[i])):
            if groups[i] != groups[j] and similarity(texts[i], texts[j]) >= threshold:
                found.append((i, int(j)))
                groups[groups == groups[j]] = groups[i]
    return found


def texts_named(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of its doc_ids that ``ids`` (doc_id) names; ids may repeat.

    Texts are long and few of them are named, so a bitmap of hashed ids, whose size
    does not depend on their number, drops most others before texts are shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS))
    piece, bit = F.floor(place / PIECE_BITS), (place % PIECE_BITS).cast("int")
    pieces = ids.groupBy(piece.alias("piece")).agg(F.bitmap_construct_agg(bit).alias("map"))
    byte = F.conv(F.hex(F.substring("map", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = docs.withColumn("piece", piece).join(F.broadcast(pieces), "piece").filter(F.getbit(byte, bit % 8) == 1)
    # An inner join, as a semi join would be moved before the bitmap.
    return likely.select(docs.columns).join(ids.distinct(), "doc_id").dropDuplicates(["doc_id"])


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, bands: int = 24, rows: int = 5,
                    turns: int = 3, pivots: int = 4, block: int = 512, block_shingles: int = 1 << 19) -> DataFrame:
    """Per document (doc_id, text): ``group_id``, the smallest doc_id of its near duplicates, and ``kept``.

    Documents are near duplicates if their shingles of ``size`` words have a
    probability Jaccard similarity of ``threshold`` or more, or if such pairs
    connect them.  Words are lower-cased (A-Z) runs without ASCII white space.
    Texts without words, nulls included, are near no other.  Rows that repeat a
    doc_id share one group.  ``kept`` marks one document of each group.

    Each document meets, in each of its ``bands``, the most central document
    and then ``turns - 1`` times ``pivots`` others.  In bands that still hold several
    groups, the documents outside the largest one are then compared with all
    others, in pairs of blocks of about ``block`` documents or ``block_shingles``
    shingles, so no link between two groups that share a band is missed.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            words = [text.lower().split() for text in texts_of(batch["text"])]
            found = signatures([shingles(w, hashes, size) for w in words], bands * rows).reshape(len(words), bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(words), bands))
            for i in range(rows):
                keys = mixed(keys + found[:, :, i])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([xxhash.xxh3_128_digest(b" ".join(w)) if w else None for w in words], pa.binary()),
                pa.array([list(k) if w else [] for k, w in zip(keys.view(np.int64), words)], pa.list_(pa.int64()))], ["doc_id", "same", "bands"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, 256):
            a, b = ([shingles(t.lower().split(), hashes, size) for t in texts_of(batch[c])] for c in ("text_a", "text_b"))
            close = pa.array([similarity(x, y) >= threshold for x, y in zip(a, b)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], close], ["a", "b", "close"])

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            found = [shingles(t.lower().split(), hashes, size) for t in texts_of(batch["text"])]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(x) for x, _ in found], pa.int64()), pa.array([x.tobytes() for x, _ in found], pa.binary()),
                pa.array([w.astype(np.uint32).tobytes() for _, w in found], pa.binary())], ["a", "size", "elements", "weights"])

    def settle(block: pa.Table) -> pa.Table:
        # The documents outside the band's largest group come first.
        block = block.sort_by([("outside", "descending")])
        ids = block["a"].to_numpy()
        texts = [(np.frombuffer(x, np.uint64), np.frombuffer(w, np.uint32)) for x, w in zip(block["elements"].to_pylist(), block["weights"].to_pylist())]
        found = links_between(texts, block["group"].to_numpy(), pc.sum(block["outside"]).as_py() or 0, threshold)
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()), "b": pa.array([ids[j] for _, j in found], pa.int64())})

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    signed = staged(docs.mapInArrow(sign, "doc_id bigint, same binary, bands array<bigint>"), "signatures")
    # Texts of the same words are one class, which goes on as its first document.
    # They are written before the join: in one stage with their count, a large class could not be split over tasks.
    classes = staged(signed.filter("same is not null").groupBy("same").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                     .filter("n > 1").drop("n"), "equal-texts")
    classed = staged(signed.select("doc_id", "same", "bands").join(classes, "same", "left")
                     .select("doc_id", F.coalesce("first_id", "doc_id").alias("first_id"), "bands")
                     .withColumn("bands", F.when(F.col("doc_id") == F.col("first_id"), F.col("bands"))), "classes")
    members = classed.filter("bands is not null").select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.min("a").alias("least"), F.max("a").alias("most"), F.count(F.lit(1)).alias("n")).filter("least <> most")
    members = members.join(crowded.select("band", "n"), "band")
    # The original of many edited copies shares more bands than any of them, so it is the first pivot.
    central = members.groupBy("a").agg(F.sum("n").alias("crowd"))
    members = staged(members.join(central, "a").select("a", "band", "crowd", F.col("a").alias("group")), "bands")
    tried = links = None
    orders_of = [[-F.col("crowd")], *([F.xxhash64("a", F.lit(turn), F.lit(i)) for i in range(pivots)] for turn in range(1, turns))]
    for turn, orders in enumerate(orders_of, 1):
        chosen = (members.groupBy("band").agg(
            F.min("group").alias("least"), F.max("group").alias("most"),
            F.array_distinct(F.array(*(F.min(F.struct(order.alias("o"), "a", "group")).dropFields("o") for order in orders))).alias("p"))
            .filter("least <> most").select("band", F.explode("p").alias("p")))
        # Documents already in the pivot's group need no comparison.
        pairs = (members.join(chosen, "band").filter("group <> p.group")
                 .select(F.least("a", "p.a").alias("a"), F.greatest("a", "p.a").alias("b")).distinct())
        if tried is not None:
            pairs = pairs.join(tried.select("a", "b"), ["a", "b"], "left_anti")
        pairs = staged(pairs, "pairs")
        texts = staged(texts_named(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), "texts")
        both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
        found = staged(both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a bigint, b bigint, close boolean"), "compared")
        tried = found if tried is None else tried.unionAll(found)
        new = found.filter("close").select("a", "b")
        links = new if links is None else links.unionAll(new)
        # Before the last turn, groups only spare comparisons, and one pass joins most of them.
        groups = components(links, None if turn == len(orders_of) else 1)
        if turn == len(orders_of):
            groups = staged(groups, "groups")
        members = staged(members.drop("group").join(groups.select(F.col("id").alias("a"), F.col("component").alias("group")), "a", "left")
                         .withColumn("group", F.coalesce("group", "a")), "bands")
    # Where all but one document were pivots, every pair has been compared.
    met = F.array_distinct(F.array(*(F.min(F.struct(order.alias("o"), "a"))["a"] for orders in orders_of for order in orders)))
    open_bands = (members.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count(F.lit(1)).alias("n"), F.size(met).alias("met"))
                  .filter("least <> most and met < n - 1").select("band"))
    rest = staged(members.join(open_bands, "band").select("a", "band", "group"), "open-bands")
    texts = staged(texts_named(docs, rest.select(F.col("a").alias("doc_id")))
                   .mapInArrow(shingle, "a bigint, size bigint, elements binary, weights binary"), "shingles")
    # Pairs inside a group are settled.  So those outside a band's largest group meet the whole band, block by block.
    largest = rest.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    rest = rest.join(staged(largest, "largest"), "band").withColumn("outside", F.col("group") != F.col("largest")).drop("largest")

    def blocks_of(chosen: DataFrame, name: str) -> DataFrame:
        return (chosen.join(texts.select("a", "size"), "a").groupBy("band")
                .agg(F.ceil(F.greatest(F.count(F.lit(1)) / block, F.sum("size") / block_shingles)).cast("int").alias(name)))

    counts = staged(blocks_of(rest, "parts").join(blocks_of(rest.filter("outside"), "outside_parts"), "band"), "blocks")
    every = F.explode(F.sequence(F.lit(0), F.when(F.col("outside"), F.col("parts")).otherwise(F.col("outside_parts")) - 1))
    own = F.pmod(F.xxhash64("a", "band"), F.when(F.col("outside"), F.col("outside_parts")).otherwise(F.col("parts"))).cast("int")
    # In a band of several blocks, documents outside are sent once more, as part of the whole band.
    placed = rest.join(counts, "band")
    placed = placed.unionAll(placed.filter("outside and parts > 1").withColumn("outside", F.lit(False)))
    blocks = (placed.withColumn("own", own).withColumn("other", every).join(texts, "a")
              .select("a", "group", "outside", "elements", "weights", "band", F.when(F.col("outside"), F.col("own")).otherwise(F.col("other")).alias("x"),
                      F.when(F.col("outside"), F.col("other")).otherwise(F.col("own")).alias("y")))
    settled = staged(blocks.groupBy("band", "x", "y").applyInArrow(settle, "a bigint, b bigint"), "settled")
    groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(settled))
    groups = groups.select(F.col("id").alias("first_id"), "component")
    return (classed.select("doc_id", "first_id").join(groups, "first_id", "left")
            .select("doc_id", F.coalesce("component", "first_id").alias("group_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id"))))
