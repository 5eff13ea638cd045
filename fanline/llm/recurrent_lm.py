"""Log-likelihood of whole documents by a gated recurrent language model.

The output softmax is factored: the state gives the probability of a word's
class, and a word's share of its class comes from counts over the whole corpus.
The most frequent words are classes of their own; the others share one with the
words of the same ending.  Training is truncated backpropagation over the whole of
every training document, on several workers whose weights are averaged.
"""

from __future__ import annotations

import heapq
import pickle
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.llm.common import slices, staged, texts_of

#: The end of a document, as a word; no text has an empty word.  It is class 0.
END = b""
CLASSES, SINGLE, HIDDEN = 128, 64, 24
WINDOW, LANES = 32, 1024
#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT = 1 << 18


def ending_class(word: bytes) -> int:
    return SINGLE + zlib.crc32(word[-2:]) % (CLASSES - SINGLE)


def windows(texts: Iterable[bytes], lanes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole texts of classes, one after the other in each lane, cut in windows.

    A window has the class before it and WINDOW more of each lane, and which of
    these are of a text; the others only fill up lanes that have run out.
    """
    texts, left, at, last = iter(texts), [b""] * lanes, [0] * lanes, np.zeros(lanes, np.uint8)
    while True:
        classes, real = np.zeros((lanes, WINDOW + 1), np.uint8), np.zeros((lanes, WINDOW), bool)
        classes[:, 0] = last
        for lane in range(lanes):
            while len(left[lane]) - at[lane] < WINDOW and (text := next(texts, None)) is not None:
                left[lane], at[lane] = left[lane][at[lane]:] + text, 0
            part = np.frombuffer(left[lane][at[lane]:at[lane] + WINDOW], np.uint8)
            classes[lane, 1:len(part) + 1], real[lane, :len(part)] = part, True
            at[lane] += len(part)
        if not real.any():
            return
        last = classes[:, -1]
        yield classes.T, real.T


class Network:
    """Weights of the recurrent network over word classes."""

    def __init__(self, class_counts: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        share = (class_counts + 1) / (class_counts.sum() + CLASSES)
        self.weights = [rng.normal(0, 0.1, (CLASSES, 3 * HIDDEN)), rng.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)),
                        np.zeros((HIDDEN, CLASSES)), np.log(share)]
        self.weights = [w.astype(np.float32) for w in self.weights]

    def step(self, before: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state from the class before; the end of a document clears the state."""
        h = h * (before != 0)[:, None]
        x, u = self.weights[0][before], h @ self.weights[1]
        gates = 1 / (1 + np.exp(-(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])))
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * u[:, 2 * HIDDEN:])
        return new + keep * (h - new), h, keep, reset, new, u[:, 2 * HIDDEN:]

    def log_softmax(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.weights[2] + self.weights[3]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def log_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each text's classes, its end included."""
        # As many streams side by side as the longest text leaves full.
        sizes = [len(x) for x in texts]
        lanes: list[list[int]] = [[] for _ in range(min(LANES, len(texts), sum(sizes) // max(sizes) + 8))]
        load = [(0, lane) for lane in range(len(lanes))]
        for text in sorted(range(len(texts)), key=lambda i: -sizes[i]):
            size, lane = heapq.heappop(load)
            lanes[lane].append(text)
            heapq.heappush(load, (size + sizes[text], lane))
        stream = np.zeros((max(load)[0] + 1, len(lanes)), np.uint8)
        for lane, own in enumerate(lanes):
            joined = np.concatenate([texts[i] for i in own])
            stream[1:len(joined) + 1, lane] = joined
        found = np.empty((len(stream) - 1, len(lanes)), np.float32)
        # States lie between -1 and 1, which bounds the logits; 80 is safe to exponentiate.
        bias = self.weights[3] - max(0, float((np.abs(self.weights[2]).sum(axis=0) + self.weights[3]).max()) - 80)
        h = np.zeros((len(lanes), HIDDEN), np.float32)
        for at in range(0, len(found), WINDOW):
            target, states = stream[at + 1:at + 1 + WINDOW], []
            for before in stream[at:at + len(target)]:
                h = self.step(before, h)[0]
                states.append(h)
            logits = np.concatenate(states) @ self.weights[2] + bias
            picked = logits[np.arange(target.size), target.reshape(-1)]
            found[at:at + len(target)] = (picked - np.log(np.exp(logits, out=logits).sum(axis=1))).reshape(target.shape)
        out = np.empty(len(texts))
        for lane, own in enumerate(lanes):
            ends = np.cumsum([sizes[i] for i in own])
            out[own] = np.add.reduceat(found[:ends[-1], lane].astype(float), [0, *ends[:-1]])
        return out

    def gradients(self, classes: np.ndarray, h: np.ndarray, real: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
        """Gradients of the mean loss over the ``real`` targets of one window (time, lanes), and the state after it."""
        steps = []
        for before in classes[:-1]:
            steps.append(self.step(before, h))
            h = steps[-1][0]
        states = np.concatenate([s[0] for s in steps])
        error = np.exp(self.log_softmax(states))
        error[np.arange(len(error)), classes[1:].reshape(-1)] -= 1
        if real is not None:
            error *= real.reshape(-1, 1)
        error /= len(error) if real is None else real.sum()
        into = (error @ self.weights[2].T).reshape(len(steps), -1, HIDDEN)
        d_u, d_x, later = np.zeros_like(self.weights[1]), [], 0
        for (_, old, keep, reset, new, inner), direct, before in zip(reversed(steps), into[::-1], classes[-2::-1]):
            d = direct + later
            d_new = d * (1 - keep) * (1 - new * new)
            d_keep, d_reset = d * (old - new) * keep * (1 - keep), d_new * inner * reset * (1 - reset)
            d_x.append(np.concatenate([d_keep, d_reset, d_new], axis=1))
            d_h = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            d_u += old.T @ d_h
            later = (d * keep + d_h @ self.weights[1].T) * (before != 0)[:, None]
        at = classes[-2::-1].reshape(-1).astype(np.int64)[:, None] * 3 * HIDDEN + np.arange(3 * HIDDEN)
        d_in = np.bincount(at.reshape(-1), np.concatenate(d_x).reshape(-1), CLASSES * 3 * HIDDEN).reshape(CLASSES, -1)
        return [d_in, d_u, states.T @ error, error.sum(axis=0)], h

    def train(self, texts: Iterable[bytes], least_steps: int = 200, most_epochs: int = 20, lanes: int = 256, rate: float = 0.01) -> None:
        """Adam over whole texts of classes, window by window with the state carried on.

        Goes over few texts again, but not so often that it learns them by heart;
        no more of them are held than that takes.
        """
        mean, square = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        held, size, n = [], 0, 0

        def first_pass() -> Iterator[bytes]:
            nonlocal size
            for text in texts:
                if size < least_steps * lanes * WINDOW:
                    held.append(text)
                    size += len(text)
                yield text

        for epoch in range(most_epochs):
            if n >= least_steps:
                break
            order = np.random.default_rng(epoch).permutation(len(held))
            h = np.zeros((lanes, HIDDEN), np.float32)
            for classes, real in windows((held[i] for i in order) if epoch else first_pass(), lanes):
                grads, h = self.gradients(classes, h, real)
                n += 1
                for w, m, s, g in zip(self.weights, mean, square, grads):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** n)) / (np.sqrt(s / (1 - 0.99 ** n)) + 1e-8)


def words_of(text: bytes) -> list[bytes]:
    """Words without ASCII white space, A-Z in lower case, and the end."""
    return [*text.lower().split(), END]


def count_words(training: DataFrame, held: int = 500_000) -> DataFrame:
    """(word, n) over all training texts; a task holds at most about ``held`` words before it passes them on."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in slices(batches, 128):
            for text in texts_of(batch["text"]):
                found.update(words_of(text))
            if len(found) > held:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
                found = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return staged(training.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")


def score_documents(docs: DataFrame, rounds: int = 2, trainers: int = 12) -> DataFrame:
    """Per document (doc_id, text): held_out, token counts, the count model's and the network's log10 probability.

    Learns from documents whose crc32(doc_id as text) mod 7 is not 2; the others
    are held out.  A null text is empty and has only its end; a null doc_id
    counts as an empty text in the rule.  Repeated rows count and are scored
    each.  Words no training text has get the share of a count of zero plus one.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), held_out.alias("held_out"))
    training, spark = docs.filter(~F.col("held_out")), docs.sparkSession
    counts = count_words(training)
    frequent = [(bytes(r.word), r.n) for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    single = {END: 0}
    for word, _ in frequent[:SINGLE - 1]:
        single.setdefault(word, len(single))

    def sum_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
        for batch in batches:
            of = np.array([single[w] if w in single else ending_class(w) for w in batch["word"].to_pylist()], np.int64)
            tokens += np.bincount(of, batch["n"].to_numpy(), CLASSES).astype(np.int64)
            words += np.bincount(of, minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int64()), pa.array(tokens), pa.array(words)], ["class", "tokens", "words"])

    by_class = counts.mapInArrow(sum_classes, "class bigint, tokens bigint, words bigint").groupBy("class").agg(F.sum("tokens"), F.sum("words")).collect()
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for at, n_tokens, n_words in by_class:
        tokens[at], words[at] = n_tokens, n_words
    n_all, n_distinct = int(tokens.sum()), int(words.sum())
    table = spark.sparkContext.broadcast(pickle.dumps((frequent, single)))

    def lookup() -> tuple[dict, np.ndarray, np.ndarray]:
        """Index of each frequent word, and by index its class and log10 count plus one."""
        known, alone = pickle.loads(table.value)
        return ({w: i for i, (w, _) in enumerate(known)}, np.array([alone[w] if w in alone else ending_class(w) for w, _ in known], np.uint8),
                np.log10(np.array([n for _, n in known], float) + 1))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone = single
        for batch in slices(batches):
            rows = [bytes(alone[w] if w in alone else ending_class(w) for w in words_of(text)) for text in texts_of(batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["classes"])

    texts = staged(training.mapInArrow(classify, "classes binary"), "classes")
    network = Network(tokens)
    # Each worker gets enough texts to learn from in one pass, if there are as many.
    workers = min(trainers, texts.count() // 25_600 + 1)
    for _ in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], start: Network = network) -> Iterator[pa.RecordBatch]:
            own = (x for batch in batches for x in batch["classes"].to_pylist())
            if (first := next(own, None)) is not None:
                start.train(chain([first], own))
                yield pa.RecordBatch.from_pydict({"weights": [pickle.dumps(start.weights)]})

        learned = [pickle.loads(r.weights) for r in texts.repartition(workers).mapInArrow(learn, "weights binary").collect()]
        if learned:
            network.weights = [np.mean(w, axis=0).astype(np.float32) for w in zip(*learned)]
    class_total = np.log10(tokens + words + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, class_of, log_count = lookup()
        part, n = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            rows, classes = [], []
            for text in texts_of(batch["text"]):
                found = words_of(text)
                at = np.fromiter((index.get(w, -1) for w in found), np.int64, len(found))
                known = at >= 0
                rare = [found[i] for i in np.flatnonzero(~known)]
                own = np.empty(len(found), np.uint8)
                own[known] = class_of[at[known]]
                own[~known] = [0 if w == END else ending_class(w) for w in rare]
                classes.append(own)
                rows.append((part + n, len(found), int(known.sum()), float(log_count[at[known]].sum()), float(class_total[own].sum()), rare))
                n += 1
            if rows:
                log_p = network.log_likelihood(classes) / np.log(10)
                row, size, known, sums, totals, rare = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row, pa.int64()), batch["doc_id"], batch["held_out"], pa.array(size, pa.int64()), pa.array(known, pa.int64()),
                    pa.array(sums, pa.float64()), pa.array(log_p - np.array(totals)), pa.array(rare, pa.list_(pa.binary()))],
                    ["row", "doc_id", "held_out", "n_tokens", "n_frequent", "log_counts", "log_classes", "rare"])

    scored = staged(docs.mapInArrow(score, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_frequent bigint, "
                                           "log_counts double, log_classes double, rare array<binary>"), "scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")))
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(n_all + n_distinct + 1))).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"))
