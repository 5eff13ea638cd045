"""Text statistics of whole documents, and robust multivariate outliers among them.

For each language and source, the minimum-covariance-determinant estimate finds
the centre and spread of the half of the documents that lie closest together.
Documents far from it by Mahalanobis distance are rejected.  All steps are sums
over all rows by group, so a source with most of the rows is split like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.llm.common import WordHashes, slices, staged, texts_of

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
CONTINUATION = bytes(range(0x80, 0xC0))
#: Statistics, and the spread that each has at least; the smallest that matters for quality.
FEATURES = {"word_length": 0.06, "symbols": 0.05, "dup_lines": 0.1, "repeats": 0.1}


def text_counts(text: bytes, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """COUNTS of a text; words are runs without ASCII white space."""
    words = text.split()
    n = len(words)
    letters = b"".join(words)
    lines, repeated = set(), 0
    for line in text.split(b"\n"):
        if line.strip():
            repeated += line in lines
            lines.add(line)
    covered = 0
    if n > 3:
        h = np.fromiter(map(hashes.__getitem__, words), np.uint64, n)
        windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + (h[1:-1] ^ (h[1:-1] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + (h[2:] ^ (h[2:] >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        order = np.argsort(windows, kind="stable")
        same = np.diff(windows[order]) == 0
        if same.any():
            twice = np.zeros(n, bool)
            starts = np.concatenate([order[1:][same], order[:-1][same]])
            for step in range(3):
                twice[starts + step] = True
            covered = int(twice.sum())
    return n, len(letters.translate(None, CONTINUATION)), len(text.translate(None, NOT_SYMBOLS)), repeated, covered


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and COUNTS of every whole text; a null text has no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            found = np.array([text_counts(text, hashes) for text in texts_of(batch["text"])], np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "lang", "source")), *map(pa.array, found.T)], ["doc_id", "lang", "source", *COUNTS])

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("text").cast("string"))
    return docs.mapInArrow(count, "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def features() -> dict[str, F.Column]:
    """Shares and means, transformed so that ordinary texts lie in one round cloud."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"word_length": F.log1p(F.col("word_chars") / words), "symbols": F.sqrt(F.col("n_symbols") / words),
            "dup_lines": F.sqrt(F.col("n_dup_lines") / words), "repeats": F.asin(F.sqrt(F.col("n_repeat_words") / words))}


def estimates(core: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group of ``core``, the half of the documents that was chosen."""
    names, k = list(FEATURES), len(FEATURES)
    cells = [(i, j) for i in range(k) for j in range(i, k)]
    found = core.groupBy("lang", "source").agg(
        *(F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)),
        *(F.avg(F.col(names[i]) * F.col(names[j])).alias(f"q_{i}_{j}") for i, j in cells))
    # The half that lies closest together understates a normal spread; 2 restores it with a margin.
    found = found.withColumns({f"c_{i}_{j}": 2 * (F.col(f"q_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}")) + (FEATURES[names[i]] ** 2 if i == j else 0.0)
                               for i, j in cells})
    cell = lambda i, j: F.col(f"c_{min(i, j)}_{max(i, j)}")
    # Sweeping a symmetric matrix on each of its diagonal cells leaves its negated inverse.
    for p in range(k):
        found = found.withColumns({f"c_{i}_{j}": -1 / cell(p, p) if i == j == p else cell(i, j) / cell(p, p) if p in (i, j)
                                   else cell(i, j) - cell(i, p) * cell(p, j) / cell(p, p) for i, j in cells})
    return found.select("lang", "source", F.array(*(F.col(f"m_{i}") for i in range(k))).alias("centre"),
                        F.array(*(-cell(i, j) for i in range(k) for j in range(k))).alias("inverse"))


def with_distance(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance ``d2`` from their group's estimate."""
    k = len(FEATURES)
    apart = [F.col(name) - F.col("centre")[i] for i, name in enumerate(FEATURES)]
    d2 = sum(apart[i] * apart[j] * F.col("inverse")[i * k + j] for i in range(k) for j in range(k))
    key = lambda side: F.struct(F.col(f"{side}.lang"), F.col(f"{side}.source"))
    joined = rows.alias("r").join(fits.alias("f"), key("r").eqNullSafe(key("f")), "left")
    return joined.select("r.*", d2.alias("d2"))


def reject_outliers(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, cutoff: float = 60.0,
                    steps: int = 4) -> DataFrame:
    """Per document its counts, ``base_failed``, the squared distance ``d2`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` per cent of them in repeated 3-word windows.  Of the
    others, those with ``d2`` above ``cutoff`` are rejected.  The estimate
    starts at the medians and takes ``steps`` concentration steps.  Null
    languages and sources are groups of their own; a group of few documents
    has the least spread that FEATURES names.  Repeated rows count each.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = staged(text_statistics(docs).withColumn("base_failed", base).withColumns(features()), "text-statistics")
    sound = rows.filter(~F.col("base_failed")).select("lang", "source", *FEATURES)
    start = np.diag(1 / np.square(list(FEATURES.values()))).ravel().tolist()
    fits = staged(sound.groupBy("lang", "source").agg(
        F.array(*(F.percentile_approx(c, 0.5, 1000) for c in FEATURES)).alias("centre"),
        F.array(*map(F.lit, start)).alias("inverse")), "estimates")
    for _ in range(steps):
        apart = with_distance(sound, fits)
        half = apart.groupBy("lang", "source").agg(F.percentile_approx("d2", 0.5, 1000).alias("half"))
        key = lambda side: F.struct(F.col(f"{side}.lang"), F.col(f"{side}.source"))
        core = apart.alias("a").join(half.alias("h"), key("a").eqNullSafe(key("h"))).filter("d2 <= half").select("a.*")
        fits = staged(estimates(core), "estimates")
    scored = with_distance(rows, fits)
    return scored.select("doc_id", *COUNTS, "base_failed", "d2", (~F.col("base_failed") & (F.coalesce("d2", F.lit(0.0)) <= cutoff)).alias("kept"))
