from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from odd_documents import SCHEMA, no_documents, odd_documents, prose

from fanline.llm import repeated_passages as R
from fanline.llm.word_index import WordIndex


def by_brute_force(docs, window):
    words = [(text or "").encode().split() for _, text in docs]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    rows = []
    for (doc_id, _), w in zip(docs, words):
        goes = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        rows.append((doc_id, len(w), len(goes), b" ".join(x for i, x in enumerate(w) if i not in goes).decode()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("crowded, shard", [(5_000, 400_000), (3, 300)])
def test_removal_by_brute_force(spark, monkeypatch, crowded, shard):
    monkeypatch.setattr(R, "CROWDED", crowded)
    monkeypatch.setattr(R, "SHARD_WORDS", shard)
    shared = prose(50, 60).split()
    # Made up: passages of 8 to 60 words in other surroundings, a text that repeats itself, and one word over and over.
    texts = [f"{prose(200 + i, 20 + i)} {' '.join(shared[i % 7:8 + i])}\n\t{prose(300 + i, 30)}" for i in range(53)]
    texts += [prose(9, 50) + " x " + prose(9, 50), "same " * 90, prose(8, 12), prose(8, 12), prose(1, 36), "é " * 12 + prose(1, 35)]
    docs = odd_documents(spark).unionAll(spark.createDataFrame([(100 + i, t, None, None, None, None, None) for i, t in enumerate(texts)], SCHEMA))
    for window in (35, 12):
        found = sorted((tuple(r) for r in R.remove_repeats(docs, window).collect()), key=repr)
        assert found == by_brute_force([(r.doc_id, r.text) for r in docs.collect()], window)


def test_no_documents(spark):
    assert R.remove_repeats(no_documents(spark)).count() == 0


def test_matching_statistics_by_brute_force():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 4, n).astype(np.uint64) for n in (1, 7, 30, 50, 12)]
    weights = np.array([1, 1, 1, 1, 2])
    seen = Counter()
    for text, weight in zip(texts, weights.tolist()):
        for i in range(len(text)):
            for j in range(i + 1, min(i + 6, len(text)) + 1):
                seen[tuple(text[i:j])] += weight
    index = WordIndex(np.concatenate(texts), np.array([len(t) for t in texts]), weights, 6)
    for text, start in zip(texts, index.starts):
        for end in range(6, len(text) + 1):
            longest = max((n for n in range(7) if n == 0 or seen[tuple(text[end - n:end])] > 1))
            assert index.matching(np.array([start + end]), 6)[0] == longest
