from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from odd_documents import SCHEMA, no_documents, odd_documents, prose

from fanline.llm.target_sampling import Runs, sample_towards
from fanline.llm.word_arrays import Words, byte_table, text_slices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, most):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def by_brute_force(docs, target, most, buckets, percent, least):
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, most)[1])

    s, t = count(x for _, x in docs), count(target)
    gain = [floor(1000 * log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        words, found = features(text, most)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[:percent * len(able) // 100]):
        row[4] = rank + 1
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.mark.parametrize("most", [1, 3])
def test_draw_by_brute_force(spark, most):
    docs = odd_documents(spark).unionAll(spark.createDataFrame([(100 + i, prose(i, 15 + i % 30), None, None, None, None, None) for i in range(300)], SCHEMA))
    target = [prose(7, 400), None, "", "OTHER Words 42"]
    found = sample_towards(docs, spark.createDataFrame([(t, 1) for t in target], "text string, n int"), 40, most, 500)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == by_brute_force([(r.doc_id, r.text) for r in docs.collect()], target, most, 500, 40, 20)


def test_no_documents(spark):
    assert sample_towards(no_documents(spark), odd_documents(spark)).count() == 0
    assert sample_towards(odd_documents(spark), no_documents(spark), 100).filter("rank = 1").count() == 1


def test_hashes_equal_the_library():
    texts = pa.array(["".join(chr(97 + (i * j) % 26) for j in range(i)) + " é  " * (i % 3) for i in range(80)] + [None, "", " "])
    words = Words(texts, byte_table(b"\t\n\v\f\r "))
    found = [words.bytes[a:b].tobytes() for a, b in zip(words.start, words.end)]
    assert found == [w for t in texts.to_pylist() for w in (t or "").encode().split()]
    assert words.hashes(words.start, words.end).tolist() == [xxhash.xxh64_intdigest(w) for w in found]
    assert np.diff(words.first).tolist() == [len((t or "").split()) for t in texts.to_pylist()]
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    assert pa.Table.from_batches(text_slices([batch], size=100))["text"].to_pylist() == texts.to_pylist()


def test_runs_with_equal_hashes_keep_apart(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda self, start, end: np.zeros(len(start), np.uint64))
    runs = Runs(pa.array(["a b a longerthan8 longerthan9 b longerthan8", "longerthan"]), 1, 1000)
    assert sorted(runs.count[runs.count > 0]) == [1, 1, 2, 2, 2]
    assert runs.slot[0] == runs.slot[2] != runs.slot[1]
