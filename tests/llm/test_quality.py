from __future__ import annotations

import zlib
from collections import Counter
from math import log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from odd_documents import SCHEMA, no_documents, odd_documents, prose

from fanline.llm import near_duplicates as N
from fanline.llm.common import WordHashes
from fanline.llm.importance import resample, smallest_kept, with_gumbel
from fanline.llm.quality_rules import FEATURES, estimates, reject_outliers
from fanline.llm.recurrent_lm import CLASSES, HIDDEN, Network, score_documents, windows, words_of


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", None, None, None) for i, t in enumerate(texts)], SCHEMA)


def test_text_counts_by_brute_force(spark):
    docs = odd_documents(spark).filter("length(text) < 5000 or text is null").dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in reject_outliers(docs).collect()}
    for row in docs.collect():
        words = [w.decode() for w in (row.text or "").encode().split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        r = found[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or len(covered) > len(words) / 2) and not (r.base_failed and r.kept)
    assert reject_outliers(no_documents(spark)).count() == 0


def test_outliers_go_and_plain_documents_stay(spark):
    odd = [" ".join(w + "$$$" for w in prose(900 + i, 100).split()) for i in range(5)]
    kept = {r.doc_id for r in reject_outliers(documents(spark, [prose(i, 60 + i) for i in range(60)] + odd)).collect() if r.kept}
    assert kept == set(range(60))


def test_estimates_of_correlated_statistics(spark):
    rng, floor = np.random.default_rng(5), np.diag(np.square(list(FEATURES.values())))
    rows = {source: rng.normal(size=(n, 4)) @ rng.normal(size=(4, 4)) + 3 for source, n in (("web", 300), (None, 40), ("one", 1))}
    data = [(None, source, *map(float, row)) for source, found in rows.items() for row in found]
    schema = "lang string, source string, " + ", ".join(f"{c} double" for c in FEATURES)
    result = estimates(spark.createDataFrame(data, schema)).collect()
    assert {r.source for r in result} == set(rows)
    for r in result:
        found = rows[r.source]
        assert np.allclose(r.centre, found.mean(axis=0))
        assert np.allclose(np.reshape(r.inverse, (4, 4)), np.linalg.inv(2 * np.cov(found.T, bias=True) + floor), rtol=1e-6)


def test_resampling_rejects_unlabelled_junk(spark):
    junk = [" ".join(w.upper() + "!!" for w in prose(900 + i, 100).split()) for i in range(20)]
    docs = documents(spark, [prose(i, 80) for i in range(100)] + junk)
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i in range(0, 120, 2)], "doc_id bigint, quality int, toxic int")
    assert {r.doc_id for r in resample(docs, labels).collect() if r.kept} == set(range(100))
    assert resample(no_documents(spark), labels).count() == 0
    odd = resample(odd_documents(spark), labels.limit(0)).collect()
    assert len(odd) == 14 and not any(r.kept for r in odd if r.doc_id in (0, 1, 2))


def test_draws_follow_the_weights(spark):
    # One of three documents, 8,000 times: as often as its share of the weights.
    rows = spark.createDataFrame([(1, 0.0), (2, log(2)), (3, log(4))], "doc_id bigint, w double").crossJoin(spark.range(8000).withColumnRenamed("id", "seed"))
    first = (rows.withColumn("draw", with_gumbel(F.col("w"), F.col("doc_id"), F.col("seed"))).groupBy("seed")
             .agg(F.max_by("doc_id", "draw").alias("doc_id")).groupBy("doc_id").count().collect())
    assert {r.doc_id: r["count"] / 8000 for r in first} == pytest.approx({1: 1 / 7, 2: 2 / 7, 3: 4 / 7}, abs=0.02)


def test_each_seed_draws_other_documents(spark):
    docs = documents(spark, [prose(i, 80) for i in range(60)])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id bigint, quality int, toxic int")
    drawn = [{r.doc_id for r in resample(docs, labels, share=0.5, seed=seed).collect() if r.kept} for seed in (0, 7)]
    assert [len(x) for x in drawn] == [30, 30] and drawn[0] != drawn[1]


def test_smallest_kept_is_the_kth_largest(spark):
    values = [float(i % 700) for i in range(9000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 4000, 9000):
        assert smallest_kept(rows, "v", k) == sorted(values, reverse=True)[k - 1]


def test_similarity_and_registers_agree():
    hashes, a = WordHashes(), prose(1, 300).encode().split()
    b = [b"x" if i % 60 == 0 else w for i, w in enumerate(a)] + a[:40]
    x, y = N.shingles(a, hashes, 5), N.shingles(b, hashes, 5)
    # By definition: sum over shared elements of 1 / sum of the larger relative weight.
    p, q = dict(zip(*map(np.ndarray.tolist, x))), dict(zip(*map(np.ndarray.tolist, y)))
    exact = sum(1 / sum(max(p.get(j, 0) / p[i], q.get(j, 0) / q[i]) for j in {*p, *q}) for i in {*p} & {*q})
    assert N.similarity(x, y) == pytest.approx(exact)
    registers = N.signatures([x, y], 20_000)
    assert (registers[0] == registers[1]).mean() == pytest.approx(exact, abs=0.02)


def test_near_duplicates_by_brute_force(spark):
    texts = []
    for i in range(25):
        base = prose(i, 150).split()
        texts += [" ".join(base), " ".join(base), " ".join(["new", *base]), " ".join(w if j % 75 else "other" for j, w in enumerate(base)), " ".join(base[::-1])]
    hashes = WordHashes()
    sets = [N.shingles(t.split(), hashes, 5) for t in (t.encode() for t in texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and N.similarity(sets[i], sets[j]) >= 0.8:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert {r.doc_id: r.group_id for r in N.near_duplicates(documents(spark, texts)).collect()} == dict(enumerate(group))


def test_edited_copies_without_their_original_by_brute_force(spark):
    # Made-up copies with two words replaced; each is similar to only a few others.
    base, rng, texts = prose(7, 100).split(), np.random.default_rng(7), []
    for i in range(250):
        words = list(base)
        for at in rng.choice(100, 2, replace=False):
            words[at] = f"new{i}x{at}"
        # Some repeat a part, so that not all their shingles weigh the same.
        texts.append(" ".join(words + words[:8] if i % 4 == 0 else words))
    sets = [N.shingles(t.encode().split(), WordHashes(), 5) for t in texts]
    group = np.arange(len(texts))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and N.similarity(sets[i], sets[j]) >= 0.8:
                group[np.isin(group, [group[i], group[j]])] = min(group[i], group[j])
    assert 1 < len(set(group.tolist())) < 250
    assert {r.doc_id: r.group_id for r in N.near_duplicates(documents(spark, texts), block=60).collect()} == dict(enumerate(group.tolist()))


def test_near_duplicates_of_odd_documents(spark):
    found = N.near_duplicates(odd_documents(spark)).collect()
    groups = {r.doc_id: r.group_id for r in found}
    assert len(found) == 14 and groups[6] == 5 and all(groups[i] == i for i in (0, 1, 2, 3, 4, 5, 7, 8))
    assert N.near_duplicates(no_documents(spark)).count() == 0


def test_gradients_by_differences():
    rng = np.random.default_rng(0)
    network = Network(np.arange(CLASSES))
    network.weights = [w.astype(float) + rng.normal(0, 0.1, w.shape) for w in network.weights]
    classes = rng.integers(0, CLASSES, (6, 4))
    classes[3, 1] = 0

    def loss():
        h, total = np.zeros((4, HIDDEN)), 0.0
        for before, after in zip(classes[:-1], classes[1:]):
            h = network.step(before, h)[0]
            total -= network.log_softmax(h)[range(4), after].sum()
        return total / 20

    for weights, gradient in zip(network.weights, network.gradients(classes, np.zeros((4, HIDDEN)))[0]):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights[at] += 1e-5
        up = loss()
        weights[at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(gradient[at], rel=1e-4)
        weights[at] += 1e-5


def test_training_meets_every_class_of_whole_texts_once():
    rng = np.random.default_rng(3)
    texts = [bytes([*rng.integers(1, CLASSES, n).tolist(), 0]) for n in (0, 5, 31, 32, 64, 500, 3)]
    found = list(windows(texts, 3))
    assert sum(int(real.sum()) for _, real in found) == sum(map(len, texts))
    lanes = [b"".join(bytes(classes[1:, lane][real[:, lane]].tolist()) for classes, real in found) for lane in range(3)]
    assert sorted(x for lane in lanes for x in lane.split(b"\0")[:-1]) == sorted(x[:-1] for x in texts)
    # Targets that only fill up a lane teach nothing.
    network = Network(np.arange(CLASSES))
    classes, h = np.array([[0, 0], [5, 0], [7, 0]]), np.zeros((2, HIDDEN))
    masked = network.gradients(classes, h, np.array([[True, False], [True, False]]))[0]
    assert all(np.allclose(a, b, atol=1e-6) for a, b in zip(masked, network.gradients(classes[:, :1], h[:1])[0]))


def test_held_out_documents_score_better_than_counts(spark):
    # Two made-up languages, which a state can tell apart and counts cannot.
    texts = [None, "", *(prose(i, 120) if i % 2 else prose(i, 120)[::-1] for i in range(200))]
    counts, found = Counter(), {r.doc_id: r for r in score_documents(documents(spark, texts)).collect()}
    held = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 == 2}
    for i, text in enumerate(texts):
        if i not in held:
            counts.update(words_of((text or "").encode()))
    for i, text in enumerate(texts):
        words = words_of((text or "").encode())
        base = sum(log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(words), sum(w in counts for w in words), counts.total())
        assert r.base_score == pytest.approx(base)
    assert sum(found[i].score for i in held) > 0.97 * sum(found[i].base_score for i in held)
    assert score_documents(no_documents(spark)).count() == 0
