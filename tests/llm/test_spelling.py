from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from odd_documents import no_documents, odd_documents

from fanline.llm import spelling


def letters_dropped(doc_id, run, one_in):
    h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
    return run if h % one_in else run[:h % len(run)] + run[h % len(run) + 1:]


def near(a, b):
    """Whether one letter put in, left out or replaced turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_brute_force(docs, least_length, least_count, factor, one_in):
    n = Counter(letters_dropped(doc_id, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run), one_in)
                for doc_id, text in docs for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: k for w, k in n.items() if len(w) >= least_length and k >= least_count}
    found = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: f[0] if f and n[f[0]] >= factor * n[w] else None for w, f in found.items()}
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(found[w]), n.get(form[w]))
    return rows


@pytest.mark.parametrize("crowded, block", [(50_000, 2048), (7, 64)])
def test_variants_by_brute_force(spark, monkeypatch, crowded, block):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    monkeypatch.setattr(spelling, "BLOCK", block)
    # Made up: families of misspelt words, with accents, long words and chains of ever more frequent forms.
    words = {"strasse": 3000, "Straße": 40, "strase": 90, "strse": 5, "stráse": 7, "strasses": 2, "xtrasse": 2, "garden": 60, "gardén": 12, "gärden": 12, "gardem": 2, "agarden": 2,
             "a" * 300: 11, "a" * 301: 2, "b" + "a" * 299: 2, "ab": 50, "÷×÷×÷×": 20} | {f"word{chr(97 + i)}{chr(97 + j)}xyz": 2 + i * j for i in range(9) for j in range(9)}
    docs = [(i % 9, " ".join([w] * (n // 9 + 1))) for i in range(9) for w, n in words.items()] + [(None, "garden Garden"), (3, None), (3, "")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, word string, n int")
    for least_length, one_in in ((5, 7), (2, 10**9)):
        found = {r.word: tuple(r[1:]) for r in spelling.spelling_variants(frame, least_length, 5, 5, one_in).select("word", "form", "root", "n", "n_near", "form_n").collect()}
        assert found == by_brute_force(docs, least_length, 5, 5, one_in)
        assert found["strase"][0] == "strasse"


def test_odd_documents(spark):
    docs = odd_documents(spark)
    found = {r.word: tuple(r[1:]) for r in spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert found == by_brute_force([(r.doc_id, r.text) for r in docs.collect()], 6, 5, 5, 10**9)
    assert spelling.spelling_variants(no_documents(spark)).count() == 0
