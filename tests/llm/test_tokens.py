from __future__ import annotations

import random
from heapq import heappop, heappush

import numpy as np
import pytest
from odd_documents import no_documents, odd_documents
from tokenizers import Tokenizer

from fanline.llm.id_files import Codes, code_lengths, narrow, read_ids, widened, write_ids
from fanline.llm.packing import cut, fill_sequences, pack_documents
from fanline.llm.token_ids import TextEncoder, tokenizer_file
from fanline.llm.word_bpe import WordBpe, encode_decode

BYTES, WORDS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")


def expected(path, docs):
    """Sorted (doc_id, ids) by the library alone."""
    library = Tokenizer.from_file(path)
    return sorted((-1 if r.doc_id is None else r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())


def ids_of(rows):
    return sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)


def test_word_encoder_equals_the_library_on_random_text():
    rng, own, library = random.Random(0), WordBpe(WORDS), Tokenizer.from_file(WORDS)
    for _ in range(3000):
        text = "".join(rng.choice("abcdefghinorstu'éΣİ漢1!?<> \n") for _ in range(rng.randint(0, 40)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text
        assert own.decode(own.encode(text)).decode() == library.decode(ids, skip_special_tokens=False)


def test_word_encoder_equals_the_library_on_every_character():
    own, library = WordBpe(WORDS), Tokenizer.from_file(WORDS)
    texts = [f"a{chr(c)}1" for c in range(0x32000) if not 0xD800 <= c < 0xE000]
    found = library.encode_batch(texts, add_special_tokens=False)
    assert [t for t, x in zip(texts, found) if own.encode(t) != np.array(x.ids, "<u4").tobytes()] == []


def test_byte_encoder_equals_the_library_on_random_text():
    rng, own, library = random.Random(0), TextEncoder(BYTES), Tokenizer.from_file(BYTES)
    texts = ["".join(rng.choice("aabest'éΣ漢\u0301\u0120²1!?*.,_<     \t\n\u3000") for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    texts += ["a <|endoftext|> b", "a<|endoftext|> b <|endoftext|>", "", " ", "a ", " a", "a\n b\n"]
    for at in range(0, len(texts), 500):
        got = [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts[at:at + 500])]
        assert got == [library.encode(x, add_special_tokens=False).ids for x in texts[at:at + 500]]


def test_new_words_are_encoded_as_one_text(monkeypatch):
    own, texts = TextEncoder(BYTES), []
    encode = own._encode
    monkeypatch.setattr(own, "_encode", lambda pieces: texts.extend(pieces) or encode(pieces))
    own.encode(["some words, that nobody*** has met before"])
    assert sorted(texts) == ["***", ",", "some"]


def test_word_encoding_of_odd_documents(spark):
    docs = odd_documents(spark)
    assert ids_of(encode_decode(docs, WORDS).collect()) == expected(WORDS, docs)
    assert encode_decode(no_documents(spark), WORDS).count() == 0


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    heap, merged = counts.tolist(), 0
    while len(heap) > 1:
        merged += (pair := heappop(heap) + heappop(heap))
        heappush(heap, pair)
    assert (counts * code_lengths(counts, 30)).sum() == merged
    short = code_lengths(counts, 4)
    assert short.max() == 4 and (0.5 ** short).sum() <= 1


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_codes_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.4, n) % 700).astype(np.uint32)
    found, counts = np.unique(np.append(ids, 9), return_counts=True)
    order = np.argsort(counts, kind="stable")
    codes = Codes(found[order], code_lengths(counts[order], 12))
    bits, blocks = codes.encode(ids)
    assert n == 0 or (codes.decode(bits, blocks, n) == ids).all()


def test_ids_take_two_bytes_each_unless_one_needs_more():
    for ids, width in (([[1, 65535], [7]], 2), ([[1, 65536], [7]], 4)):
        stored = narrow([np.array(x, "<u4").tobytes() for x in ids])
        assert [len(x) for x in stored] == [2 * width, width]
        assert widened(stored, [2, 1]).tolist() == ids[0] + ids[1]


def test_id_files_hold_every_document_in_order(spark, tmp_path):
    docs = odd_documents(spark)
    write_ids(docs, BYTES, f"{tmp_path}/ids")
    rows = sorted(read_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    assert ids_of(rows) == [(i, [*x, 0]) for i, x in expected(BYTES, docs)]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert [r.doc_id for r in rows[1:]] == sorted(r.doc_id for r in rows[1:]) and rows[0].doc_id is None
    write_ids(no_documents(spark), BYTES, f"{tmp_path}/none")
    assert read_ids(spark, f"{tmp_path}/none").count() == 0


def test_cuts_cover_a_document_and_nearly_fill_their_shares():
    for length in range(1, 3000):
        pieces = cut(length, 1024, 1 / 32)
        assert sum(pieces) == length and all(1024 // p * p >= 1024 * 0.9 or p < 40 for p in pieces)


def test_open_pieces_fit():
    lengths = [random.Random(i).randint(1, 1024) for i in range(500)]
    sequences = fill_sequences(lengths, 1024)
    assert sorted(i for s in sequences for i in s) == list(range(500)) and max(sum(lengths[i] for i in s) for s in sequences) <= 1024


def test_packed_pieces_are_the_documents_and_fill_sequences(spark):
    docs = odd_documents(spark)
    pieces = pack_documents(docs.filter("doc_id <> 5"), BYTES).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(by_doc.get(p.doc_id, b"")) // 4 and len(p.ids) == 4 * p.length
        by_doc[p.doc_id] = by_doc.get(p.doc_id, b"") + p.ids
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {i: np.frombuffer(x, "<u4").tolist() for i, x in by_doc.items()} == {i: [*x, 0] for i, x in expected(BYTES, docs.filter("doc_id <> 5"))}
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 1024
    assert len(by_sequence) * 1024 < 1.02 * sum(p.length for p in pieces) + 1024
    assert pack_documents(no_documents(spark), BYTES).count() == 0
