"""Encode and decode with a word-level BPE vocabulary, without replaying its merges.

An Aho-Corasick automaton finds all tokens in a word.  The encoder takes the
longest token at each place that is compatible with the token before it, and
steps back where none is.  Two neighbours are compatible if the merges, in
order of rank, would not have joined pieces across their border; a sequence of
compatible neighbours is exactly what the merges give, so each place is tried
once and the time is linear in the word.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fanline.llm.common import slices

LAST = 1 << 30


class WordBpe:
    """A tokenizer file with a lower-casing normalizer, a split pattern and tokens that mark word ends."""

    def __init__(self, path: str, capacity: int = 1_000_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        # The library's own steps before the merges: other Unicode tables would split rare characters differently.
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        vocabulary = model["vocab"]

        # parts[t]: the two tokens merged into t; formed[t]: the rank of that merge.
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.formed: dict[int, int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocabulary[left], vocabulary[right]
            token = vocabulary[left + right]
            self.merges[pair] = rank
            if token not in self.parts:
                self.parts[token], self.formed[token] = pair, rank
        self.edges: tuple[dict, dict] = {}, {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            symbols = self._symbols(text)
            # A token that its own merges cannot give never appears.
            if token not in self.parts and len(symbols) == 1 or token in self.parts and self._apart(*self.parts[token], self.formed[token]):
                self.automaton.add_word(symbols, (len(symbols), token))
        self.automaton.make_automaton()

        # Decoding: token t is the bytes from offsets[t] to offsets[t + 1], with a space that parts it from the next.
        names = {token: text for text, token in [*vocabulary.items(), *self.special.items()]}
        texts = [(names.get(t, "") + " ").encode() for t in range(max(names) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.capacity = capacity
        self.known: dict[str, bytes] = {}
        self.spelled: dict[str, bytes] = {}

    def _symbols(self, text: str) -> str:
        """One character for each symbol that merges start from; the last of a word is another one."""
        if text.endswith(self.suffix) and len(text) > len(self.suffix):
            text = text[:-len(self.suffix)]
            return text[:-1] + chr(ord(text[-1]) + 0x10000)
        return text

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that lie at one side of a token while it forms, with the rank that replaces each."""
        known = self.edges[side]
        if token not in known:
            if token in self.parts:
                inner = self.parts[token][side]
                steps = self._edge(inner, side)
                known[token] = [*steps[:-1], (inner, self.formed[token]), (token, LAST)]
            else:
                known[token] = [(token, LAST)]
        return known[token]

    def _apart(self, left: int, right: int, before: int = LAST) -> bool:
        """Whether no merge of a rank below ``before`` joins pieces across the border."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.merges.get((x, y), LAST)
            # Of equal ranks the leftmost pair is merged first.
            if rank < before and rank < x_until and rank <= y_until:
                return False
            if x_until == y_until == LAST:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _word(self, symbols: str) -> bytes:
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + 0x10000)
        n = len(symbols)
        found: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for end, (length, token) in self.automaton.iter(symbols):
            found[end + 1 - length].append((end + 1, token))
        dead, out, starts, at = [False] * (n + 1), [], [], 0
        while at < n:
            options = found[at]
            while options:
                end, token = options.pop()
                if dead[end]:
                    continue
                if out:
                    pair = out[-1], token
                    fits = self.compatible.get(pair)
                    if fits is None:
                        fits = self.compatible[pair] = self._apart(*pair)
                    if not fits:
                        continue
                out.append(token)
                starts.append(at)
                at = end
                break
            else:
                dead[at] = True
                out.pop()
                at = starts.pop()
        return array("I", out).tobytes()

    def _piece(self, piece: str) -> bytes:
        # Words come with one printable letter for each of their bytes.
        words = [word for word, _ in self.split(self.normalize(piece))]
        for word in words:
            if word not in self.spelled:
                self.spelled[word] = self._word(word)
        return b"".join(map(self.spelled.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; the special tokens' own texts give their ids."""
        if any(x in text for x in self.special):
            parts = self.specials.split(text)
            return b"".join(self.special[x].to_bytes(4, "little") if x in self.special else self.encode(x) for x in parts)
        known, pieces = self.known, text.split(" ")
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > self.capacity:
                for table in (known, self.spelled, self.compatible):
                    table.clear()
            for piece in pieces:
                if piece not in known:
                    known[piece] = self._piece(piece)
            return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts in UTF-8, parted by spaces."""
        tokens = np.frombuffer(ids, "<u4")
        starts = self.offsets[tokens]
        lengths = self.offsets[tokens + 1] - starts
        ends = np.cumsum(lengths)
        at = np.repeat(starts - ends + lengths, lengths)
        at += np.arange(len(at))
        return self.bytes[at].tobytes()[:-1]


@cache
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encode_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: doc_id, n_tokens, ids (little-endian unsigned 32-bit) and the text they decode to.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text is
    empty and gives no ids.  Every row, repeated or not, gives one row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in slices(batches, 256):
            ids = [bpe.encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                pa.array([bpe.decode(x) for x in ids], pa.binary()).cast(pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(run, "doc_id bigint, n_tokens bigint, ids binary, decoded string"))
