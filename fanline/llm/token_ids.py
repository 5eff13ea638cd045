"""Token ids of whole texts by a tokenizer file, with repeated words encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache
from string import punctuation

import numpy as np

DOUBLE_SPACE = re.compile(r"\s\s")
#: A single space between two other characters: a byte-level pre-tokenizer always starts a new piece there.
WORD_START = re.compile(r"(?<=\S) (?=\S)")

#: How the vocabulary of a byte-level file spells a space.
SPACE = "\u0120"
#: New words encoded as one text.
JOINED = 1024


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    Pieces that begin at a single space are encoded apart and remembered, which
    leaves the ids as they are and saves most of the work, as words repeat.  New
    ones are joined to one text, since each text costs far more than its words.
    """

    def __init__(self, path: str, capacity: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.capacity = capacity
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.marks: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word after a space; no word holds a space, or begins or ends with white space."""
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        starts = np.flatnonzero(self.spaced[ids])
        if len(starts) != len(words):  # a token of the file's own takes the spaces around it
            return self._encode([" " + word for word in words])
        data, ends = ids.astype("<u4").tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.capacity:
            self.known.clear()
            self.marks.clear()
        known = self.known
        split = [WORD_START.split(x) if DOUBLE_SPACE.search(x) else x.split(" ") for x in texts]
        heads = self._encode([words[0] for words in split])
        found = [list(map(known.get, words[1:])) for words in split]
        missing = {word for words, ids in zip(split, found) for word, x in zip(words[1:], ids) if x is None}
        # A single line break between two other characters starts a new piece too.
        lines = {word: word.split("\n") for word in missing if "\n" in word and "\n".join(word.split()) == word}
        after = list({"\n" + line for parts in lines.values() for line in parts[1:]}.difference(known))
        known.update(zip(after, self._encode(after)))
        missing = missing.difference(lines).union(parts[0] for parts in lines.values() if parts[0] not in known)
        # Marks after letters are a piece of their own.
        marked = {word: letters for word in missing if (letters := word.rstrip(punctuation)) != word and letters.isalpha()}
        new = {letters for letters in marked.values() if letters not in known}.union(missing.difference(marked))
        apart = [word for word in new if " " in word or word.strip() != word or not word]
        new = list(new.difference(apart))
        known.update(zip(apart, self._encode([" " + word for word in apart])))
        for at in range(0, len(new), JOINED):
            known.update(zip(new[at:at + JOINED], self._encode_words(new[at:at + JOINED])))
        for word, letters in marked.items():
            marks = word[len(letters):]
            if marks not in self.marks:
                self.marks[marks] = self._encode([marks])[0]
            known[word] = known[letters] + self.marks[marks]
        for word, parts in lines.items():
            known[word] = known[parts[0]] + b"".join([known["\n" + line] for line in parts[1:]])
        return [head + b"".join([known[word] if x is None else x for word, x in zip(words[1:], ids)])
                for head, words, ids in zip(heads, split, found)]


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker."""
    return TextEncoder(path)
