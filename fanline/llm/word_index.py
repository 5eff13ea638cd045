"""Compressed full-text index of word sequences, searched backwards."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector that counts its ones up to any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int32) - np.bitwise_count(self.words)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WordIndex:
    """FM-index of several word sequences: the Burrows-Wheeler transform of their words in a wavelet tree.

    ``words`` are 64-bit hashes, ``lengths`` those of the sequences, and
    ``weights`` say how often each counts.  Answers hold for runs of at most
    ``depth`` words.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, weights: np.ndarray, depth: int):
        self.starts = np.cumsum(lengths + 1) - (lengths + 1)
        known, ids = np.unique(words, return_inverse=True)
        self.text = np.zeros(len(words) + len(lengths), np.int64)  # 0 ends a sequence
        self.text[np.arange(len(words)) + np.repeat(np.arange(len(lengths)), lengths)] = ids + 1
        order = self.sorted_places(depth)
        self.weight = np.concatenate([[0], np.cumsum(np.repeat(weights, lengths + 1)[order])])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=len(known) + 1))])
        self.levels: list[tuple[int, int, Bits]] = []
        last = self.text[order - 1]
        for level in reversed(range(int(len(known)).bit_length())):
            bits = (last >> level) & 1 == 1
            self.levels.append((level, len(bits) - int(bits.sum()), Bits(bits)))
            last = np.concatenate([last[~bits], last[bits]])
        self.first = np.zeros(len(known) + 1, np.int64)
        heads = np.flatnonzero(np.diff(last, prepend=-1))
        self.first[last[heads]] = heads

    def sorted_places(self, depth: int) -> np.ndarray:
        """Places of the text in the order of the ``depth`` words that follow, by prefix doubling."""
        rank, known = self.text, 1
        while True:
            order = np.argsort(rank)
            if known >= depth:
                return order
            new = np.diff(rank[order], prepend=-1) != 0
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(new)
            step = min(known, depth - known)
            ahead = np.zeros_like(rank)
            ahead[:len(rank) - step] = rank[step:]
            rank, known = rank * (len(rank) + 1) + ahead, known + step

    def matching(self, ends: np.ndarray, most: int) -> np.ndarray:
        """Matching statistics: the longest run before each place of ``ends`` that counts twice or more, up to ``most`` words."""
        found = np.zeros(len(ends), np.int64)
        left = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text))
        for size in range(1, most + 1):
            word = self.text[ends[left] - size]
            for level, zeros, bits in self.levels:
                one = (word >> level) & 1 == 1
                a, b = bits.ones(low), bits.ones(high)
                low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
            move = self.smaller[word] - self.first[word]
            low, high = low + move, high + move
            more = self.weight[high] - self.weight[low] >= 2
            left, low, high = left[more], low[more], high[more]
            found[left] = size
            if not len(left):
                break
        return found
