"""Words of many texts at once, as NumPy arrays over one buffer of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fanline.llm.common import texts_of

SPACE = 32
#: The five multipliers that define xxhash64.
P1, P2, P3, P4, P5 = (np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def byte_table(separators: bytes, lower: bool = False) -> np.ndarray:
    """What each byte counts as: a space for ASCII ``separators``, else itself, or its lower case for A-Z."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = SPACE
    return table


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop


class Words:
    """Words of ``texts``: word i is ``bytes[start[i]:end[i]]``, text t has the words ``first[t]`` to ``first[t + 1]``.

    One space stands between neighbours, so a run of words is a slice of ``bytes`` too.
    """

    def __init__(self, column: pa.Array, table: np.ndarray):
        texts = texts_of(column)
        raw = table[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
        inside = raw != SPACE
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, self.length = edges[::2], edges[1::2] - edges[::2]
        text_starts = np.cumsum([0, *(len(x) + 1 for x in texts)])
        self.first = np.searchsorted(starts, text_starts)
        inside[edges[1::2][edges[1::2] < len(raw)]] = True
        self.end = np.cumsum(self.length + 1) - 1
        self.start = self.end - self.length
        self.bytes = np.concatenate([raw[inside], np.full(16, SPACE, np.uint8)])
        self.lanes = np.append(self.bytes, np.full(-len(self.bytes) % 8, SPACE, np.uint8)).view("<u8")

    def eight(self, at: np.ndarray) -> np.ndarray:
        """The eight bytes from each place, as one little-endian integer."""
        lane, skip = at >> 3, ((at & 7) << 3).astype(np.uint64)
        return (self.lanes[lane] >> skip) | ((self.lanes[lane + 1] << np.uint64(1)) << (np.uint64(63) - skip))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """xxhash64 of each slice of ``bytes``; those under 32 bytes side by side."""
        size = end - start
        h = P5 + size.astype(np.uint64)
        for skip in (0, 8, 16):
            i = np.flatnonzero((size >= skip + 8) & (size < 32))
            h[i] = turn(h[i] ^ turn(self.eight(start[i] + skip) * P2, 31) * P1, 27) * P1 + P4
        rest, at = size & 7, start + (size & ~7)
        tail = self.eight(np.minimum(at, len(self.bytes) - 16))
        i = np.flatnonzero(rest >= 4)
        h[i] = turn(h[i] ^ (tail[i] & np.uint64(0xFFFFFFFF)) * P1, 23) * P2 + P3
        tail[i] >>= np.uint64(32)
        for k in range(3):
            i = np.flatnonzero((rest & 3) > k)
            h[i] = turn(h[i] ^ (tail[i] & np.uint64(255)) * P5, 11) * P1
            tail[i] >>= np.uint64(8)
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        h ^= h >> np.uint64(32)
        data = memoryview(self.bytes)
        for i in np.flatnonzero(size >= 32):
            h[i] = xxhash.xxh64_intdigest(data[start[i]:end[i]])
        return h


def turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))
