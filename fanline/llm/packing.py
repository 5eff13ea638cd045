"""Pack tokenized documents into training sequences of a fixed capacity.

A sequence of class k holds exactly k pieces of at most capacity / k tokens.
Documents are cut so that their pieces nearly fill such shares.  Every worker
fills its own sequences, holding no more than one open sequence for each
class; the few pieces left open are packed by decreasing length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.llm.common import slices, staged
from fanline.llm.token_ids import text_encoder

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
FIELDS = [x.split()[0] for x in PIECES.split(", ")] + ["worker"]
ARROW = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in FIELDS])
#: Workers whose open pieces are packed together; each leaves at most one open sequence for each class.
WORKERS_POOLED = 64


def cut(length: int, capacity: int, slack: float) -> list[int]:
    """Piece lengths of a document: whole sequences, then shares capacity // k filled up to ``slack``."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        share = capacity // k
        if share - rest <= slack * share:
            return [*pieces, rest]
        pieces.append(capacity // (k + 1))
        rest -= pieces[-1]
    return pieces


def fill_sequences(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` by sequence: always the longest piece that still fits."""
    by_length = defaultdict(list)
    for at, length in enumerate(lengths):
        by_length[length].append(at)
    sizes, sequences = sorted(by_length), []
    while sizes:
        room, sequence = capacity, []
        while k := bisect_right(sizes, room):
            size = sizes[k - 1]
            sequence.append(by_length[size].pop())
            room -= size
            if not by_length[size]:
                del sizes[k - 1]
        sequences.append(sequence)
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0,
                   slack: float = 1 / 32) -> DataFrame:
    """One row per piece: its document, place there, ids, sequence and offset in the sequence.

    ``docs`` needs doc_id and text; other columns are ignored.  Each document
    is its ids by the file ``tokenizer`` and then ``end_id``; a null text is
    empty, so it has ``end_id`` alone.  Repeated rows are packed each.  ``ids``
    holds little-endian unsigned 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, worker = text_encoder(tokenizer), TaskContext.get().partitionId()
        waiting, made = defaultdict(list), 0
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode([x or "" for x in batch["text"].to_pylist()])):
                ids += end
                start, total = 0, len(ids) // 4
                for length in cut(total, capacity, slack):
                    k = capacity // length
                    piece = (doc, start, length, ids[4 * start:4 * (start + length)], total)
                    start += length
                    waiting[k].append(piece)
                    if len(waiting[k]) == k:
                        offset = 0
                        for piece in waiting.pop(k):
                            rows.append((*piece, (worker << 32) + made, offset, worker))
                            offset += piece[2]
                        made += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 8, ARROW)], schema=ARROW)
        rows = [(*piece, None, None, worker) for pieces in waiting.values() for piece in pieces]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW)], schema=ARROW)

    def pack_open(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"]).reset_index(drop=True)
        first = (1 << 62) + (int(key[0]) << 32)
        for n, sequence in enumerate(fill_sequences(pieces["length"].tolist(), capacity)):
            pieces.loc[sequence, "sequence_id"] = first + n
            pieces.loc[sequence, "offset"] = pieces["length"][sequence].cumsum() - pieces["length"][sequence]
        return pieces

    packed = staged(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, f"{PIECES}, worker bigint"), "packed")
    left = (packed.filter("sequence_id is null")
            .withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")})
            .groupBy(F.floor(F.col("worker") / WORKERS_POOLED)).applyInPandas(pack_open, packed.schema))
    return packed.filter("sequence_id is not null").unionAll(left).drop("worker")
