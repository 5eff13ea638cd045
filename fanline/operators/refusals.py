"""Landing rows in a store that refuses whole writes without naming the row at fault."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Tries to store some rows, all or none; True if they were refused.
Refuses = Callable[[pa.RecordBatch], bool]


def refused_alone(rows: pa.RecordBatch, refuses: Refuses) -> np.ndarray:
    """Which rows a store refuses even alone: refused writes are halved until they are accepted or hold one row."""
    refused, todo = np.zeros(rows.num_rows, bool), [(0, rows.num_rows)]
    while todo:
        start, end = todo.pop()
        if start < end and refuses(rows.slice(start, end - start)):
            middle = (start + end) // 2
            if end - start == 1:
                refused[start] = True
            else:
                todo += [(middle, end), (start, middle)]
    return refused


def send(rows: DataFrame, refuses: Refuses, write_rows: int = 1000) -> DataFrame:
    """``rows`` with ``refused``, after sending them ``write_rows`` at a time.

    Every row is accepted once, unless its task is repeated.  So ``refuses``
    must know rows it has stored before, as a commit of the warehouse does.
    """
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, write_rows):
                part = batch.slice(at, write_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(refused_alone(part, refuses))], [*part.schema.names, "refused"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(sent, f"{columns}, refused boolean")
