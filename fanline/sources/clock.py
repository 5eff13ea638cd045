"""A periodic clock as a streaming source that keeps its pace exactly and ends.

Tick n is due ``n`` intervals after the clock began.  Each micro-batch takes the
ticks that have fallen due since the last one, so a late trigger, a slow sink or
a restart delays ticks but neither drops nor repeats any.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Ticks that one task makes.
CHUNK = 100_000


@dataclass
class Ticks(InputPartition):
    start: int
    end: int


class ClockReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.began_us, self.interval_ms, self.n_ticks = (int(options[k]) for k in ("began_us", "interval_ms", "n_ticks"))

    def initialOffset(self) -> dict:
        return {"ticks": 0}

    def latestOffset(self) -> dict:
        due = (time.time_ns() // 1000 - self.began_us) // (self.interval_ms * 1000) + 1
        return {"ticks": max(0, min(self.n_ticks, due))}

    def partitions(self, start: dict, end: dict) -> Sequence[Ticks]:
        return [Ticks(at, min(at + CHUNK, end["ticks"])) for at in range(start["ticks"], end["ticks"], CHUNK)]

    def read(self, partition: Ticks) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(partition.start, partition.end))], ["tick_id"])


class Clock(DataSource):
    """Format ``clock`` with the options ``began_us`` (Unix time), ``interval_ms`` and ``n_ticks``."""

    @classmethod
    def name(cls) -> str:
        return "clock"

    def schema(self) -> str:
        return "tick_id bigint"

    def streamReader(self, schema) -> ClockReader:
        return ClockReader(self.options)
