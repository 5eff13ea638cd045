"""The clock source: tick counts, the excluded end, and a real-time stream."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import functions as F

from fanline.jobs import streams
from fanline.plans import ingest as I
from fanline.plans.sinks import TICKS
from fanline.plans.warehouse import Warehouse
from fanline.session import run_dir
from fanline.sources import tables as S
from fanline.sources import ticks as K
from fanline.sources.clock import ClockReader

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _schedules(spark, rows):
    return spark.createDataFrame(rows, S.TICK_SCHEDULE_SCHEMA)


def test_tick_counts_and_last_tick(spark):
    sched = _schedules(spark, [
        (1, "day", START, 500, 86_400_000, True),
        (2, "short", START, 1000, 300_000, True),
        (3, "odd", START, 333, 60_000, True),
        (4, "empty", START, 1000, 0, True),
        (5, "off", START, 1000, 60_000, False),
        (6, "bad", START, -5, 60_000, True),
        (7, "twice", START, 1000, 60_000, True), (7, "twice", START, 2000, 60_000, True),
        (8, "repeat", START, 1000, 3_000, True), (8, "repeat", START, 1000, 3_000, True),
    ])
    counts = dict(K.batch_ticks(sched, chunk_size=10_000).groupBy("schedule_id").count().collect())
    assert counts == {1: 172_800, 2: 300, 3: 181, 8: 3}
    last = K.batch_ticks(sched).where(F.col("schedule_id") == 1).agg(F.max("tick_ts")).collect()[0][0]
    assert last.astimezone(dt.timezone.utc) == START + dt.timedelta(hours=23, minutes=59, seconds=59.5)


def test_tick_fanout_uses_prefixed_independent_keys(spark, small):
    rows = streams.tick_day_backfill(spark, small, schedule_id=2).collect()
    wide = [r for r in rows if r.dataset == "ALL_TEST"]
    narrow = [r for r in rows if r.dataset != "ALL_TEST"]
    assert len(wide) == len(narrow) == 300
    assert {(r.name, r.extra_field) for r in wide} == {("Long", "test")}
    assert sorted(r.id for r in narrow) == list(range(300))


def test_a_clock_of_700_ms_keeps_its_pace_and_ends(spark):
    row = K.schedule_row(_schedules(spark, [(1, "odd", START, 700, 5_600, True)]), 1)
    wh = Warehouse(spark, run_dir(spark, "ticks_pace"), f"k{uuid.uuid4().hex[:6]}_")
    began = time.time()
    streams.run_tick_stream(spark, row, wh, realtime=True, trigger={"processingTime": "0 seconds"})
    assert time.time() - began >= 7 * 0.7
    assert sorted(r.id for r in wh.read("ALL_TEST", "gps_test").collect()) == list(range(8))
    reader = ClockReader({"began_us": str(time.time_ns() // 1000 - 2_150_000), "interval_ms": "700", "n_ticks": "9"})
    assert reader.latestOffset() == {"ticks": 4}  # due after 0, 0.7, 1.4 and 2.1 seconds


def test_realtime_tick_stream_stops_after_last_tick(spark):
    sched = _schedules(spark, [(1, "tiny", START, 500, 2_000, True)])
    row = K.schedule_row(sched, 1)
    wh = Warehouse(spark, run_dir(spark, "ticks_rt"), f"k{uuid.uuid4().hex[:6]}_")
    streams.run_tick_stream(spark, row, wh, realtime=True, trigger={"processingTime": "1 second"})
    rows = I.read_fanout(wh, TICKS).collect()
    assert sorted(r.id for r in rows if r.dataset == "ALL_TEST") == [0, 1, 2, 3]
