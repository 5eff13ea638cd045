"""A periodic clock as a source: one element per interval until the run length passes.

A schedule (start, interval, run length) yields ticks n = 0, 1, ... with
n * interval < run length, at start + n * interval.  The end is excluded,
so one day at 500 ms gives 172,800 ticks, the last 500 ms before the end.

Batch ticks are generated in two levels of ``explode``: first one row per
chunk of ``chunk_size`` ticks, spread over the cluster, then the ticks of
each chunk, so no task builds an array larger than one chunk however long
the schedule runs.

As a stream the clock is a source of its own (:mod:`fanline.sources.clock`), or
``rate-micro-batch`` to replay a schedule faster than real time (a
backfill through the streaming path).
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.sources.clock import Clock

CHUNK = 100_000
TICK_COLUMNS = ("schedule_id", "tick_id", "tick_ts")


def tick_ts(start_ts: Column, tick_id: Column, interval_ms: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(start_ts) + tick_id * interval_ms * F.lit(1000))


def runnable_schedules(schedules: DataFrame) -> DataFrame:
    """Schedules that run: after exact repeats count once, a single row with a
    start, a positive interval, a non-negative run length and enabled true.

    Adds ``n_ticks``, the number of n with n * interval < run length.
    """
    distinct = schedules.distinct()
    single = (distinct.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("_rows"),
                                                  F.first("start_ts").alias("start_ts"),
                                                  F.first("interval_ms").alias("interval_ms"),
                                                  F.first("stop_after_ms").alias("stop_after_ms"),
                                                  F.first("enabled").alias("enabled")))
    ok = ((F.col("_rows") == 1) & F.col("start_ts").isNotNull() & (F.col("interval_ms") > 0)
          & (F.col("stop_after_ms") >= 0) & F.coalesce(F.col("enabled"), F.lit(False)))
    n = F.ceil(F.col("stop_after_ms") / F.col("interval_ms")).cast("bigint")
    return (single.where(ok).select("schedule_id", "start_ts", "interval_ms", "stop_after_ms",
                                    n.alias("n_ticks"), F.unix_micros("start_ts").alias("start_micros")))


def batch_ticks(schedules: DataFrame, chunk_size: int = CHUNK, partitions: int | None = None) -> DataFrame:
    """Every tick of every runnable schedule: (schedule_id, tick_id, tick_ts)."""
    runs = runnable_schedules(schedules).where(F.col("n_ticks") > 0)
    chunks = runs.select("*", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((F.col("n_ticks") - 1) / F.lit(chunk_size)).cast("bigint")
    )).alias("chunk"))
    # An explicit partition count: adaptive execution never merges these tiny
    # chunk rows into one task, so the ticks are generated in parallel.
    n = partitions or max(1, schedules.sparkSession.sparkContext.defaultParallelism)
    spread = chunks.repartition(n, "schedule_id", "chunk")
    lo = F.col("chunk") * F.lit(chunk_size)
    hi = F.least(F.col("n_ticks"), lo + F.lit(chunk_size)) - F.lit(1)
    ticks = spread.select("schedule_id", "start_ts", "interval_ms",
                          F.explode(F.sequence(lo, hi)).alias("tick_id"))
    return ticks.select("schedule_id", "tick_id",
                        tick_ts(F.col("start_ts"), F.col("tick_id"), F.col("interval_ms")).alias("tick_ts"))


def schedule_row(schedules: DataFrame, schedule_id: int):
    """The one runnable row of a schedule, or None (a small driver-side lookup)."""
    rows = runnable_schedules(schedules).where(F.col("schedule_id") == schedule_id).collect()
    return rows[0] if rows else None


def stream_ticks(spark: SparkSession, schedule, realtime: bool = True,
                 ticks_per_batch: int | None = None, began_us: int | None = None) -> DataFrame:
    """Ticks of one schedule row as a stream: (schedule_id, tick_id, tick_ts).

    ``realtime``: one tick per interval since ``began_us`` (Unix time, default
    now); a restarted query must name the same beginning.  Otherwise ``rate-micro-batch`` emits ``ticks_per_batch`` ticks per
    micro-batch as fast as the sink commits them.  Ticks past the schedule's
    end are filtered out; stop the query once the last tick is committed.
    """
    interval = int(schedule["interval_ms"])
    n_ticks = int(schedule["n_ticks"])
    if realtime:
        spark.dataSource.register(Clock)
        began = time.time_ns() // 1000 if began_us is None else began_us
        ticks = spark.readStream.format("clock").options(began_us=began, interval_ms=interval, n_ticks=n_ticks).load()
    else:
        per_batch = ticks_per_batch or max(1, 300_000 // interval)
        raw = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", per_batch)
               .option("numPartitions", max(1, min(64, per_batch // 50_000 + 1))).load())
        ticks = raw.select(F.col("value").cast("bigint").alias("tick_id"))
    start = F.timestamp_micros(F.lit(int(schedule["start_micros"])))
    return (ticks.where(F.col("tick_id") < n_ticks)
            .select(F.lit(int(schedule["schedule_id"])).cast("bigint").alias("schedule_id"), "tick_id",
                    tick_ts(start, F.col("tick_id"), F.lit(interval).cast("bigint")).alias("tick_ts")))


def tick_elements(ticks: DataFrame, name: str = "Long", extra_field: str = "test") -> DataFrame:
    """Each tick as a fan-out element: id = tick_id and the constant name and extra field."""
    return ticks.select(F.col("tick_id").cast("string").alias("element_id"), F.col("tick_id").alias("id"),
                        F.lit(name).alias("name"), F.lit(extra_field).alias("extra_field"))
