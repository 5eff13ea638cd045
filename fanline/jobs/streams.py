"""Streaming jobs: the continuous fan-out of messages or clock ticks into the destination tables.

Each job streams its input with a declared schema, writes through the
exactly-once ``foreachBatch`` writer, stops once the input present at start
is committed, and returns the destination tables read back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.jobs.common import fresh_warehouse
from fanline.plans import ingest as I
from fanline.plans.retry import with_retries
from fanline.plans.sinks import BRANCHED, TAGGED, TICKS, FanOut
from fanline.plans.warehouse import Warehouse
from fanline.session import new_writer_id
from fanline.sources import tables as S
from fanline.sources import ticks as K
from fanline.streaming import ingest as G

ROWS = ["dataset", "table_name", "id", "name", "extra_field"]


def ingest_stream(spark: SparkSession, data_dir: str, fanout: FanOut, wh: Warehouse,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
                  checkpoint: str | None = None, on_sink_written=None,
                  pattern: str | None = None) -> G.MessageIngest:
    """Stream the messages folder through ``fanout`` into ``wh`` until caught up."""
    job = G.MessageIngest(wh, fanout, checkpoint or f"{wh.root}/checkpoint", on_sink_written=on_sink_written)
    rows_at_start = spark.read.schema(S.MESSAGE_SCHEMA).parquet(S.stream_path(data_dir, "messages", pattern)).count()
    stream = S.stream_table(spark, data_dir, "messages", max_files_per_trigger, pattern, max_bytes_per_trigger)
    query = job.start(stream, trigger)
    if trigger and trigger.get("availableNow"):
        G.run_to_end(query)
    else:
        G.run_until_caught_up(query, job, rows_at_start)
    return job


def tagged_fanout_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages with one shared key per message into both sinks (5-minute trigger)."""
    wh = fresh_warehouse(spark, "tagged")
    ingest_stream(spark, data_dir, TAGGED, wh)
    return I.read_fanout(wh, TAGGED).select(*ROWS)


def branched_fanout_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages through two branches, each with its own key salt."""
    wh = fresh_warehouse(spark, "branched")
    ingest_stream(spark, data_dir, BRANCHED, wh)
    return I.read_fanout(wh, BRANCHED).select(*ROWS)


def message_backfill_available_now(spark: SparkSession, data_dir: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Ingest everything already in the folder, then stop; small files share a micro-batch of bounded size."""
    wh = fresh_warehouse(spark, "backfill")
    ingest_stream(spark, data_dir, TAGGED, wh, trigger={"availableNow": True},
                  max_bytes_per_trigger=bytes_per_batch)
    return I.read_fanout(wh, TAGGED).select(*ROWS)


def timed_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit on a five-minute processing-time trigger; final tables equal the batch result."""
    wh = fresh_warehouse(spark, "timed_flush")
    ingest_stream(spark, data_dir, TAGGED, wh, trigger={"processingTime": G.DEFAULT_TRIGGER})
    return I.read_fanout(wh, TAGGED).select("dataset", "id", "name", "extra_field")


# -- the clock-driven fan-out -------------------------------------------------

def tick_day_backfill(spark: SparkSession, data_dir: str, schedule_id: int = 1,
                      writer_id: str | None = None) -> DataFrame:
    """One schedule's ticks as one batch commit of both sinks; a re-run under the
    same writer id replaces that commit and leaves the tables unchanged."""
    wh = fresh_warehouse(spark, "tick_backfill")
    ticks = K.batch_ticks(S.read_table(spark, data_dir, "tick_schedules")).where(F.col("schedule_id") == schedule_id)
    I.ingest_commit(wh, K.tick_elements(ticks), TICKS, "element_id", writer_id or new_writer_id(), 0,
                    write_rejects=False, stage=True)
    return I.read_fanout(wh, TICKS).select(*ROWS)


class _LastTick:
    """Stops a tick stream once the batch holding the last tick is committed."""

    def __init__(self, n_ticks: int):
        self.n_ticks = n_ticks
        self.batch = None

    def seen(self, batch_id: int, max_tick) -> None:
        if max_tick is not None and max_tick >= self.n_ticks - 1 and self.batch is None:
            self.batch = batch_id


def run_tick_stream(spark: SparkSession, schedule, wh: Warehouse, realtime: bool,
                    ticks_per_batch: int | None = None, trigger: dict | None = None,
                    checkpoint: str | None = None, max_retries: int = 10) -> None:
    """Stream one schedule's ticks through the clock fan-out until its last tick is committed.

    A transient failure is retried up to ``max_retries`` times by restarting
    from the checkpoint; each retry replaces the partial commit.  Permanent
    errors (analysis, schema conflicts) fail at once.
    """
    checkpoint = checkpoint or f"{wh.root}/checkpoint"
    writer_id = G.writer_identity(spark, checkpoint)
    n_ticks = int(schedule["n_ticks"])
    last = _LastTick(n_ticks)
    failures: list[Exception] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        elements = K.tick_elements(batch).persist()
        try:
            top = elements.agg(F.max("id")).collect()[0][0]
            I.ingest_commit(wh, elements, TICKS, "element_id", writer_id, batch_id, write_rejects=False,
                            persist=False)
            last.seen(batch_id, top)
            if last.batch is not None:
                G.keep_note(spark, checkpoint, "finished", "yes")
        except Exception as error:
            failures.append(error)
            raise
        finally:
            elements.unpersist()

    # No later batch holds the last tick, so a finished run says so in its checkpoint.
    if n_ticks == 0 or G.read_note(spark, checkpoint, "finished"):
        return

    # The clock's beginning is kept, so that a restart catches up with the ticks due meanwhile.
    if not (began := G.read_note(spark, checkpoint, "began_us")):
        G.keep_note(spark, checkpoint, "began_us", began := str(time.time_ns() // 1000))

    def run_once() -> None:
        stream = K.stream_ticks(spark, schedule, realtime=realtime, ticks_per_batch=ticks_per_batch, began_us=int(began))
        query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
                 .trigger(**(trigger or ({"processingTime": G.DEFAULT_TRIGGER} if realtime else
                                         {"processingTime": "0 seconds"})))
                 .start())
        try:
            while query.isActive:
                progress = query.lastProgress
                if last.batch is not None and progress is not None and progress["batchId"] >= last.batch:
                    break
                query.awaitTermination(0.2)
        finally:
            query.stop()
        if query.exception() is not None:
            # The query wraps what went wrong in a batch; the cause decides on a retry.
            raise failures[-1] if failures else query.exception()

    # A failed micro-batch restarts from the checkpoint and replaces its partial commit.
    with_retries(run_once, max_retries)


def tick_fanout_ingest(spark: SparkSession, data_dir: str, schedule_id: int = 1) -> DataFrame:
    """Drive the fan-out from a clock schedule as a stream.  The clock is replayed as
    fast as the sinks commit: each micro-batch carries four hours of ticks (48
    five-minute flushes), so a day is six commits per sink."""
    wh = fresh_warehouse(spark, "tick_stream")
    schedule = K.schedule_row(S.read_table(spark, data_dir, "tick_schedules"), schedule_id)
    if schedule is not None:
        per_flush = max(1, 300_000 // int(schedule["interval_ms"]))
        # Replay several flushes per micro-batch to keep the number of commits modest.
        run_tick_stream(spark, schedule, wh, realtime=False, ticks_per_batch=per_flush * 48)
    if not wh.tables():
        return spark.createDataFrame([], "dataset string, table_name string, id bigint, name string, "
                                         "extra_field string")
    return I.read_fanout(wh, TICKS).select(*ROWS)


def tick_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick of every runnable schedule."""
    return K.batch_ticks(S.read_table(spark, data_dir, "tick_schedules"))


# -- message envelopes ----------------------------------------------------------

def stream_to_table(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Copy a stream into Parquet files with Spark's exactly-once file sink, until caught up."""
    query = (stream.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    G.run_to_end(query)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscription folder as a stream of envelopes, every row and value unchanged."""
    from fanline.session import run_dir
    out = run_dir(spark, "read_messages")
    stream_to_table(S.stream_table(spark, data_dir, "messages"), f"{out}/rows", f"{out}/checkpoint")
    return spark.read.schema(S.MESSAGE_SCHEMA).parquet(f"{out}/rows")


def events_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared events table, streamed and presented as message envelopes."""
    from fanline.session import run_dir
    from fanline.sources.messages import events_envelope
    out = run_dir(spark, "events_envelopes")
    stream_to_table(events_envelope(S.stream_table(spark, data_dir, "events")), f"{out}/rows", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows")
