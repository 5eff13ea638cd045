"""Streaming fan-out ingestion with Structured Streaming.

``readStream`` -> ``foreachBatch``: each micro-batch becomes one commit
``<writer_id>-<batch_id>`` of every sink (see :mod:`fanline.plans.ingest`).

Exactly once, end to end:

* the source offsets of each batch are fixed by the checkpoint, so a
  replayed batch has the same rows;
* the writer id is stored once in the checkpoint folder, so a restart keeps
  it and a new checkpoint gets a new one: commit ids are never reused;
* every commit is written with dynamic partition overwrite, so a replay
  replaces a partly written commit instead of adding to it;
* redeliveries of a message in later batches are dropped against a ledger
  of the message ids already written, partitioned by publish hour (all
  deliveries of a message share its publish time).  A batch reads only the
  ledger hours it touches, so the check is exact for any lateness and does
  not grow with the history; the batch's own ledger entries are ignored so
  a replay sees exactly what the first attempt saw.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fanline.plans import ingest as I
from fanline.plans.sinks import FanOut
from fanline.plans.warehouse import Commit, Warehouse
from fanline.session import new_writer_id

DEFAULT_TRIGGER = "5 minutes"
LEDGER_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_hour", T.LongType()),
    T.StructField("commit_id", T.StringType()),
])
HOUR_MICROS = 3_600_000_000


def read_note(spark: SparkSession, checkpoint: str, name: str) -> str | None:
    """A short text stored with a checkpoint, or None."""
    try:
        rows = spark.read.text(f"{checkpoint.rstrip('/')}/{name}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows[0][0].strip() if rows else None


def keep_note(spark: SparkSession, checkpoint: str, name: str, text: str, replace: bool = True) -> None:
    (spark.createDataFrame([(text,)], "value string").coalesce(1)
     .write.mode("overwrite" if replace else "errorifexists").text(f"{checkpoint.rstrip('/')}/{name}"))


def writer_identity(spark: SparkSession, checkpoint: str) -> str:
    """The writer id stored with a checkpoint, created on its first start."""
    if not (writer := read_note(spark, checkpoint, "writer_id")):
        try:
            keep_note(spark, checkpoint, "writer_id", new_writer_id(), replace=False)
        except AnalysisException:
            pass  # another start stored its id first; use that one
        writer = read_note(spark, checkpoint, "writer_id")
    return writer


class Ledger:
    """Message ids already written by any commit of a warehouse, by publish hour."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def seen(self, hours: list[int], exclude_commit: str) -> DataFrame:
        empty = self.spark.createDataFrame([], LEDGER_SCHEMA).select("message_id")
        if not hours:
            return empty
        # List only the touched hour folders, never the whole history.
        pattern = f"{self.path}/publish_hour={{{','.join(str(int(h)) for h in sorted(hours))}}}"
        try:
            entries = (self.spark.read.schema(LEDGER_SCHEMA).option("basePath", self.path)
                       .parquet(pattern))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty
        return entries.where(F.col("commit_id") != exclude_commit).select("message_id")

    def record(self, elements: DataFrame, commit_id: str) -> None:
        # Rebalance on the hour: one file per touched hour for small batches,
        # split by size for large ones, instead of one file per task and hour.
        (elements.select("message_id", "publish_hour", F.lit(commit_id).alias("commit_id"))
         .hint("rebalance", "publish_hour")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("publish_hour", "commit_id").parquet(self.path))


@dataclass
class MessageIngest:
    """A streaming fan-out of messages into a warehouse.

    ``on_sink_written(batch_id, sink, commit)`` is called after each sink's
    commit is published, for monitoring.
    """

    warehouse: Warehouse
    fanout: FanOut
    checkpoint: str
    write_rejects: bool = True
    on_sink_written: Callable[[int, str, Commit], None] | None = None
    commits: list[I.BatchResult] = field(default_factory=list)

    def __post_init__(self):
        spark = self.warehouse.spark
        self.writer_id = writer_identity(spark, self.checkpoint)
        self.ledger = Ledger(spark, f"{self.warehouse.root}/ledger")
        self.commit_log = I.CommitLog(spark, f"{self.warehouse.root}/commit_log")
        # Input rows committed under this checkpoint up to and with the last batch; the one before it, for replays.
        noted = read_note(spark, self.checkpoint, "rows_read")
        self.last_batch, self.rows_read, self.rows_before = map(int, noted.split()) if noted else (-1, 0, 0)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        cid = I.commit_id(self.writer_id, batch_id)
        hour = F.floor(F.unix_micros("publish_ts") / F.lit(HOUR_MICROS))
        # Only the batch's publish hours and their row counts reach the driver;
        # they come from the raw rows, before any decoding.
        counts = dict(batch.groupBy(hour).count().collect())
        hours = list(counts)
        elements = I.message_elements(batch, self.fanout).withColumn("publish_hour", hour)
        fresh = elements.join(self.ledger.seen(hours, cid), "message_id", "left_anti").persist()

        def published(sink: str, commit: Commit) -> None:
            if self.on_sink_written is not None:
                self.on_sink_written(batch_id, sink, commit)

        try:
            result = I.ingest_commit(self.warehouse, fresh, self.fanout, "message_id", self.writer_id, batch_id,
                                     write_rejects=self.write_rejects, commit_log=self.commit_log,
                                     on_sink_written=published, persist=False)
            self.ledger.record(fresh, cid)
            self.commits.append(result)
            if batch_id > self.last_batch:
                self.last_batch, self.rows_before = batch_id, self.rows_read
            self.rows_read = self.rows_before + sum(counts.values())
            keep_note(self.warehouse.spark, self.checkpoint, "rows_read", f"{self.last_batch} {self.rows_read} {self.rows_before}")
        finally:
            fresh.unpersist()

    def start(self, stream: DataFrame, trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(**(trigger or {"processingTime": DEFAULT_TRIGGER}))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()


def run_until_caught_up(query: StreamingQuery, job: MessageIngest, rows_at_start: int,
                        poll_s: float = 0.2) -> None:
    """Stop the query once ``job`` has committed the ``rows_at_start`` rows present at its start.

    Does not wait for another trigger interval once they are in.
    """
    while query.isActive and rows_at_start:
        last = query.lastProgress
        if job.rows_read >= rows_at_start and last is not None and last["batchId"] >= job.last_batch:
            break
        query.awaitTermination(poll_s)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query with an available-now trigger to finish its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
