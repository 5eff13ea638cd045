"""One commit of a fan-out: route every element to each sink and write it.

The same function serves a batch job (one commit for the whole input) and
a streaming job (called from ``foreachBatch`` with one commit per
micro-batch).  The elements are persisted once so a single scan and decode
feed every sink; each sink is then one write pass however many destination
tables it reaches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanline.functions import payload as P
from fanline.operators import rows as R
from fanline.plans.retry import with_retries
from fanline.plans.sinks import CONSOLIDATED, REJECTS_TABLE, FanOut, SinkSpec
from fanline.plans.warehouse import REJECTS, REJECTS_BY_SINK, WIDE, Commit, Warehouse

ROW_COLUMNS = WIDE.names

COMMIT_LOG_SCHEMA = T.StructType([
    T.StructField("writer_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("sink", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("started_ts", T.TimestampType()),
    T.StructField("finished_ts", T.TimestampType()),
    T.StructField("n_rows", T.LongType()),
])


def commit_id(writer_id: str, batch_id: int) -> str:
    return f"{writer_id}-{int(batch_id)}"


def message_elements(messages: DataFrame, fanout: FanOut | None = None) -> DataFrame:
    """Distinct messages, decoded: the elements of a message fan-out.

    Columns: message_id, publish_ts, payload, payload_bytes, reason and the
    wide row (id, name, extra_field), NULL unless the body fits.  For sinks with
    fields of their own, ``reason`` and the row are in a struct named after each.
    """
    if fanout is not None and fanout.own_fields:
        return _elements_by_sink(messages, fanout)
    d = R.decoded(R.distinct_messages(messages))
    # Only rejected rows keep their body (for the rejects table); rows that fit
    # carry just the decoded fields, which keeps cached or staged batches small.
    return d.select("message_id", "publish_ts",
                    F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
                    "payload_bytes", "reason", *ROW_COLUMNS)


def _elements_by_sink(messages: DataFrame, fanout: FanOut) -> DataFrame:
    parsed = P.with_parsed(R.distinct_messages(messages))
    parsed = parsed.withColumn("decode_error", P.decode_error(F.col("payload"), F.col(P.TEXT), F.col(P.JSON)))
    rows = parsed.select("message_id", "publish_ts", "payload", F.octet_length("payload").alias("payload_bytes"),
                         *(P.decode_row(sink.schema.struct()).alias(sink.name) for sink in fanout.sinks))
    refused = F.coalesce(*(F.col(sink.name)["reason"] for sink in fanout.sinks)).isNotNull()
    return rows.withColumn("payload", F.when(refused, F.col("payload")))


def fitting_rows(elements: DataFrame, fanout: FanOut, sink: SinkSpec, element_id: str) -> DataFrame:
    """The elements that ``sink`` can store, with its columns."""
    if fanout.own_fields:
        return elements.where(F.col(sink.name)["reason"].isNull()).select(element_id, f"{sink.name}.*").drop("reason")
    return elements.where(F.col("reason").isNull()) if "reason" in elements.columns else elements


def refused_rows(elements: DataFrame, fanout: FanOut) -> DataFrame:
    """The elements that can never be stored, with the reason; once for each sink that refuses them if they decode apart."""
    if fanout.own_fields:
        each = F.explode(F.array(*(F.struct(F.lit(s.name).alias("sink"), F.col(s.name)["reason"].alias("reason")) for s in fanout.sinks)))
        elements = elements.select("message_id", "publish_ts", "payload", "payload_bytes", each.alias("r")).select("*", "r.*").drop("r")
    return (elements.where(F.col("reason").isNotNull())
            .withColumn("dataset", F.lit(CONSOLIDATED)).withColumn("table_name", F.lit(REJECTS_TABLE)))


class CommitLog:
    """Append-only record of every sink commit: who wrote what, when, how many rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, entries: list[tuple]) -> None:
        if entries:
            self.spark.createDataFrame(entries, COMMIT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_LOG_SCHEMA).parquet(self.path)


@dataclass
class BatchResult:
    commit_id: str
    sinks: dict[str, Commit] = field(default_factory=dict)
    rejects: Commit | None = None


def ingest_commit(warehouse: Warehouse, elements: DataFrame, fanout: FanOut, element_id: str,
                  writer_id: str, batch_id: int, *, write_rejects: bool = True,
                  commit_log: CommitLog | None = None,
                  on_sink_written: Callable[[str, Commit], None] | None = None,
                  max_records_per_file: int | None = None, persist: bool = True,
                  stage: bool = False) -> BatchResult:
    """Write one commit of ``elements`` to every sink of ``fanout``.

    ``elements`` carry ``element_id``, the wide row columns and ``reason``
    (NULL for rows that fit).  Writing the same (writer_id, batch_id) again
    replaces that commit's files, so a replayed batch leaves one copy.
    Rows that can never be written go, with their reason, to the rejects
    table when ``write_rejects`` is set; they are never retried.

    Every sink reads the elements once more.  A micro-batch is small, so it
    is persisted (``persist``); a batch job over a whole table instead
    ``stage``s the elements as a table in the warehouse's shared folder, which
    survives lost executors and lets each sink read only its columns.
    """
    cid = commit_id(writer_id, batch_id)
    result = BatchResult(cid)
    started = dt.datetime.now(dt.timezone.utc)
    if stage:
        staged = f"{warehouse.root}/staging/elements-{cid}"
        elements.write.mode("overwrite").parquet(staged)
        cached, persist = warehouse.spark.read.parquet(staged), False
    else:
        cached = elements.persist(StorageLevel.MEMORY_AND_DISK) if persist else elements
    try:
        for sink in fanout.sinks:
            routed = sink.route(fitting_rows(cached, fanout, sink, element_id), element_id)
            # A commit replaces its own earlier files, so a failed write can be repeated.
            commit = with_retries(partial(warehouse.write_commit, routed, sink.schema, cid,
                                          max_records_per_file=max_records_per_file))
            result.sinks[sink.name] = commit
            if commit_log is not None:
                commit_log.append([(writer_id, int(batch_id), sink.name, cid, started,
                                    dt.datetime.now(dt.timezone.utc), commit.n_rows)])
            if on_sink_written is not None:
                on_sink_written(sink.name, commit)
        if write_rejects and (fanout.own_fields or "reason" in cached.columns):
            schema = REJECTS_BY_SINK if fanout.own_fields else REJECTS
            if fanout.own_fields and warehouse.exists(CONSOLIDATED, REJECTS_TABLE):
                warehouse.change_columns(CONSOLIDATED, REJECTS_TABLE, schema)
            result.rejects = with_retries(partial(warehouse.write_commit, refused_rows(cached, fanout), schema, cid))
    finally:
        if persist:
            cached.unpersist()
    return result


def read_fanout(warehouse: Warehouse, fanout: FanOut) -> DataFrame:
    """The committed rows of every table the fan-out's sinks write to.

    Columns: dataset, table_name, id, name, extra_field (NULL in keyed tables),
    and any others that the sinks declare.
    """
    tables = {s.table_name for s in fanout.sinks}
    columns = dict(WIDE.columns) | {n: t for s in fanout.sinks for n, t in s.schema.columns}
    addresses = [a for a in warehouse.tables() if a[1] in tables]
    if not addresses:
        declared = ", ".join(f"`{n}` {t}" for n, t in columns.items())
        return warehouse.spark.createDataFrame([], f"dataset string, table_name string, {declared}")
    rows = warehouse.read_many(addresses, list(columns))
    return rows.select("dataset", "table_name", *(F.col(f"`{n}`").cast(t).alias(n) for n, t in columns.items()))
