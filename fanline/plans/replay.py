"""Replaying stored rejects once their tables accept more."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.functions import payload as P
from fanline.plans import ingest as I
from fanline.plans import maintenance as M
from fanline.plans.sinks import CONSOLIDATED, REJECTS_TABLE, FanOut
from fanline.plans.warehouse import REJECTS, TableSchema, Warehouse

REPLAYS_TABLE = "gps_replays"


def replays_schema(row: TableSchema) -> TableSchema:
    """A record of each appended row: its message, the commit that rejected it and where it went."""
    return TableSchema.of(("message_id", "STRING"), ("rejected_by", "STRING"), ("destination_dataset", "STRING"), *row.columns)


def set_aside(wh: Warehouse) -> DataFrame:
    """Rejects that were never replayed, with the commit that rejected them."""
    if not wh.exists(CONSOLIDATED, REJECTS_TABLE):
        return wh.spark.createDataFrame([], REJECTS.struct().add("commit_id", "string"))
    return wh.read(CONSOLIDATED, REJECTS_TABLE, with_commit=True).drop("dataset", "table_name")


def replay_rejects(wh: Warehouse, fanout: FanOut) -> int:
    """Widen the tables of ``fanout`` to its schemas and append the stored rejects that now fit; how many messages.

    The first sink's schema decides what fits.  Rejects that are appended leave
    the rejects table, the others stay there.  The new commit is named after
    the rejects it was made from.  So a replay that broke off half-way writes
    the same commit again, and one after it finds nothing more to append.
    """
    row = fanout.sinks[0].schema
    for dataset, table in wh.tables(fanout.sinks[0].table_name):
        sink = next(s for s in fanout.sinks if dataset == s.dataset or s.dataset is None and dataset.startswith(s.keyed_prefix))
        wh.change_columns(dataset, table, sink.schema)
    parsed = P.with_parsed(set_aside(wh))
    parsed = parsed.withColumn("decode_error", P.decode_error(F.col("payload"), F.col(P.TEXT), F.col(P.JSON)))
    staged = f"{wh.root}/staging/replay-{uuid.uuid4().hex}"
    parsed.select(*REJECTS.names, "commit_id", P.decode_row(row.struct()).alias("row")).write.parquet(staged)
    rejects = wh.spark.read.parquet(staged)
    fits = rejects.where("row.reason IS NULL").groupBy("message_id").agg(F.min_by("row", "commit_id").alias("row"), F.min("commit_id").alias("rejected_by"))
    elements = fits.select("message_id", "rejected_by", "row.*")
    n = elements.count()
    if n:
        source = hashlib.md5(" ".join(sorted(wh.commits(CONSOLIDATED, REJECTS_TABLE))).encode()).hexdigest()
        result = I.ingest_commit(wh, elements, fanout, "message_id", source, 0, write_rejects=False, persist=False)
        record = None
        for sink in fanout.sinks:
            kept = set(sink.schema.names)
            routed = sink.route(elements, "message_id").select("message_id", "rejected_by", F.col("dataset").alias("destination_dataset"), *(
                F.col(c) if c in kept else F.lit(None).cast(t).alias(c) for c, t in row.columns))
            record = routed if record is None else record.unionByName(routed)
        wh.write_commit(record.withColumns({"dataset": F.lit(CONSOLIDATED), "table_name": F.lit(REPLAYS_TABLE)}), replays_schema(row), result.commit_id)
        touched = {r.commit_id for r in rejects.where("row.reason IS NULL").select("commit_id").distinct().collect()}
        left = rejects.where(F.col("row.reason").isNotNull() & F.col("commit_id").isin(*touched))
        M.replace_commits(wh, left, CONSOLIDATED, REJECTS_TABLE, touched)
    elif not wh.exists(CONSOLIDATED, REPLAYS_TABLE):
        wh.create_table(CONSOLIDATED, REPLAYS_TABLE, replays_schema(row))
    return n
