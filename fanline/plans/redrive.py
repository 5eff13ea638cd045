"""Appending rows whose writes were given up, each once."""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.operators.commits import sink_of
from fanline.plans.maintenance import schema_for
from fanline.plans.sinks import CONSOLIDATED, TABLE
from fanline.plans.warehouse import WIDE, TableSchema, Warehouse

REDRIVEN_TABLE = "gps_redriven"
REDRIVEN = TableSchema.of(("redrive_id", "STRING"), ("message_id", "STRING"), ("destination_dataset", "STRING"), *WIDE.columns)


def redrive(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Append those of ``rows`` (message_id, dataset, id, name, extra_field) that their sink lacks; all rows ever redriven.

    What is to be appended is recorded first, in a table of its own.  A run that
    broke off is finished from that record by the next one, and no message is
    appended twice to a sink, with or without an id.
    """
    wh.create_table(CONSOLIDATED, REDRIVEN_TABLE, REDRIVEN)
    finish(wh)
    sink = sink_of(F.col("dataset"))
    stored = wh.read_many(wh.tables(TABLE), ["id"]).select(sink.alias("sink"), "id").where("id IS NOT NULL AND sink IS NOT NULL").distinct()
    recorded = wh.read(CONSOLIDATED, REDRIVEN_TABLE).select("message_id", sink_of(F.col("destination_dataset")).alias("sink"))
    lacking = (rows.withColumn("sink", sink).join(recorded, ["message_id", "sink"], "left_anti")
               .join(stored, ["sink", "id"], "left_anti"))
    redrive_id = f"redrive-{uuid.uuid4().hex}"
    wh.write_commit(lacking.select(F.lit(redrive_id).alias("redrive_id"), "message_id", F.col("dataset").alias("destination_dataset"), *WIDE.names,
                                   F.lit(CONSOLIDATED).alias("dataset"), F.lit(REDRIVEN_TABLE).alias("table_name")), REDRIVEN, redrive_id)
    finish(wh)
    return wh.read(CONSOLIDATED, REDRIVEN_TABLE).drop("dataset", "table_name")


def finish(wh: Warehouse) -> None:
    """Append recorded rows that never reached their destination; later rewrites of the tables don't matter."""
    wh.follow_log()
    recorded = wh.read(CONSOLIDATED, REDRIVEN_TABLE).drop("dataset", "table_name")
    logged = wh.log.entries().select(F.col("dataset").alias("destination_dataset"), "table_name", F.explode("added").alias("redrive_id"))
    left = (recorded.select("destination_dataset", "redrive_id").distinct()
            .join(logged.where(F.col("table_name") == TABLE), ["destination_dataset", "redrive_id"], "left_anti"))
    lacking = defaultdict(list)
    for dataset, redrive_id in left.collect():
        lacking[redrive_id, schema_for(dataset)].append(dataset)
    for (redrive_id, schema), datasets in lacking.items():
        rows = recorded.where((F.col("redrive_id") == redrive_id) & F.col("destination_dataset").isin(*datasets))
        wh.write_commit(rows.withColumns({"dataset": F.col("destination_dataset"), "table_name": F.lit(TABLE)}), schema, redrive_id)
