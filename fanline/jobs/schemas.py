"""Jobs over tables whose declared columns are their own, grow, or widen, and over the tables' history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.functions import payload as P
from fanline.jobs.common import fresh_warehouse
from fanline.jobs.streams import ingest_stream
from fanline.operators import rows as R
from fanline.plans import ingest as I
from fanline.plans import maintenance as M
from fanline.plans.replay import REPLAYS_TABLE, replay_rejects
from fanline.plans.sinks import CONSOLIDATED, TABLE, TAGGED, FanOut, SinkSpec
from fanline.plans.warehouse import NARROW, REWRITTEN, WIDE, TableSchema, Warehouse
from fanline.session import new_writer_id
from fanline.sources import tables as S

POSITIONS = TableSchema.of(*WIDE.columns, ("lat", "DOUBLE"), ("lon", "DOUBLE"))
SPEEDS = TableSchema.of(*NARROW.columns, ("speed_kmh", "DOUBLE"))
DEVICE_STATE = TableSchema.of(*WIDE.columns, ("fix_ts", "TIMESTAMP"), ("meta", "STRUCT<fw: STRING, sat: BIGINT>"))
NUMERIC_ID = ("id", "DECIMAL(38,9)")
NUMERIC_IDS = FanOut("numeric ids", (SinkSpec("all", TableSchema.of(NUMERIC_ID, *WIDE.columns[1:]), dataset=CONSOLIDATED),
                                     SinkSpec("individual", TableSchema.of(NUMERIC_ID, *NARROW.columns[1:]))))
SCHEMA_CHANGE = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def consolidated(schema: TableSchema) -> FanOut:
    """One sink, the consolidated table, that decodes the columns of ``schema``."""
    return FanOut("consolidated", (SinkSpec("all", schema, dataset=CONSOLIDATED),), own_fields=True)


def stored_consolidated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = S.read_table(spark, data_dir, "landed_rows")
    return landed.where(F.upper("dataset") == CONSOLIDATED).withColumn("table_name", F.lit(TABLE))


def declared_schema_ingest(spark: SparkSession, data_dir: str, wide: TableSchema = POSITIONS, narrow: TableSchema = SPEEDS) -> DataFrame:
    """Stream messages into sinks that each declare, decode and reject by their own columns."""
    fanout = FanOut("declared", (SinkSpec("all", wide, dataset=CONSOLIDATED), SinkSpec("individual", narrow)), own_fields=True)
    wh = fresh_warehouse(spark, "declared")
    ingest_stream(spark, data_dir, fanout, wh)
    return I.read_fanout(wh, fanout)


def ingest_across_schema_change(spark: SparkSession, data_dir: str, changed: dt.datetime = SCHEMA_CHANGE,
                                after: TableSchema = DEVICE_STATE) -> DataFrame:
    """Ingest what was published before ``changed``, add columns to the table in use, and ingest the rest."""
    wh = fresh_warehouse(spark, "schema_change")
    messages, writer = S.messages(spark, data_dir), new_writer_id()
    wh.create_table(CONSOLIDATED, TABLE, WIDE)
    for batch, (schema, published) in enumerate(((WIDE, F.col("publish_ts") < changed), (after, F.col("publish_ts") >= changed))):
        wh.change_columns(CONSOLIDATED, TABLE, schema)
        fanout = consolidated(schema)
        I.ingest_commit(wh, I.message_elements(messages.where(published), fanout), fanout, "message_id", writer, batch, stage=True)
    return wh.read(CONSOLIDATED, TABLE).select("id", "name", "extra_field", "fix_ts", "meta.fw", "meta.sat")


def positions_by_id(messages: DataFrame) -> DataFrame:
    """(id, lat, lon) of the latest message with each record id; a position that is no number is NULL."""
    parsed = P.with_parsed(messages)
    (record, bad_id), (lat, _), (lon, _) = P.integer_field("id"), P.number_field("lat"), P.number_field("lon")
    usable = P.decode_error(F.col("payload"), F.col(P.TEXT), F.col(P.JSON)).isNull() & bad_id.isNull() & record.isNotNull()
    finite = lambda v: F.when(F.abs(v) < float("inf"), v)
    deliveries = parsed.select("message_id", "delivery_attempt", "publish_ts", F.col("payload").isNull().alias("_empty"),
                               F.when(usable, record).alias("id"), finite(lat).alias("lat"), finite(lon).alias("lon"))
    found = (R.distinct_decoded(deliveries, ["publish_ts"], ["id", "lat", "lon"]).where("id IS NOT NULL")
             .select("id", F.struct("publish_ts", "message_id", "lat", "lon").alias("m")))
    return found.groupBy("id").agg(F.max("m").alias("m")).select("id", "m.lat", "m.lon")


def fill_positions(wh: Warehouse, messages: DataFrame) -> None:
    """Add lat and lon to the consolidated table and fill them from ``messages``.

    Only commits with a row whose position changes are written anew, so a
    second run writes nothing.
    """
    wh.change_columns(CONSOLIDATED, TABLE, POSITIONS)
    stored = (wh.read_stored({(CONSOLIDATED, TABLE): wh.commits(CONSOLIDATED, TABLE)}, POSITIONS)
              .withColumn("commit_id", F.substring_index("commit_id", REWRITTEN, 1)))
    found = positions_by_id(messages).select("id", F.col("lat").alias("new_lat"), F.col("lon").alias("new_lon"))
    staged = f"{wh.root}/staging/positions-{new_writer_id()}"
    (stored.join(found, "id", "left")
     .withColumn("changes", ~(F.col("lat").eqNullSafe(F.col("new_lat")) & F.col("lon").eqNullSafe(F.col("new_lon"))))
     .drop("lat", "lon").withColumnsRenamed({"new_lat": "lat", "new_lon": "lon"}).write.parquet(staged))
    filled = wh.spark.read.parquet(staged)
    touched = {r.commit_id for r in filled.where("changes").select("commit_id").distinct().collect()}
    M.replace_commits(wh, filled.where(F.col("commit_id").isin(*touched)), CONSOLIDATED, TABLE, touched)


def backfill_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lat and lon to a table that holds rows, and fill them from the messages the rows came from."""
    wh = fresh_warehouse(spark, "backfill_columns")
    M.load_as_one_commit(wh, stored_consolidated_rows(spark, data_dir))
    wh.create_table(CONSOLIDATED, TABLE, WIDE)
    fill_positions(wh, S.messages(spark, data_dir))
    return wh.read(CONSOLIDATED, TABLE, with_commit=True).select("commit_id", *POSITIONS.names)


def replay_rejects_after_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages, widen the tables' ids from whole to decimal numbers, and append the rejects that now fit."""
    wh = fresh_warehouse(spark, "replay")
    I.ingest_commit(wh, I.message_elements(S.messages(spark, data_dir)), TAGGED, "message_id", new_writer_id(), 0, stage=True)
    replay_rejects(wh, NUMERIC_IDS)
    return wh.read(CONSOLIDATED, REPLAYS_TABLE).select("message_id", F.col("destination_dataset").alias("dataset"), *WIDE.names)


def table_versions_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the consolidated table twice, rewrite it without repeats, and read all three versions from its files."""
    wh = fresh_warehouse(spark, "versions")
    M.load_as_one_commit(wh, stored_consolidated_rows(spark, data_dir))
    fanout = consolidated(WIDE)
    I.ingest_commit(wh, I.message_elements(S.messages(spark, data_dir), fanout), fanout, "message_id", new_writer_id(), 0, stage=True)
    if wh.exists(CONSOLIDATED, TABLE):
        M.replace_contents(wh, wh.read(CONSOLIDATED, TABLE).distinct(), [(CONSOLIDATED, TABLE)], "distinct")
    # A warehouse under other catalog names knows only what is stored, like one in a new process.
    reopened = Warehouse(spark, wh.root, db_prefix=f"again_{wh.db_prefix}")
    counted = spark.createDataFrame([], "version int, id bigint, name string, extra_field string, n_copies bigint")
    for version in reopened.versions(CONSOLIDATED, TABLE):
        rows = reopened.read_version(CONSOLIDATED, TABLE, version).groupBy(*WIDE.names).agg(F.count(F.lit(1)).alias("n_copies"))
        counted = counted.unionByName(rows.withColumn("version", F.lit(version.number)))
    return counted
