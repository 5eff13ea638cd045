"""Batch ingestion jobs: fan the input out to the destination tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.functions.keys import SHARED_SALT
from fanline.jobs.common import count_tables, fresh_warehouse, provision
from fanline.plans import ingest as I
from fanline.plans import maintenance as M
from fanline.plans.sinks import CONSOLIDATED, TABLE, TAGGED, FanOut, SinkSpec
from fanline.plans.warehouse import NARROW, WIDE
from fanline.session import new_writer_id
from fanline.sources import tables as S

ROWS = ["dataset", "table_name", "id", "name", "extra_field"]


def event_elements(events: DataFrame) -> DataFrame:
    """Every events row is an element: id = event_id, name = event_type, extra_field = props."""
    return events.select(F.col("event_id").cast("string").alias("element_id"),
                         F.col("event_id").alias("id"), F.col("event_type").alias("name"),
                         F.col("props").alias("extra_field"))


def ingest_messages(spark: SparkSession, data_dir: str, fanout: FanOut = TAGGED, name: str = "ingest",
                    provision_first: bool = False):
    """Batch fan-out of the distinct messages; returns (warehouse, result)."""
    wh = fresh_warehouse(spark, name)
    if provision_first:
        provision(wh, fanout)
    elements = I.message_elements(S.messages(spark, data_dir))
    result = I.ingest_commit(wh, elements, fanout, "message_id", new_writer_id(), 0,
                             commit_log=I.CommitLog(spark, f"{wh.root}/commit_log"), stage=True)
    return wh, result


def destination_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages with the shared key into freshly provisioned tables, then
    count what each of the twelve tables holds (the unrouted key-0 table reads 0)."""
    wh, _ = ingest_messages(spark, data_dir, TAGGED, "row_counts", provision_first=True)
    return count_tables(wh, wh.tables(TABLE)).select("dataset", "n_rows")


def _events_fanout(spark: SparkSession, data_dir: str, name: str):
    wh = fresh_warehouse(spark, name)
    elements = event_elements(S.read_table(spark, data_dir, "events"))
    I.ingest_commit(wh, elements, TAGGED, "element_id", new_writer_id(), 0, stage=True)
    return wh


def events_fanout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan every events row out with the shared key; rows per table, read back."""
    wh = _events_fanout(spark, data_dir, "events_counts")
    return count_tables(wh, wh.tables(TABLE)).select("dataset", "n_rows")


def events_tagged_fanout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows of the shared-key fan-out of events, table by table."""
    wh = _events_fanout(spark, data_dir, "events_rows")
    return I.read_fanout(wh, TAGGED).select("dataset", "id", "name", "extra_field")


def write_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the wide row of every conforming message to ALL_TEST.gps_test."""
    wh = fresh_warehouse(spark, "consolidated")
    wh.create_table(CONSOLIDATED, TABLE, WIDE)
    only_wide = FanOut("consolidated", (SinkSpec("all", WIDE, dataset=CONSOLIDATED),))
    elements = I.message_elements(S.messages(spark, data_dir))
    I.ingest_commit(wh, elements, only_wide, "message_id", new_writer_id(), 0,
                    write_rejects=False, stage=True)
    return wh.read(CONSOLIDATED, TABLE).select("id", "name", "extra_field")


def write_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each conforming message's narrow row to one of ten keyed tables in one pass."""
    wh = fresh_warehouse(spark, "routed")
    only_narrow = FanOut("routed", (SinkSpec("individual", NARROW, SHARED_SALT),))
    elements = I.message_elements(S.messages(spark, data_dir))
    I.ingest_commit(wh, elements, only_narrow, "message_id", new_writer_id(), 0,
                    write_rejects=False, stage=True)
    return wh.read_many(wh.tables(TABLE), ["id", "name"]).select("dataset", "id", "name")


def strip_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and route the wide rows, then store only (id, name, extra_field)."""
    wh = fresh_warehouse(spark, "strip")
    wh.create_table(CONSOLIDATED, TABLE, WIDE)
    only_wide = FanOut("stripped", (SinkSpec("all", WIDE, dataset=CONSOLIDATED),))
    elements = I.message_elements(S.messages(spark, data_dir))
    I.ingest_commit(wh, elements, only_wide, "message_id", new_writer_id(), 0,
                    write_rejects=False, stage=True)
    return wh.spark.table(wh.qualified(CONSOLIDATED, TABLE)).select("id", "name", "extra_field")


def create_if_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shared-key fan-out into an empty catalog; list the tables it created."""
    wh, _ = ingest_messages(spark, data_dir, TAGGED, "create")
    rows = [(d, t, wh.columns_of(d, t).ddl()) for d, t in wh.tables(TABLE)]
    return spark.createDataFrame(rows, "dataset string, table_name string, schema string")


def append_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide rows under commit C1, retry C1, then append under C2: two copies."""
    wh = fresh_warehouse(spark, "append_once")
    wh.create_table(CONSOLIDATED, TABLE, WIDE)
    only_wide = FanOut("consolidated", (SinkSpec("all", WIDE, dataset=CONSOLIDATED),))
    # Decode the messages once: all three writes store the same rows.
    decoded = f"{wh.root}/staging/elements"
    I.message_elements(S.messages(spark, data_dir)).write.parquet(decoded)
    elements = spark.read.parquet(decoded)
    first, second = new_writer_id(), new_writer_id()
    for writer, batch in ((first, 0), (first, 0), (second, 0)):
        I.ingest_commit(wh, elements, only_wide, "message_id", writer, batch,
                        write_rejects=False, persist=False)
    return wh.read(CONSOLIDATED, TABLE).select("id", "name", "extra_field")


def append_to_existing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables start with earlier runs' rows; a batch ingest appends under a new commit."""
    wh = fresh_warehouse(spark, "append_existing")
    M.load_as_one_commit(wh, S.read_table(spark, data_dir, "landed_rows"))
    elements = I.message_elements(S.messages(spark, data_dir))
    I.ingest_commit(wh, elements, TAGGED, "message_id", new_writer_id(), 0,
                    write_rejects=False, stage=True)
    return wh.read_many(wh.tables(TABLE), ["id", "name", "extra_field"]).select(*ROWS)


def write_routed_many_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events' narrow rows to 10, 100 and 1,000 keyed tables; one write pass each."""
    events = event_elements(S.read_table(spark, data_dir, "events"))
    out = None
    for n in (10, 100, 1000):
        wh = fresh_warehouse(spark, f"many_{n}")
        sink = SinkSpec("individual", NARROW, SHARED_SALT, n_keys=n)
        routed = sink.route(events, "element_id")
        wh.write_commit(routed, NARROW, I.commit_id(new_writer_id(), 0))
        counted = (spark.read.schema("id bigint, name string, dataset string, table_name string, commit_id string")
                   .parquet(wh.data_root).groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(n).cast("int").alias("n"), "dataset", "n_rows"))
        out = counted if out is None else out.unionByName(counted)
    return out
