"""The project's input tables, one Parquet file each, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("payload", T.BinaryType()),
    T.StructField("delivery_attempt", T.IntegerType()),
])

TICK_SCHEDULE_SCHEMA = T.StructType([
    T.StructField("schedule_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("interval_ms", T.LongType()),
    T.StructField("stop_after_ms", T.LongType()),
    T.StructField("enabled", T.BooleanType()),
])

FIELD_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("mode", T.StringType()),
])

DESTINATION_SCHEMA = T.StructType([
    T.StructField("sink", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("fields", T.ArrayType(FIELD_SCHEMA)),
    T.StructField("create_disposition", T.StringType()),
    T.StructField("write_disposition", T.StringType()),
])

LANDED_ROW_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("extra_field", T.StringType()),
])

COMMIT_LOG_SCHEMA = T.StructType([
    T.StructField("writer_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("sink", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("started_ts", T.TimestampType()),
    T.StructField("finished_ts", T.TimestampType()),
    T.StructField("n_rows", T.LongType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("commit_id", T.StringType()),
])

INSERT_ERROR_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("sink", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("error_reason", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("attempt_ts", T.TimestampType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "messages": MESSAGE_SCHEMA,
    "tick_schedules": TICK_SCHEDULE_SCHEMA,
    "destinations": DESTINATION_SCHEMA,
    "landed_rows": LANDED_ROW_SCHEMA,
    "commit_log": COMMIT_LOG_SCHEMA,
    "dedup_ledger": LEDGER_SCHEMA,
    "insert_errors": INSERT_ERROR_SCHEMA,
    "events": EVENT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def stream_path(data_dir: str, name: str, pattern: str | None = None) -> str:
    """A pattern that matches the table alone; streams accept a single file only through one."""
    return f"{data_dir.rstrip('/')}/{pattern or f'[{name[0]}]{name[1:]}.parquet'}"


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None, pattern: str | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream one table with the declared schema; files added later join the stream.

    The table may be one file or a folder of part files, as for batch reads;
    ``pattern`` names other files or folders in ``data_dir`` instead.  A
    micro-batch may be bounded by a number of files or by their bytes; a larger
    file comes alone.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(stream_path(data_dir, name, pattern))
