"""Traffic, load and skew jobs over the messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.functions.keys import DEVICE_SALT, SHARED_SALT, key_number
from fanline.jobs.common import fresh_warehouse
from fanline.operators import rows as R
from fanline.operators import traffic as T
from fanline.operators import trips
from fanline.operators.routing import spread_by_load
from fanline.plans.ingest import commit_id
from fanline.plans.sinks import CONSOLIDATED, KEYED_TEMPLATE, TABLE
from fanline.plans.warehouse import NARROW
from fanline.session import new_writer_id, run_dir
from fanline.sources import tables as S
from fanline.streaming import windows as W

HOUR_MICROS = 3_600_000_000
#: Message files that share a micro-batch.
BATCH_BYTES = 1 << 30


def _m(spark, data_dir):
    return S.messages(spark, data_dir)


def messages_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-minute counts kept by a checkpointed stream over the messages folder."""
    counts = W.MinuteCounts(spark, run_dir(spark, "per_minute"))
    counts.run(S.stream_table(spark, data_dir, "messages"))
    return counts.counts()


def watermarked_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per five-minute window as a stream with a ten-minute watermark."""
    return W.watermarked_window_counts(spark, S.stream_table(spark, data_dir, "messages"),
                                       run_dir(spark, "windows"))


def flush_window_counts(spark, data_dir):
    return T.flush_window_counts(_m(spark, data_dir))


def late_message_report(spark, data_dir):
    return T.late_message_report(_m(spark, data_dir))


def watermark_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What streams with candidate watermark delays would drop, to choose the delay by."""
    return T.watermark_delay_impact(_m(spark, data_dir))


def tracker_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracker's trips with their duration, distance and top speed."""
    return trips.tracker_trips(_m(spark, data_dir))


def top_devices_by_messages(spark, data_dir):
    return T.top_devices(_m(spark, data_dir))


def heavy_hitter_devices(spark, data_dir):
    return T.heavy_hitters(_m(spark, data_dir))


def approx_distinct_devices_per_destination(spark, data_dir):
    return T.approx_devices_per_destination(_m(spark, data_dir))


def approx_payload_size_quantiles(spark, data_dir):
    return T.approx_payload_size_quantiles(_m(spark, data_dir))


def dedupe_redeliveries(spark: SparkSession, data_dir: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Collapse deliveries to one row per message as a watermarked streaming aggregation."""
    return W.collapse_redeliveries(spark, S.stream_table(spark, data_dir, "messages", max_bytes_per_trigger=bytes_per_batch),
                                   run_dir(spark, "redeliveries"))


def dedupe_publisher_retries(spark, data_dir):
    return T.dedupe_publisher_retries(_m(spark, data_dir))


def merged_runs(n: int) -> list[int]:
    """The runs that together hold micro-batches 1 to ``n``, newest first; run r holds those after r & (r - 1) up to r."""
    runs = []
    while n:
        runs.append(n)
        n &= n - 1
    return runs


def device_latest_row(spark: SparkSession, data_dir: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Keep each tracker's latest valid report in a table, upserted batch by batch.

    The table is stored as runs.  Micro-batch n writes run n: its best row per
    tracker, merged with the runs before it that are no longer than it.  So a row
    is rewritten a few times, not once per later batch, and the table is read
    from a few runs.  A replayed batch rewrites the same run from the same
    inputs and the table is unchanged.
    """
    root = run_dir(spark, "device_latest")
    columns = "ordering_key string, message_id string, publish_ts timestamp, id bigint, name string, extra_field string"

    def stored(runs: list[int]) -> DataFrame:
        return spark.read.schema(columns).parquet(*(f"{root}/runs/{r}" for r in runs))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming, n = T.device_latest_row(batch), batch_id + 1
        if earlier := [r for r in merged_runs(batch_id) if r > n & (n - 1)]:
            incoming = _latest(stored(earlier).unionByName(incoming))
        incoming.write.mode("overwrite").parquet(f"{root}/runs/{n}")

    stream = S.stream_table(spark, data_dir, "messages", max_bytes_per_trigger=bytes_per_batch)
    query = (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    progress = [p["batchId"] for p in query.recentProgress]
    if not progress:
        return spark.createDataFrame([], columns)
    return _latest(stored(merged_runs(max(progress) + 1)))


def _latest(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("ordering_key").agg(
        F.max(F.struct("publish_ts", "message_id", "id", "name", "extra_field")).alias("r"))
    return best.select("ordering_key", "r.message_id", "r.publish_ts", "r.id", "r.name", "r.extra_field")


def rejects_by_destination_window(spark, data_dir):
    """Rejected messages per keyed table, reason and five-minute flush window."""
    return T.rejects_by_destination_window(_m(spark, data_dir))


def reject_rate_by_device(spark, data_dir):
    return T.reject_rate_by_device(_m(spark, data_dir))


def balanced_write(spark: SparkSession, data_dir: str, cap: int = 50_000) -> DataFrame:
    """Route narrow rows by tracker (hot trackers make hot tables) and write them so
    each table's files follow its load: a table gets a writer for every ``cap``
    rows counted for it, and no file exceeds ``cap`` rows."""
    wh = fresh_warehouse(spark, "balanced")
    ids = R.decoded(R.distinct_messages(_m(spark, data_dir).where(F.col("ordering_key").isNotNull())))
    routed = ids.select("id", "name", F.concat(F.lit(KEYED_TEMPLATE),
                                               key_number(F.col("ordering_key"), DEVICE_SALT).cast("string"))
                        .alias("dataset"), F.lit(TABLE).alias("table_name"))
    staged = f"{wh.root}/staging/routed"
    routed.write.parquet(staged)
    wh.write_commit(spread_by_load(spark.read.schema(routed.schema).parquet(staged), cap), NARROW, commit_id(new_writer_id(), 0),
                    max_records_per_file=cap, balance=False)
    files = (spark.read.schema("id bigint, name string, dataset string, table_name string, commit_id string")
             .parquet(wh.data_root)
             .groupBy("dataset", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows")))
    return files.groupBy("dataset").agg(F.sum("rows").cast("bigint").alias("n_rows"),
                                        F.count(F.lit(1)).alias("n_files"),
                                        F.max("rows").cast("bigint").alias("max_file_rows"))


def minute_series(messages: DataFrame) -> DataFrame:
    """Distinct messages per minute over the whole observed span, zero-filled.

    The span's minutes come from ``spark.range`` between the first and last
    minute (two numbers read back), so they are generated in parallel.
    """
    per = (T.per_minute(messages)
           .select((F.unix_micros("minute_start") / F.lit(T.MINUTE_MICROS)).cast("bigint").alias("m"), "n_messages"))
    lo, hi = per.agg(F.min("m"), F.max("m")).first()
    if lo is None:
        return per.select(F.timestamp_micros(F.col("m") * T.MINUTE_MICROS).alias("minute_start"), "n_messages")
    span = messages.sparkSession.range(lo, hi + 1).withColumnRenamed("id", "m")
    return (span.join(per, "m", "left")
            .select(F.timestamp_micros(F.col("m") * F.lit(T.MINUTE_MICROS)).alias("minute_start"),
                    F.coalesce("n_messages", F.lit(0)).alias("n_messages")))


def throughput_anomaly(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Flag minutes whose message rate departs from the norm of their hour of the week.

    The norm of an hour of the week is the mean and standard deviation of
    its minutes' counts; a minute is flagged when it lies more than
    ``threshold`` deviations away (a slowdown or a burst).
    """
    series = minute_series(_m(spark, data_dir))
    # Hours since Monday 00:00 UTC (1970-01-01 was a Thursday, 72 hours in).
    hours = F.floor(F.unix_micros("minute_start") / F.lit(HOUR_MICROS))
    how = F.pmod(hours + F.lit(72), F.lit(168)).cast("int").alias("hour_of_week")
    s = series.select("minute_start", how, "n_messages")
    norm = s.groupBy("hour_of_week").agg(F.avg("n_messages").alias("expected"),
                                         F.stddev_pop("n_messages").alias("sd"))
    z = F.when(F.col("sd") > 0, (F.col("n_messages") - F.col("expected")) / F.col("sd")).otherwise(F.lit(0.0))
    return (s.join(norm, "hour_of_week")
            .select("minute_start", "hour_of_week", "n_messages", "expected", z.alias("z_score"),
                    (F.abs(z) > F.lit(threshold)).alias("anomaly")))


def hourly_rows(messages: DataFrame) -> DataFrame:
    """Rows each destination receives per publish hour under the shared key."""
    ok = R.decoded_messages(messages).where("fits")
    keyed = F.concat(F.lit(KEYED_TEMPLATE), key_number(F.col("message_id"), SHARED_SALT).cast("string"))
    return (ok.select(T.floor_ts(F.col("publish_ts"), HOUR_MICROS).alias("hour"),
                      F.explode(F.array(F.lit(CONSOLIDATED), keyed)).alias("dataset"))
            .groupBy("dataset", "hour").agg(F.count(F.lit(1)).alias("n_rows")))


def load_forecast(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Rows per destination in the hour after the newest message: the mean of the same hour of day
    over the previous ``days`` days, or of the last 24 hours when that hour was never seen.

    The hour is the same for all destinations; one without recent rows is forecast none.
    """
    messages = _m(spark, data_dir)
    newest = messages.agg(F.max("publish_ts").alias("t")).select(T.floor_ts(F.col("t"), HOUR_MICROS)).scalar()
    j = hourly_rows(messages).withColumn("forecast_hour", newest + F.expr("INTERVAL 1 HOUR"))
    age_h = (F.unix_micros("forecast_hour") - F.unix_micros("hour")) / F.lit(HOUR_MICROS)
    same_hour = (age_h % 24 == 0) & (age_h <= 24 * days)
    recent = age_h <= 24
    agg = j.groupBy("dataset", "forecast_hour").agg(
        F.avg(F.when(same_hour, F.col("n_rows"))).alias("seasonal"),
        F.count(F.when(same_hour, 1)).alias("n_same_hour"),
        (F.sum(F.when(recent, F.col("n_rows"))) / F.lit(24.0)).alias("recent_mean"))
    return agg.select("dataset", "forecast_hour",
                      F.round(F.coalesce("seasonal", "recent_mean", F.lit(0.0)), 2).alias("forecast_rows"),
                      F.when(F.col("n_same_hour") > 0, F.lit("same hour of day")).otherwise(F.lit("last 24 hours"))
                      .alias("basis"))


def writer_shard_autotune(spark: SparkSession, data_dir: str, target_rows: int = 500) -> DataFrame:
    """Write shards per destination and flush: enough that no shard exceeds
    ``target_rows``; scaling up is immediate, scaling down waits one quiet
    flush (the larger of this flush and the previous one decides)."""
    flows = T.flush_window_counts(_m(spark, data_dir))
    # Each flush also states its rows to the next one, so the messages are read
    # once and no task ever holds a destination's whole history.
    none = F.lit(0).cast("bigint")
    stated = F.inline(F.array(F.struct("window_start", "n_rows", none.alias("prev_rows")), F.struct(
        (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_start"), none.alias("n_rows"), F.col("n_rows").alias("prev_rows"))))
    both = (flows.select("dataset", stated).groupBy("dataset", "window_start")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("prev_rows").alias("prev_rows")).where("n_rows > 0"))
    load = F.greatest("n_rows", "prev_rows")
    shards = F.greatest(F.lit(1), F.ceil(load / F.lit(target_rows))).cast("int")
    return (both.select("window_start", "dataset", "n_rows", shards.alias("shards"))
            .withColumn("rows_per_shard", F.col("n_rows") / F.col("shards")))
