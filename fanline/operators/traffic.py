"""Traffic reports: load per minute and per flush window, late arrivals, hot trackers.

Arrival order is the order rows were written to the subscription's files:
file by file, row by row, taken from Spark's ``_metadata`` columns, so it
needs no sort of the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanline.functions import attributes as A
from fanline.functions.keys import SHARED_SALT, key_number
from fanline.operators import rows as R
from fanline.plans.sinks import CONSOLIDATED, KEYED_TEMPLATE

MINUTE_MICROS = 60_000_000
FLUSH_MICROS = 5 * MINUTE_MICROS
LATE_AFTER_MICROS = 10 * MINUTE_MICROS
ARRIVAL_CHUNK = 1 << 20


def floor_ts(ts: F.Column, micros: int) -> F.Column:
    """Timestamp floored to a multiple of ``micros`` since 1970-01-01 UTC."""
    u = F.unix_micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def with_arrival(messages: DataFrame) -> DataFrame:
    """Adds ``_file`` and ``_row``: the position of each row in the files as written."""
    return messages.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))


def running_max_before(df: DataFrame, value: str, chunk: int = ARRIVAL_CHUNK) -> DataFrame:
    """Adds ``_prior_max``: the greatest ``value`` of all rows earlier in arrival order.

    Rows are cut into chunks of consecutive positions.  Each chunk's maximum
    is a small table whose prefix maximum is taken in one place and joined
    back, while the running maximum inside a chunk is a window per chunk, so
    no task ever holds more than one chunk.
    """
    c = df.withColumn("_chunk", F.floor(F.col("_row") / F.lit(chunk)))
    per_chunk = c.groupBy("_file", "_chunk").agg(F.max(value).alias("_chunk_max"))
    order = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = per_chunk.select("_file", "_chunk", F.max("_chunk_max").over(order).alias("_before"))
    inside = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    # One row per million input rows: adaptive execution broadcasts it when its
    # measured size allows, and shuffles it otherwise.
    return (c.withColumn("_inside", F.max(value).over(inside))
            .join(before_chunk, ["_file", "_chunk"])
            .withColumn("_prior_max", F.greatest("_before", "_inside"))
            .drop("_chunk", "_before", "_inside"))


def late_message_report(messages: DataFrame, late_after_micros: int = LATE_AFTER_MICROS) -> DataFrame:
    """Deliveries more than ten minutes behind the newest publish time seen before them."""
    m = running_max_before(with_arrival(messages), "publish_ts")
    lag = F.unix_micros("_prior_max") - F.unix_micros("publish_ts")
    return (m.where(lag > F.lit(late_after_micros))
            .select("message_id", "delivery_attempt", "publish_ts",
                    F.floor(lag / F.lit(1000)).cast("bigint").alias("lateness_ms")))


def watermark_delay_impact(messages: DataFrame, delays: Sequence[int] = (10, 60, 360, 720, 1440, 2880)) -> DataFrame:
    """Per watermark delay in minutes, what a stream would drop if the messages arrived as they are stored.

    Counts deliveries that de-duplication drops, messages that it loses with all
    their deliveries, and deliveries whose five-minute window has closed.
    """
    behind = F.unix_micros("_prior_max") - F.unix_micros("publish_ts")
    closed = F.unix_micros("_prior_max") - F.unix_micros(floor_ts(F.col("publish_ts"), FLUSH_MICROS)) - FLUSH_MICROS
    m = (running_max_before(with_arrival(messages), "publish_ts")
         .select("message_id", F.coalesce(behind, F.lit(-1)).alias("behind"), F.coalesce(closed, F.lit(-1)).alias("closed")))
    limits = [int(d) * MINUTE_MICROS for d in delays]
    per_message = m.groupBy("message_id").agg(F.min("behind").alias("least"), *(
        F.count_if(c).alias(f"{name}_{i}") for i, d in enumerate(limits)
        for name, c in (("late", F.col("behind") > d), ("closed", F.col("closed") >= d))))
    total = per_message.agg(*(n.alias(f"{name}_{i}") for i, d in enumerate(limits) for name, n in (
        ("late", F.sum(f"late_{i}")), ("lost", F.count_if(F.col("least") > d)), ("closed", F.sum(f"closed_{i}")))))
    rows = F.array(*(F.struct(F.lit(int(delay)).cast("bigint").alias("delay_minutes"), *(
        F.coalesce(f"{name}_{i}", F.lit(0)).cast("bigint").alias(out)
        for name, out in (("late", "n_dropped"), ("lost", "n_lost"), ("closed", "n_window_dropped")))) for i, delay in enumerate(delays)))
    return total.select(F.inline(rows))


def flush_window_counts(messages: DataFrame) -> DataFrame:
    """Rows each destination receives per five-minute window of publish time."""
    ok = R.decoded_messages(messages).where("fits")
    keyed = F.concat(F.lit(KEYED_TEMPLATE), key_number(F.col("message_id"), SHARED_SALT).cast("string"))
    return (ok.select(floor_ts(F.col("publish_ts"), FLUSH_MICROS).alias("window_start"),
                      F.explode(F.array(F.lit(CONSOLIDATED), keyed)).alias("dataset"))
            .groupBy("window_start", "dataset").agg(F.count(F.lit(1)).alias("n_rows")))


def per_minute(messages: DataFrame) -> DataFrame:
    """Distinct messages and delivered rows per minute of publish time."""
    return (messages.groupBy(floor_ts(F.col("publish_ts"), MINUTE_MICROS).alias("minute_start"))
            .agg(F.countDistinct("message_id").alias("n_messages"), F.count(F.lit(1)).alias("n_rows"))
            .withColumn("per_second", F.col("n_messages") / F.lit(60.0)))


def top_devices(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k trackers (device_id attribute) with the most distinct messages."""
    devices = (R.distinct_messages(messages, ["attributes"])
               .select("message_id", A.device_id(F.col("attributes")).alias("device_id"))
               .where(F.col("device_id").isNotNull()))
    counts = devices.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_messages"))
    # A top-k report: Spark keeps k rows per partition and merges them.
    top = counts.orderBy(F.col("n_messages").desc(), F.col("device_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_messages").desc(), F.col("device_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "device_id", "n_messages")


def heavy_hitters(messages: DataFrame, share: float = 0.05) -> DataFrame:
    """Trackers (ordering_key) with at least ``share`` of the distinct messages.

    Counting is one aggregation with map-side combining, so a tracker with
    a third of all rows costs one partial count per task, not one task.
    """
    ids = R.distinct_messages(messages.where(F.col("ordering_key").isNotNull()), ["ordering_key"])
    counts = ids.groupBy("ordering_key").agg(F.count(F.lit(1)).alias("est_messages"))
    # The total is a scalar subquery over the same counts, whose shuffle it reuses.
    total = counts.agg(F.sum("est_messages")).scalar()
    return counts.where(F.col("est_messages") >= F.lit(share) * total).select("ordering_key", "est_messages")


def approx_devices_per_destination(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact messages and estimated distinct trackers per keyed table (HyperLogLog++)."""
    ids = R.distinct_messages(messages.where(F.col("ordering_key").isNotNull()), ["ordering_key"])
    ds = F.concat(F.lit(KEYED_TEMPLATE), key_number(F.col("message_id"), SHARED_SALT).cast("string"))
    return (ids.groupBy(ds.alias("dataset"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.approx_count_distinct("ordering_key", rsd).alias("approx_devices")))


def approx_payload_size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Body size quantiles per event type, from one pass of approximate percentiles."""
    ids = (R.distinct_messages(messages.select("message_id", "delivery_attempt", "attributes",
                                               F.octet_length("payload").alias("b")), ["attributes", "b"])
           .select("message_id", A.event_type(F.col("attributes")).alias("event_type"), "b"))
    q = F.percentile_approx("b", [0.5, 0.95, 0.99], accuracy)
    return (ids.groupBy(F.coalesce("event_type", F.lit("unknown")).alias("event_type"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("b").cast("bigint").alias("max_bytes"), q.alias("q"))
            .select("event_type", "n", "max_bytes", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95"), F.col("q")[2].cast("bigint").alias("p99")))


def dedupe_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per message with its delivery count and highest delivery attempt."""
    attempt = F.coalesce(F.col("delivery_attempt"), F.lit(R.LAST_ATTEMPT))
    pick = [F.min_by(F.col(c), F.struct(F.col(c).isNull(), attempt)).alias(c)
            for c in ("publish_ts", "ordering_key", "attributes", "payload")]
    return (messages.groupBy("message_id")
            .agg(*pick, F.count(F.lit(1)).alias("n_rows"), F.max("delivery_attempt").alias("max_attempt")))


def dedupe_publisher_retries(messages: DataFrame) -> DataFrame:
    """Record ids carried by several message ids: first and last publication."""
    from fanline.functions import payload as P
    ids = P.decode_fields(R.distinct_messages(messages, ["publish_ts", "payload"]),
                          "payload", (("id", "INTEGER"),))
    ok = ids.where(F.col("reason").isNull() & F.col("id").isNotNull())
    return (ok.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min(F.struct("publish_ts", "message_id")).alias("first"),
        F.max("publish_ts").alias("last_publish_ts"))
        .select("id", "n_messages", F.col("first.message_id").alias("first_message_id"),
                F.col("first.publish_ts").alias("first_publish_ts"), "last_publish_ts"))


def device_latest_row(messages: DataFrame) -> DataFrame:
    """Each tracker's latest valid report (publish time, then message id as tie-break)."""
    ok = (R.decoded(R.distinct_messages(messages.where(F.col("ordering_key").isNotNull())))
          .where(F.col("reason").isNull()))
    best = (ok.groupBy("ordering_key")
            .agg(F.max(F.struct("publish_ts", "message_id", "id", "name", "extra_field")).alias("r")))
    return best.select("ordering_key", "r.message_id", "r.publish_ts", "r.id", "r.name", "r.extra_field")


def reject_rate_by_device(messages: DataFrame) -> DataFrame:
    """Share of each tracker's messages whose body can never become a row."""
    d = R.decoded(R.distinct_messages(messages.where(F.col("ordering_key").isNotNull()),
                                      ["ordering_key", "payload"]))
    return (d.groupBy("ordering_key")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"))
            .withColumn("reject_share", F.col("n_rejected") / F.col("n_messages")))


def rejects_by_destination_window(messages: DataFrame) -> DataFrame:
    """Messages that can never become rows, per shared-key keyed table, reason and flush window."""
    d = R.decoded(R.distinct_messages(messages, ["publish_ts", "payload"])).where(F.col("reason").isNotNull())
    keyed = F.concat(F.lit(KEYED_TEMPLATE), key_number(F.col("message_id"), SHARED_SALT).cast("string"))
    return (d.groupBy(floor_ts(F.col("publish_ts"), FLUSH_MICROS).alias("window_start"), keyed.alias("dataset"),
                      "reason")
            .agg(F.count(F.lit(1)).alias("n_messages")))
