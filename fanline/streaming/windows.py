"""Streaming counts over publish time: per minute, and per five-minute window with a watermark."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanline.operators.traffic import MINUTE_MICROS, floor_ts
from fanline.streaming.ingest import HOUR_MICROS, Ledger, run_to_end, writer_identity

PARTIAL_SCHEMA = T.StructType([
    T.StructField("minute_start", T.TimestampType()),
    T.StructField("n_messages", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("commit_id", T.StringType()),
])


class MinuteCounts:
    """Running per-minute counts of a message stream, kept as committed partial sums.

    Each micro-batch appends, under its own commit id, the rows it read per
    minute and the messages it saw for the first time (checked against a
    ledger of ids by publish hour, so a redelivery hours later is not
    counted twice).  A replayed batch overwrites its own partials.  The
    current counts are the sums of the partials.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.writer_id = writer_identity(spark, self.checkpoint)
        self.ledger = Ledger(spark, f"{self.root}/ledger")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        cid = f"{self.writer_id}-{batch_id}"
        rows = batch.select("message_id", "publish_ts",
                            F.floor(F.unix_micros("publish_ts") / F.lit(HOUR_MICROS)).alias("publish_hour"),
                            floor_ts(F.col("publish_ts"), MINUTE_MICROS).alias("minute_start")).persist()
        try:
            hours = [r[0] for r in rows.select("publish_hour").distinct().collect()]
            first = (rows.dropDuplicates(["message_id"])
                     .join(self.ledger.seen(hours, cid), "message_id", "left_anti").persist())
            delivered = rows.groupBy("minute_start").agg(F.count(F.lit(1)).alias("n_rows"))
            new = first.groupBy("minute_start").agg(F.count(F.lit(1)).alias("n_messages"))
            (delivered.join(new, "minute_start", "full")
             .select("minute_start", F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
                     F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.lit(cid).alias("commit_id"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("commit_id").parquet(f"{self.root}/partials"))
            self.ledger.record(first, cid)
            first.unpersist()
        finally:
            rows.unpersist()

    def run(self, stream: DataFrame, trigger: dict | None = None) -> None:
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(**(trigger or {"availableNow": True})).start())
        run_to_end(query)

    def counts(self) -> DataFrame:
        try:
            partials = self.spark.read.schema(PARTIAL_SCHEMA).parquet(f"{self.root}/partials")
        except AnalysisException:
            partials = self.spark.createDataFrame([], PARTIAL_SCHEMA)
        return (partials.groupBy("minute_start")
                .agg(F.sum("n_messages").cast("bigint").alias("n_messages"),
                     F.sum("n_rows").cast("bigint").alias("n_rows"))
                .withColumn("per_second", F.col("n_messages") / F.lit(60.0)))


def watermarked_window_counts(spark: SparkSession, stream: DataFrame, root: str,
                              window: str = "5 minutes", delay: str = "10 minutes",
                              trigger: dict | None = None) -> DataFrame:
    """Deliveries per publish-time window, emitted once the watermark passes the window.

    Append mode keeps state only for windows the watermark has not passed;
    rows later than the watermark are dropped.  When the input ends, the
    windows still open are read from the query's state store, so the result
    is the emitted windows plus the open ones.
    """
    counted = (stream.withWatermark("publish_ts", delay)
               .groupBy(F.window("publish_ts", window).alias("window"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    out, checkpoint = f"{root}/windows", f"{root}/checkpoint"
    query = (counted.select(F.col("window.start").alias("window_start"), "n_rows")
             .writeStream.outputMode("append").format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
    run_to_end(query)
    emitted = spark.read.schema("window_start timestamp, n_rows bigint").parquet(out)
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except AnalysisException:
        return emitted
    counter = state.schema["value"].dataType.fields[0].name
    still_open = state.select(F.col("key.window.start").alias("window_start"),
                              F.col("value").getField(counter).cast("bigint").alias("n_rows"))
    return emitted.unionByName(still_open)


def collapse_redeliveries(spark: SparkSession, stream: DataFrame, root: str, delay: str = "48 hours",
                          trigger: dict | None = None) -> DataFrame:
    """One row per message with its delivery count and highest attempt, kept as a stream.

    The aggregation is keyed by (message_id, publish_ts) - every delivery of a
    message shares its publish time - under a watermark on publish_ts, so a
    message's state is dropped once it is older than ``delay`` behind the
    newest publish time seen.  Update mode emits each changed message per
    micro-batch; the emitted rows are written under the batch id, and the
    current table merges a message's emissions (see below).  A delivery
    later than the watermark, after the message's state was dropped, is not
    counted: the result equals the batch one while lateness stays under
    ``delay``.
    """
    from fanline.operators.rows import LAST_ATTEMPT

    attempt = F.coalesce(F.col("delivery_attempt"), F.lit(LAST_ATTEMPT))
    pick = [F.min_by(F.col(c), F.struct(F.col(c).isNull(), attempt)).alias(c)
            for c in ("ordering_key", "attributes", "payload")]
    counted = (stream.withWatermark("publish_ts", delay)
               .groupBy("message_id", "publish_ts")
               .agg(*pick, F.count(F.lit(1)).alias("n_rows"), F.max("delivery_attempt").alias("max_attempt")))
    out = f"{root}/updates"

    def keep(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))

    query = (counted.writeStream.outputMode("update").foreachBatch(keep)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    run_to_end(query)
    try:
        updates = spark.read.parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], "message_id string, publish_ts timestamp, ordering_key string, "
                                         "attributes map<string,string>, payload binary, n_rows bigint, "
                                         "max_attempt int")
    # A message's state may be evicted by the watermark and started again by a
    # later delivery.  Within one state's life its emitted count only grows,
    # so a drop marks a new state: the total is the sum of each state's last
    # emitted count.  A message's emissions are few (one per micro-batch that
    # saw it), so the window per message stays small.
    order = Window.partitionBy("message_id").orderBy("batch_id")
    nxt = F.lead("n_rows").over(order)
    closing = nxt.isNull() | (nxt <= F.col("n_rows"))
    marked = updates.withColumn("_closing", closing)
    picks = [F.min_by(F.col(c), F.struct(F.col(c).isNull(), F.col("batch_id"))).alias(c)
             for c in ("publish_ts", "ordering_key", "attributes", "payload")]
    return (marked.groupBy("message_id")
            .agg(*picks, F.sum(F.when(F.col("_closing"), F.col("n_rows"))).cast("bigint").alias("n_rows"),
                 F.max("max_attempt").alias("max_attempt")))
