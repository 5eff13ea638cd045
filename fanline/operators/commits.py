"""Reports over what earlier runs left behind: landed rows, the commit log, failed inserts.

All are plain aggregations and joins keyed by commit, table or id, so each
is one or two shuffles with map-side partial aggregation; small sides (the
commit log, the destination catalog) are left to adaptive execution to
broadcast when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanline.plans.sinks import CONSOLIDATED, KEYED_TEMPLATE

# Failure reasons the warehouse will never accept on retry.
PERMANENT_REASONS = ("invalid", "invalidQuery", "notImplemented", "row-too-large")
RETRY_CAP = 10
LAST_TRY = RETRY_CAP + 1


def sink_of(dataset: F.Column) -> F.Column:
    """'all' for the consolidated dataset, 'individual' for keyed ones (case ignored)."""
    up = F.upper(dataset)
    return (F.when(up == CONSOLIDATED, F.lit("all"))
            .when(up.startswith(KEYED_TEMPLATE), F.lit("individual")))


def finished_commits(commit_log: DataFrame) -> DataFrame:
    """(commit_id, sink, finished_ts) of every finished line, earliest finish per pair."""
    return (commit_log.where(F.col("finished_ts").isNotNull())
            .groupBy("commit_id", "sink").agg(F.min("finished_ts").alias("finished_ts"),
                                              F.max("n_rows").alias("logged_rows")))


def commit_reconcile(landed: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Logged against landed row counts per (commit, sink)."""
    landed_counts = (landed.withColumn("sink", sink_of(F.col("dataset"))).where(F.col("sink").isNotNull())
                     .groupBy("commit_id", "sink").agg(F.count(F.lit(1)).alias("landed")))
    logged = (commit_log.groupBy("commit_id", "sink")
              .agg(F.max(F.when(F.col("finished_ts").isNotNull(), F.col("n_rows"))).alias("logged_rows"),
                   F.max(F.col("finished_ts").isNotNull().cast("int")).alias("finished")))
    j = logged.join(landed_counts, ["commit_id", "sink"], "full")
    landed_n = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    status = (F.when(F.coalesce(F.col("finished"), F.lit(0)) == 0, F.lit("uncommitted"))
              .when(landed_n == F.col("logged_rows"), F.lit("ok"))
              .when(landed_n < F.col("logged_rows"), F.lit("missing rows"))
              .otherwise(F.lit("extra rows")))
    return j.select("commit_id", "sink", F.col("logged_rows").cast("bigint"), landed_n.alias("landed"),
                    status.alias("status"))


def writer_history(commit_log: DataFrame) -> DataFrame:
    """Batches, time range, unfinished batches and gaps per writer checkpoint."""
    lines = commit_log.distinct()
    per_batch_sink = (lines.groupBy("writer_id", "batch_id", "sink")
                      .agg(F.max(F.col("finished_ts").isNotNull().cast("int")).alias("done")))
    unfinished = (per_batch_sink.groupBy("writer_id")
                  .agg(F.count(F.when(F.col("done") == 0, 1)).alias("n_unfinished")))
    summary = lines.groupBy("writer_id").agg(
        F.countDistinct("batch_id").alias("n_batches"), F.max("batch_id").alias("max_batch"),
        F.countDistinct(F.when(F.col("batch_id") >= 0, F.col("batch_id"))).alias("_in_range"),
        F.min("started_ts").alias("first_started"), F.max("finished_ts").alias("last_finished"))
    return (summary.join(unfinished, "writer_id", "left")
            .select("writer_id", "n_batches", "max_batch",
                    (F.col("max_batch") + 1 - F.col("_in_range")).cast("bigint").alias("missing_batches"),
                    "first_started", "last_finished",
                    F.coalesce("n_unfinished", F.lit(0)).cast("bigint").alias("n_unfinished")))


def resume_point(commit_log: DataFrame) -> DataFrame:
    """Last batch committed by both sinks, and the batch a restart replays, per writer."""
    done = (commit_log.distinct().where(F.col("finished_ts").isNotNull())
            .groupBy("writer_id", "batch_id")
            .agg(F.count_distinct(F.when(F.col("sink").isin("all", "individual"), F.col("sink"))).alias("n_sinks")))
    complete = done.where(F.col("n_sinks") == 2).select("writer_id", "batch_id")
    # Complete batch ids in order: the contiguous run from 0 is where id == rank - 1.
    ranked = complete.withColumn("rn", F.row_number().over(Window.partitionBy("writer_id").orderBy("batch_id")))
    last = (ranked.where(F.col("batch_id") == F.col("rn") - 1)
            .groupBy("writer_id").agg(F.max("batch_id").alias("last_complete")))
    writers = commit_log.select("writer_id").distinct()
    base = writers.join(last, "writer_id", "left")
    half = (done.where(F.col("n_sinks") == 1).select("writer_id", F.col("batch_id").alias("half_batch")))
    partial = (base.join(half, "writer_id", "left")
               .groupBy("writer_id", "last_complete")
               .agg(F.max((F.col("half_batch") > F.coalesce(F.col("last_complete"), F.lit(-1))).cast("int"))
                    .alias("p")))
    return partial.select("writer_id", F.col("last_complete").cast("bigint"),
                          F.coalesce(F.col("last_complete") + 1, F.lit(0)).cast("bigint").alias("replay_from"),
                          F.coalesce(F.col("p") == 1, F.lit(False)).alias("partial"))


def duplicate_landed_rows(landed: DataFrame) -> DataFrame:
    """Ids stored more than once in one table, and whether the copies differ."""
    return (landed.where(F.col("id").isNotNull())
            .groupBy("dataset", "table_name", "id")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.countDistinct("commit_id").alias("n_commits"),
                 (F.count_distinct(F.struct("name", "extra_field")) > 1).alias("differs"))
            .where(F.col("n_copies") > 1))


def routed_tables_disjoint_check(landed: DataFrame) -> DataFrame:
    """Ids found in more than one keyed table."""
    keyed = (landed.where(F.col("id").isNotNull() & F.upper("dataset").startswith(KEYED_TEMPLATE))
             .select("id", F.upper("dataset").alias("ds")).distinct())
    return (keyed.groupBy("id").agg(F.count(F.lit(1)).alias("n_tables"),
                                    F.array_join(F.array_sort(F.collect_list("ds")), ",").alias("datasets"))
            .where(F.col("n_tables") > 1))


def wide_narrow_consistency(landed: DataFrame) -> DataFrame:
    """Ids whose consolidated and keyed row counts differ."""
    up = F.upper("dataset")
    return (landed.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.when(up == CONSOLIDATED, 1)).alias("n_wide"),
                               F.count(F.when(up.startswith(KEYED_TEMPLATE), 1)).alias("n_narrow"))
            .where(F.col("n_wide") != F.col("n_narrow")))


def destination_inventory(destinations: DataFrame, landed: DataFrame) -> DataFrame:
    """Every declared or landed table with its current rows and commits."""
    declared = (destinations.select(F.upper("dataset").alias("dataset"), "table_name").distinct()
                .withColumn("declared", F.lit(True)))
    held = (landed.groupBy(F.upper("dataset").alias("dataset"), "table_name")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("commit_id").alias("n_commits")))
    return (declared.join(held, ["dataset", "table_name"], "full")
            .select("dataset", "table_name", F.coalesce("declared", F.lit(False)).alias("declared"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_commits", F.lit(0)).cast("bigint").alias("n_commits")))


def kept_after_cleanup(landed: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Landed rows whose commit finished for their sink; everything else is orphaned."""
    finished = commit_log.where(F.col("finished_ts").isNotNull()).select("commit_id", "sink").distinct()
    return (landed.withColumn("sink", sink_of(F.col("dataset")))
            .join(finished, ["commit_id", "sink"], "left_semi")
            .select("dataset", "table_name", "commit_id", "id", "name", "extra_field"))


# -- failed inserts ---------------------------------------------------------

def is_permanent(reason: F.Column) -> F.Column:
    return F.coalesce(reason.isin(*PERMANENT_REASONS), F.lit(False))


def hour_start(ts: F.Column) -> F.Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def error_reason_summary(errors: DataFrame) -> DataFrame:
    e = errors.distinct()
    return (e.groupBy("error_reason")
            .agg(F.count(F.lit(1)).alias("n_attempts"),
                 F.countDistinct("message_id", "sink").alias("n_messages"))
            .select("error_reason", "n_attempts", "n_messages", is_permanent(F.col("error_reason")).alias("permanent")))


def error_counts_by_destination_hour(errors: DataFrame) -> DataFrame:
    e = errors.distinct()
    return (e.groupBy("sink", "destination", hour_start(F.col("attempt_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_attempts"), F.countDistinct("message_id").alias("n_messages"),
                 F.count(F.when(is_permanent(F.col("error_reason")), 1)).alias("n_permanent")))


def retry_exhausted(errors: DataFrame) -> DataFrame:
    e = errors.distinct()
    return (e.groupBy("message_id", "sink")
            .agg(F.max("attempt").alias("max_attempt"),
                 F.countDistinct(F.when(F.col("attempt") > LAST_TRY, F.col("attempt"))).alias("n_over_cap"),
                 F.min("attempt_ts").alias("first_ts"), F.max("attempt_ts").alias("last_ts"))
            .where(F.col("max_attempt") >= LAST_TRY))


def write_with_retry(errors: DataFrame) -> DataFrame:
    """Written, rejected as permanent, or given up after the retry cap, per (message, sink)."""
    e = errors.select("message_id", "sink", "attempt", "error_reason").distinct()
    # One reason per attempt: a permanent one first, then the smallest.
    per_attempt = (e.where(F.col("attempt") <= LAST_TRY)
                   .groupBy("message_id", "sink", "attempt")
                   .agg(F.min(F.struct((~is_permanent(F.col("error_reason"))).alias("transient"),
                                       F.col("error_reason").alias("reason"))).alias("r")))
    pairs = e.select("message_id", "sink").distinct()
    perm = F.when(~F.col("r.transient"), F.col("attempt"))
    summary = per_attempt.groupBy("message_id", "sink").agg(
        F.min(perm).alias("first_permanent"),
        F.max("attempt").alias("last_failed"),
        F.min_by(F.col("r.reason"), perm).alias("permanent_reason"),
        F.max(F.when(F.col("attempt") == LAST_TRY, F.struct(F.col("r.reason").alias("x")))).alias("last_try"))
    j = pairs.join(summary, ["message_id", "sink"], "left")
    status = (F.when(F.col("first_permanent").isNotNull(), F.lit("rejected"))
              .when(F.col("last_try").isNotNull(), F.lit("gave up"))
              .otherwise(F.lit("written")))
    tries = (F.when(F.col("first_permanent").isNotNull(), F.col("first_permanent"))
             .when(F.col("last_try").isNotNull(), F.lit(LAST_TRY))
             .otherwise(F.coalesce(F.col("last_failed"), F.lit(0)) + 1))
    last_reason = (F.when(F.col("first_permanent").isNotNull(), F.col("permanent_reason"))
                   .when(F.col("last_try").isNotNull(), F.col("last_try.x")))
    return j.select("message_id", "sink", status.alias("status"), tries.cast("int").alias("tries"),
                    last_reason.alias("last_reason"))


def destination_freshness(landed: DataFrame, commit_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Per destination table: committed rows, its last finished commit, and how far
    that commit trails the newest published message (seconds)."""
    finished = finished_commits(commit_log).select("commit_id", "sink", "finished_ts")
    committed = (landed.withColumn("sink", sink_of(F.col("dataset"))).where(F.col("sink").isNotNull())
                 .join(finished, ["commit_id", "sink"]))
    per_table = (committed.groupBy(F.upper("dataset").alias("dataset"), "table_name")
                 .agg(F.count(F.lit(1)).alias("n_committed_rows"), F.max("finished_ts").alias("last_finished")))
    newest = messages.agg(F.max("publish_ts")).scalar()
    lag = (F.unix_micros(newest) - F.unix_micros("last_finished")) / F.lit(1e6)
    return per_table.select("dataset", "table_name", "n_committed_rows", "last_finished",
                            lag.alias("lag_seconds"))


def commit_size_profile(landed: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Per (commit, sink) that landed rows: rows, tables reached, the largest table's
    rows, and how long the commit took (NULL when it never finished)."""
    per_table = (landed.withColumn("sink", sink_of(F.col("dataset"))).where(F.col("sink").isNotNull())
                 .groupBy("commit_id", "sink", F.upper("dataset").alias("ds"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    sizes = per_table.groupBy("commit_id", "sink").agg(
        F.sum("rows").cast("bigint").alias("landed"), F.count(F.lit(1)).alias("n_tables"),
        F.max("rows").cast("bigint").alias("max_table_rows"))
    timing = commit_log.groupBy("commit_id", "sink").agg(
        F.min("started_ts").alias("started"), F.min("finished_ts").alias("finished"))
    duration = (F.unix_micros("finished") - F.unix_micros("started")) / F.lit(1e6)
    return (sizes.join(timing, ["commit_id", "sink"], "left")
            .select("commit_id", "sink", "landed", "n_tables", "max_table_rows", duration.alias("duration_s")))
