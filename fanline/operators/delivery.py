"""Where messages ended: stored, failed, lost or waiting, and when errors set in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanline.functions.keys import SHARED_SALT, route_key
from fanline.operators import rows as R
from fanline.operators.commits import LAST_TRY, finished_commits, hour_start, is_permanent, sink_of
from fanline.plans.sinks import CONSOLIDATED, KEYED_TEMPLATE

#: What a message's end in a sink can be; the first that applies counts.
STATES = ("unwritable", "no id", "stored", "failed", "lost", "waiting")
SINKS = ("all", "individual")


def delivery_audit(messages: DataFrame, ledger: DataFrame, commit_log: DataFrame, landed: DataFrame, errors: DataFrame) -> DataFrame:
    """The end of every message in each sink (message_id, sink, state).

    Each source states what it knows, and one aggregation with map-side
    partials picks the first state in order, so repeats don't matter.
    """
    def state(name: str) -> F.Column:
        return F.lit(STATES.index(name)).alias("state")

    both = F.explode(F.array(*map(F.lit, SINKS))).alias("sink")
    # A row without an id gets a number to join by that spreads such rows; its state doesn't depend on what is stored.
    decoded = (R.decoded_messages(messages, (), ("fits", "id"))
               .select("message_id", "id", "fits", F.coalesce("id", F.xxhash64("message_id")).alias("stored_id")))
    finished = finished_commits(commit_log).select("commit_id", "sink")
    ids = (landed.select("id", "commit_id", sink_of(F.col("dataset")).alias("sink")).where("id IS NOT NULL")
           .join(finished, ["commit_id", "sink"], "left_semi").groupBy(F.col("id").alias("stored_id")).agg(F.collect_set("sink").alias("sinks")))
    own = (decoded.join(ids, "stored_id", "left").select("message_id", "id", "fits", "sinks", both)
           .select("message_id", "sink", F.when(~F.col("fits"), state("unwritable")).when(F.col("id").isNull(), state("no id"))
                   .when(F.array_contains("sinks", F.col("sink")), state("stored")).otherwise(state("waiting")).alias("state")))
    last = (F.col("attempt") == LAST_TRY) | ((F.col("attempt") < LAST_TRY) & is_permanent(F.col("error_reason")))
    failed = errors.where(last).select("message_id", "sink", state("failed"))
    noted = ledger.join(finished, "commit_id").select("message_id", "sink", state("lost"))
    known = own.unionByName(failed).unionByName(noted).where(F.col("sink").isin(*SINKS))
    # A state of its own has every message of the input; errors and the ledger may name others.
    return (known.groupBy("message_id", "sink")
            .agg(F.min("state").alias("state"), F.max(F.col("state").isin(*(STATES.index(s) for s in ("unwritable", "no id", "stored", "waiting")))).alias("known"))
            .where("known").select("message_id", "sink", F.element_at(F.array(*map(F.lit, STATES)), F.col("state") + 1).alias("state")))


def given_up_rows(errors: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows (message_id, dataset, id, name, extra_field) whose last retry failed for a reason that may pass."""
    in_time = errors.where(F.col("attempt") <= LAST_TRY)
    given_up = (in_time.groupBy("message_id", "sink")
                .agg(F.max(F.col("attempt") == LAST_TRY).alias("last"), F.max(F.coalesce(is_permanent(F.col("error_reason")), F.lit(False))).alias("refused"))
                .where("last AND NOT refused").select("message_id", "sink").where(F.col("sink").isin(*SINKS)))
    wanted = messages.join(given_up, "message_id", "left_semi")
    rows = R.decoded(R.distinct_messages(wanted, ["payload"])).where("reason IS NULL").join(given_up, "message_id")
    wide = F.col("sink") == "all"
    keyed = F.concat(F.lit(KEYED_TEMPLATE), route_key(F.col("message_id"), SHARED_SALT))
    return rows.select("message_id", F.when(wide, F.lit(CONSOLIDATED)).otherwise(keyed).alias("dataset"), "id", "name",
                       F.when(wide, F.col("extra_field")).alias("extra_field"))


def error_onset(errors: DataFrame, messages: DataFrame) -> DataFrame:
    """When each (sink, reason) first appeared: seconds and distinct messages since the first message, and their rate.

    Messages are counted per hour, and one by one only within the hours in which
    an error set in.
    """
    onsets = errors.groupBy("sink", "error_reason").agg(F.min("attempt_ts").alias("first_ts"))
    published = messages.groupBy("message_id").agg(F.min("publish_ts").alias("publish_ts")).withColumn("hour", hour_start(F.col("publish_ts")))
    times = onsets.select("first_ts", hour_start(F.col("first_ts")).alias("hour")).distinct()
    hours = (published.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
             .unionByName(times.select("hour", F.lit(0).cast("bigint").alias("n"))).groupBy("hour").agg(F.sum("n").alias("n")))
    before = hours.select("hour", F.coalesce(F.sum("n").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = (times.join(published, "hour").where("publish_ts <= first_ts").groupBy("first_ts").agg(F.count(F.lit(1)).alias("within")))
    counts = (times.join(before, "hour").join(within, "first_ts", "left")
              .select("first_ts", (F.col("before") + F.coalesce("within", F.lit(0))).alias("n_messages")))
    first = messages.agg(F.min(F.unix_micros("publish_ts"))).scalar()
    elapsed = (F.unix_micros("first_ts") - first) / F.lit(1e6)
    return (onsets.join(counts, "first_ts", "left").withColumn("elapsed_s", elapsed)
            .select("sink", "error_reason", "first_ts", "elapsed_s", F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
                    F.when(F.col("elapsed_s") > 0, F.col("n_messages") / F.col("elapsed_s")).alias("per_second")))
