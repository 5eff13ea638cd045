"""Jobs over earlier runs: landed rows, the commit log and failed inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.functions.keys import SHARED_SALT, route_key
from fanline.jobs.common import fresh_warehouse
from fanline.operators import commits as C
from fanline.operators import delivery as D
from fanline.operators import rows as R
from fanline.plans import ingest as I
from fanline.plans import maintenance as M
from fanline.plans.buckets import merge_by_id
from fanline.plans.sinks import CONSOLIDATED, KEYED_TEMPLATE, TABLE, TAGGED
from fanline.plans.warehouse import NARROW, ROW_COMMIT, WIDE
from fanline.session import new_writer_id
from fanline.sources import tables as S

LANDED = ["dataset", "table_name", "commit_id", "id", "name", "extra_field"]
ROWS = ["dataset", "table_name", "id", "name", "extra_field"]


def _t(spark, data_dir, name):
    return S.read_table(spark, data_dir, name)


def commit_reconcile(spark, data_dir):
    return C.commit_reconcile(_t(spark, data_dir, "landed_rows"), _t(spark, data_dir, "commit_log"))


def writer_history(spark, data_dir):
    return C.writer_history(_t(spark, data_dir, "commit_log"))


def resume_point(spark, data_dir):
    return C.resume_point(_t(spark, data_dir, "commit_log"))


def duplicate_landed_rows(spark, data_dir):
    return C.duplicate_landed_rows(_t(spark, data_dir, "landed_rows"))


def routed_tables_disjoint_check(spark, data_dir):
    return C.routed_tables_disjoint_check(_t(spark, data_dir, "landed_rows"))


def wide_narrow_consistency(spark, data_dir):
    return C.wide_narrow_consistency(_t(spark, data_dir, "landed_rows"))


def destination_inventory(spark, data_dir):
    return C.destination_inventory(_t(spark, data_dir, "destinations"), _t(spark, data_dir, "landed_rows"))


def destination_freshness(spark, data_dir):
    """How current each destination table is: its last finished commit against the newest message."""
    return C.destination_freshness(_t(spark, data_dir, "landed_rows"), _t(spark, data_dir, "commit_log"),
                                   S.messages(spark, data_dir))


def commit_size_profile(spark, data_dir):
    """Rows, tables reached and duration of every commit, to size triggers and compaction."""
    return C.commit_size_profile(_t(spark, data_dir, "landed_rows"), _t(spark, data_dir, "commit_log"))


def error_reason_summary(spark, data_dir):
    return C.error_reason_summary(_t(spark, data_dir, "insert_errors"))


def error_counts_by_destination_hour(spark, data_dir):
    return C.error_counts_by_destination_hour(_t(spark, data_dir, "insert_errors"))


def retry_exhausted(spark, data_dir):
    return C.retry_exhausted(_t(spark, data_dir, "insert_errors"))


def write_with_retry(spark, data_dir):
    return C.write_with_retry(_t(spark, data_dir, "insert_errors"))


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each message ended in each sink, so that none goes missing unseen."""
    return D.delivery_audit(S.messages(spark, data_dir), *(_t(spark, data_dir, name) for name in (
        "dedup_ledger", "commit_log", "landed_rows", "insert_errors")))


def write_error_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """After what time and how many messages each write error first appeared."""
    return D.error_onset(_t(spark, data_dir, "insert_errors"), S.messages(spark, data_dir))


def orphan_commit_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store earlier runs' rows, then drop every commit that never finished for its sink."""
    wh = fresh_warehouse(spark, "orphans")
    landed = _t(spark, data_dir, "landed_rows").select(*LANDED)
    tables = M.load_rows(wh, landed)
    finished = (_t(spark, data_dir, "commit_log").where(F.col("finished_ts").isNotNull())
                .select("commit_id", "sink").distinct())
    stored = landed.select("dataset", "table_name", "commit_id").distinct().withColumn(
        "sink", C.sink_of(F.col("dataset")))
    orphans = stored.join(finished, ["commit_id", "sink"], "left_anti")
    M.drop_orphans(wh, orphans)
    return wh.read_many(tables, ["id", "name", "extra_field"], with_commit=True).select(*LANDED)


def compact_destination_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each table's commits into one; report rows and commits per table."""
    wh = fresh_warehouse(spark, "compact")
    landed = _t(spark, data_dir, "landed_rows").select(*LANDED)
    tables = M.load_rows(wh, landed)
    before = (landed.groupBy("dataset", "table_name")
              .agg(F.countDistinct("commit_id").alias("n_commits_before")))
    current = wh.read_many(tables, ["id", "name", "extra_field"])
    M.replace_contents(wh, current, tables, "compact")
    after = (wh.read_many(tables, []).groupBy("dataset", "table_name")
             .agg(F.count(F.lit(1)).alias("n_rows")))
    return (before.join(after, (F.upper(before["dataset"]) == after["dataset"])
                        & (before["table_name"] == after["table_name"]), "left")
            .select(before["dataset"], before["table_name"],
                    F.coalesce(after["n_rows"], F.lit(0)).cast("bigint").alias("n_rows"), "n_commits_before"))


def conforming_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages whose body fits the wide row, with publish time."""
    return I.message_elements(messages).where(F.col("reason").isNull())


def fanned_rows(elements: DataFrame) -> DataFrame:
    """Wide and narrow rows of each element under the shared key."""
    keyed = F.concat(F.lit(KEYED_TEMPLATE), route_key(F.col("message_id"), SHARED_SALT))
    return elements.select("message_id", "publish_ts", F.explode(F.array(
        F.struct(F.lit(CONSOLIDATED).alias("dataset"), F.col("id"), F.col("name"), F.col("extra_field")),
        F.struct(keyed.alias("dataset"), F.col("id"), F.col("name"), F.lit(None).cast("string").alias("extra_field")),
    )).alias("r")).select("message_id", "publish_ts", "r.*")


def landed_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly ingested rows into the stored tables by id, rewriting them in place."""
    wh = fresh_warehouse(spark, "upsert")
    M.load_as_one_commit(wh, _t(spark, data_dir, "landed_rows"))
    # Decode the messages once: the merge reads the new rows twice.
    fanned_rows(conforming_messages(S.messages(spark, data_dir))).write.parquet(f"{wh.root}/staging/new")
    merge_by_id(wh, spark.read.parquet(f"{wh.root}/staging/new"), new_writer_id())
    return wh.read_many(wh.tables(), ["id", "name", "extra_field"]).select(*ROWS)


def incremental_append_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only records whose id the consolidated table lacks; NULL ids always go."""
    wh = fresh_warehouse(spark, "incremental")
    M.load_as_one_commit(wh, _t(spark, data_dir, "landed_rows"))
    wh.create_table(CONSOLIDATED, TABLE, WIDE)
    existing = wh.read(CONSOLIDATED, TABLE).where(F.col("id").isNotNull()).select("id").distinct()
    columns = ["message_id", "id", "name", "extra_field"]
    # Rows with and without an id go separate ways, so decode the messages once for both.
    decoded = f"{wh.root}/staging/candidates"
    conforming_messages(S.messages(spark, data_dir)).select("publish_ts", *columns).write.parquet(decoded)
    candidates = spark.read.parquet(decoded)
    fresh = candidates.where(F.col("id").isNotNull()).join(existing, "id", "left_anti")
    chosen = fresh.groupBy("id").agg(F.min(F.struct("publish_ts", "message_id", "name", "extra_field")).alias("k")).select("id", "k.*")
    chosen = chosen.select(*columns).unionByName(candidates.where(F.col("id").isNull()).select(*columns))
    # The selection reads the table it appends to: cut the lineage to a stored
    # copy, or the first sink's commit would change what the second one sees.
    staged = f"{wh.root}/staging/incremental"
    chosen.write.mode("overwrite").parquet(staged)
    result = I.ingest_commit(wh, spark.read.parquet(staged), TAGGED, "message_id", new_writer_id(), 0,
                             write_rejects=False)
    written = sorted({a for c in result.sinks.values() for a in c.tables})
    return (wh.read_many(written, ["id", "name", "extra_field"], with_commit=True)
            .where(F.col("commit_id") == result.commit_id).select("dataset", "id", "name", "extra_field"))


def ingest_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Publish-to-commit latency per sink: exact count, approximate quantiles."""
    landed = _t(spark, data_dir, "landed_rows")
    finished = C.finished_commits(_t(spark, data_dir, "commit_log")).select("commit_id", "sink", "finished_ts")
    ids = R.decoded_messages(S.messages(spark, data_dir), wanted=("id",), fields=(("id", "INTEGER"),))
    first_publish = (ids.where(F.col("id").isNotNull())
                     .groupBy("id").agg(F.min("publish_ts").alias("p")))
    rows = (landed.withColumn("sink", C.sink_of(F.col("dataset"))).where(F.col("sink").isNotNull())
            .join(finished, ["commit_id", "sink"])
            .join(first_publish, "id")
            .select("sink", ((F.unix_micros("finished_ts") - F.unix_micros("p")) / F.lit(1e6)).alias("latency")))
    return rows.groupBy("sink").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency", 0.5, accuracy).alias("p50"),
        F.percentile_approx("latency", 0.9, accuracy).alias("p90"),
        F.percentile_approx("latency", 0.99, accuracy).alias("p99"))


def _table_rows(wh, tables) -> DataFrame:
    """Committed rows of ``tables`` with their commit and sink."""
    return (wh.read_many(tables, ["id", "name", "extra_field"], with_commit=True)
            .withColumn("sink", C.sink_of(F.col("dataset"))))


def repair_until_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mend finished commits whose landed rows disagree with the commit log.

    A sink's commit keeps its stored rows.  Repeated copies go, and records that
    the commit's other sink has but this one lacks are fanned out again from the
    messages that carried them.  The result replaces the commit only if its
    rows are as many as the log says; a commit that cannot be mended stays as
    it is.  Rounds repeat while one mends something.  Output: per (commit, sink)
    that disagreed at the start, the counts and status before and after and the
    round that fixed it (NULL if none did).
    """
    wh = fresh_warehouse(spark, "repair")
    tables = M.load_as_one_commit(wh, _t(spark, data_dir, "landed_rows"))
    log = _t(spark, data_dir, "commit_log")
    carriers = (conforming_messages(S.messages(spark, data_dir)).where(F.col("id").isNotNull())
                .groupBy("id").agg(F.min(F.struct("publish_ts", "message_id", "name", "extra_field")).alias("m"))
                .select("id", "m.publish_ts", "m.message_id", "m.name", "m.extra_field"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        # The tables a plan reads change while they are mended, so results are kept as files.
        df.write.parquet(f"{wh.root}/staging/{name}")
        return spark.read.schema(df.schema).parquet(f"{wh.root}/staging/{name}")

    def broken(report: DataFrame) -> DataFrame:
        return report.where(F.col("status").isin("missing rows", "extra rows"))

    carriers = stored(carriers, "carriers")
    before = stored(C.commit_reconcile(_table_rows(wh, tables), log), "before")
    columns = ["dataset", "table_name", "id", "name", "extra_field"]
    fixed = spark.createDataFrame([], "commit_id string, sink string, fixed_in_round int")
    round_no = 0
    while True:
        round_no, todo = round_no + 1, broken(before).join(fixed, ["commit_id", "sink"], "left_anti")
        mended_any = False
        # Commits don't depend on each other, so all those of a sink are mended at once.
        for sink in D.SINKS:
            wrong = todo.where(F.col("sink") == sink).select("commit_id", "logged_rows")
            rows = _table_rows(wh, tables).join(wrong, "commit_id", "left_semi")
            own = rows.where(F.col("sink") == sink)
            lacking = (rows.where("id IS NOT NULL").select("commit_id", "id").distinct()
                       .join(own.select("commit_id", "id"), ["commit_id", "id"], "left_anti"))
            added = (fanned_rows(carriers).where(C.sink_of(F.col("dataset")) == sink).join(lacking, "id")
                     .select("commit_id", "dataset", F.lit(TABLE).alias("table_name"), "id", "name", "extra_field", F.lit(1).cast("bigint").alias("copies")))
            kept = own.groupBy(*["commit_id", *columns]).agg(F.count(F.lit(1)).alias("copies"))
            candidates = stored(kept.unionByName(added), f"{round_no}-{sink}-rows")
            sizes = candidates.groupBy("commit_id").agg(F.sum("copies").alias("all_rows"), F.count(F.lit(1)).alias("once"))
            right = stored(sizes.join(wrong, "commit_id").where("logged_rows IN (all_rows, once)")
                           .select("commit_id", (F.col("all_rows") == F.col("logged_rows")).alias("repeats")), f"{round_no}-{sink}-fixed")
            if right.isEmpty():
                continue
            mended_any = True
            copies = F.when(F.col("repeats"), F.col("copies")).otherwise(F.lit(1)).cast("int")
            mended = (candidates.join(right, "commit_id").withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies)))
                      .select("commit_id", *columns))
            reached = {(r.dataset, r.table_name) for r in mended.select("dataset", "table_name").distinct().collect()}
            wh.create_tables((d, t, WIDE if sink == "all" else NARROW) for d, t in reached if (d, t) not in tables)
            others = wh.read_many(sorted(reached), ["id", "name", "extra_field"], with_commit=True).join(right, "commit_id", "left_anti")
            M.replace_contents(wh, others.select("commit_id", *columns).unionByName(mended).withColumnRenamed("commit_id", ROW_COMMIT), sorted(reached), "repair")
            fixed = fixed.unionByName(right.select("commit_id", F.lit(sink).alias("sink"), F.lit(round_no).alias("fixed_in_round")))
        if not mended_any:
            break
        tables = wh.tables(TABLE)
    after = C.commit_reconcile(_table_rows(wh, tables), log)
    return (broken(before).alias("b").join(after.alias("a"), ["commit_id", "sink"], "left")
            .join(fixed, ["commit_id", "sink"], "left")
            .select("commit_id", "sink", F.col("b.logged_rows").alias("logged_rows"),
                    F.col("b.landed").alias("landed_before"), F.col("a.landed").alias("landed_after"),
                    F.col("b.status").alias("status_before"), F.col("a.status").alias("status_after"),
                    "fixed_in_round"))
