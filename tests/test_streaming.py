"""Streaming ingestion: exactly once across redeliveries, replays and restarts."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from pathlib import Path

from fanline.jobs import streams, traffic
from fanline.operators import traffic as T
from fanline.plans import ingest as I
from fanline.plans.sinks import TAGGED
from fanline.plans.warehouse import Warehouse
from fanline.session import run_dir, shared_dir
from fanline.sources import tables as S
from fanline.streaming import ingest as G

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _message(mid, minutes, attempt, body):
    # Made-up subscription messages for the test.
    return (mid, T0 + dt.timedelta(minutes=minutes), "trk-test", {"device_id": "d"}, body, attempt)


def _write_file(spark, folder, name, rows):
    (spark.createDataFrame(rows, S.MESSAGE_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{folder}/{name}"))


def test_redelivery_in_a_later_batch_is_written_once(spark):
    folder = run_dir(spark, "stream_in")
    body = json.dumps({"id": 7, "name": "a"}).encode()
    _write_file(spark, folder, "b1", [_message("m1", 0, 1, body), _message("m2", 1, 1, b"[1]")])
    # m1 delivered again much later, in another file; m3 arrives a day late.
    _write_file(spark, folder, "b2", [_message("m1", 0, 2, body),
                                      _message("m3", -1440, 1, json.dumps({"id": 9}).encode())])
    wh = Warehouse(spark, run_dir(spark, "stream_wh"), f"s{uuid.uuid4().hex[:6]}_")
    job = G.MessageIngest(wh, TAGGED, f"{wh.root}/checkpoint")
    stream = (spark.readStream.schema(S.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(folder))
    G.run_to_end(job.start(stream, {"availableNow": True}))
    assert len(job.commits) == 2
    rows = I.read_fanout(wh, TAGGED).collect()
    assert sorted((r.dataset == "ALL_TEST", r.id) for r in rows) == [(False, 7), (False, 9), (True, 7), (True, 9)]
    rejects = wh.read("ALL_TEST", "gps_rejects").collect()
    assert [(r.message_id, r.reason) for r in rejects] == [("m2", "not an object")]

    # A re-run over the same input with a new checkpoint adds nothing.
    again = G.MessageIngest(wh, TAGGED, f"{wh.root}/checkpoint2")
    stream = (spark.readStream.schema(S.MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(folder))
    G.run_to_end(again.start(stream, {"availableNow": True}))
    assert I.read_fanout(wh, TAGGED).count() == 4
    assert again.writer_id != job.writer_id


def test_small_files_share_a_micro_batch_of_bounded_size(spark, small):
    folder = run_dir(spark, "small_files")
    S.messages(spark, small).repartition(12).write.parquet(folder)
    wh = Warehouse(spark, run_dir(spark, "small_wh"), f"b{uuid.uuid4().hex[:6]}_")
    size = sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).glob("part-*.parquet"))
    job = streams.ingest_stream(spark, folder, TAGGED, wh, {"availableNow": True}, max_bytes_per_trigger=size // 3, pattern="part-*.parquet")
    assert 3 <= len(job.commits) <= 5
    assert I.read_fanout(wh, TAGGED).count() == streams.tagged_fanout_ingest(spark, small).count()


def test_writer_identity_is_kept_with_the_checkpoint(spark):
    cp = run_dir(spark, "cp")
    first = G.writer_identity(spark, cp)
    assert G.writer_identity(spark, cp) == first
    assert len(first) == 32 and G.writer_identity(spark, run_dir(spark, "cp")) != first


def test_batch_and_stream_give_the_same_tables(spark, small):
    from fanline.jobs import streams
    a = streams.message_backfill_available_now(spark, small).collect()
    b = streams.tagged_fanout_ingest(spark, small).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_redelivery_collapse_is_bounded_by_its_watermark(spark):
    from fanline.streaming.windows import collapse_redeliveries
    folder = run_dir(spark, "redeliver_in")
    body = b'{"id": 1}'
    _write_file(spark, folder, "b1", [_message("old", 0, 1, body), _message("new", 3000, 1, body)])
    _write_file(spark, folder, "b2", [_message("next", 3001, 1, body)])
    # "old" is delivered again two days after newer messages were seen,
    # after its state has been dropped under the short watermark.
    _write_file(spark, folder, "b3", [_message("old", 0, 2, body)])

    def run(delay):
        stream = (spark.readStream.schema(S.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(folder))
        rows = collapse_redeliveries(spark, stream, run_dir(spark, "redeliver"), delay=delay).collect()
        return {r.message_id: (r.n_rows, r.max_attempt) for r in rows}

    assert run("72 hours") == {"old": (2, 2), "new": (1, 1), "next": (1, 1)}
    # Under a one-hour watermark the state of "old" is gone and its late copy is dropped.
    assert run("1 hour") == {"old": (1, 1), "new": (1, 1), "next": (1, 1)}


def test_three_files_one_per_trigger_give_three_commits_and_the_batch_result(spark, small):
    import duckdb

    from fanline.jobs import reference_sql as Q
    folder = run_dir(spark, "three_files")
    S.messages(spark, small).repartition(3).write.parquet(folder)
    wh = Warehouse(spark, run_dir(spark, "three_wh"), f"f{uuid.uuid4().hex[:6]}_")
    job = G.MessageIngest(wh, TAGGED, f"{wh.root}/checkpoint")
    stream = S.stream_table(spark, folder, "messages", max_files_per_trigger=1, pattern="part-*.parquet")
    G.run_to_end(job.start(stream, {"availableNow": True}))
    assert len(job.commits) == 3
    got = sorted(map(tuple, I.read_fanout(wh, TAGGED).collect()), key=repr)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW messages AS SELECT * FROM read_parquet('{small}/messages.parquet')")
    want = sorted(map(tuple, con.execute(Q.SHARED_KEY_FANOUT_ROWS).fetchall()), key=repr)
    assert got == want


def split_messages(spark, small, n: int) -> str:
    folder = run_dir(spark, "split_messages")
    S.messages(spark, small).repartition(n).write.parquet(f"{folder}/messages.parquet")
    return folder


def test_latest_reports_are_merged_in_few_runs(spark, small):
    assert all(len(traffic.merged_runs(n)) <= n.bit_length() for n in range(1, 300))
    held = [b for r in traffic.merged_runs(22) for b in range(r & (r - 1), r)]
    assert sorted(held) == list(range(22))
    folder = split_messages(spark, small, 5)
    found = traffic.device_latest_row(spark, folder, bytes_per_batch=1)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, T.device_latest_row(S.messages(spark, small)).collect()))


def test_small_files_share_a_batch_of_the_redelivery_count(spark, small):
    before = set(Path(shared_dir(spark).removeprefix("file:")).glob("redeliveries-*"))
    traffic.dedupe_redeliveries(spark, split_messages(spark, small, 4))
    (made,) = set(Path(shared_dir(spark).removeprefix("file:")).glob("redeliveries-*")) - before
    assert len(list(made.glob("updates/batch_id=*"))) == 1
