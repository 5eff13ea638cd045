"""Reports with no SQL statement: checked against brute force or their allowed error."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fanline.jobs import landed, traffic
from fanline.plans.warehouse import Warehouse
from fanline.sources import tables as S


def _exact_rank_bounds(values, q):
    s = sorted(values)
    n = len(s)
    lo = max(0, int((q - 0.01) * n) - 1)
    hi = min(n - 1, -(-int((q + 0.01) * n * 1000) // 1000))
    return s[lo], s[hi]


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_late_messages_match_arrival_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = pq.read_table(f"{data_dir}/messages.parquet").to_pydict()
    expected, newest = [], None
    for mid, ts, att in zip(t["message_id"], t["publish_ts"], t["delivery_attempt"]):
        if newest is not None and ts < newest - dt.timedelta(minutes=10):
            expected.append((mid, att, (newest - ts) // dt.timedelta(milliseconds=1)))
        newest = ts if newest is None else max(newest, ts)
    got = [(r.message_id, r.delivery_attempt, r.lateness_ms)
           for r in traffic.late_message_report(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_payload_quantiles_within_rank_error(spark, medium):
    got = {r.event_type: r for r in traffic.approx_payload_size_quantiles(spark, medium).collect()}
    m = S.messages(spark, medium).dropDuplicates(["message_id"])
    from fanline.functions import attributes as A
    rows = m.select(F.coalesce(A.event_type(F.col("attributes")), F.lit("unknown")).alias("e"),
                    F.octet_length("payload").alias("b")).collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[r.e].append(r.b)
    assert set(got) == set(by)
    for e, sizes in by.items():
        assert got[e].n == len(sizes) and got[e].max_bytes == max(sizes)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo, hi = _exact_rank_bounds(sizes, q)
            assert lo <= getattr(got[e], col) <= hi


def test_distinct_devices_within_five_percent(spark, medium):
    got = traffic.approx_distinct_devices_per_destination(spark, medium).collect()
    from fanline.functions.keys import route_key
    exact = (S.messages(spark, medium).where(F.col("ordering_key").isNotNull()).dropDuplicates(["message_id"])
             .groupBy(F.concat(F.lit("INDIVIDUAL_TEST_"), route_key(F.col("message_id"))).alias("dataset"))
             .agg(F.countDistinct("ordering_key").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    exact = {r.dataset: r for r in exact}
    for r in got:
        assert r.n_messages == exact[r.dataset].n
        assert abs(r.approx_devices - exact[r.dataset].d) <= 0.05 * exact[r.dataset].d


def test_latency_quantiles_within_rank_error(spark, medium):
    from fanline.functions import payload as P
    from fanline.operators import commits as C
    from fanline.operators import rows as R
    got = {r.sink: r for r in landed.ingest_latency_quantiles(spark, medium).collect()}
    # Exact latencies, computed the plain way.
    ids = P.decode_fields(R.distinct_messages(S.messages(spark, medium), ["publish_ts", "payload"]), "payload",
                          (("id", "INTEGER"),))
    first = {r.id: r.p for r in ids.where(F.col("reason").isNull() & F.col("id").isNotNull())
             .groupBy("id").agg(F.min("publish_ts").alias("p")).collect()}
    finished = {(r.commit_id, r.sink): r.finished_ts
                for r in C.finished_commits(S.read_table(spark, medium, "commit_log")).collect()}
    lat = collections.defaultdict(list)
    for r in S.read_table(spark, medium, "landed_rows").collect():
        ds = (r.dataset or "").upper()
        sink = "all" if ds == "ALL_TEST" else "individual" if ds.startswith("INDIVIDUAL_TEST_") else None
        if sink and (r.commit_id, sink) in finished and r.id in first:
            lat[sink].append((finished[(r.commit_id, sink)] - first[r.id]).total_seconds())
    assert set(got) == set(lat)
    for sink, values in lat.items():
        assert got[sink].n == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = _exact_rank_bounds(values, q)
            assert lo - 1e-6 <= getattr(got[sink], col) <= hi + 1e-6


def test_watermarked_windows_between_on_time_and_all_rows(spark, medium):
    got = {r.window_start.replace(tzinfo=None): r.n_rows
           for r in traffic.watermarked_window_counts(spark, medium).collect()}
    t = pq.read_table(f"{medium}/messages.parquet").to_pydict()
    all_rows, on_time, newest = collections.Counter(), collections.Counter(), None
    for ts in t["publish_ts"]:
        w = ts.replace(tzinfo=None) - dt.timedelta(minutes=ts.minute % 5, seconds=ts.second,
                                                   microseconds=ts.microsecond)
        all_rows[w] += 1
        if newest is None or ts >= newest - dt.timedelta(minutes=10):
            on_time[w] += 1
        newest = ts if newest is None else max(newest, ts)
    for w, n in got.items():
        assert on_time[w] <= n <= all_rows[w]
    assert all(w in got for w in on_time)


def test_balanced_write_respects_the_cap(spark, medium):
    rows = traffic.balanced_write(spark, medium, cap=200).collect()
    for r in rows:
        assert r.max_file_rows <= 200 and r.n_files >= -(-r.n_rows // 200)
    # The hottest table gets more files than one with a tenth of its rows.
    hot = max(rows, key=lambda r: r.n_rows)
    for r in rows:
        if r.n_rows * 10 <= hot.n_rows and r.n_rows > 200:
            assert hot.n_files > r.n_files


def test_hot_tables_get_their_share_of_files_without_adaptive_execution(spark, medium):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = traffic.balanced_write(spark, medium, cap=200).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert all(-(-r.n_rows // 200) <= r.n_files <= 2 * -(-r.n_rows // 200) for r in rows)


def test_heavy_hitters_are_exact(spark, medium):
    got = {r.ordering_key: r.est_messages for r in traffic.heavy_hitter_devices(spark, medium).collect()}
    m = S.messages(spark, medium).where(F.col("ordering_key").isNotNull()).dropDuplicates(["message_id"])
    n = m.count()
    exact = {r.ordering_key: r["count"] for r in m.groupBy("ordering_key").count().collect()}
    assert got == {k: v for k, v in exact.items() if v >= 0.05 * n}


def test_repair_reconciles_every_broken_commit(spark, medium):
    rows = landed.repair_until_reconciled(spark, medium).collect()
    before = [r for r in landed.commit_reconcile(spark, medium).collect()
              if r.status in ("missing rows", "extra rows")]
    assert {(r.commit_id, r.sink) for r in rows} == {(r.commit_id, r.sink) for r in before}
    for r in rows:
        assert r.status_after == "ok" and r.landed_after == r.logged_rows and r.fixed_in_round == 1


def test_latest_state_merge_ignores_a_replayed_batch(spark, small):
    from fanline.operators import traffic as T
    batch = T.device_latest_row(S.messages(spark, small))
    once = traffic._latest(batch)
    replayed = traffic._latest(once.unionByName(batch))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, replayed.collect()), key=repr)


def test_cleanup_leaves_only_finished_commits(spark, medium):
    kept = landed.orphan_commit_cleanup(spark, medium)
    log = S.read_table(spark, medium, "commit_log")
    finished = {(r.commit_id, r.sink) for r in log.where(F.col("finished_ts").isNotNull()).collect()}
    rows = kept.collect()
    assert rows
    for r in rows:
        sink = "all" if r.dataset.upper() == "ALL_TEST" else "individual"
        assert (r.commit_id, sink) in finished


def test_all_wrong_commits_of_a_sink_are_mended_in_one_write(spark, tmp_path, monkeypatch):
    # Tables made up for the test: three commits whose only row was stored twice.
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    tables = {"messages": [], "landed_rows": [("ALL_TEST", "gps_test", f"w-{k}", k, "n", None) for k in (0, 1, 2) for _ in range(2)],
              "commit_log": [("w", k, "all", f"w-{k}", at, at, 1) for k in (0, 1, 2)]}
    for name, rows in tables.items():
        columns = {"landed_rows": "dataset string, table_name string, commit_id string, id bigint, name string, extra_field string",
                   "commit_log": "writer_id string, batch_id bigint, sink string, commit_id string, started_ts timestamp, finished_ts timestamp, n_rows bigint"}
        spark.createDataFrame(rows, columns.get(name, S.SCHEMAS[name])).write.parquet(f"{tmp_path}/{name}.parquet")
    write, writes = Warehouse.write_files, []
    monkeypatch.setattr(Warehouse, "write_files", lambda self, *args: writes.append(1) or write(self, *args))
    found = landed.repair_until_reconciled(spark, str(tmp_path)).collect()
    assert sorted((r.commit_id, r.landed_before, r.landed_after, r.fixed_in_round) for r in found) == [(f"w-{k}", 2, 1, 1) for k in (0, 1, 2)]
    assert len(writes) == 1
