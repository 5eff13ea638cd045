"""Merges touch only their buckets; resharding, redrives and regional storage can be run again."""

from __future__ import annotations

import pytest

from fanline.jobs.common import fresh_warehouse
from fanline.operators.trips import tracker_trips
from fanline.plans.buckets import merge_by_id, reshard_keyed_tables
from fanline.plans.regions import NO_REGION, ingest_by_region
from fanline.plans.warehouse import NARROW, WIDE, Warehouse

NEW = "dataset string, id bigint, name string, extra_field string, publish_ts timestamp, message_id string"


def rows(spark, ids, dataset, name="n"):
    return spark.createDataFrame([(i, name, "x", dataset, "gps_test") for i in ids], "id bigint, name string, extra_field string, dataset string, table_name string")


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    wh = fresh_warehouse(spark, "buckets")
    wh.write_commit(rows(spark, [*range(100), None], "ALL_TEST"), WIDE, "w-0")
    wh.write_commit(rows(spark, range(5), "INDIVIDUAL_TEST_1"), NARROW, "w-0")
    all_test = "ALL_TEST", "gps_test"
    # Messages made up for the test.
    new = spark.createDataFrame([("ALL_TEST", 7, "new", None, None, "m1"), ("ALL_TEST", None, "none", None, None, "m2")], NEW)
    assert merge_by_id(wh, new, "first", 8)[all_test] == ["w-0"]
    before = set(wh.commits(*all_test))
    again = merge_by_id(wh, new, "first", 8)
    assert len(again[all_test]) == 1 and not again["INDIVIDUAL_TEST_1", "gps_test"]
    assert len(before - set(wh.commits(*all_test))) == 1
    wh.write_commit(rows(spark, [7, 500], "ALL_TEST", "appended"), WIDE, "w-1")
    assert "w-1" in merge_by_id(wh, new.limit(0), "second", 8)[all_test]
    found = sorted(((r.id, r.name) for r in wh.read(*all_test).collect()), key=repr)
    expected = [(i, "new" if i == 7 else "n") for i in range(100)] + [(None, "n"), (None, "none"), (500, "appended")]
    assert found == sorted(expected, key=repr)


def test_a_stopped_reshard_is_finished_by_the_next(spark, monkeypatch):
    wh = fresh_warehouse(spark, "reshard")
    for k, ids in ((1, range(40)), (2, [*range(30, 60), None, None])):
        wh.write_commit(rows(spark, ids, f"INDIVIDUAL_TEST_{k}"), NARROW, "w-0")

    def broken(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_change_over", broken)
        with pytest.raises(RuntimeError):
            reshard_keyed_tables(wh, 5)
    tables = reshard_keyed_tables(wh, 5)
    stored = wh.read_many(tables, ["id"], with_commit=True).collect()
    assert sorted((r.id for r in stored), key=repr) == sorted([*range(40), *range(30, 60), None, None], key=repr)
    assert {r.commit_id for r in stored} == {"w-0"}
    assert len({(r.id, r.dataset) for r in stored}) == 61
    commits = {a: wh.commits(*a) for a in tables}
    assert reshard_keyed_tables(wh, 5) == tables and commits == {a: wh.commits(*a) for a in tables}


def test_messages_stay_in_their_region(spark):
    # Messages made up for the test.
    sent = [("1", {"source_region": " EU-West"}, b'{"id":1}'), ("2", {"Source_Region": "us-east"}, b'{"id":2}'), ("3", {"source_region": "eu-west"}, b"{"),
            ("4", {"source_region": "mars"}, b'{"id":4}'), ("5", None, b'{"id":5}'), ("1", None, b'{"id":1}')]
    messages = spark.createDataFrame([(i, None, None, a, bytearray(p), n) for n, (i, a, p) in enumerate(sent)],
                                     "message_id string, publish_ts timestamp, ordering_key string, attributes map<string,string>, payload binary, delivery_attempt int")
    west, east, other = (fresh_warehouse(spark, name) for name in ("west", "east", "other"))
    ingest_by_region(messages, {"eu-west": west, "us-east": east}, other, "w")
    assert [r.id for r in west.read("ALL_TEST", "gps_test").collect()] == [1] and [r.id for r in east.read("ALL_TEST", "gps_test").collect()] == [2]
    assert [(r.message_id, r.payload) for r in west.read("ALL_TEST", "gps_rejects").collect()] == [("3", b"{")]
    assert sorted((r.message_id, r.reason, r.payload) for r in other.read("ALL_TEST", "gps_rejects").collect()) == [("4", NO_REGION, None), ("5", NO_REGION, None)]
    assert other.tables() == [("ALL_TEST", "gps_rejects")]


def test_trips_go_on_over_full_hours(spark):
    # Reports made up for the test: one every 20 minutes, then one after half an hour's silence.
    sent = [(f"2026-03-02 0{m // 60}:{m % 60:02}:00", f'{{"lat":0,"lon":{m / 20},"speed_kmh":{m}}}') for m in (0, 20, 40, 60, 80, 110)]
    messages = spark.createDataFrame([(t, bytearray(p.encode())) for t, p in sent * 2], "t string, payload binary").selectExpr(
        "CAST(t AS timestamp) AS publish_ts", "' trk ' AS ordering_key", "CAST(NULL AS map<string,string>) AS attributes", "payload")
    trips = sorted(tracker_trips(messages).collect(), key=lambda r: r.trip_start)
    assert [(r.tracker, r.n_reports, round(r.distance_km, 1), r.max_speed_kmh) for r in trips] == [("trk", 5, 444.8, 80), ("trk", 1, 0, 110)]
