"""Destination tables: create if needed, one write per sink, replay-safe commits, conflicts."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from fanline.plans import ingest as I
from fanline.plans.sinks import TAGGED
from fanline.plans.warehouse import NARROW, WIDE, SchemaConflict, Warehouse
from fanline.session import run_dir


def _warehouse(spark):
    return Warehouse(spark, run_dir(spark, "test_wh"), db_prefix=f"t{uuid.uuid4().hex[:6]}_")


def _elements(spark, n):
    # Made-up elements with ids 0..n-1; the last one has a NULL name.
    rows = [(str(i), i, f"n{i}" if i < n - 1 else None, "x") for i in range(n)]
    return spark.createDataFrame(rows, "message_id string, id bigint, name string, extra_field string") \
        .withColumn("reason", F.lit(None).cast("string"))


def test_fan_out_creates_tables_and_routes_every_row_once(spark):
    wh = _warehouse(spark)
    I.ingest_commit(wh, _elements(spark, 200), TAGGED, "message_id", "w", 0, write_rejects=False)
    tables = wh.tables("gps_test")
    assert ("ALL_TEST", "gps_test") in tables
    assert ("INDIVIDUAL_TEST_0", "gps_test") not in tables
    rows = I.read_fanout(wh, TAGGED).collect()
    wide = [r for r in rows if r.dataset == "ALL_TEST"]
    narrow = [r for r in rows if r.dataset != "ALL_TEST"]
    assert len(wide) == len(narrow) == 200
    assert len({r.id for r in narrow}) == 200
    assert all(r.extra_field is None for r in narrow)
    assert wh.columns_of("INDIVIDUAL_TEST_3", "gps_test") == NARROW


def test_replayed_commit_leaves_one_copy_and_new_commit_appends(spark):
    wh = _warehouse(spark)
    el = _elements(spark, 50)
    for writer, batch in (("a", 0), ("a", 0), ("b", 0)):
        I.ingest_commit(wh, el, TAGGED, "message_id", writer, batch, write_rejects=False)
    assert wh.read("ALL_TEST", "gps_test").count() == 100
    assert sorted(wh.commits("ALL_TEST", "gps_test")) == ["a-0", "b-0"]


def test_conflicting_schema_is_refused(spark):
    wh = _warehouse(spark)
    wh.create_table("ALL_TEST", "gps_test", NARROW)
    with pytest.raises(SchemaConflict):
        wh.create_table("ALL_TEST", "gps_test", WIDE)
    # A table with more nullable columns accepts the narrower row.
    wh.create_table("X", "t", WIDE)
    assert wh.create_table("X", "t", NARROW) is False


def test_empty_input_writes_nothing(spark):
    wh = _warehouse(spark)
    I.ingest_commit(wh, _elements(spark, 1).limit(0), TAGGED, "message_id", "w", 0, write_rejects=False)
    assert wh.tables() == []


def test_dropping_a_commit_removes_it_for_readers(spark):
    wh = _warehouse(spark)
    I.ingest_commit(wh, _elements(spark, 10), TAGGED, "message_id", "w", 0, write_rejects=False)
    I.ingest_commit(wh, _elements(spark, 10), TAGGED, "message_id", "w", 1, write_rejects=False)
    wh.drop_commits("ALL_TEST", "gps_test", ["w-0"])
    assert wh.read("ALL_TEST", "gps_test").count() == 10


def test_retries_stop_at_the_cap_and_skip_permanent_errors():
    from fanline.plans.retry import with_retries
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("transient")
        return "done"

    assert with_retries(flaky, backoff_s=0) == "done" and len(calls) == 3
    calls.clear()

    def broken():
        calls.append(1)
        raise RuntimeError("always")

    with pytest.raises(RuntimeError):
        with_retries(broken, max_retries=10, backoff_s=0)
    assert len(calls) == 11
    calls.clear()

    def permanent():
        calls.append(1)
        raise SchemaConflict("bad table")

    with pytest.raises(SchemaConflict):
        with_retries(permanent, backoff_s=0)
    assert len(calls) == 1
