"""Tables outlive the process that wrote them, with every append, rewrite and change of columns."""

from __future__ import annotations

import os
import subprocess
import sys
import uuid

import pytest
from fanline.plans.warehouse import NARROW, WIDE, SchemaConflict, TableSchema, Warehouse
from fanline.session import run_dir
from fanline.sources import tables as S

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
START = """
import sys
from pyspark.sql import SparkSession
from fanline.jobs import streams
from fanline.plans import ingest as I, maintenance as M
from fanline.plans.sinks import TAGGED, TICKS
from fanline.plans.warehouse import WIDE, Warehouse
from fanline.sources import tables as S
from fanline.sources import ticks as K
root, small, name = sys.argv[1:4]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", root + "/" + name).config("spark.sql.shuffle.partitions", "2").getOrCreate())
wh = Warehouse(spark, root + "/warehouse")
"""
WRITE = """
schedule = K.schedule_row(S.read_table(spark, small, "tick_schedules"), 2)
streams.run_tick_stream(spark, schedule, wh, realtime=False, ticks_per_batch=100)
rows = spark.range(5).selectExpr("id", "'n' AS name", "'x' AS extra_field", "'BATCH' AS dataset", "'t' AS table_name")
wh.write_commit(rows, WIDE, "b-0")
wh.write_commit(rows, WIDE, "b-1")
M.replace_contents(wh, wh.read("BATCH", "t").where("id < 3").distinct(), [("BATCH", "t")])
wh.create_table("EMPTY", "t", WIDE)
"""
SHOW = """
print("FOUND", sorted((d, t, wh.read(d, t).count()) for d, t in wh.tables()))
print("VERSIONS", [wh.read_version("BATCH", "t", v).count() for v in wh.versions("BATCH", "t")])
"""


def warehouse(spark, root=None):
    return Warehouse(spark, root or run_dir(spark, "test_log"), db_prefix=f"l{uuid.uuid4().hex[:6]}_")


def rows(spark, n, *columns):
    return spark.range(n).selectExpr("id", *(columns or ("'n' AS name", "'x' AS extra_field")), "'D' AS dataset", "'t' AS table_name")


def test_a_new_process_reads_ticks_appends_and_rewrites(small, tmp_path):
    found = []
    for name, code in (("one", START + WRITE + SHOW), ("two", START + SHOW)):
        done = subprocess.run([sys.executable, "-c", code, str(tmp_path), small, name], capture_output=True, text=True,
                              env=os.environ | {"PYTHONPATH": ROOT}, cwd=tmp_path, timeout=300)
        assert "VERSIONS" in done.stdout, done.stderr[-2000:]
        found.append(done.stdout[done.stdout.index("FOUND"):])
    assert found[0] == found[1]
    assert "('ALL_TEST', 'gps_test', 300)" in found[1] and "('BATCH', 't', 3)" in found[1] and "('EMPTY', 't', 0)" in found[1]
    assert "VERSIONS [5, 10, 3]" in found[1]


def test_unfinished_steps_and_repeated_commits_leave_no_version(spark):
    wh = warehouse(spark)
    wh.write_commit(rows(spark, 4), WIDE, "w-0")
    wh.write_commit(rows(spark, 4), WIDE, "w-0")
    wh.write_commit(rows(spark, 9), WIDE, "w-1", publish=False)  # its files are there, but the step broke off
    wh.write_commit(rows(spark, 2), WIDE, "w-2")
    wh.drop_commits("D", "t", ["w-0"])
    for seen in (wh, warehouse(spark, wh.root)):
        assert seen.read("D", "t").count() == 2
        assert [v.commits for v in seen.versions("D", "t")] == [("w-0",), ("w-0", "w-2"), ("w-2",)]
        assert [seen.read_version("D", "t", v).count() for v in seen.versions("D", "t")] == [4, 6, 2]


def test_new_columns_are_null_in_earlier_rows(spark):
    wh = warehouse(spark)
    wh.write_commit(rows(spark, 2), WIDE, "w-0")
    wider = TableSchema.of(*WIDE.columns, ("seen at", "TIMESTAMP"), ("meta", "STRUCT<Fw: STRING, sat: BIGINT>"))
    assert wh.change_columns("D", "t", wider) and not wh.change_columns("D", "t", wider)
    wh.write_commit(rows(spark, 1, "'m' AS name", "NULL AS extra_field", "timestamp'2026-03-05' AS `seen at`", "named_struct('Fw', 'f', 'sat', 3L) AS meta"), wider, "w-1")
    wh.write_commit(rows(spark, 1, "'old' AS name"), NARROW, "w-2")
    for seen in (wh, warehouse(spark, wh.root)):
        found = seen.read("D", "t").selectExpr("name", "`seen at` IS NULL AS none", "meta.Fw", "meta.sat").collect()
        assert sorted(map(tuple, found), key=repr) == [("m", False, "f", 3), ("n", True, None, None), ("n", True, None, None), ("old", True, None, None)]
    assert wh.tables() == [("D", "t")]


def test_types_only_widen(spark):
    wh = warehouse(spark)
    wh.write_commit(rows(spark, 3), WIDE, "w-0")
    with pytest.raises(SchemaConflict):
        wh.change_columns("D", "t", TableSchema.of(("id", "STRING"), ("more", "STRING")))
    with pytest.raises(SchemaConflict):
        wh.change_columns("D", "t", TableSchema.of(("id", "DECIMAL(20,9)")))
    assert wh.columns_of("D", "t") == WIDE
    numeric = TableSchema.of(("id", "DECIMAL(38,9)"), ("name", "STRING"))
    assert wh.change_columns("D", "t", numeric)
    wh.write_commit(rows(spark, 1).selectExpr("id + 0.5 AS id", "name", "dataset", "table_name"), numeric, "w-1")
    for seen in (wh, warehouse(spark, wh.root)):
        assert sorted(float(r.id) for r in seen.read("D", "t").collect()) == [0, 0.5, 1, 2]


def test_messages_of_an_earlier_process_are_not_stored_again(spark, small):
    from fanline.jobs import streams
    from fanline.plans import ingest as I
    from fanline.plans.sinks import TAGGED
    wh = warehouse(spark)
    streams.ingest_stream(spark, small, TAGGED, wh, trigger={"availableNow": True})
    again = warehouse(spark, wh.root)
    streams.ingest_stream(spark, small, TAGGED, again, trigger={"availableNow": True}, checkpoint=f"{wh.root}/second")
    assert I.read_fanout(again, TAGGED).count() == I.read_fanout(wh, TAGGED).count() > S.messages(spark, small).select("message_id").distinct().count()
