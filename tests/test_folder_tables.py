"""Tables stored as folders of part files, restarts in a new process, and inputs without work."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from fanline.jobs import ingest, landed, messages, streams, traffic
from fanline.plans import ingest as I
from fanline.plans.sinks import TAGGED
from fanline.plans.warehouse import Warehouse
from fanline.sources import tables as S

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
RUN = """
import sys
from pyspark.sql import SparkSession
from fanline.jobs import streams
from fanline.plans import ingest as I
from fanline.plans.sinks import TAGGED
from fanline.plans.warehouse import Warehouse
root, folder = sys.argv[1:3]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", root + "/" + sys.argv[3]).config("spark.sql.shuffle.partitions", "2").getOrCreate())
wh = Warehouse(spark, root + "/warehouse")
streams.ingest_stream(spark, folder, TAGGED, wh, checkpoint=root + "/checkpoint")
print("ROWS", I.read_fanout(wh, TAGGED).count())
"""


def in_parts(spark, small, folder, n=3):
    S.messages(spark, small).repartition(n).write.parquet(f"{folder}/messages.parquet")
    return str(folder)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [streams.tagged_fanout_ingest, streams.message_backfill_available_now,
                                 traffic.messages_per_minute, traffic.watermarked_window_counts])
def test_a_folder_of_part_files_gives_the_rows_of_one_file(spark, small, tmp_path, job):
    assert rows(job(spark, in_parts(spark, small, tmp_path))) == rows(job(spark, small))


def test_several_files_under_a_processing_time_trigger(spark, small, tmp_path):
    folder = in_parts(spark, small, tmp_path, 4)
    wh = Warehouse(spark, f"{tmp_path}/warehouse", db_prefix="parts_")
    streams.ingest_stream(spark, folder, TAGGED, wh, trigger={"processingTime": "0 seconds"}, max_files_per_trigger=1)
    assert I.read_fanout(wh, TAGGED).count() == streams.tagged_fanout_ingest(spark, small).count()


def test_a_new_process_shows_and_keeps_earlier_rows(spark, small, tmp_path):
    folder = tmp_path / "in"
    first, second = S.messages(spark, small).dropDuplicates(["message_id"]).randomSplit([0.5, 0.5], seed=1)
    found = []
    for name, part in (("one", first), ("two", second)):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/messages.parquet")
        done = subprocess.run([sys.executable, "-c", RUN, str(tmp_path), str(folder), name], capture_output=True, text=True,
                              env=os.environ | {"PYTHONPATH": ROOT}, cwd=tmp_path, timeout=180)
        assert "ROWS" in done.stdout, done.stderr[-2000:]
        found.append(int(done.stdout.rpartition("ROWS")[2]))
    assert 0 < found[0] < found[1] == streams.tagged_fanout_ingest(spark, small).count()


@pytest.mark.parametrize("job", [ingest.write_consolidated, ingest.write_routed, ingest.strip_routing, ingest.append_once,
                                 messages.quarantine_bad_messages, landed.incremental_append_new_ids])
def test_empty_tables_give_empty_results(spark, small, tmp_path, job):
    for name in ("messages", "landed_rows", "commit_log"):
        S.read_table(spark, small, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_balanced_write_keeps_every_element(spark, small):
    written = sum(r.n_rows for r in traffic.balanced_write(spark, small).collect())
    assert written == S.messages(spark, small).where("ordering_key is not null").select("message_id").distinct().count()


def test_repair_never_loses_rows_it_cannot_replace(spark, odd):
    for row in landed.repair_until_reconciled(spark, odd).collect():
        mended = row.status_after not in ("missing rows", "extra rows")
        assert row.landed_after == (row.logged_rows if mended else row.landed_before), row
