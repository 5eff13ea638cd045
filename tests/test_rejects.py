"""Rejected rows: found by halving refused writes, and replayed once when their tables accept more."""

from __future__ import annotations

import json
import uuid
from decimal import Decimal

import pyarrow as pa

from fanline.functions import payload as P
from fanline.jobs.schemas import NUMERIC_IDS
from fanline.operators.refusals import refused_alone, send
from fanline.plans import ingest as I
from fanline.plans import replay
from fanline.plans.sinks import TAGGED
from fanline.plans.warehouse import TableSchema, Warehouse
from fanline.session import run_dir
from fanline.sources import tables as S


def warehouse(spark):
    return Warehouse(spark, run_dir(spark, "test_rejects"), db_prefix=f"r{uuid.uuid4().hex[:6]}_")


def messages(spark, bodies):
    # Made-up message bodies.
    return spark.createDataFrame([(f"m{i}", None, None, None, b if isinstance(b, bytes) else b.encode(), 1) for i, b in enumerate(bodies)], S.MESSAGE_SCHEMA)


def test_halving_finds_each_bad_row_with_few_writes():
    bad, writes = {3, 400, 401, 999}, []

    def refuses(rows):
        writes.append(rows["i"].to_pylist())
        return bool(bad & set(writes[-1]))

    rows = pa.RecordBatch.from_pydict({"i": list(range(1000))})
    assert set(refused_alone(rows, refuses).nonzero()[0]) == bad
    stored = [i for w in writes if not bad & set(w) for i in w]
    assert sorted(stored) == sorted(set(range(1000)) - bad) and len(writes) < 80
    assert not refused_alone(rows.slice(0, 0), refuses).size


def test_every_row_is_sent_whatever_the_size_of_writes(spark):
    rows = spark.range(500).selectExpr("id", "if(id % 50 = 7, repeat('x', 30), NULL) AS `a b`")
    for size in (1, 7, 1000):
        found = send(rows, lambda part: any(len(v or "") > 20 for v in part["a b"].to_pylist()), size).collect()
        assert len(found) == 500 and {r.id for r in found if r.refused} == set(range(7, 500, 50))


def test_rejects_that_fit_after_widening_land_once(spark):
    wh = warehouse(spark)
    bodies = ['{"id": 1}', '{"id": 1234.5, "name": "a"}', '{"id": "17e3"}', '{"id": "x"}', '{"id": 2.5, "name": 7}', "[1]", b"\xff", '{"id": 1e-12}', '{"id": 99999999999999999999}']
    I.ingest_commit(wh, I.message_elements(messages(spark, bodies)), TAGGED, "message_id", "w", 0)
    exchange = wh.exchange_commits
    wh.exchange_commits = lambda changes: 1 / 0  # the first replay breaks off after its rows have landed
    try:
        replay.replay_rejects(wh, NUMERIC_IDS)
    except ZeroDivisionError:
        wh.exchange_commits = exchange
    assert [replay.replay_rejects(wh, NUMERIC_IDS) for _ in range(3)] == [3, 0, 0]
    ids = [Decimal(1), Decimal("1234.5"), Decimal(17000), Decimal(99999999999999999999)]
    assert sorted(r.id for r in wh.read("ALL_TEST", "gps_test").collect()) == ids
    assert sorted(r.id for d, t in wh.tables("gps_test") if d != "ALL_TEST" for r in wh.read(d, t).collect()) == ids
    assert sorted(r.message_id for r in replay.set_aside(wh).collect()) == ["m3", "m4", "m5", "m6", "m7"]
    assert {r.rejected_by for r in wh.read("ALL_TEST", replay.REPLAYS_TABLE).collect()} == {"w-0"}
    assert replay.replay_rejects(warehouse(spark), NUMERIC_IDS) == 0


def test_declared_types(spark):
    schema = TableSchema.of(("d", "DECIMAL(6,2)"), ("f", "DOUBLE"), ("t", "TIMESTAMP"), ("b", "BOOLEAN"), ("r", "STRUCT<x: BIGINT, y: STRUCT<z: STRING>>"))
    cases = {'{}': None, '{"d": 1234.50, "f": -1e3, "t": "2026-03-05T01:02:03.004Z", "b": true, "r": {"x": "5", "y": {"z": "q"}, "u": 1}}': None,
             '{"d": 1.005}': "too many digits", '{"d": 12345}': "too many digits", '{"d": "0012.5"}': "not a number", '{"d": 1234500e-2}': "too many digits", '{"d": 0e99999999999}': None,
             '{"f": "1"}': "not a number", '{"t": "2026-02-30T00:00:00.000Z"}': "not a timestamp", '{"t": "2026-03-05"}': "not a timestamp", '{"b": 1}': "not a boolean",
             '{"r": []}': "not a record", '{"r": {"y": {"z": 1}}}': "not a string", '{"r": {"x": 1.5}}': "not an integer", '{"r": null, "d": null}': None, "7": "not an object"}
    parsed = P.with_parsed(messages(spark, list(cases)))
    rows = parsed.withColumn("decode_error", P.decode_error(parsed.payload, parsed[P.TEXT], parsed[P.JSON])).select("payload", P.decode_row(schema.struct()).alias("row")).collect()
    assert {bytes(r.payload).decode(): r.row.reason for r in rows} == cases
    full = next(r.row for r in rows if b"1234.50" in r.payload)
    assert (full.d, full.f, full.b, full.r.x, full.r.y.z, full.t.microsecond) == (Decimal("1234.50"), -1000.0, True, 5, "q", 4000)
    assert json.loads(bytes(rows[0].payload)) == {}
