"""Route keys: reproducible, uniform, equal to the md5 rule, stable under repartitioning."""

from __future__ import annotations

import collections

import brute
from pyspark.sql import functions as F

from fanline.functions.keys import route_key
from fanline.sources import tables as S


def test_keys_match_md5_rule(spark, small):
    ids = [r.message_id for r in S.messages(spark, small).select("message_id").distinct().collect()]
    df = spark.createDataFrame([(i,) for i in ids], "message_id string")
    for salt in ("shared", "a", "i", "device"):
        got = dict(df.select("message_id", route_key(F.col("message_id"), salt).alias("k")).collect())
        assert all(got[i] == brute.route_key(i, salt) for i in ids)


def test_event_keys_and_counts(spark, small):
    ev = S.read_table(spark, small, "events")
    keyed = ev.select("event_id", route_key(F.col("event_id"), "shared").alias("k"))
    first = dict(keyed.where(F.col("event_id") < 5).collect())
    assert [first[i] for i in range(5)] == ["6", "9", "6", "7", "8"]
    counts = collections.Counter(r.k for r in keyed.collect())
    assert [counts[str(k)] for k in range(1, 11)] == [91, 115, 101, 98, 100, 99, 104, 99, 102, 91]


def test_keys_survive_repartition(spark, small):
    m = S.messages(spark, small).select("message_id")
    a = dict(m.select("message_id", route_key(F.col("message_id")).alias("k")).collect())
    b = dict(m.repartition(7).select("message_id", route_key(F.col("message_id")).alias("k")).collect())
    assert a == b


def test_null_id_has_no_key(spark):
    df = spark.createDataFrame([(None,)], "message_id string")
    assert df.select(route_key(F.col("message_id"))).collect()[0][0] is None


def test_one_message_with_a_third_of_all_rows(spark):
    from fanline.operators import rows as R
    # Made-up deliveries: message "hot" is delivered as many times as all others together.
    rows = [("hot", 1 + i % 7, b'{"id": 1}') for i in range(3000)]
    rows += [(f"m{i}", 1, b'{"id": 2}') for i in range(6000)]
    df = spark.createDataFrame(rows, "message_id string, delivery_attempt int, payload binary").repartition(16)
    out = {r.message_id: r.delivery_attempt for r in R.distinct_messages(df).collect()}
    assert len(out) == 6001 and out["hot"] == 1
    plan = R.distinct_messages(df)._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan or "partial_" in plan
