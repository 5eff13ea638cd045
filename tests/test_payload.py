"""Body decoding against the plain-Python rules, on made-up edge cases and on whole tables."""

from __future__ import annotations

import brute
import pytest
from pyspark.sql import functions as F

from fanline.functions import payload as P
from fanline.jobs import landed, traffic
from fanline.operators import rows as R
from fanline.operators import traffic as T
from fanline.sources import tables as S

# Made-up message bodies for the test: every rule and its edge.
CASES = [
    b'{"id": 1, "name": "Long", "extra_field": "test"}',
    b'{"id": "12", "name": "Van 1  ", "extra_field": ""}',
    b'{"id": "-0042"}',
    b'{"id": -9223372036854775808}',
    b'{"id": 9223372036854775807}',
    b'{"id": 9223372036854775808}',
    b'{"id": "9223372036854775808"}',
    b'{"id": 123456789012345678901234567890123456789012345}',
    b'{"id": 1234.5}',
    b'{"id": 1.0}',
    b'{"id": 17e3}',
    b'{"id": "17e3"}',
    b'{"id": "x"}',
    b'{"id": ""}',
    b'{"id": true}',
    b'{"id": [1]}',
    b'{"id": {"v": 1}}',
    b'{"id": null, "name": null, "extra_field": null}',
    b'{"name": 5}',
    b'{"extra_field": {"a": 1}}',
    b'{"ID": 7, "Name": "x"}',
    b'  {"id": 3}\n',
    b'{"id": 3} x',
    b'{"id": 3',
    b'[{"id": 1}]',
    b'"just text"',
    b'42',
    b'',
    b'\xff\xfe{"id": 1}',
    b'{"name": "\xc3\xa9\xe4\xb8\xad "}',
    b'{"id": 1, "meta": {"id": "nested"}}',
    b"{'id': 1}",
    b'{"id": NaN}',
]


def test_decode_matches_rules_on_edge_cases(spark):
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(CASES)], "message_id string, payload binary")
    got = {r.message_id: r for r in P.decode_fields(df).collect()}
    for i, body in enumerate(CASES):
        reason, vals = brute.decode(body)
        row = got[str(i)]
        assert (row.reason, row.id, row.name, row.extra_field) == \
               (reason, vals["id"], vals["name"], vals["extra_field"]), body


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_decode_matches_rules_on_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = P.decode_fields(S.messages(spark, data_dir)).collect()
    assert rows
    for r in rows:
        reason, vals = brute.decode(r.payload)
        assert (r.reason, r.id, r.name, r.extra_field) == (reason, vals["id"], vals["name"], vals["extra_field"])


def test_decoding_stays_in_the_jvm(spark, small):
    plan = P.decode_fields(S.messages(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_narrow_row_needs_a_fitting_extra_field(spark):
    df = spark.createDataFrame([("1", b'{"id": 1, "name": "a", "extra_field": 5}')], "message_id string, payload binary")
    row = R.narrow_rows(df.withColumn("publish_ts", F.current_timestamp())).collect()[0]
    assert (row.id, row.name) == (None, None)


def test_numbers_keep_their_spelling_and_keys_may_repeat(spark):
    # Bodies made up for the test, with the id as written and the reason they are rejected for.
    bodies = {b'{"id": 17e3}': ("17e3", "not an integer"), b'{"id": 1.50, "name": "5 \\" 6"}': ("1.50", "not an integer"),
              b'{"meta": {"id": 2.5}, "id": -1.5E+2}': ("-1.5E+2", "not an integer"), b'{"id": -0}': ("-0", None),
              b'{"id": ' + b"7" * 45 + b'}': ("7" * 45, "out of range"), b'{"id": " 17e3"}': (" 17e3", "not an integer"),
              b'{"id": 3, "x": 1, "x": 2}': ("3", None), b'{"id": null}': (None, None), b'{"id": 12}': ("12", None),
              b'{"id": 1.5, "name": "' + b'\\"' * 20_000 + b'"}': ("1.5", "not an integer")}
    rows = spark.createDataFrame([(str(i), bytearray(b)) for i, b in enumerate(bodies)], "message_id string, payload binary")
    got = {int(r.message_id): (r.id_text, r.reason) for r in R.split_rejected(rows).collect()}
    assert got == dict(enumerate(bodies.values()))


def test_only_one_complete_value_and_plain_digits(spark):
    # Bodies made up for the test.
    bodies = {b'{"id":1}{"id":2}': "not json", b'{"id":1}}': "not json", b'{"id":1},2': "not json", b'{"id":1}],[0': "not json",
              b'{"id":"12\\n"}': "not an integer", b' {"id":1} \n': None, b'null': "not an object"}
    rows = spark.createDataFrame([(bytearray(b), r) for b, r in bodies.items()], "payload binary, want string")
    for row in P.decode_fields(rows).collect():
        assert row.reason == row.want, row


def fitting_rows(messages):
    return R.decoded(R.distinct_messages(messages, ["payload"])).where("reason IS NULL")


@pytest.mark.parametrize("report", [T.dedupe_publisher_retries, R.split_rejected, T.flush_window_counts, R.quarantine, fitting_rows])
def test_a_filter_on_decoded_fields_does_not_parse_the_body_again(spark, small, report):
    plan = report(S.messages(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(concat(") == 1


@pytest.mark.parametrize("job, uses", [(landed.ingest_latency_quantiles, 1), (traffic.writer_shard_autotune, 1), (landed.message_delivery_audit, 1)])
def test_jobs_parse_bodies_once_for_each_use_of_the_rows(spark, small, job, uses):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(concat(") == uses


def test_decoding_before_deduplication_picks_the_same_delivery(spark):
    # Deliveries made up for the test.
    sent = [("a", None, b'{"id":9}'), ("a", 1, None), ("a", 2, b'{"id":2,"name":"n"}'), ("b", 1, None), ("c", 2, b'{"id":3}'), ("c", 1, b"{")]
    messages = spark.createDataFrame([(m, n, p and bytearray(p)) for m, n, p in sent], "message_id string, delivery_attempt int, payload binary")
    found = R.decoded_messages(messages, (), ("reason", "id", "name", "payload"))
    assert sorted(map(tuple, found.collect())) == [("a", None, 2, "n", None), ("b", "empty", None, None, None), ("c", "not json", None, None, b"{")]


@pytest.mark.parametrize("report", [T.flush_window_counts, R.quarantine])
def test_bodies_are_decoded_before_the_shuffle(spark, small, report):
    plan = report(S.messages(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [message_id") < plan.index("parseJson(concat(")


def test_flush_counts_neither_sort_nor_shuffle_bodies(spark, small):
    plan = T.flush_window_counts(S.messages(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan
