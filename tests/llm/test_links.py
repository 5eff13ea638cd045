from __future__ import annotations

import gzip
import json

import numpy as np
import pytest

from fanline.llm import components as linking
from fanline.llm import cover_tree
from fanline.llm.common import staged
from fanline.llm.components import components
from fanline.llm.cover_tree import link_vectors
from fanline.llm.near_duplicates import texts_named
from fanline.llm.tool_calls import link_tool_calls
from fanline.llm.warc import read_archives, resolve_revisits, write_archives


@pytest.mark.parametrize("block", [8192, 40])
def test_vector_links_by_brute_force(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 12))
    x = np.concatenate([centres[rng.integers(0, 30, 150)] + rng.normal(size=(150, 12)) * 0.2, np.repeat(centres[:1], 60, axis=0)])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    group = np.arange(len(x))
    for _ in x:
        group = np.array([group[row].min() for row in links])
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12]
    rows = [(i, v, "x") for i, v in enumerate([*x.tolist(), *odd])]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, n string"), block=block).collect()}
    assert [found[i].n_links for i in range(len(x))] == (links.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(x))] == group.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(len(x), len(rows)))


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys((200, 201, 202), 200)}


def test_components_that_are_stars_take_no_pass(spark, monkeypatch):
    written = []
    monkeypatch.setattr(linking, "staged", lambda df, name: written.append(name) or staged(df, name))
    links = spark.createDataFrame([(i, 1) for i in range(2, 30)] + [(50, 60)], "a bigint, b bigint")
    assert dict(components(links).collect()) == {**dict.fromkeys(range(1, 30), 1), 50: 50, 60: 50}
    assert len(written) == 1


def test_components_cut_short_never_join_what_is_apart(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(99, 100)], "a bigint, b bigint")
    found = dict(components(links, passes=1).collect())
    assert found.keys() == {*range(41), *range(99, 130)}
    assert all((i < 50) == (component < 50) for i, component in found.items())


def test_texts_that_no_pair_names_are_not_shuffled(spark):
    docs = spark.createDataFrame([(i % 900, f"text {i % 900}") for i in range(1000)] + [(None, "x"), (-5, None)], "doc_id bigint, text string")
    ids = spark.createDataFrame([(i,) for i in (3, 3, 40, 899, -5, 5000, None)], "doc_id bigint")
    found = texts_named(docs, ids)
    assert sorted(found.collect()) == [(-5, None), (3, "text 3"), (40, "text 40"), (899, "text 899")]
    # The bitmap is tested below the join by doc_id, which shuffles what it gets.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner, (doc_id") < plan.index("getbit")


def test_archives_round_trip_and_store_each_payload_once(spark, tmp_path):
    long, split = "<p>é</p>" * 50, "head\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(3, "http://a/x y", long), (1, None, long), (2, "http://b", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u\r\nX: 1", split), (None, "u", split)]
    df = spark.createDataFrame([(*p, "z") for p in pages], "page_id bigint, url string, html string, payload string")
    archives = write_archives(df, f"{tmp_path}/warc")
    found = {r.page_id: r for r in read_archives(spark, f"{tmp_path}/warc", archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), 6: ("response", None), 7: ("response", None), None: ("revisit", 7)}
    assert found[1].payload.decode() == long and found[7].payload.decode() == split and found[2].payload_bytes == len(long.encode())
    name = archives.first().file
    assert gzip.open(f"{tmp_path}/warc/{name}").read(8) == b"WARC/1.1"
    assert read_archives(spark, f"{tmp_path}/none", write_archives(df.limit(0), f"{tmp_path}/none")).count() == 0


def test_revisits_by_brute_force_and_from_headers_alone(spark):
    rng = np.random.default_rng(3)
    # Pages made up for the test: a third share one payload; ids repeat and may be null.
    texts = [f"<p>{i}</p>" * (20 if i else 30) for i in range(12)] + ["short"]
    pages = [(None if rng.random() < 0.1 else int(rng.integers(0, 150)), "u", texts[0 if rng.random() < 0.33 else rng.integers(0, 13)]) for _ in range(300)]
    first: dict = {}
    for i, _, text in pages:
        if i is not None and len(text) >= 100:
            first[text] = min(first.get(text, i), i)
    expected = [(i, text, None if first.get(text) == i else first.get(text)) for i, _, text in pages]
    resolved = resolve_revisits(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    assert sorted(((r.page_id, r.payload.decode(), r.refers_to) for r in resolved.collect()), key=repr) == sorted(expected, key=repr)


def test_tool_calls(spark):
    # Calls, results and tools made up for the test.
    calls = [(1, 1, "a", "add", '{"y":2, "x":1}', None), (1, 3, "b", "add", '{"x":1,"y":"2"}', "a"), (1, 5, "c", "add", '{"y":1}', "b"),
             (1, 7, "d", "sub", "{}", "c"), (1, 9, "e", "add", "[1]", "x"), (1, 11, "f", "add", "{bad", None), (2, 1, "a", "add", '{"x":1,"y":2,"z":3}', None),
             (3, 1, "p", "add", '{"x":1,"y":2}', "q"), (3, 2, "q", "add", '{"x":1,"y":2}', "p"), (4, 1, "a", "add", "{}", None), (None, None, None, None, None, None)]
    calls = spark.createDataFrame([(*c, "x") for c in calls], "conv_id bigint, turn bigint, call_id string, tool string, arguments string, after string, result string")
    results = spark.createDataFrame([(i, c, 'say "hi"') for i, c in [*((1, c) for c in "abcdef"), (2, "a"), (3, "p"), (3, "q"), (9, "a")]], "conv_id bigint, call_id string, content string")
    tools = spark.createDataFrame([("add", [("x", "integer", True), ("y", "integer", True)])], "tool string, parameters array<struct<name:string,type:string,required:boolean>>")
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, tools).collect()}
    assert {k: (r.step, r.error) for k, r in found.items()} == {
        (1, "a"): (0, None), (1, "b"): (1, "wrong type of y"), (1, "c"): (2, "missing x"), (1, "d"): (3, "unknown tool"), (1, "e"): (0, "arguments are no object"),
        (1, "f"): (0, "arguments are no object"), (2, "a"): (0, "unknown argument z"), (3, "p"): (None, "cycle"), (3, "q"): (None, "cycle"), (4, "a"): (0, "no result"), (None, None): (None, "no result")}
    message = found[1, "a"].message
    assert message == json.dumps(json.loads(message), sort_keys=True, separators=(",", ":")) == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"say \\"hi\\""}'
    assert link_tool_calls(calls.limit(0), results, tools).count() == 0


def test_repeated_argument_keys_are_refused_whatever_the_session_allows(spark):
    # Calls made up for the test.
    calls = spark.createDataFrame([(1, 1, "a", "add", '{"x":1,"x":2}', None), (1, 3, "b", "add", '{"x":{"y":1,"y":1}}', None)],
                                  "conv_id bigint, turn bigint, call_id string, tool string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", "3"), (1, "b", "3")], "conv_id bigint, call_id string, content string")
    tools = spark.createDataFrame([("add", [("x", "integer", True)])], "tool string, parameters array<struct<name:string,type:string,required:boolean>>")
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    for allowed in ("true", "false"):
        spark.conf.set(name, allowed)
        assert [r.error for r in link_tool_calls(calls, results, tools).collect()] == ["arguments are no object"] * 2
        assert spark.conf.get(name) == allowed
    spark.conf.set(name, before)


def test_pairs_of_blocks_carry_no_vectors(spark, monkeypatch):
    plans = {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return staged(df, name)

    monkeypatch.setattr(cover_tree, "staged", noted)
    x = np.random.default_rng(5).normal(size=(200, 8))
    link_vectors(spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id bigint, embedding array<float>"), block=20)
    assert "MapInPandas" in plans["links"] and "Join" not in plans["links"]
