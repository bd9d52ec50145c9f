"""One odd item costs at most itself.  All inputs are made up for these tests."""

import json
import os
from datetime import datetime

import pytest

from corpusflow.functions import walk
from corpusflow.functions.jsontext import is_json_object, parse_json_list
from corpusflow.operators import changes, dashboards, dumps, fragments, surveys
from corpusflow.operators.extract import extract_texts

SURVEY = '{"design": {"name": {"_base": "en", "en": "Visit %s"}}, "state": "active"}'


def rows(spark, values, schema):
    return spark.createDataFrame(values, schema)


def test_half_a_surrogate_pair_costs_one_character(spark):
    docs = rows(spark, [("cut", SURVEY % "\\ud83d now"), ("whole", SURVEY % "\\ud83d\\ude00"), ("plain", SURVEY % "1")],
                "id string, doc string")
    got = {r.id: r.content for r in surveys.survey_texts(docs).collect()}
    assert got == {"cut": "Visit ? now.", "whole": "Visit \U0001F600.", "plain": "Visit 1."}

    tab = {"type": "dashboard", "name": "NAME", "design": {"items": {"blocks": []}}}
    board = json.dumps({"design": {"tabs": [tab]}}).replace("NAME", "Sales \\udc00 now")
    walks = dashboards.walked(rows(spark, [("d", board)], "id string, doc string"))
    assert [r.content for r in dashboards.dashboard_texts(walks).collect()] == ["Sales ? now."]


def test_only_real_json_objects_pass(spark):
    texts = ["{'state':'active'}", '{"a":"x\ty"}', '{"a":NaN}', '{"a":1} x', '{"a":1}],1', '"{a"', "[{}]",
             ' \n{"a":1,"a":2} ', "{}"]
    got = rows(spark, [(i, t) for i, t in enumerate(texts)], "i int, v string").select("i", is_json_object("v")).collect()
    assert [r[1] for r in sorted(got)] == [False] * 7 + [True] * 2
    assert [walk.load_object(t) is not None for t in texts] == [False] * 7 + [True] * 2

    lists = ["['a','b']", '["a"] x', '["a", null, {"b": 1}]']
    got = rows(spark, [(i, t) for i, t in enumerate(lists)], "i int, v string").select("i", parse_json_list("v")).collect()
    assert [r[1] for r in sorted(got)] == [[], [], ["a", "null", '{"b":1}']]


def test_base_language_agrees_with_the_walk(spark):
    docs = [("repeated key", '{"x":1,"x":2,"design":{"name":{"_base":"en"}}}'),
            ("number", '{"design":{"name":{"_base":5}}}'), ("no object", '{"design":3}'),
            ("long", '{"pad":"' + "x" * 17_000_000 + '","design":{"name":{"_base":"en"}}}')]
    got = {r.id: r.base for r in surveys.base_language(rows(spark, docs, "id string, doc string")).collect()}
    assert got == {name: walk.survey_base_language(json.loads(doc)) for name, doc in docs}


def test_deeply_nested_survey_is_walked(spark):
    doc = SURVEY[:-1] % "1" + ',"x":' + '[{"k":' * 450 + '{"en":"deep"}' + "}]" * 450 + "}"
    got = surveys.survey_texts(rows(spark, [("a", doc)], "id string, doc string")).collect()
    assert [r.content for r in got] == ["Visit 1. deep."]


def test_node_table_of_a_survey(spark):
    doc = '{"b": [1, {"text": "t", "name": "n"}], "off": {"disabled": true, "c": 1}, "dashboard": {"d": 1}}'
    nodes = surveys.flatten_json_tree(rows(spark, [("a", doc), ("bad", "[]")], "id string, doc string")).collect()
    assert {r.id for r in nodes} == {"a"}
    ordered = sorted(nodes, key=lambda r: r.ord)
    assert [r.value for r in ordered if r.type in ("string", "number")][:3] == ["1", "n", "t"]
    assert not {"c", "d"} & {r.key for r in nodes}


def test_fragment_index_of_any_length(spark):
    lines = rows(spark, [("survey_reduce/p", 1, "a\t99999999999\ttext"), ("survey_reduce/p", 2, "a\tmore")],
                 "file string, line_no long, value string")
    assert [r.content for r in fragments.assemble_fragment_texts(lines).collect()] == ["text. more."]


def test_files_without_a_decoder_are_audited(spark):
    files = rows(spark, [("a", "zip", 3, bytearray(b"abc")), ("b", "csv", 3, bytearray(b"a,b"))],
                 "id string, ext string, length long, content binary")
    assert {r.id: r.status for r in extract_texts(files).collect()} == {"a": "skip", "b": "empty"}


def test_field_names_that_look_like_types(spark):
    pieces = rows(spark, [('{"VARIANT": 1, "VOID": null, "a b": {"OBJECT": "x"}}',), ('{"VARIANT": "s"}',)],
                  "json_str string")
    schema = dumps.infer_object_schema(pieces)
    objects = dumps.parse_objects(pieces, schema).select("obj.*").collect()
    assert sorted(r["VARIANT"] for r in objects) == ["1", "s"]
    assert [r["a b"]["OBJECT"] for r in objects if r["a b"]] == ["x"]


def test_payload_and_state_come_from_one_row(spark):
    """Equal revisions: the carried document is the one whose state was judged."""
    snapshot = rows(spark, [(str(i), "2", json.dumps({"state": state, "n": n}))
                            for i in range(20) for n, state in enumerate(["active", "deleted", "active"])],
                    "id string, rev string, doc string")
    change = changes.change_set(snapshot, rows(spark, [("gone", 1)], "id string, rev int"), "survey", carry=("doc",))
    got = change.collect()
    assert [r.id for r in got if r.doc is None] == ["gone"]
    assert all(json.loads(r.doc)["state"] == "active" for r in got if r.doc)
