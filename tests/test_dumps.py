"""Concatenated JSON dumps: splitting, inference over all objects, repair."""

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.functions.jsonsplit import split_concatenated
from corpusflow.operators import dumps
from corpusflow.plans.dumps import infer_and_flatten_json
from corpusflow.sinks import files as sinks

LINES = "file string, line_no long, value string"


def test_split_outside_strings():
    # Truncated and quote-escaped objects below are made up for the test.
    line = '{"a":"x}{y"} \t{"b":1}{"c":{"d":2}}  {"e":'
    assert split_concatenated(line) == ['{"a":"x}{y"}', '{"b":1}', '{"c":{"d":2}}', '{"e":']
    assert split_concatenated("   ") == []
    assert split_concatenated('{"q":"a\\"}{"}{"z":1}') == ['{"q":"a\\"}{"}', '{"z":1}']


def test_repair_keeps_fields_absent_from_first_object(spark):
    # A dump with a truncated last object, made up for the test.
    lines = spark.createDataFrame([("f", 0, '{"a":1}{"a":2,"b":3}'), ("f", 1, '{"a":"x","n":null} {"a":'),
                                   ("f", 2, "   ")], LINES)
    pieces = dumps.scan_concatenated_json(lines)
    schema = dumps.infer_object_schema(pieces)
    got = {(r.line_no, r.pos): r.json for r in dumps.repair(pieces, schema).collect()}
    assert json.loads(got[(0, 0)]) == {"a": "1"}
    assert json.loads(got[(0, 1)]) == {"a": "2", "b": 3}
    assert json.loads(got[(1, 0)]) == {"a": "x"}
    assert got[(1, 1)] is None
    assert len(got) == 4


def test_single_ndjson_file(spark, scratch_dir):
    df = spark.createDataFrame([(i % 3, i, f'{{"i":{i}}}') for i in range(50)], "file int, line_no int, json string")
    target = os.path.join(scratch_dir, "out.ndjson")
    sinks.write_single_ndjson(df.repartition(7), target, ["file", "line_no"])
    with open(target, encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    expected = [f'{{"i":{i}}}' for i in sorted(range(50), key=lambda i: (i % 3, i))]
    assert lines == expected
    os.makedirs(os.path.join(scratch_dir, "folder"))
    with pytest.raises(IsADirectoryError):
        sinks.write_single_ndjson(df, os.path.join(scratch_dir, "folder"), ["file"])


JSON_TEXT = st.text(alphabet=st.sampled_from(list('ab}{"\\ \t:,[]é')), max_size=12)
JSON_OBJECT = st.dictionaries(st.text(alphabet="kxy", min_size=1, max_size=3),
                              st.one_of(JSON_TEXT, st.integers(), st.lists(JSON_TEXT, max_size=3)), max_size=4)


@settings(max_examples=200, deadline=None)
@given(st.lists(JSON_OBJECT, min_size=1, max_size=6), st.lists(st.sampled_from(["", " ", "\t", "  "]), min_size=6,
                                                                max_size=6))
def test_split_round_trip(objects, gaps):
    line = "".join(json.dumps(o, ensure_ascii=False) + gaps[i] for i, o in enumerate(objects))
    assert [json.loads(p) for p in split_concatenated(line)] == objects


def test_names_that_clash_and_numbers_beyond_the_double_range(spark, scratch_dir):
    """Made-up objects with fields named as the dump's columns and in two cases."""
    lines = spark.createDataFrame([("f", 0, '{"pos":7,"File":"x","a":1.5,"A":2,"n":[{"v":1e400,"V":"y"}]}{"a":-1e999,"a_2":3,"b":0.5}')], LINES)
    pieces = dumps.scan_concatenated_json(lines)
    schema = dumps.infer_object_schema(pieces)
    repaired = [r.json for r in dumps.repair(pieces, schema).orderBy("pos").collect()]
    assert "Infinity" not in "".join(repaired)
    assert json.loads(repaired[1]) == {"a": "-1e999", "a_2": 3, "b": 0.5}
    lines.write.parquet(os.path.join(scratch_dir, "json_dump.parquet"))
    flat = infer_and_flatten_json(spark, scratch_dir)
    flat.write.parquet(os.path.join(scratch_dir, "flat"))
    first = spark.read.parquet(os.path.join(scratch_dir, "flat")).filter("pos = 0").first().asDict(recursive=True)
    assert {k: first[k] for k in ("file", "pos", "pos_2", "File_2", "n")} == {
        "file": "f", "pos": 0, "pos_2": 7, "File_2": "x", "n": [{"V": "y", "v_2": "1e400"}]}
    assert sorted(k for k in first if k.lower().startswith("a")) == ["A", "a_2", "a_3"]
