"""Text cleaning, punctuation, gating and revision parsing on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from corpusflow.functions import text
from corpusflow.functions.jsontext import field_text, is_json_object, parse_json_list
from corpusflow.functions.paths import split_file_name
from corpusflow.functions.revisions import revision_number


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_normalize_text_examples(spark):
    got = one_col(spark, ["a\nb", " a  b ", "a\U0001F600b", None, "x  y　", "\u0085z\x9f"],
                  text.normalize_text("v"))
    assert got == ["ab", "a b", "ab", "", "x y", "z"]


def test_normalize_text_keep_word_breaks(spark):
    assert one_col(spark, ["a\nb\tc"], text.normalize_text("v", keep_word_breaks=True)) == ["a b c"]


def test_normalize_text_is_idempotent(spark):
    values = ["  a b  c\t", "é​è", "", "x\r\ny"]
    once = one_col(spark, values, text.normalize_text("v"))
    twice = one_col(spark, once, text.normalize_text("v"))
    assert once == twice


def test_punctuate_examples(spark):
    got = one_col(spark, [" Eau ", "Nom :", "Fin…", "Legendes : a", " ", "Légendes : b", "Type de visuels : c",
                          "Quoi ?", "a;", None], text.punctuate("v"))
    assert got == ["Eau.", "Nom :", "Fin…", "Legendes : a", "", "Légendes : b", "Type de visuels : c",
                   "Quoi ?", "a;.", None]


def test_punctuate_is_idempotent(spark):
    values = [" Eau ", "x　", "Fin", "", "a. "]
    once = one_col(spark, values, text.punctuate("v"))
    assert one_col(spark, once, text.punctuate("v")) == once


def test_punctuate_array_sql_matches_column(spark):
    values = [" Eau ", "Nom :", "", "x ", "Legendes : a", "b!", "\u3000y "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(text.punctuate("v").alias("a"), F.expr(text.punctuate_array_sql("array(v)"))[0].alias("b"))
    assert all(r.a == r.b for r in got.collect())


def test_gate_text_boundaries(spark):
    values = ["a" * 199, "a" * 200, "a" * 200_001, "  " + "b" * 200 + "  "]
    got = one_col(spark, values, text.gate_text("v"))
    assert got[0] is None
    assert got[1] == "a" * 200
    assert len(got[2]) == 200_000
    assert got[3] == "b" * 200


def test_gate_counts_code_points(spark):
    emoji = "\U0001F600" * 200
    assert one_col(spark, [emoji], text.gate_text("v")) == [emoji]


@pytest.mark.parametrize("style,expected", [
    ("dash", [12, 12, None, None, None, 12, None]),
    ("digits", [12, 12, 12, None, None, 12, None]),
    ("cast", [12, None, None, None, None, 12, None]),
])
def test_revision_styles(spark, style, expected):
    values = ["12", "12-ab", "12ab", "v3", None, " 12 ", "99999999999"]
    assert one_col(spark, values, revision_number("v", style)) == expected


def test_json_object_check(spark):
    values = ['{"a":1}', '[{"a":1}]', '{"a":1} x', '{"a":1}{"b":2}', '{"a":', None, '"s"', "{}"]
    assert one_col(spark, values, is_json_object("v")) == [True, False, False, False, False, False, False, True]


def test_field_text(spark):
    values = ['{"name":"n","size":5}', '{"name":null}', "[1]", None, '{"name":{"x":1}}']
    assert one_col(spark, values, field_text("v", "name")) == ["n", None, None, None, '{"x":1}']


def test_parse_json_list(spark):
    values = ['["a","b"]', "bad", None, "", "null", '{"a":1}', "[1, null]", "[bad", "[]"]
    got = one_col(spark, values, parse_json_list("v"))
    assert got == [["a", "b"], [], [], [], [], [], ["1", "null"], [], []]


def test_split_file_name(spark):
    df = spark.createDataFrame([("/x/a.png.aux.XML",), ("/x/readme",), ("file:/d/ID.Tar.GZ",)], "path string")
    item_id, ext = split_file_name("path")
    got = [tuple(r) for r in df.select(item_id, ext).collect()]
    assert got == [("a", "xml"), ("readme", ""), ("ID", "gz")]
