"""Survey and dashboard walks: hand-derived examples, and the jobs against a
plain recursive restatement over whole tables."""

import json
import os
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from corpusflow.functions import walk
from corpusflow.operators import dashboards, keys, surveys
from corpusflow.sources.tables import snapshot
from tests import brute

# Invented survey and dashboard documents for the examples.
SURVEY = {
    "_id": "s1", "_rev": 3, "state": "active",
    "design": {
        "contents": [
            {"hint": {"fr": "En années"}, "text": {"fr": "Quel âge ?", "en": "Age?"},
             "choices": [{"label": {"fr": "Oui"}}, {"label": {"fr": "Oui"}}]},
            {"disabled": True, "text": {"fr": "Masqué"}},
            {"disabled": 0, "text": {"fr": 5}, "description": {"fr": "Remarque :"}}],
        "name": {"_base": "fr", "fr": " Ménage", "en": "Household"},
        "description": {"fr": "Exclu"},
        "calculations": [{"name": {"fr": "Exclu"}}],
        "localizedStrings": [{"fr": "Exclu"}]},
    "dashboard": {"fr": "Exclu"},
}

CONSOLE = {"_id": "c1", "design": {"tabs": [
    {"type": "map", "name": "Ignored"},
    {"type": "dashboard", "name": "Eau", "design": {"items": {"blocks": [
        {"widgetType": "Text", "design": {"items": ["dropped", {"items": ["Région :"]}, {"type": "expr"}]}},
        {"widgetType": "TableChart", "design": {"titleText": "Parent"}, "blocks": [
            {"widgetType": "LayeredChart", "design": {"type": " bar ",
                                                      "header": {"items": ["Haut"]}, "footer": {"items": ["Bas !"]},
                                                      "yAxisLabelText": " Taux ", "layers": [{"name": "Puits"}]}}]},
        {"widgetType": "PivotChart", "design": {"header": {"items": ["x", 1]}, "yAxisLabelText": "Taux"}},
        {"widgetType": "Map", "design": {"layerViews": [{"name": "Puits"}, {"name": "Écoles"}]}}]}}}]}}


def test_survey_fragments_example(spark):
    df = spark.createDataFrame([("s1", json.dumps(SURVEY, ensure_ascii=False))], "id string, doc string")
    frags = [r.text for r in surveys.survey_fragments(df).orderBy("idx").collect()]
    assert frags == [" Ménage", "Quel âge ?", "En années", "Oui", "Oui", "Remarque :"]
    text = surveys.survey_texts(df).collect()[0].content
    assert text == "Ménage. Quel âge ? En années. Oui. Oui. Remarque :"


def test_survey_disabled_values(spark):
    truthy = [True, 1, "false", [0], {"a": 1}]
    falsy = [False, None, 0, "", [], {}]
    for value in truthy:
        doc = {"design": {"name": {"fr": "T"}}, "disabled": value}
        assert walk.walk_survey(doc) == []
    for value in falsy:
        doc = {"design": {"name": {"fr": "T"}}, "disabled": value}
        assert walk.walk_survey(doc) == ["T"]


def test_nodes_leave_before_all_documents_are_walked():
    # Made-up surveys: 3,000 of 62 nodes each, and one of 20,001.
    small = json.dumps({"questions": [{"text": {"fr": "Oui"}}] * 20, "n": 1})
    large = json.dumps({"questions": [1] * 20_000})
    table = pa.RecordBatch.from_pydict({"id": [*map(str, range(3000)), "large"], "doc": [small] * 3000 + [large]})
    counts = Counter()
    tracemalloc.start()
    for batch in surveys.found_batches([table], lambda doc: walk.survey_steps(doc, nodes=True), surveys.NODE_COLUMNS):
        assert batch.num_rows <= surveys.FOUND_ROWS
        counts.update(batch["id"].to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts == dict.fromkeys(map(str, range(3000)), 62) | {"large": 20_001}
    assert peak < 12e6  # all nodes at once take about 60 MB


def test_survey_unwalkable_docs(spark):
    # Truncated and malformed documents below are made up for the test.
    rows = [("a", '{"design": {"name": "bare"}}'), ("b", "[1]"), ("c", '{"x": '), ("d", None),
            ("e", '{"design": {"name": null}, "q": {"fr": "no"}}'),
            ("f", '{"design": "plain", "q": {"fr": "ok"}}')]
    df = spark.createDataFrame(rows, "id string, doc string")
    got = {r.id: r.content for r in surveys.survey_texts(df).collect()}
    assert got == {"f": "ok."}


def test_dashboard_example(spark):
    df = spark.createDataFrame([("c1", json.dumps(CONSOLE, ensure_ascii=False))], "id string, doc string")
    walks = dashboards.walked(df)
    assert dashboards.dashboard_texts(walks).collect()[0].content == (
        "Eau. Région : Haut. Bas ! Parent. Legendes : Taux ; Puits ; Écoles "
        "Type de visuels : table ; bar ; pivot table ; map")
    texts = [r.text for r in dashboards.widget_texts(walks).orderBy("n").collect()]
    assert texts == ["Région :", "Haut", "Bas !", "Parent"]
    blocks = [(r.pos, r.depth) for r in dashboards.flatten_blocks(walks).collect()]
    assert sorted(blocks) == [([0], 0), ([1], 0), ([1, 0], 1), ([2], 0), ([3], 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survey_texts_match_recursive_walk(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    resolved = keys.resolve_remote(snapshot(spark, tables, "survey"), "survey").select("id", "doc").collect()
    df = spark.createDataFrame(resolved, "id string, doc string")
    got = {r.id: r.content for r in surveys.survey_texts(df).collect()}
    expected = {r.id: t for r in resolved if (t := brute.survey_text(r.doc)) is not None}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_texts_match_recursive_walk(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    resolved = keys.resolve_remote(snapshot(spark, tables, "console"), "console").select("id", "doc").collect()
    df = spark.createDataFrame(resolved, "id string, doc string")
    got = {r.id: r.content for r in dashboards.dashboard_texts(dashboards.walked(df)).collect()}
    expected = {r.id: t for r in resolved if (t := brute.dashboard_text(r.doc)) is not None}
    assert got == expected
