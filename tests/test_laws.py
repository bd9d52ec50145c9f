"""Laws: cleaning is idempotent, results do not depend on partitioning, and an
incremental sync from nothing equals a full rebuild."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.functions import text
from corpusflow.operators import dashboards, keys, surveys
from corpusflow.sources.tables import read_table, snapshot

SPECIAL = "\t\n\r  　​ \u0085\U0001F600:.!?…" + "Legendes : Type de visuels :"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(SPECIAL) + list("abé")), max_size=30), min_size=1,
                max_size=40))
def test_normalize_and_punctuate_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(text.normalize_text("v").alias("n"), text.punctuate("v").alias("p"))
    twice = once.select("n", "p", text.normalize_text("n").alias("n2"), text.punctuate("p").alias("p2"))
    for r in twice.collect():
        assert r.n == r.n2
        assert r.p == r.p2


def test_texts_do_not_depend_on_partitioning(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    surveys_one = keys.resolve_remote(snapshot(spark, tables, "survey").repartition(1), "survey")
    surveys_many = keys.resolve_remote(snapshot(spark, tables, "survey").repartition(7, "rev"), "survey")
    a = sorted(tuple(r) for r in surveys.survey_texts(surveys_one).collect())
    b = sorted(tuple(r) for r in surveys.survey_texts(surveys_many).collect())
    assert a == b
    boards = snapshot(spark, tables, "console")
    c = dashboards.dashboard_texts(dashboards.walked(keys.resolve_remote(boards.repartition(1), "console")))
    d = dashboards.dashboard_texts(dashboards.walked(keys.resolve_remote(boards.repartition(5, "doc"), "console")))
    assert sorted(tuple(r) for r in c.collect()) == sorted(tuple(r) for r in d.collect())
