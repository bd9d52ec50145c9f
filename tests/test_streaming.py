"""Streaming sync: the result does not depend on batch boundaries or restarts."""

import os

from corpusflow.operators import keys, surveys
from corpusflow.streaming.sync import compact, current_corpus, stream_sync
from corpusflow.sources.tables import snapshot


def split_into_files(spark, source, folder, parts):
    """Write the table's rows as ``parts`` files, in row order."""
    rows = spark.read.parquet(source).collect()
    schema = spark.read.parquet(source).schema
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return [os.path.join(folder, f"part{i:03d}") for i in range(parts)]


def as_set(df):
    return sorted((r.id, r.rev, r.content) for r in df.collect())


def test_survey_stream_matches_batch_rule(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    source = os.path.join(tables, "survey_snapshot.parquet")
    split_into_files(spark, source, os.path.join(scratch_dir, "in"), 4)
    streamed = as_set(stream_sync(spark, os.path.join(scratch_dir, "in", "*"), "survey",
                                  os.path.join(scratch_dir, "store")))
    once = as_set(stream_sync(spark, source.replace("survey_snapshot", "survey_snapshot*"), "survey",
                              os.path.join(scratch_dir, "store1")))
    assert streamed == once

    resolved = keys.resolve_remote(snapshot(spark, tables, "survey"), "survey")
    active = resolved.filter(keys.survey_state("doc") == "active")
    expected = {r.id: r.content for r in surveys.survey_texts(active).collect()}
    assert {i: c for i, _, c in streamed} == expected


def test_dashboard_stream_restart(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    source = os.path.join(tables, "console_snapshot.parquet")
    inbox = os.path.join(scratch_dir, "in")
    parts = split_into_files(spark, source, os.path.join(scratch_dir, "staged"), 3)
    store = os.path.join(scratch_dir, "store")
    os.makedirs(inbox)
    os.rename(parts[0], os.path.join(inbox, "a"))
    first = as_set(stream_sync(spark, os.path.join(inbox, "*"), "console", store))
    for _ in range(2):  # folding the log changes nothing, also when nothing is new
        compact(spark, store)
        assert as_set(current_corpus(spark, store)) == first
    os.rename(parts[1], os.path.join(inbox, "b"))
    os.rename(parts[2], os.path.join(inbox, "c"))
    resumed = as_set(stream_sync(spark, os.path.join(inbox, "*"), "console", store))
    once = as_set(stream_sync(spark, source.replace("console_snapshot", "console_snapshot*"), "console",
                              os.path.join(scratch_dir, "store1")))
    assert resumed == once


def test_survey_tombstones(spark, scratch_dir):
    import json

    def doc(state, text):
        return json.dumps({"state": state, "design": {"name": {"fr": text}}})

    # Versions arrive in two files (two micro-batches); all rows are made up for the test.
    first = [("a", "1", doc("active", "A un")), ("b", "2", doc("active", "B deux")),
             ("c", "1", doc("active", "C un")), ("", "1", doc("active", "vide")),
             ("d", "1", "[not an object]"), ("e", "1", doc("draft", "brouillon"))]
    second = [("a", "2", doc("active", "A deux")), ("b", "2", doc("deleted", "B supprimé")),
              ("c", "0", doc("deleted", "C vieux"))]
    inbox = os.path.join(scratch_dir, "in")
    for name, rows in (("p0", first), ("p1", second)):
        spark.createDataFrame(rows, "id string, rev string, doc string").coalesce(1) \
            .write.parquet(os.path.join(inbox, name))
    result = stream_sync(spark, os.path.join(inbox, "*"), "survey", os.path.join(scratch_dir, "store"))
    got = sorted((r.id, r.rev, r.content) for r in result.collect())
    assert got == [("a", 2, "A deux."), ("c", 1, "C un.")]

    # A deleted item stays deleted when an older version arrives after the log was folded.
    compact(spark, os.path.join(scratch_dir, "store"))
    spark.createDataFrame([("b", "1", doc("active", "B vieux"))], "id string, rev string, doc string") \
        .write.parquet(os.path.join(inbox, "p2"))
    late = stream_sync(spark, os.path.join(inbox, "*"), "survey", os.path.join(scratch_dir, "store"))
    assert sorted((r.id, r.rev, r.content) for r in late.collect()) == got


def test_dashboard_stream_ignores_stale_versions(spark, scratch_dir):
    import json

    def doc(name):
        return json.dumps({"design": {"tabs": [{"type": "dashboard", "name": name}]}})

    # Versions arrive in two files (two micro-batches); all rows are made up for the test.
    first = [("x", "5-aa", None, doc("Cinq")), ("y", None, "3b", doc("Trois"))]
    second = [("x", "4-bb", None, doc("Quatre")), ("y", "v9", None, doc("Sans chiffre")),
              ("z", "1", None, "{broken")]
    inbox = os.path.join(scratch_dir, "in")
    for name, rows in (("p0", first), ("p1", second)):
        spark.createDataFrame(rows, "id string, rev string, _rev string, doc string").coalesce(1) \
            .write.parquet(os.path.join(inbox, name))
    result = stream_sync(spark, os.path.join(inbox, "*"), "console", os.path.join(scratch_dir, "store"))
    got = sorted((r.id, r.rev, r.content) for r in result.collect())
    assert got == [("x", 5, "Cinq."), ("y", 3, "Trois.")]
