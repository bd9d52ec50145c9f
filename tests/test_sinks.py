"""Per-item files, JSON array exports and versioned commits."""

import json
import os

from pyarrow import fs
from pyspark.sql import functions as F

from corpusflow.sinks import files as sinks


def test_per_key_files_are_idempotent(spark, scratch_dir):
    df = spark.createDataFrame([("a", "un"), ("b", "deux\n"), ("../x", "no")], "id string, content string")
    safe, rejected = sinks.safe_rows(df)
    assert [r.id for r in rejected.collect()] == ["../x"]
    named = safe.withColumn("name", F.concat("id", F.lit(".txt")))
    root = os.path.join(scratch_dir, "texts")
    for _ in range(2):
        receipts = sinks.write_per_key(named, root, "name", "content").collect()
        assert sorted((r.name, r.bytes) for r in receipts) == [("a.txt", 2), ("b.txt", 5)]
    with open(os.path.join(root, "b.txt"), encoding="utf-8") as fh:
        assert fh.read() == "deux\n"
    assert sorted(os.listdir(root)) == ["a.txt", "b.txt"]


def test_per_key_files_on_other_stores(spark, scratch_dir):
    df = spark.createDataFrame([("a/b.txt", "un"), ("../x", "no")], "name string, content string")
    by_uri, by_store = (os.path.join(scratch_dir, x) for x in ("uri", "store"))
    os.makedirs(by_store)
    # A file system that is not the local one takes the way of object stores.
    store = fs.SubTreeFileSystem(by_store, fs.LocalFileSystem())
    for _ in range(2):
        for receipts in (sinks.write_per_key(df, f"file://{by_uri}", "name", "content"),
                         sinks.write_per_key(df, "texts", "name", "content", filesystem=store)):
            assert {r.name: r.bytes for r in receipts.collect()} == {"a/b.txt": 2, "../x": None}
    for folder in (os.path.join(by_uri, "a"), os.path.join(by_store, "texts", "a")):
        assert os.listdir(folder) == ["b.txt"]


def test_json_array_export_round_trip(spark, scratch_dir):
    rows = [(str(i), None if i % 4 == 0 else f"n{i}", "pdf") for i in range(40)] + [("7", "n7", "pdf")]
    df = spark.createDataFrame(rows, "id string, nom string, extension string").repartition(5)
    path = os.path.join(scratch_dir, "arrays")
    sinks.export_json_arrays(df, path)
    back = []
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                for line in fh:
                    items = json.loads(line)
                    assert isinstance(items, list)
                    back += [(o["id"], o.get("nom"), o["extension"]) for o in items]
    assert sorted(back, key=repr) == sorted(rows, key=repr)


def test_change_sets_load_even_when_empty(spark, scratch_dir):
    changes = spark.createDataFrame([("a", "create", 1), ("b", "create", 2)], "id string, action string, rev int")
    path = os.path.join(scratch_dir, "changes")
    sinks.write_change_sets(changes, path)
    assert sorted(r.id for r in sinks.read_change_set(spark, path, "create").collect()) == ["a", "b"]
    assert sinks.read_change_set(spark, path, "delete").count() == 0


def test_text_and_binary_per_key(spark, scratch_dir):
    texts = spark.createDataFrame([("a", "un"), ("x/y", "no")], "id string, content string")
    receipts = sinks.write_text_per_key(texts, os.path.join(scratch_dir, "t")).collect()
    assert [r.name for r in receipts] == ["a.txt"]
    files = spark.createDataFrame([("a", "pdf", bytearray(b"%PDF"))], "id string, extension string, content binary")
    sinks.write_binary_per_key(files, os.path.join(scratch_dir, "b")).collect()
    with open(os.path.join(scratch_dir, "b", "a.pdf"), "rb") as fh:
        assert fh.read() == b"%PDF"
