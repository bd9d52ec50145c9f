"""Readers of id lists and JSON document files, on files written by the test."""

import json
import os
from corpusflow.sources.files import scan_id_list, scan_json_documents, scan_jsonl
from corpusflow.sources.tables import read_table


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_id_list_drops_bad_lines(spark, scratch_dir):
    # Malformed lines below are made up for the test.
    folder = os.path.join(scratch_dir, "ids")
    os.makedirs(folder)
    write(os.path.join(folder, "part-0.json"), '{"id":"a"}\n\nnot json\n{"id":null}\n{"other":1}\n{"id":"b"}\n')
    assert sorted(r.id for r in scan_id_list(spark, folder).collect()) == ["a", "b"]


def test_empty_change_set_loads_with_declared_schema(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "empty")
    spark.createDataFrame([], "id string").write.json(folder)
    df = scan_jsonl(spark, folder, "id string")
    assert df.columns == ["id"] and df.count() == 0


def test_json_document_layouts(spark, scratch_dir):
    docs = [{"_id": "x1", "name": "un"}, {"name": "sans id"}, {"_id": 7}]
    write(os.path.join(scratch_dir, "array.json"), json.dumps(docs, indent=2))
    write(os.path.join(scratch_dir, "object.json"), json.dumps(docs[0], indent=2))
    write(os.path.join(scratch_dir, "lines.jsonl"), "\n".join(json.dumps(d) for d in docs) + "\n\n{bad\n[1]\n")

    def ids(path, layout):
        return sorted(r.id for r in scan_json_documents(spark, os.path.join(scratch_dir, path), layout).collect())

    assert ids("array.json", "array") == ["7", "unknown", "x1"]
    assert ids("object.json", "object") == ["x1"]
    assert ids("lines.jsonl", "lines") == ["7", "unknown", "x1"]
    assert ids("array.json", "auto") == ["7", "unknown", "x1"]
    assert ids("object.json", "auto") == ["x1"]
    assert ids("lines.jsonl", "auto") == ["7", "unknown", "x1"]


def test_binary_folder_with_size_cap(spark, scratch_dir):
    from corpusflow.sources.files import read_binary_folder, with_file_keys

    folder = os.path.join(scratch_dir, "downloads")
    os.makedirs(folder)
    with open(os.path.join(folder, "abc.PDF"), "wb") as fh:
        fh.write(b"x" * 10)
    with open(os.path.join(folder, "big.csv"), "wb") as fh:
        fh.write(b"y" * 11)
    files = with_file_keys(read_binary_folder(spark, folder, max_bytes=10))
    assert [(r.id, r.ext, r.length) for r in files.collect()] == [("abc", "pdf", 10)]
