"""Finishing a sync from files, and texts that a corpus lost."""

import json
import os

from corpusflow.plans.recovery import ChangeFiles, apply_change_files
from corpusflow.sources.tables import  read_table


def survey(item_id, text):
    return {"_id": item_id, "state": "active", "design": {"name": {"fr": text}}}


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_change_files_apply_alike_in_every_layout(spark, scratch_dir):
    # Made-up payloads: rewritten, emptied, also listed as deleted, and three without a usable id.
    docs = [survey(" a ", "Neuf"), survey("b", " "), survey("c", "Perdu"), survey(7, "x"), survey("", "x"), {"x": 1}]
    layouts = {"lines": ["\n".join(map(json.dumps, docs)) + "\n\n{broken\n"], "array": [json.dumps(docs, indent=1)],
               "objects": [json.dumps(d, indent=1) for d in docs]}
    corpus = spark.createDataFrame([("survey", i, f"vieux {i}") for i in "abcde"] + [("document", "f", "autre")],
                                   "collection string, id string, content string")
    for layout, texts in layouts.items():
        folder = os.path.join(scratch_dir, layout)
        for i, text in enumerate(texts):
            write(os.path.join(folder, "docs"), f"{i}.json", text)
        write(os.path.join(folder, "gone"), "ids.json", '{"id":"c"}\n{"id":null}\n{broken\n{"id":"d"}\n{"id":"zz"}\n')
        left = ChangeFiles(os.path.join(folder, "gone"), os.path.join(folder, "docs"))
        got = {r.id: r.content for r in apply_change_files(spark, corpus, {"survey": left}).collect()}
        assert got == {"a": "Neuf.", "e": "vieux e"}, layout
    nothing_listed = left._replace(deleted_ids=os.path.join(scratch_dir, "none"))
    assert {r.id for r in apply_change_files(spark, corpus, {"survey": nothing_listed}).collect()} == set("acde")
