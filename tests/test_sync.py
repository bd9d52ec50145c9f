"""Sync jobs: change outcomes, corpus and ledger laws, rerun after a stop."""

import os

import pytest

from corpusflow.operators import keys
from corpusflow.sources.tables import ledger, read_table, snapshot


def inputs(spark, tables, collection):
    return (snapshot(spark, tables, collection), ledger(spark, tables, collection),
            read_table(spark, tables, "corpus_texts"))


def failed_ids(rows, collection):
    if collection == "document":
        return sorted(r.id for r in rows if r.status == "error")
    return sorted(r.id for r in rows if r.outcome == "failed")


def test_resolve_remote_keeps_highest_revision(spark):
    rows = [("a ", "3", "x"), ("a", "5", "y"), ("a", None, "z"), ("b", None, "w"), ("c", "v2", "q"), ("c", "1", "r")]
    df = spark.createDataFrame(rows, "id string, rev string, doc string")
    got = {r.id: (r.rev, r.doc, r.n_rows) for r in keys.resolve_remote(df, "survey").collect()}
    assert got == {"a": (5, "y", 3), "b": (None, "w", 1), "c": (1, "r", 2)}


class RefusingIndex:
    """Stands in for an index service that rejects ids starting with some digits."""

    def __init__(self, refused):
        self.refused = refused

    def __call__(self):
        return lambda item_id, payload: 503 if item_id[0] in self.refused else 200
