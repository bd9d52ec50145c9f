"""Jobs that mend a corpus outside the regular syncs."""

from __future__ import annotations

import os
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import strip_ws
from corpusflow.operators import changes
from corpusflow.operators.corpus import upsert_corpus
from corpusflow.plans import sync
from corpusflow.session import new_run_dir
from corpusflow.sinks import files as sinks
from corpusflow.sinks import versioned
from corpusflow.sources.files import scan_id_list, scan_json_documents
from corpusflow.sources.tables import SNAPSHOTS, ledger, read_table, snapshot

OUTCOMES = {"survey": sync.survey_outcomes, "console": sync.dashboard_outcomes}


class ChangeFiles(NamedTuple):
    """What a diff left behind for one collection."""

    deleted_ids: str  # JSON lines {"id": ...}; may be missing
    payloads: str  # documents of created and updated items


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_change_files(spark: SparkSession, corpus_rows: DataFrame, left: Mapping[str, ChangeFiles]) -> DataFrame:
    """``collection, id, content``: the corpus of the collections in ``left``
    ('survey', 'console') once the files of an earlier diff are applied.

    Finishes a sync without the remote store.  Texts are replaced, removed or
    kept as a sync does; ids listed as deleted go last.  Payloads without a
    text ``_id`` are kept aside in ``rejected_payloads``.  A payload file may
    hold one object, an array or one object per line."""
    run = new_run_dir(spark, "change_files")
    built, deleted = [], []
    for collection, files in left.items():
        own_id = F.from_json("doc", "_id variant")["_id"]
        name = F.when(F.schema_of_variant(own_id) == "STRING", strip_ws(own_id.cast("string")))
        payloads = _saved(scan_json_documents(spark, files.payloads, "auto").select(name.alias("id"), "doc"),
                          os.path.join(run, "payloads", collection))
        usable = F.coalesce(F.col("id") != "", F.lit(False))
        payloads.filter(~usable).write.parquet(os.path.join(run, "rejected_payloads", collection))
        change = payloads.filter(usable).dropDuplicates(["id"]).select(
            "id", F.lit("update").alias("action"), F.lit(None).cast("int").alias("rev"), "doc")
        built.append(OUTCOMES[collection](change).select(F.lit(collection).alias("collection"), "id", "content", "outcome"))
        deleted.append(scan_id_list(spark, files.deleted_ids).select(F.lit(collection).alias("collection"), "id"))
    texts = _saved(_union(built), os.path.join(run, "texts"))
    key = ["collection", "id"]
    kept = (corpus_rows.filter(F.col("collection").isin(*left)).select(*key, "content")
            .join(texts.filter("outcome IN ('written', 'removed')"), key, "left_anti"))
    current = kept.unionByName(texts.filter("outcome = 'written'").drop("outcome")).join(_union(deleted), key, "left_anti")
    return _saved(current, os.path.join(run, "corpus"))


def backfill_texts(spark: SparkSession, snapshots: Mapping[str, DataFrame], ledgers: Mapping[str, DataFrame],
                   corpus_rows: DataFrame, responses: DataFrame, files: DataFrame, corpus_root: str) -> DataFrame:
    """``collection, id, rev, outcome, content`` of items that the ledger counts
    as synced though the corpus has no text of theirs.

    They are processed as a sync processes an update.  The corpus with the
    written texts is committed under ``corpus_root``; ledgers stay as they are."""
    run = new_run_dir(spark, "backfill")
    published = corpus_rows.filter(strip_ws("content") != "")
    parts = []
    for collection, remote in snapshots.items():
        known = ledgers[collection]
        changed = changes.change_set(remote, known, collection, carry=("doc",)).select("id")
        settled = (known.select("id").join(changed, "id", "left_anti")
                   .join(published.filter(F.col("collection") == collection).select("id"), "id", "left_anti"))
        rows = (remote.withColumn("_key", strip_ws("id"))
                .join(settled.select(F.col("id").alias("_key")), "_key", "left_semi").drop("_key"))
        # Against an empty ledger every item left is one to build.
        missing = _saved(changes.change_set(rows, known.limit(0), collection, carry=("doc",)),
                         os.path.join(run, "missing", collection))
        if collection == "document":
            fetched = _saved(sync.fetch_changed_documents(missing, responses, files), os.path.join(run, "fetched"))
            sinks.write_binary_per_key(fetched.filter(F.col("fetch_status") == "ok"), os.path.join(run, "downloads"),
                                       ext_col="ext").write.parquet(os.path.join(run, "stored"))
            done = sync.document_outcomes(missing, fetched).withColumn("failed", F.col("status") == "error")
        else:
            done = OUTCOMES[collection](missing).withColumn("failed", F.col("outcome") == "failed")
        parts.append(done.select(F.lit(collection).alias("collection"), "id", "rev", "failed", "content"))
    written = ~F.col("failed") & F.coalesce(strip_ws("content") != "", F.lit(False))
    outcome = F.when(F.col("failed"), "failed").when(written, "written").otherwise("no_text")
    result = _saved(_union(parts).select("collection", "id", "rev", outcome.alias("outcome"),
                                         F.when(written, F.col("content")).alias("content")), os.path.join(run, "result"))
    versioned.commit(upsert_corpus(corpus_rows, result.filter("outcome = 'written'")), corpus_root)
    return result


def backfill_missing_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of items counted as synced that the corpus lacks, which no later
    sync would touch."""
    return backfill_texts(spark, {c: snapshot(spark, tables_dir, c) for c in SNAPSHOTS},
                          {c: ledger(spark, tables_dir, c) for c in SNAPSHOTS},
                          read_table(spark, tables_dir, "corpus_texts"), read_table(spark, tables_dir, "fetch_responses"),
                          read_table(spark, tables_dir, "document_files"),
                          os.path.join(new_run_dir(spark, "backfill_corpus"), "corpus"))
