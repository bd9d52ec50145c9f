"""Keep deleted content from coming back: clear a file store after a sync."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.paths import split_file_name
from corpusflow.functions.text import strip_ws
from corpusflow.operators import retention
from corpusflow.plans.sync import SyncStore
from corpusflow.session import new_run_dir
from corpusflow.sources.tables import SNAPSHOTS

#: The folder of stored downloads, beside one folder of texts a collection.
DOWNLOADS = "downloads"


def sweep_stored_files(spark: SparkSession, store: str, synced: str, documents: DataFrame,
                       remover: Callable[[str], None]) -> DataFrame:
    """``kind, collection, id, name`` of each file of ``store`` that was removed.

    ``store`` holds ``<collection>/<id>.txt`` and ``downloads/<file name>``, and
    ``synced`` the state that a sync of all collections committed.  A text goes
    if the synced corpus has no such item, a download if its document is not in
    the snapshot ``documents``.

    The library deletes nothing by itself: ``remover`` does (see
    ``retention.remove_files``).  What is to go is written down first, so a
    repeated task removes the same files.  Files that could not be removed are
    in the run's table ``receipts`` with the reason."""
    stores = {c: SyncStore(synced, c) for c in SNAPSHOTS}
    unsynced = [c for c, s in stores.items() if s.committed_run(spark) is None]
    if unsynced:
        raise ValueError(f"no committed sync of {unsynced}: nothing tells which files are needed")
    run = new_run_dir(spark, "sweep")
    folders = {name: os.path.join(store, name) for name in (*stores, DOWNLOADS)}
    files = retention.list_files(spark, folders)

    texts = (files.filter((F.col("folder") != DOWNLOADS) & F.col("name").endswith(".txt"))
             .select("folder", "name", F.lit("text").alias("kind"), F.col("folder").alias("collection"),
                     F.expr("left(name, length(name) - 4)").alias("id")))
    published = None
    for collection, state in stores.items():
        ids = state.current_corpus(spark).select(F.lit(collection).alias("collection"), "id")
        published = ids if published is None else published.unionByName(ids)
    downloads = (files.filter(F.col("folder") == DOWNLOADS)
                 .select("folder", "name", F.lit("download").alias("kind"), F.lit("document").alias("collection"),
                         split_file_name("name")[0].alias("id")))
    unneeded = (texts.join(published, ["collection", "id"], "left_anti")
                .unionByName(downloads.join(documents.select(strip_ws("id").alias("id")), "id", "left_anti")))
    unneeded.write.parquet(os.path.join(run, "unneeded"))

    receipts = retention.remove_files(spark.read.parquet(os.path.join(run, "unneeded")), folders, remover)
    receipts.write.parquet(os.path.join(run, "receipts"))
    return (spark.read.parquet(os.path.join(run, "receipts")).filter(F.col("error").isNull())
            .select("kind", "collection", "id", "name"))
