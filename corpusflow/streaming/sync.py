"""Keep texts current from a stream of item versions.

Each input row is a version of an item.  ``foreachBatch`` appends the winning
version per id of every micro-batch to a change log, as the partition
``batch_id=<n>``; a batch replayed after a restart rewrites that partition
only.  A batch costs what it brings, not the size of the corpus, and the
stream keeps no state but its checkpointed progress.

Reading the corpus ranks the logged versions of each id: the highest revision
wins (NULL lowest), for surveys a tombstone beats an active version of the same
revision.  The result does not depend on batch boundaries.  ``compact`` folds
the log into a base table, so that reading does not slow down with its age.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.jsontext import is_json_object
from corpusflow.functions.revisions import order_key
from corpusflow.functions.text import strip_ws
from corpusflow.operators import dashboards, keys, surveys
from corpusflow.sinks import versioned
from corpusflow.sources.files import is_missing_path

CORPUS_SCHEMA = "id string, rev int, content string"


def _versions(stream: DataFrame, collection: str) -> DataFrame:
    """Valid versions ``id, rev, tombstone, content`` of a snapshot stream."""
    rows = stream.select(strip_ws("id").alias("id"), keys.remote_revision(stream, collection).alias("rev"),
                         *[c for c in stream.columns if c not in ("id", "rev")])
    rows = rows.filter((F.col("id") != "") & is_json_object("doc"))
    if collection == "survey":
        state = keys.survey_state("doc")
        rows = rows.withColumn("state", state).filter(F.col("state").isin("active", "deleted"))
        walked = surveys.walked(rows).select("id", "rev", (F.col("state") == "deleted").alias("tombstone"),
                                             surveys.text_column().alias("content"))
        return walked
    return (rows.select("id", "rev", dashboards.dashboard_walk("doc").alias("w"))
            .select("id", "rev", F.lit(False).alias("tombstone"), dashboards.text_column().alias("content")))


def _winners(versions: DataFrame) -> DataFrame:
    """Per id the winning version; rank = (revision, tombstone)."""
    rank = F.struct(order_key(F.col("rev")).alias("r"), F.col("tombstone").alias("t"))
    return (versions.groupBy("id")
            .agg(F.max_by(F.struct("rev", "tombstone", "content"), rank).alias("v"))
            .select("id", "v.rev", "v.tombstone", "v.content"))


LOG_SCHEMA = "id string, rev int, tombstone boolean, content string, batch_id long"


def _log_root(store_dir: str) -> str:
    return os.path.join(store_dir, "corpus_log")


def _base_root(store_dir: str) -> str:
    """Folded logs; version ``n`` covers the batches before ``n``."""
    return os.path.join(store_dir, "corpus_base")


def _append_batch(log_root: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        _winners(batch).write.mode("overwrite").parquet(os.path.join(log_root, f"batch_id={batch_id}"))
    return append


def _log(spark: SparkSession, store_dir: str) -> DataFrame:
    """Logged versions with the ``batch_id`` that brought them."""
    root = _log_root(store_dir)
    try:
        return spark.read.schema(LOG_SCHEMA).option("basePath", root).parquet(os.path.join(root, "batch_id=*"))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], LOG_SCHEMA)  # nothing logged yet


def _current_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """The winning version of every id, tombstones included."""
    base, log = versioned.read_current(spark, _base_root(store_dir)), _log(spark, store_dir)
    if base is not None:
        log = log.filter(F.col("batch_id") >= versioned.latest_version(spark, _base_root(store_dir)))
    versions = log.drop("batch_id")
    return _winners(versions if base is None else base.unionByName(versions))


def current_corpus(spark: SparkSession, store_dir: str) -> DataFrame:
    """``id, rev, content`` of every item that is not deleted and has text."""
    return (_current_versions(spark, store_dir).filter(~F.col("tombstone") & F.col("content").isNotNull())
            .select("id", "rev", "content"))


def compact(spark: SparkSession, store_dir: str) -> None:
    """Fold the logged batches into a new base table.  Run it between streaming
    runs; the folded partitions are no longer read and may be retired."""
    last = _log(spark, store_dir).agg(F.max("batch_id")).first()[0]
    if last is not None and (versioned.latest_version(spark, _base_root(store_dir)) or 0) <= last:
        versioned.commit_version(_current_versions(spark, store_dir), _base_root(store_dir), last + 1)


def stream_sync(spark: SparkSession, snapshot_path: str, collection: str, store_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming sync over all available snapshot files (a folder
    that receives new files, or a glob), then return the corpus table
    ``id, rev, content``.  A backlog is taken in one batch unless
    ``max_files_per_trigger`` splits it.

    ``store_dir`` holds the streaming checkpoint and the change log; run
    again with the same folder to resume from the checkpoint."""
    schema = spark.read.parquet(snapshot_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(snapshot_path)
    query = (_versions(stream, collection).writeStream
             .option("checkpointLocation", os.path.join(store_dir, "checkpoint"))
             .foreachBatch(_append_batch(_log_root(store_dir)))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_corpus(spark, store_dir)
