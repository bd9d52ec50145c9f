"""Spark session defaults and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Setting under which a deployment names the shared folder for corpus stores,
# ledgers and exports.  When it is unset the checkpoint folder is used.
STORE_SETTING = "spark.corpusflow.store"


def build_session(master: str | None = "local[*]", app_name: str = "corpusflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffles at run time
    and splits skewed join partitions.  Arrow batches are bounded in rows and
    bytes because a single row may carry a 25 MiB file.  ``master=None``
    keeps the master given by ``spark-submit``.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.sql.execution.pythonUDF.arrow.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session.  Only a local-mode session without one gets a
    fresh folder of its own (tests, single-machine runs); on a cluster a
    machine-local folder would not be visible to other executors, so the job
    refuses to guess.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running corpusflow jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="corpusflow-ckpt-"))
    return sc.getCheckpointDir()


def local_path(uri: str) -> str | None:
    """The POSIX path of a ``file:`` URI or plain path; None for other schemes
    (``hdfs://``, ``s3a://`` ...)."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        return "/" + path.lstrip("/") if path.startswith("//") else path
    return None if "://" in uri else uri


def store_root(spark: SparkSession) -> str:
    """Root folder of stores and exports: the store setting, else the
    checkpoint folder.  Kept as given (a URI such as ``file:/...`` or
    ``hdfs://...``) so Spark writes where the setting says."""
    return spark.conf.get(STORE_SETTING, None) or os.path.join(checkpoint_dir(spark), "corpusflow-store")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing in it exists before.

    Spark's writers create the folder on any file system; on a POSIX mount it
    is made here so per-item file writers can use it too."""
    path = os.path.join(store_root(spark), job, uuid.uuid4().hex)
    posix = local_path(path)
    if posix is not None:
        os.makedirs(posix, exist_ok=False)
    return path
