"""Stored files that nothing published needs any more: find them, then have them removed."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.sinks.stores import open_store

#: Files told of at a time.
BATCH = 10_000


def list_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``folder, name``: the files that lie directly in each folder now.

    ``folders`` maps a name to a path or URI.  Each folder is listed by a task
    of its own, so the names never pass through the driver.  A missing folder
    holds no files."""
    def list_each(batches):
        for batch in batches:
            for folder, uri in zip(batch.column("folder").to_pylist(), batch.column("uri").to_pylist()):
                store, path = open_store(uri)
                found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
                for i in range(0, len(found), BATCH):
                    names = [f.base_name for f in found[i:i + BATCH] if f.type == fs.FileType.File]
                    yield pa.RecordBatch.from_arrays([pa.array([folder] * len(names), pa.string()), pa.array(names, pa.string())],
                                                     ["folder", "name"])

    rows = spark.createDataFrame(list(folders.items()), "folder string, uri string")
    return rows.repartition(max(1, len(folders)), "folder").mapInArrow(list_each, "folder string, name string")


def remove_files(files: DataFrame, folders: dict[str, str], remover: Callable[[str], None]) -> DataFrame:
    """``files`` (folder, name and more) with ``error``: NULL where ``remover`` removed the file, else why not.

    ``remover`` is called on the executors with each file's path.  It must take
    a file that is gone already as removed, as a task may run twice.  One that
    raises does not stop the others."""
    def remove_each(batches):
        for batch in batches:
            errors = []
            for folder, name in zip(batch.column("folder").to_pylist(), batch.column("name").to_pylist()):
                try:
                    remover(os.path.join(folders[folder], name))
                    errors.append(None)
                except Exception as error:  # reported; the next sweep tries again
                    errors.append(f"{type(error).__name__}: {error}")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(errors, pa.string())], [*batch.schema.names, "error"])

    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism, "folder", "name")
    return spread.mapInArrow(remove_each, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema) + ", error string")
