"""File exports: change sets, per-item files, single NDJSON files, JSON arrays."""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import and_

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.paths import is_safe_id
from corpusflow.sinks.stores import open_store, put_file
from corpusflow.sources.files import is_missing_path


CHANGE_ACTIONS = ("create", "update", "delete")
ID_SET_SCHEMA = "id string"


def write_change_sets(changes: DataFrame, path: str) -> None:
    """JSON lines ``{"id": ...}``, one folder per action (``action=create`` ...),
    in a single write."""
    changes.select("id", "action").write.mode("overwrite").partitionBy("action").json(path)


def read_change_set(spark, path: str, action: str) -> DataFrame:
    """Ids of one action written by ``write_change_sets``, with a declared
    schema; an action without ids loads as an empty set."""
    try:
        return spark.read.schema(ID_SET_SCHEMA).json(os.path.join(path, f"action={action}"))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        # No id had this action: the folder was not written.
        return spark.createDataFrame([], ID_SET_SCHEMA)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, replacing the folder."""
    df.write.mode("overwrite").json(path)


def write_raw_documents(df: DataFrame, path: str, column: str = "doc") -> None:
    """Each payload verbatim, one per line (NULL payloads are not written)."""
    df.select(column).filter(F.col(column).isNotNull()).write.mode("overwrite").text(path)


WRITE_RECEIPT = "name string, bytes long"


def _write_partition(root: str, binary: bool, filesystem: fs.FileSystem | None):
    def write(batches):
        store, folder = (filesystem, root) if filesystem else open_store(root)
        for batch in batches:
            names = batch.column("name").to_pylist()
            sizes = []
            for name, payload in zip(names, batch.column("data").to_pylist()):
                if ".." in name.split("/") or os.path.isabs(name):
                    sizes.append(None)
                else:
                    raw = payload if binary else payload.encode("utf-8")
                    sizes.append(put_file(store, os.path.join(folder, name), [raw]))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())],
                                             ["name", "bytes"])
    return write


def write_per_key(df: DataFrame, root: str, name_col: str, data_col: str, binary: bool = False,
                  filesystem: fs.FileSystem | None = None) -> DataFrame:
    """Write one file per row at ``root/<name>``; returns receipts ``name, bytes``.
    A name that would lead out of ``root`` is not written: its bytes are NULL.

    Runs on the executors (``mapInArrow``), so nothing passes through the
    driver; files of other names are left alone.  ``root`` is a folder mounted on
    all executors or the URI of a store (``hdfs://``, ``s3a://`` ...);
    ``filesystem`` names the store where a URI cannot carry its options.  Call
    ``.count()`` or save the receipts to run it."""
    rows = df.select(F.col(name_col).alias("name"), F.col(data_col).alias("data"))
    return rows.mapInArrow(_write_partition(root, binary, filesystem), WRITE_RECEIPT)


def write_text_per_key(df: DataFrame, root: str, id_col: str = "id", text_col: str = "content") -> DataFrame:
    """``root/<id>.txt`` holding exactly each row's text, for rows whose id can
    name a file; returns receipts.  Other ids' files are left alone."""
    safe, _ = safe_rows(df, id_col)
    return write_per_key(safe.withColumn("_name", F.concat(F.col(id_col), F.lit(".txt"))), root, "_name", text_col)


def write_binary_per_key(df: DataFrame, root: str, id_col: str = "id", ext_col: str = "extension",
                         content_col: str = "content") -> DataFrame:
    """``root/<id>.<ext>`` holding each row's bytes, overwriting; returns receipts."""
    safe, _ = safe_rows(df, id_col, ext_col)
    named = safe.withColumn("_name", F.concat(F.col(id_col), F.lit("."), F.col(ext_col)))
    return write_per_key(named, root, "_name", content_col, binary=True)


def safe_rows(df: DataFrame, *name_cols: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``name_cols``, by default the id, can each be part of a file's
    path; rejected rows)."""
    ok = reduce(and_, [is_safe_id(c) for c in name_cols or ("id",)])
    return df.filter(ok), df.filter(~F.coalesce(ok, F.lit(False)))


def _join_parts(folder: str, target: str):
    def join(batches):
        source, path = open_store(folder)
        parts = sorted(f.path for f in source.get_file_info(fs.FileSelector(path)) if f.base_name.startswith("part-"))

        def chunks():
            for part in parts:
                with source.open_input_stream(part, compression=None) as data:
                    while chunk := data.read(1 << 22):
                        yield chunk

        for batch in batches:
            put_file(*open_store(target), chunks())
            yield batch
    return join


def write_single_ndjson(lines: DataFrame, target: str, order_by: list[str], column: str = "json") -> str:
    """Write ``column`` of ``lines`` in ``order_by`` order as exactly one file at ``target``.

    A folder at ``target`` is refused.  All tasks sort and write their range of
    the order; one task then copies the sorted parts into the file, a few MB at
    a time."""
    store, path = open_store(target)
    if store.get_file_info(path).type == fs.FileType.Directory:
        raise IsADirectoryError(f"refusing to replace folder {target}")
    staging = f"{target}.{uuid.uuid4().hex}.staging"
    lines.orderBy(*order_by).select(column).write.mode("errorifexists").option("compression", "none").text(staging)
    lines.sparkSession.range(0, 1, 1, 1).mapInArrow(_join_parts(staging, target), "id long").collect()
    store.delete_dir(open_store(staging)[1])  # the staging folder was created above, in this call
    return target


def _array_per_partition(batches):
    pieces = []
    for batch in batches:
        pieces.extend(v for v in batch.column("value").to_pylist())
    if pieces:
        yield pa.RecordBatch.from_arrays([pa.array(["[" + ",".join(pieces) + "]"], pa.string())], ["value"])


def export_json_arrays(df: DataFrame, path: str) -> None:
    """Export rows as JSON array text files: one array per input partition.

    Rows are serialized by Spark (``to_json``); NULL fields are omitted from
    the objects."""
    write_document_arrays(df.select(F.to_json(F.struct(*df.columns)).alias("doc")), path)


def write_document_arrays(df: DataFrame, path: str, column: str = "doc") -> None:
    """JSON texts as array files: each partition's are joined into one array on
    its executor, so there is no shuffle and nothing is collected on the driver;
    an array is as large as one input split."""
    rows = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    rows.mapInArrow(_array_per_partition, "value string").write.mode("errorifexists").text(path)
