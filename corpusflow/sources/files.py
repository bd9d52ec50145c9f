"""Line-oriented and binary sources."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.jsontext import is_json_object
from corpusflow.functions.paths import split_file_name

MAX_INPUT_BYTES = 25 * 1024 * 1024  # largest file worth decoding: 26,214,400 bytes

ID_LIST_SCHEMA = "id string"


def scan_jsonl(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines.  A declared schema lets an empty folder load as an empty table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def is_missing_path(error: AnalysisException) -> bool:
    """True for the error of reading a path that does not exist; any other
    read failure must not pass for "nothing there yet"."""
    return error.getCondition() == "PATH_NOT_FOUND"


def scan_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Ids from JSON lines ``{"id": ...}``; malformed lines and null ids are
    dropped, and a path that does not exist gives no ids."""
    try:
        lines = spark.read.text(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], ID_LIST_SCHEMA)
    return (lines.select(F.from_json("value", ID_LIST_SCHEMA).alias("r"))
            .select("r.id").dropna())


def scan_binary_files(files: DataFrame, max_bytes: int = MAX_INPUT_BYTES) -> DataFrame:
    """Files up to ``max_bytes`` inclusive.  The filter reaches the Parquet scan,
    so row groups of oversize files are skipped before their bytes are read."""
    return files.filter(F.col("length") <= F.lit(max_bytes))


def read_binary_folder(spark: SparkSession, path: str, max_bytes: int = MAX_INPUT_BYTES) -> DataFrame:
    """A folder of downloaded files as ``path, modificationTime, length, content``."""
    return spark.read.format("binaryFile").load(path).filter(F.col("length") <= F.lit(max_bytes))


def with_file_keys(files: DataFrame) -> DataFrame:
    """Add ``id`` and ``ext`` derived from ``path``."""
    name_id, ext = split_file_name("path")
    return files.withColumn("id", name_id).withColumn("ext", ext)


DOCUMENT_LAYOUTS = ("lines", "array", "object", "auto")


def scan_json_documents(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """JSON documents as ``id, doc``: ``id`` is the document's ``_id`` (text),
    'unknown' when absent; ``doc`` is the object's JSON text.

    ``lines``: one object per line; blank and invalid lines are skipped.  This
    is the layout that splits across tasks.  ``array``: each file holds one
    JSON array of objects.  ``object``: each file holds one object.  ``auto``
    decides per file from its first non-blank character.  Whole-file layouts
    read each file as a single row, so they suit exports of bounded size.
    """
    if layout not in DOCUMENT_LAYOUTS:
        raise ValueError(f"layout must be one of {DOCUMENT_LAYOUTS}")
    if layout == "lines":
        docs = spark.read.text(path).select(F.col("value").alias("doc"))
    else:
        whole = spark.read.text(path, wholetext=True).select(F.btrim("value").alias("value"))
        as_array = F.from_json("value", "array<string>")
        if layout == "array":
            docs = whole.select(F.explode(as_array).alias("doc"))
        elif layout == "object":
            docs = whole.select(F.col("value").alias("doc"))
        else:
            docs = whole.select(F.explode(
                F.when(F.col("value").startswith("["), as_array)
                .when(is_json_object("value"), F.array("value"))
                .otherwise(F.split("value", r"\r?\n"))).alias("doc"))
    docs = docs.filter(is_json_object("doc"))
    return docs.select(F.coalesce(F.get_json_object("doc", "$._id"), F.lit("unknown")).alias("id"), "doc")
