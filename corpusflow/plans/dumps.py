"""Catalog dump jobs: split, infer and repair concatenated JSON."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import dumps
from corpusflow.plans import duck as _d
from corpusflow.session import new_run_dir
from corpusflow.sinks import files as sinks
from corpusflow.sources.tables import read_table


def scan_concatenated_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per JSON object text of every dump line."""
    return dumps.scan_concatenated_json(read_table(spark, tables_dir, "json_dump"))


def infer_and_flatten_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dumped object expanded into typed columns of a schema inferred
    from all objects; conflicting fields are kept as text.  Of field names that
    differ in case only, or that the dump's own columns have, all but the first
    get a number: ``pos_2``."""
    pieces = dumps.scan_concatenated_json(read_table(spark, tables_dir, "json_dump"))
    schema = dumps.infer_object_schema(pieces)
    if schema is None:
        raise ValueError("the dump holds no valid JSON object")
    place = ["file", "line_no", "pos"]
    named = F.col("obj").cast(dumps.distinct_names(schema, place)).alias("obj")
    return dumps.parse_objects(pieces, schema).filter(F.col("obj").isNotNull()).select(*place, named).select(*place, "obj.*")


def repair_json_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the dump as exactly one NDJSON file; invalid pieces are reported."""
    lines = read_table(spark, tables_dir, "json_dump")
    pieces = dumps.scan_concatenated_json(lines)
    if pieces.isEmpty():
        raise ValueError("the dump is empty")
    schema = dumps.infer_object_schema(pieces)
    if schema is None:
        raise ValueError("the dump holds no valid JSON object")
    run = new_run_dir(spark, "ndjson")
    repaired = dumps.repair(pieces, schema)
    repaired.write.parquet(os.path.join(run, "objects"))
    written = spark.read.parquet(os.path.join(run, "objects"))
    written.filter(F.col("json").isNull()).write.parquet(os.path.join(run, "invalid_pieces"))
    sinks.write_single_ndjson(written.filter(F.col("json").isNotNull()), os.path.join(run, "catalog.ndjson"),
                              ["file", "line_no", "pos"])
    return written


# --- DuckDB restatements of the results, used by the tests ----------------

# Tokens: JSON string literals (possibly unterminated at the end of a line)
# and runs of other characters; object boundaries are marked only in the
# latter, then the line is split at the marks.
_TOKENS = "regexp_extract_all(value, '\"(?:[^\"\\\\]|\\\\.)*\"?|[^\"]+')"
_MARKED = (f"array_to_string(list_transform({_TOKENS}, lambda t: CASE WHEN starts_with(t, '\"') THEN t "
           f"ELSE regexp_replace(t, '}}{_d.WS}*{{', '}}' || chr(0) || '{{', 'g') END), '')")

SCAN_CONCATENATED_JSON_SQL = f"""
SELECT file, line_no, CAST(row_number() OVER (PARTITION BY file, line_no ORDER BY k) - 1 AS INTEGER) AS pos,
       json_str
FROM (SELECT file, line_no, k, {_d.strip('piece')} AS json_str
      FROM (SELECT file, line_no, unnest(string_split({_MARKED}, chr(0))) AS piece,
                   generate_subscripts(string_split({_MARKED}, chr(0)), 1) AS k FROM json_dump))
WHERE json_str <> ''
"""
