"""Parquet tables of a sync: snapshots, ledgers, files, corpus and dumps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = {"survey": "survey_snapshot", "console": "console_snapshot", "document": "document_snapshot"}
LEDGERS = {"survey": "survey_ledger", "console": "console_ledger", "document": "document_ledger"}

#: Marks the name of a catalog schema where jobs take a folder of tables.
CATALOG = "catalog:"


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A snapshot, ledger or view: a catalog table by name, or Parquet at a path."""
    if "/" in name_or_path or "://" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``, or table ``name`` of a catalog schema if
    ``tables_dir`` is ``catalog:<schema>``."""
    if tables_dir.startswith(CATALOG):
        return scan_table(spark, f"{tables_dir[len(CATALOG):]}.{name}")
    return scan_table(spark, os.path.join(tables_dir, f"{name}.parquet"))


def snapshot(spark: SparkSession, tables_dir: str, collection: str) -> DataFrame:
    """The remote snapshot of a collection ('survey', 'console' or 'document')."""
    return read_table(spark, tables_dir, SNAPSHOTS[collection])


def ledger(spark: SparkSession, tables_dir: str, collection: str) -> DataFrame:
    """The ledger of the last sync of a collection."""
    return read_table(spark, tables_dir, LEDGERS[collection])


def all_snapshots(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three remote snapshots by collection."""
    return {c: snapshot(spark, tables_dir, c) for c in SNAPSHOTS}
