"""Addresses of rows in files: choose rows on a few columns, read their large ones last."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.session import new_run_dir

#: A row's file (as a hash of its path) and its position there.
ADDRESS = "row_address"


def _place() -> Column:
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def with_addresses(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``row_address`` that stays the same however often they are read.

    Rows scanned from Parquet, selected or filtered, have one already.  Others,
    such as the result of a join, are written to a run folder first."""
    try:
        return rows.withColumn(ADDRESS, _place())
    except AnalysisException:
        spark = rows.sparkSession
        path = os.path.join(new_run_dir(spark, "addressed"), "rows")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path).withColumn(ADDRESS, _place())


def read_at(chosen: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """``chosen`` with ``columns`` of the rows at its addresses in place of the
    addresses; NULL where it has none.

    An address names one row, so nothing has to be compared or collapsed
    afterwards, and every large value moves once at most."""
    large = rows.select(ADDRESS, *columns)
    return chosen.join(large, ADDRESS, "left").select(*[c for c in chosen.columns if c != ADDRESS], *columns)
