"""File names to item keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_file_name(c) -> tuple[Column, Column]:
    """``(id, ext)`` of a path: id before the first dot of the file name, ext
    after its last dot, lower-cased ('' without a dot)."""
    path = F.col(c) if isinstance(c, str) else c
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    item_id = F.substring_index(name, ".", 1)
    ext = F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    return item_id, ext


def names_a_file(item_id: str | None) -> bool:
    """``is_safe_id`` for one value, for writers that run outside Spark expressions."""
    return bool(item_id) and not any(part in item_id for part in ("/", "\\", ".."))


def is_safe_id(c) -> Column:
    """True when an id can name a file: not empty, no '/', '\\\\' or '..'."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.coalesce(col, F.lit("")) != "") & ~col.contains("/") & ~col.contains("\\") & ~col.contains("..")
