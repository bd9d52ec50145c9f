"""Revision tokens to numbers.

Each collection writes revisions differently (``12``, ``12-<hash>``, ``12a3``,
``v3``), so each parses them with its own style.  All return a nullable int;
values that do not fit an int become NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusflow.functions.text import strip_ws

# Style of each collection: surveys store a plain integer, dashboards a token
# with leading digits, documents a number before a dash.
COLLECTION_STYLE = {"survey": "cast", "console": "digits", "document": "dash"}

_WHOLE_INT = r"^[+-]?[0-9]+$"


def _whole_int(s: Column) -> Column:
    return F.when(s.rlike(_WHOLE_INT), s.try_cast("int"))


def revision_number(c, style: str) -> Column:
    """``dash``: text before the first '-', trimmed, as a whole integer.
    ``digits``: the leading decimal digits of the trimmed text.
    ``cast``: the whole trimmed text as an integer."""
    col = F.col(c) if isinstance(c, str) else c
    s = strip_ws(col.cast("string"))
    if style == "dash":
        return _whole_int(strip_ws(F.substring_index(s, "-", 1)))
    if style == "digits":
        return F.regexp_extract(s, r"^[0-9]+", 0).try_cast("int")
    if style == "cast":
        return _whole_int(s)
    raise ValueError(f"unknown revision style: {style}")


def order_key(rev: Column) -> Column:
    """Sort key that puts NULL revisions below every number."""
    return F.coalesce(rev.cast("long"), F.lit(-(2 ** 63)))
