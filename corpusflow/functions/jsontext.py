"""Native helpers for JSON held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_one_value(text: Column, opening: str) -> Column:
    """True when the text is exactly one JSON value that starts with the
    bracket ``opening``.  The text is parsed as the first of two array elements,
    so trailing text is a syntax error or changes the count; single quotes, NaN
    and raw control characters are rejected, repeated keys are not."""
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT_JSON)
    starts = text.rlike(rf"^[ \t\r\n]*\{opening}")
    return F.coalesce(starts & (F.size(pair) == 2), F.lit(False))


def is_json_object(c) -> Column:
    """True when the text is exactly one valid JSON object: not truncated, not
    an array, no trailing text."""
    return _is_one_value(_col(c), "{")


def field_text(c, field: str) -> Column:
    """A top-level field of a JSON object as text (numbers as their text);
    NULL when absent, JSON null, or the document is not one JSON object."""
    doc = _col(c)
    value = F.from_json(doc, f"`{field}` string")[field]
    return F.when(is_json_object(doc), value)


def parse_json_list(c) -> Column:
    """JSON array text to ``array<string>``; anything else gives an empty array.

    Strings keep their value, other elements (``null`` too) their JSON text.
    NULL, empty, invalid text and valid non-arrays (``null``, objects) all give ``[]``.
    """
    text = _col(c)
    parsed = F.transform(F.from_json(text, "array<string>", STRICT_JSON), lambda x: F.coalesce(x, F.lit("null")))
    empty = F.array().cast("array<string>")
    return F.when(_is_one_value(text, "["), F.coalesce(parsed, empty)).otherwise(empty)
