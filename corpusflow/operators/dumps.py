"""Paged catalog dumps whose lines hold concatenated JSON objects.

Splitting a line needs a small string-aware scanner (an Arrow UDF over whole
lines); validation, schema inference over all objects, typed parsing and
re-serialization are Spark's own JSON and variant functions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.functions.jsonsplit import split_concatenated
from corpusflow.functions.jsontext import is_json_object


@F.pandas_udf(T.ArrayType(T.StringType()))
def split_json_objects(lines: pd.Series) -> pd.Series:
    """Object texts of each dump line, split outside JSON strings."""
    return pd.Series([None if line is None else split_concatenated(line) for line in lines])


def scan_concatenated_json(lines: DataFrame) -> DataFrame:
    """``file, line_no, pos, json_str``: one row per object text of each line."""
    return lines.select("file", "line_no", F.posexplode(split_json_objects("value")).alias("pos", "json_str"))


def _ddl_from_variant_schema(schema: str) -> str:
    """Turn a merged variant schema into a Spark DDL type.  Types that conflict
    across objects (VARIANT) and null-only fields (VOID) become STRING, so the
    value is kept as text."""
    types = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}

    def translate(token: re.Match) -> str:
        quoted, bare_name, type_name = token.groups()
        return quoted or (f"`{bare_name}`" if bare_name else types[type_name])

    # Field names are quoted or followed by a colon; types are neither.
    return re.sub(r"(`(?:[^`]|``)*`)|(\w+)(?=:)|\b(OBJECT|VARIANT|VOID)\b", translate, schema)


#: Finds texts that may hold a number beyond the double range, and there strings and numbers.
MAY_OVERFLOW = r"[eE][+]?\d{3}|\d{309}"
STRING_OR_NUMBER = re.compile(r'"(?:[^"\\]|\\.)*"|-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?')


def quote_large_numbers(text: str) -> str:
    """JSON text with every number beyond the double range as a string, which keeps it."""
    return STRING_OR_NUMBER.sub(lambda m: m[0] if m[0][0] == '"' or math.isfinite(float(m[0])) else f'"{m[0]}"', text)


@F.pandas_udf(T.StringType())
def _quoted(texts: pd.Series) -> pd.Series:
    return texts.map(quote_large_numbers, na_action="ignore")


def _readable(column: str) -> Column:
    """Object text whose numbers all fit; only the few texts in doubt leave the JVM."""
    text = F.col(column)
    return F.coalesce(_quoted(F.when(text.rlike(MAY_OVERFLOW), text)), text)


def infer_object_schema(pieces: DataFrame, column: str = "json_str") -> T.StructType | None:
    """Type covering the fields of every valid object (a field absent from the
    first object is kept).  None when there is no valid object.  A field with a
    number beyond the double range is text."""
    merged = (pieces.filter(is_json_object(column)).select(_readable(column).alias("json"))
              .select(F.expr("schema_of_variant_agg(try_parse_json(json))").alias("s"))
              .first())
    if merged is None or merged["s"] is None or not merged["s"].startswith("OBJECT<"):
        return None
    return T.DataType.fromDDL(_ddl_from_variant_schema(merged["s"]))


def distinct_names(kind: T.DataType, taken: Iterable[str] = ()) -> T.DataType:
    """A type whose field names differ in more than case, at every level, and
    from ``taken`` at the top; later ones of the same name get a number."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(distinct_names(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    used = {name.lower() for name in taken}
    own = {f.name.lower() for f in kind}
    fields = []
    for field in kind:
        name, number = field.name, 1
        while name.lower() in used or (number > 1 and name.lower() in own):
            number += 1
            name = f"{field.name}_{number}"
        used.add(name.lower())
        fields.append(T.StructField(name, distinct_names(field.dataType)))
    return T.StructType(fields)


def parse_objects(pieces: DataFrame, schema: T.StructType, column: str = "json_str") -> DataFrame:
    """Add ``obj`` (typed struct, NULL for pieces that are not valid objects)."""
    return pieces.withColumn("obj", F.when(is_json_object(column), F.from_json(_readable(column), schema)))


def repair(pieces: DataFrame, schema: T.StructType) -> DataFrame:
    """``file, line_no, pos, json``: each object re-serialized under the merged
    schema, NULL fields omitted; NULL json for invalid pieces."""
    return parse_objects(pieces, schema).select("file", "line_no", "pos", F.to_json("obj").alias("json"))
