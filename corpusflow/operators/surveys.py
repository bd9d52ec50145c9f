"""Survey documents to indexed text.

The ordered walk of one survey document runs in an Arrow-batched UDF (one
document per call, output bounded by the document), or, where every node or
translation makes a row, in a stream of rows.  Numbering, punctuation,
blank filtering and assembly are Spark higher-order functions over the
returned array, so no shuffle is needed after the snapshot is resolved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.functions import walk
from corpusflow.functions.jsontext import is_json_object
from corpusflow.functions.text import punctuate_array_sql

WALK_TYPE = T.StructType([
    T.StructField("walkable", T.BooleanType()),
    T.StructField("base", T.StringType()),
    T.StructField("fragments", T.ArrayType(T.StringType())),
])

NODE_COLUMNS = {"ord": pa.list_(pa.int32()), "path": pa.string(), "key": pa.string(), "type": pa.string(), "value": pa.string()}
NODE_SCHEMA = "ord array<int>, path string, key string, type string, value string"
# Rows found in documents leave a task's Python worker so many at a time, or earlier
# when they and their documents have so many characters and list items.
FOUND_ROWS, FOUND_SIZE = 4096, 1 << 22


# The walk is marked non-deterministic so that a plan using several of its fields
# keeps one call per document.
@F.pandas_udf(WALK_TYPE)
def survey_walk(docs: pd.Series) -> pd.DataFrame:
    """Walk each survey document: (walkable, base language, ordered base-language strings)."""
    walkable, bases, fragments = [], [], []
    for text in docs:
        doc = walk.load_object(text)
        if doc is None or not walk.survey_walkable(doc):
            walkable.append(False)
            bases.append(None)
            fragments.append(None)
            continue
        base = walk.survey_base_language(doc)
        walkable.append(True)
        bases.append(base)
        fragments.append(walk.walk_survey(doc, base))
    return pd.DataFrame({"walkable": walkable, "base": bases, "fragments": fragments})


survey_walk = survey_walk.asNondeterministic()


def found_batches(batches: Iterable[pa.RecordBatch], find: Callable[[dict], Iterable[tuple]],
                  columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """``id`` and ``columns`` of every row that ``find`` yields for the walkable ones of (id, doc) rows.

    One document is parsed at a time and its rows are passed on as they are
    found, so memory depends neither on the number of documents nor on that of
    their rows."""
    for batch in batches:
        ids, docs = batch.columns
        places, found, size = [], [], 0

        def taken() -> pa.RecordBatch:
            values = [pa.array(x, kind) for x, kind in zip(zip(*found), columns.values())]
            return pa.RecordBatch.from_arrays([ids.take(pa.array(places, pa.int32())), *values], ["id", *columns])

        for place, text in enumerate(docs):
            text = text.as_py()
            doc = walk.load_object(text)
            if doc is None or not walk.survey_walkable(doc):
                continue
            size += len(text)
            for row in find(doc):
                places.append(place)
                found.append(row)
                size += sum(len(x) for x in row if isinstance(x, (str, list)))
                if len(found) >= FOUND_ROWS or size >= FOUND_SIZE:
                    yield taken()
                    places, found, size = [], [], 0
        if found:
            yield taken()


def found_rows(surveys: DataFrame, find: Callable[[dict], Iterable[tuple]], columns: dict[str, pa.DataType], schema: str) -> DataFrame:
    """``found_batches`` of a table with ``id`` and ``doc``; ``schema`` is that of ``columns``."""
    rows = surveys.select("id", "doc")
    made = T.StructType([rows.schema["id"], *T.StructType.fromDDL(schema)])
    return rows.mapInArrow(lambda batches: found_batches(batches, find, columns), made)


def language_of(doc: str = "doc") -> Column:
    """Base language of a survey document: ``design.name._base`` when it is a
    string, else 'fr'.  Only that field is parsed into a value, so neither the
    document's size nor repeated keys elsewhere matter."""
    found = F.from_json(doc, "design struct<name struct<_base variant>>")["design"]["name"]["_base"]
    base = F.when(is_json_object(doc) & (F.schema_of_variant(found) == "STRING"), found.cast("string"))
    return F.coalesce(base, F.lit(walk.DEFAULT_LANGUAGE))


def base_language(snapshot: DataFrame) -> DataFrame:
    """``id, base``: the base language of every survey row."""
    return snapshot.select("id", language_of().alias("base"))


def walked(surveys: DataFrame) -> DataFrame:
    """Add ``walk`` (walkable, base, fragments) to rows with a ``doc``."""
    return surveys.withColumn("walk", survey_walk("doc"))


def survey_fragments(surveys: DataFrame) -> DataFrame:
    """``id, idx, text``: base-language strings in walk order, unmodified."""
    return (walked(surveys).filter("walk.walkable")
            .select("id", F.posexplode("walk.fragments").alias("idx", "text")))


def text_column(walk_col: str = "walk"):
    """Survey text from a walk struct: punctuated, blanks dropped, joined.
    NULL when the survey cannot be walked or yields no fragment."""
    kept = f"filter({punctuate_array_sql(walk_col + '.fragments')}, x -> x <> '')"
    joined = F.expr(f"nullif(replace(array_join({kept}, ' '), '\\n', ' '), '')")
    return F.when(F.col(f"{walk_col}.walkable"), joined)


def survey_texts(surveys: DataFrame) -> DataFrame:
    """``id, content`` for every survey that yields text."""
    return (walked(surveys).select("id", text_column().alias("content"))
            .filter(F.col("content").isNotNull()))


def flatten_json_tree(surveys: DataFrame) -> DataFrame:
    """Ordered node table ``id, ord, path, key, type, value`` of each survey,
    disabled and excluded subtrees pruned.  ``ord`` sorts parent first."""
    return found_rows(surveys, lambda doc: walk.survey_steps(doc, nodes=True), NODE_COLUMNS, NODE_SCHEMA)
