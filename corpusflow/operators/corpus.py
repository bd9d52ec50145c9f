"""The published corpus: merging fresh texts, removing deleted items, and the
survey index view built beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.jsontext import parse_json_list

CORPUS_COLUMNS = ("id", "collection", "content")


def upsert_corpus(corpus: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh rows replace old ones by id; every other row survives unchanged."""
    fresh = fresh.select(*CORPUS_COLUMNS)
    return corpus.select(*CORPUS_COLUMNS).join(fresh.select("id"), "id", "left_anti").unionByName(fresh)


def apply_deletes(corpus: DataFrame, deleted: DataFrame) -> DataFrame:
    """Drop rows whose (collection, id) is deleted; unknown ids change nothing."""
    return corpus.join(deleted.select("collection", "id"), ["collection", "id"], "left_anti") \
        .select(*CORPUS_COLUMNS)


def attach_content(surveys: DataFrame, corpus: DataFrame) -> DataFrame:
    """Survey metadata beside its published text: ``id, rev, langue, nom, content``.

    ``surveys`` carries ``id, rev, langue, nom`` of resolved snapshot rows."""
    texts = corpus.filter(F.col("collection") == "survey").select("id", "content")
    return surveys.select("id", "rev", "langue", "nom").join(texts, "id", "inner")


INDEX_FIELDS = ("id", "rev", "nom", "langue", "emplacement", "accessright", "content")


def build_index_records(view: DataFrame) -> DataFrame:
    """Seven-field index record per row; ``payload`` keeps nulls as JSON null."""
    shaped = view.select("id", "rev", "nom", "langue",
                         parse_json_list("emplacement").alias("emplacement"),
                         parse_json_list("accessright").alias("accessright"), "content")
    payload = F.to_json(F.struct(*INDEX_FIELDS), {"ignoreNullFields": "false"})
    return shaped.withColumn("payload", payload)


def parse_index_lists(view: DataFrame) -> DataFrame:
    """``id, emplacement, accessright`` as string arrays, never NULL."""
    return view.select("id", parse_json_list("emplacement").alias("emplacement"),
                       parse_json_list("accessright").alias("accessright"))
