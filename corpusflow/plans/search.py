"""Retrieval over the published corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators.passages import passage_vectors, text_passages
from corpusflow.operators.search import build_index, query_index
from corpusflow.session import new_run_dir
from corpusflow.sources.tables import read_table


def build_search_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> str:
    """Index the published corpus: postings sorted by term and text norms,
    written under ``index_dir`` (a fresh folder in the store by default)."""
    index_dir = index_dir or new_run_dir(spark, "search_index")
    postings, norms = build_index(read_table(spark, tables_dir, "corpus_texts"))
    postings.write.parquet(os.path.join(index_dir, "postings"))
    norms.write.parquet(os.path.join(index_dir, "norms"))
    return index_dir


def search_index(spark: SparkSession, index_dir: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` indexed texts nearest to ``query``."""
    postings = spark.read.parquet(os.path.join(index_dir, "postings"))
    norms = spark.read.parquet(os.path.join(index_dir, "norms"))
    return query_index(spark, postings, norms, query, k)


def semantic_top_k(spark: SparkSession, tables_dir: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` published texts nearest to ``query``: indexes the corpus, then
    answers from the index.  Nearness is the weighted overlap of words, so a
    text that shares no word with the query is never found."""
    return search_index(spark, build_search_index(spark, tables_dir), query, k)


def build_vector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published text in passages with a vector each, written as the
    table that a similarity search reads."""
    run = new_run_dir(spark, "vector_index")
    text_passages(read_table(spark, tables_dir, "corpus_texts")).write.parquet(os.path.join(run, "passages"))
    passage_vectors(spark.read.parquet(os.path.join(run, "passages"))).write.parquet(os.path.join(run, "vectors"))
    return spark.read.parquet(os.path.join(run, "vectors"))
