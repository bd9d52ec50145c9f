"""From raw documents to training shards in five stages.

Every stage takes the documents its predecessor kept.  ``run`` writes each
stage's result as Parquet and reads it back as the next stage's input, so a
failure repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.decontamination import remove_contaminated
from corpusflow.llm.mixing import mix_documents
from corpusflow.llm.quality import score_quality
from corpusflow.llm.queries import LANGUAGE_SHARES, MAX_BITS, SHARDS, SHINGLE_WORDS
from corpusflow.llm.sharding import assign_shards
from corpusflow.llm.simhash import keep_one_per_group
from corpusflow.session import new_run_dir
from corpusflow.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text lies mostly in good lines."""
    scored = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return scored.where(F.col("score") >= 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return keep_one_per_group(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated until every language has its share; none is dropped."""
    return mix_documents(docs, docs, LANGUAGE_SHARES, "lang", keep_all=True)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard and slot they go to."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("language_mixture", mix_languages),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
