"""Nearest published texts to a query, by cosine similarity of term vectors.

Searching is split in two, as a search service needs at scale:

* ``build_index`` reads the corpus once: postings ``(term, id, tf)`` sorted
  by term, and per-text vector norms.  Written as Parquet, the postings of a
  term sit in few row groups.
* ``query_index`` tokenizes only the query (its terms are bounded by the
  query's length), reads just the postings of those terms (an ``IN`` filter
  pushed into the Parquet scan), weighs them by inverse document frequency,
  and keeps the top ``k`` with a per-partition top-k merge
  (``orderBy(...).limit(k)``), never a full sort or a collect.

A text's vector holds the counts of its words; the query's words
are weighted by inverse document frequency over the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def tokens(text_col) -> Column:
    """Lower-cased runs of letters and digits; anything else parts words, line breaks included."""
    words = F.split(F.lower(F.coalesce(text_col, F.lit(""))), TOKEN_SPLIT)
    return F.filter(words, lambda w: w != "")


def build_index(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(postings, norms)`` of ``docs(id, collection, content)``:
    postings ``term, id, tf`` sorted by term; norms ``id, collection, norm``."""
    counts = (docs.select("id", F.explode(tokens("content")).alias("term"))
              .groupBy("term", "id").agg(F.count(F.lit(1)).alias("tf")))
    # Ranges of terms, so that a query opens only the files of its own terms; the
    # id splits a term that most texts hold.
    postings = counts.repartitionByRange("term", "id").sortWithinPartitions("term", "id").select("term", "id", "tf")
    norms = (counts.groupBy("id").agg(F.sqrt(F.sum(F.col("tf") * F.col("tf"))).alias("norm"))
             .join(docs.select("id", "collection"), "id"))
    return postings, norms


def query_terms(spark: SparkSession, query: str) -> list[str]:
    """Distinct terms of one query text, tokenized exactly like the corpus."""
    q = spark.createDataFrame([(query,)], "content string")
    return sorted({r.term for r in q.select(F.explode(tokens("content")).alias("term")).collect()})


def query_index(spark: SparkSession, postings: DataFrame, norms: DataFrame, query: str, k: int = 10) -> DataFrame:
    """``rank, id, collection, score`` of the ``k`` indexed texts most similar to ``query``."""
    q_terms = (spark.createDataFrame([(query,)], "content string")
               .select(F.explode(tokens("content")).alias("term"))
               .groupBy("term").agg(F.count(F.lit(1)).alias("qtf")))
    terms = query_terms(spark, query)
    n_docs = norms.count()
    # Only the query's own terms are read: the filter reaches the Parquet scan.
    hits = postings.filter(F.col("term").isin(terms))
    df = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weights = q_terms.join(df, "term").select(
        "term", (F.col("qtf") * F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))).alias("w"))
    # The query vector's norm: a window over the query's own terms only.
    q_norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy()))
    weights = weights.withColumn("wn", F.col("w") / F.when(q_norm > 0, q_norm).otherwise(F.lit(1.0)))
    # The weights table is as large as the query text, so broadcasting it is bounded.
    scored = (hits.join(F.broadcast(weights), "term")
              .groupBy("id").agg(F.sum(F.col("tf") * F.col("wn")).alias("dot"))
              .join(norms, "id")
              .select("id", "collection", (F.col("dot") / F.col("norm")).alias("score")))
    best = scored.orderBy(F.col("score").desc(), F.col("id")).limit(k)
    # At most k rows remain, so one ordered window over them is cheap.
    return best.select(F.row_number().over(Window.orderBy(F.col("score").desc(), "id")).alias("rank"),
                       "id", "collection", "score")


def top_k(spark: SparkSession, docs: DataFrame, query: str, k: int = 10) -> DataFrame:
    """Index ``docs`` in memory and query it once (small corpora and tests)."""
    postings, norms = build_index(docs)
    return query_index(spark, postings, norms, query, k)
