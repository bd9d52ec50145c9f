"""Corpus jobs over a folder of tables, each one operator with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import (collocations, decontamination, html_text, minhash, mixing, quality, sharding, simhash, token_counts,
                            toxicity, url_filter, vector_search)
from corpusflow.llm.url_filter import Rule
from corpusflow.sources.tables import read_table

#: Hosts and paths to take or leave; subdomains and longer paths included.
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Wanted share of each language in the training tokens.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
SHARDS = 24
SHINGLE_WORDS, MAX_BITS = 3, 3


def held_out(folds: int, fold: int):
    """Rows kept from fitting, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and by which rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).drop("url")


def language_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that languages reach their shares."""
    documents = read_table(spark, tables_dir, "documents")
    return mixing.mixing_rates(documents, documents, LANGUAGE_SHARES, "lang")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    places = sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return places.select("doc_id", *sharding.ADDED)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    out = held_out(3, 1)
    scored = quality.score_quality(documents.select("doc_id", "text"), labels, ~out)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    out = held_out(5, 0)
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), labels, ~out)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(documents).drop("text")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contained_items(documents, benchmark).drop(decontamination.TEXT_KEY)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share 85 % of their five-word shingles, and the one to keep of each."""
    return minhash.near_copy_classes(read_table(spark, tables_dir, "documents"))


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most closely bound phrases of every language."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))
