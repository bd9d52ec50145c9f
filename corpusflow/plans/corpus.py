"""Corpus jobs: merge, delete, export, the index view and its records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.jsontext import is_json_object
from corpusflow.functions.revisions import order_key
from corpusflow.operators import catalog, changes, corpus, dashboards, extract, fetch, keys, surveys
from corpusflow.operators.index import FileDropTransport, publish_records
from corpusflow.plans import duck as _d
from corpusflow.session import new_run_dir
from corpusflow.sinks import files as sinks
from corpusflow.sinks import versioned
from corpusflow.sources import files as sources
from corpusflow.sources.tables import all_snapshots, ledger, read_table, snapshot

CORPUS_SCHEMA = "id string, collection string, content string"


def upsert_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh survey texts merged into the corpus by id, written as a new version."""
    fresh = (surveys.survey_texts(keys.resolve_remote(snapshot(spark, tables_dir, "survey"), "survey"))
             .withColumn("collection", F.lit("survey")))
    merged = corpus.upsert_corpus(read_table(spark, tables_dir, "corpus_texts"), fresh)
    root = os.path.join(new_run_dir(spark, "corpus"), "corpus")
    versioned.commit(merged, root)
    return versioned.read_current(spark, root)


def deleted_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``collection, id`` of every delete in the three change sets."""
    parts = []
    for collection, remote in all_snapshots(spark, tables_dir).items():
        change = changes.change_set(remote, ledger(spark, tables_dir, collection), collection)
        parts.append(change.filter(F.col("action") == "delete")
                     .select(F.lit(collection).alias("collection"), "id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def remove_deleted_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without deleted items, as a new version, with the list of
    per-item files to retire."""
    deleted = deleted_items(spark, tables_dir)
    kept = corpus.apply_deletes(read_table(spark, tables_dir, "corpus_texts"), deleted)
    run = new_run_dir(spark, "corpus")
    deleted.write.parquet(os.path.join(run, "retired_items"))
    root = os.path.join(run, "corpus")
    versioned.commit(kept, root)
    return versioned.read_current(spark, root)


def _survey_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved = keys.resolve_remote(snapshot(spark, tables_dir, "survey"), "survey")
    names = F.from_json(F.get_json_object("doc", "$.design.name"), "map<string,variant>")
    with_lang = resolved.withColumn("langue", surveys.language_of())
    value = F.element_at(names, F.col("langue"))
    nom = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return with_lang.select("id", "rev", "langue", F.when(is_json_object("doc"), nom).alias("nom"))


def attach_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey metadata beside its published text."""
    return corpus.attach_content(_survey_meta(spark, tables_dir), read_table(spark, tables_dir, "corpus_texts"))


def build_index_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-field search-index record of every index view row."""
    return corpus.build_index_records(read_table(spark, tables_dir, "index_view"))


def parse_json_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index view list columns as string arrays."""
    return corpus.parse_index_lists(read_table(spark, tables_dir, "index_view"))


def export_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the corpus as ``<collection>/<id>.txt``; unsafe ids are reported."""
    texts = read_table(spark, tables_dir, "corpus_texts")
    safe, rejected = sinks.safe_rows(texts, "id", "collection")
    run = new_run_dir(spark, "corpus_files")
    rejected.select("collection", "id").write.parquet(os.path.join(run, "rejected_ids"))
    rows = safe.select("collection", "id", F.concat("id", F.lit(".txt")).alias("name"), "content")
    sinks.write_per_key(rows.withColumn("path", F.concat_ws("/", "collection", "name")),
                        os.path.join(run, "files"), "path", "content").write.parquet(os.path.join(run, "receipts"))
    return rows


def publish_survey_index(spark: SparkSession, tables_dir: str, transport=None) -> DataFrame:
    """Post one record per survey with content to the index and keep receipts.

    ``transport`` posts to the index service (see ``index.publish_records``).
    Without one the records are dropped as files in an outbox folder, one per
    id, which an index loader picks up."""
    view = read_table(spark, tables_dir, "index_view").filter(F.col("content").isNotNull() & (F.col("content") != ""))
    latest = (view.groupBy("id").agg(F.max_by(F.struct(*[c for c in view.columns if c != "id"]),
                                              order_key(F.col("rev"))).alias("r"))
              .select("id", "r.*"))
    records = corpus.build_index_records(latest).select("id", "payload")
    run = new_run_dir(spark, "index")
    receipts = publish_records(records, transport or FileDropTransport(os.path.join(run, "outbox")))
    receipts.write.parquet(os.path.join(run, "receipts"))
    return spark.read.parquet(os.path.join(run, "receipts"))


def export_catalog_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export ``{id, nom, extension}`` of every snapshot row as JSON array files."""
    rows = catalog.project_catalog(snapshot(spark, tables_dir, "document"))
    run = new_run_dir(spark, "catalog")
    sinks.export_json_arrays(rows, os.path.join(run, "catalog"))
    arrays = spark.read.text(os.path.join(run, "catalog"))
    return (arrays.select(F.explode(F.from_json("value", "array<struct<id string, nom string, extension string>>"))
                          .alias("r")).select("r.*"))


def full_rebuild_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus rebuilt from current snapshots and files, no ledger."""
    survey_rows = keys.resolve_remote(snapshot(spark, tables_dir, "survey"), "survey")
    active = survey_rows.filter(keys.survey_state("doc") == "active")
    survey_texts = surveys.survey_texts(active).withColumn("collection", F.lit("survey"))
    console_texts = dashboards.dashboard_texts(dashboards.walked(
        keys.resolve_remote(snapshot(spark, tables_dir, "console"), "console"))).withColumn("collection", F.lit("console"))
    files = sources.with_file_keys(read_table(spark, tables_dir, "document_files"))
    extracted = extract.extract_texts(files, keep_word_breaks=True).select("id", "modificationTime", "status", "text")
    docs = (fetch.latest_per_id(extracted, ["status", "text"]).filter(F.col("status") == "ok")
            .select("id", F.lit("document").alias("collection"), F.col("text").alias("content")))
    rebuilt = survey_texts.select("id", "collection", "content").unionByName(
        console_texts.select("id", "collection", "content")).unionByName(docs)
    run = new_run_dir(spark, "rebuild")
    root = os.path.join(run, "corpus")
    versioned.commit(rebuilt, root)
    current = versioned.read_current(spark, root)
    safe, _ = sinks.safe_rows(current)
    sinks.write_per_key(safe.withColumn("path", F.concat("collection", F.lit("/"), "id", F.lit(".txt"))),
                        os.path.join(run, "files"), "path", "content").write.parquet(os.path.join(run, "receipts"))
    return current


# --- DuckDB restatements of the results, used by the tests ----------------

PARSE_JSON_LIST_SQL = f"""
SELECT id, {_d.json_list('emplacement')} AS emplacement, {_d.json_list('accessright')} AS accessright FROM index_view
"""

EXPORT_CATALOG_JSON_SQL = f"""
SELECT id, {_d.field('doc', 'name')} AS nom, {_d.field('doc', 'extension')} AS extension FROM document_snapshot
"""

EXPORT_CORPUS_FILES_SQL = """
SELECT collection, id, id || '.txt' AS name, content FROM corpus_texts
WHERE id <> '' AND NOT contains(id, '/') AND NOT contains(id, chr(92)) AND NOT contains(id, '..')
"""

REMOVE_DELETED_TEXTS_SQL = "SELECT c.id, c.collection, c.content FROM corpus_texts c WHERE NOT EXISTS (" + \
    " UNION ALL ".join(f"SELECT 1 FROM {_d.change_set(k)} ch WHERE ch.action = 'delete' AND ch.id = c.id "
                       f"AND c.collection = '{k}'" for k in ("survey", "console", "document")) + ")"

_SURVEYS = _d.resolved("survey", ", arg_max(doc, COALESCE(rev_n, " + _d.NULL_REV_KEY + ")) AS doc")

ATTACH_CONTENT_SQL = f"""
SELECT s.id, s.rev, s.langue,
       CASE WHEN {_d.is_obj('s.doc')} THEN
         CASE WHEN json_type(json_extract(s.doc, '$.design.name'), '$."' || s.langue || '"') = 'VARCHAR'
              THEN json_extract_string(json_extract(s.doc, '$.design.name'), '$."' || s.langue || '"') END END AS nom,
       c.content
FROM (SELECT id, rev, doc, {_d.base_language('doc')} AS langue FROM {_SURVEYS}) s
JOIN corpus_texts c ON c.id = s.id AND c.collection = 'survey'
"""

UPSERT_CORPUS_SQL = f"""
WITH RECURSIVE {_d.survey_walk()}, {_d.survey_text_ctes()}
SELECT c.id, c.collection, c.content FROM corpus_texts c WHERE c.id NOT IN (SELECT id FROM survey_texts)
UNION ALL
SELECT id, 'survey' AS collection, content FROM survey_texts
"""

BUILD_INDEX_RECORDS_SQL = f"""
SELECT id, rev, nom, langue, emplacement, accessright, content,
       json_object('id', id, 'rev', rev, 'nom', nom, 'langue', langue, 'emplacement', emplacement,
                   'accessright', accessright, 'content', content)::VARCHAR AS payload
FROM (SELECT id, rev, nom, langue, {_d.json_list('emplacement')} AS emplacement,
             {_d.json_list('accessright')} AS accessright, content FROM index_view)
"""
