"""Document jobs: file keys, extraction, audit, downloads and the catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.jsontext import field_text
from corpusflow.functions.paths import split_file_name as split_name
from corpusflow.operators import catalog, changes, extract, fetch, keys
from corpusflow.plans import duck as _d
from corpusflow.session import new_run_dir
from corpusflow.sinks import files as sinks
from corpusflow.sources import files as sources
from corpusflow.sources.tables import ledger, read_table, snapshot


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.with_file_keys(read_table(spark, tables_dir, "document_files"))


def split_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item id and lower-case extension of every downloaded file."""
    files = read_table(spark, tables_dir, "document_files")
    item_id, ext = split_name("path")
    return files.select("path", item_id.alias("id"), ext.alias("ext"))


def scan_binary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded files up to the 25 MiB cap, inclusive."""
    return sources.scan_binary_files(read_table(spark, tables_dir, "document_files"))


def extract_word_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body paragraphs of every Word document."""
    return extract.extract_kind(_files(spark, tables_dir), ("docx",))


def extract_slide_decks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape text of the first 60 slides of every deck, with slide markers."""
    return extract.extract_kind(_files(spark, tables_dir), ("pptx",))


def extract_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and leading rows of every sheet of every workbook."""
    return extract.extract_kind(_files(spark, tables_dir), ("xlsx", "xlsm"))


def extract_csv_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and first 300 records of every CSV file."""
    return extract.extract_kind(_files(spark, tables_dir), ("csv",))


def extract_xml_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading text of every XML element, in document order."""
    return extract.extract_kind(_files(spark, tables_dir), ("xml",))


def extract_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized text of every file up to the size cap, routed by extension."""
    files = sources.scan_binary_files(_files(spark, tables_dir))
    return extract.extract_texts(files).select("path", "id", "ext", "text")


def _audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_texts(_files(spark, tables_dir))


def audit_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per file (ok, skip, empty or error), saved as a table."""
    audit = _audit(spark, tables_dir).select("path", "id", "ext", "status", "reason", "length")
    run = new_run_dir(spark, "audit")
    audit.write.parquet(os.path.join(run, "audit"))
    return spark.read.parquet(os.path.join(run, "audit")).drop("length")


def extraction_audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per extension and extraction outcome."""
    return extract.audit_summary(_audit(spark, tables_dir))


def extract_document_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract, audit and gate the latest file of every id; write ``<id>.txt``
    for ok texts and save the audit.

    Every file is decoded where it is read and only the small per-file results
    are shuffled to pick the latest file of each id: file bytes never cross
    the network."""
    audited = extract.extract_texts(_files(spark, tables_dir)).select(
        "id", "modificationTime", "ext", "status", "reason",
        F.when(F.col("status") == "ok", F.col("text")).alias("content"))
    result = fetch.latest_per_id(audited, ["ext", "status", "reason", "content"])
    run = new_run_dir(spark, "document_texts")
    result.write.parquet(os.path.join(run, "audit"))
    written = spark.read.parquet(os.path.join(run, "audit"))
    safe, rejected = sinks.safe_rows(written.filter(F.col("status") == "ok"))
    rejected.write.parquet(os.path.join(run, "rejected_ids"))
    sinks.write_per_key(safe.withColumn("name", F.concat("id", F.lit(".txt"))),
                        os.path.join(run, "texts"), "name", "content").write.parquet(os.path.join(run, "receipts"))
    return written


def project_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name and extension of every document snapshot row."""
    return catalog.project_catalog(snapshot(spark, tables_dir, "document"))


def filter_downloadable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with a downloadable extension, normalized."""
    return catalog.filter_downloadable(catalog.project_catalog(snapshot(spark, tables_dir, "document")))


def _fetch(ids_ext: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scripted download of ``id, extension`` rows with their content."""
    outcomes = fetch.fetch_outcomes(ids_ext.select("id"), read_table(spark, tables_dir, "fetch_responses"))
    # Bytes are read for files that were downloaded only.
    latest = fetch.latest_files(_files(spark, tables_dir), ["content"], only=outcomes.filter("status = 'ok'"))
    latest = latest.withColumnRenamed("content", "file_content")
    content = F.when(F.col("status") == "ok", F.coalesce("file_content", F.lit(b"").cast("binary")))
    return (ids_ext.join(outcomes, "id", "inner").join(latest, "id", "left")
            .select("id", "extension", "status", "attempts", "last_status", content.alias("content")))


def _downloadable_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    downloadable = filter_downloadable(spark, tables_dir)
    return downloadable.groupBy("id").agg(F.min("extension").alias("extension"))


def fetch_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download every downloadable document with bounded retries."""
    return _fetch(_downloadable_ids(spark, tables_dir), spark, tables_dir)


def count_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of successful and failed downloads (no file bytes are read)."""
    ids = _downloadable_ids(spark, tables_dir).select("id")
    return fetch.count_fetch_outcomes(fetch.fetch_outcomes(ids, read_table(spark, tables_dir, "fetch_responses")))


def download_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download changed documents, store ok files as ``<id>.<extension>`` and
    save the outcome counts."""
    change = changes.change_set(snapshot(spark, tables_dir, "document"), ledger(spark, tables_dir, "document"),
                                "document", carry=("doc",))
    manifest = catalog.filter_downloadable(catalog.download_manifest(change))
    fetched = _fetch(manifest, spark, tables_dir)
    run = new_run_dir(spark, "downloads")
    fetched.write.parquet(os.path.join(run, "fetched"))
    written = spark.read.parquet(os.path.join(run, "fetched"))
    ok = written.filter(F.col("status") == "ok")
    _, rejected = sinks.safe_rows(ok, "id", "extension")
    rejected.select("id", "extension").write.parquet(os.path.join(run, "rejected_files"))
    sinks.write_binary_per_key(ok, os.path.join(run, "files")).write.parquet(os.path.join(run, "receipts"))
    fetch.count_fetch_outcomes(written).write.parquet(os.path.join(run, "counts"))
    return written.select("id", "extension", "status", "attempts", "last_status",
                          F.when(F.col("status") == "ok", F.length("content").cast("long")).alias("length"))


def _utc_time(text):
    """ISO-8601 text as a timestamp, in UTC unless it names a zone; NULL if unreadable.

    Takes the extended and the basic form, and times without seconds or minutes."""
    shape = (r"^\s*(\d{4})-?(\d\d)-?(\d\d)(?:[Tt ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
             r"\s*(?:([Zz])|([+-]\d\d)(?::?(\d\d))?)?)?\s*$")

    def part(i, otherwise):
        found = F.regexp_extract(text, shape, i)
        return F.when(found == "", otherwise).otherwise(found)

    return F.concat(part(1, None), F.lit("-"), part(2, None), F.lit("-"), part(3, None), F.lit("T"), part(4, "00"), F.lit(":"), part(5, "00"),
                    F.lit(":"), part(6, "00"), F.lit("."), F.substring(part(7, "0"), 1, 6), part(9, "+00"), F.lit(":"), part(10, "00")).try_cast("timestamp")


def reconcile_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, status, files``: stored downloads against the document catalog.

    'orphan' files belong to no document, 'missing' documents could be
    downloaded but have no file, 'stale' files are older than their document,
    the rest is 'current'.  Writes the ids to fetch again and the paths to
    retire; no file is read or removed."""
    files = sources.with_file_keys(read_table(spark, tables_dir, "document_files").select("path", "modificationTime"))
    stored = files.groupBy("id").agg(F.countDistinct("path").alias("files"), F.max("modificationTime").alias("stored_at"))
    best = keys.resolve_remote(snapshot(spark, tables_dir, "document"), "document", carry=[], derived={
        "extension": field_text("doc", "extension"), "modified_on": _utc_time(field_text("doc", "_modified_on"))})
    wanted = catalog.filter_downloadable(best).select("id", F.lit(True).alias("downloadable"))
    documents = best.select("id", "modified_on", F.lit(True).alias("known")).join(wanted, "id", "left")
    status = (F.when(F.col("known").isNull(), "orphan")
              .when(F.col("files").isNull(), F.when(F.col("downloadable"), "missing"))
              .when(F.col("stored_at") < F.col("modified_on"), "stale").otherwise("current"))
    run = new_run_dir(spark, "reconcile")
    (documents.join(stored, "id", "full_outer").withColumn("status", status).filter(F.col("status").isNotNull())
     .select("id", "status", F.coalesce("files", F.lit(0)).cast("long").alias("files"), "downloadable")
     .write.parquet(os.path.join(run, "status")))
    result = spark.read.parquet(os.path.join(run, "status"))
    sinks.write_jsonl(result.filter("downloadable AND status IN ('missing', 'stale')").select("id"),
                      os.path.join(run, "fetch_again"))
    (files.join(result.filter("status = 'orphan'"), "id", "left_semi").select("path").distinct()
     .write.parquet(os.path.join(run, "retired_files")))
    return result.drop("downloadable")


# --- DuckDB restatements of the results, used by the tests ----------------

_NAME = "regexp_extract(path, '([^/]*)$', 1)"

SPLIT_FILE_NAME_SQL = f"""
SELECT path, split_part({_NAME}, '.', 1) AS id,
       CASE WHEN contains({_NAME}, '.') THEN lower(regexp_extract({_NAME}, '\\.([^.]*)$', 1)) ELSE '' END AS ext
FROM document_files
"""

SCAN_BINARY_FILES_SQL = """
SELECT path, modificationTime, length, content FROM document_files WHERE length <= 26214400
"""

PROJECT_CATALOG_SQL = f"""
SELECT id, {_d.field('doc', 'name')} AS nom, {_d.field('doc', 'extension')} AS extension FROM document_snapshot
"""

FILTER_DOWNLOADABLE_SQL = f"""
SELECT id, extension FROM (SELECT id, lower({_d.strip('extension')}) AS extension FROM ({PROJECT_CATALOG_SQL}))
WHERE id IS NOT NULL AND extension IS NOT NULL AND extension <> ''
  AND extension NOT IN ('zip', 'qgz', 'gsheet', 'gslides', 'xls', 'xlsx', 'xlsm', 'jpg', 'jpeg', 'png', 'rar')
"""

def _fetch_sql(ids_sql: str) -> str:
    """Scripted download outcome of every ``id, extension`` row of ``ids_sql``."""
    return f"""
WITH ids AS ({ids_sql}),
answers AS (SELECT DISTINCT file_id, attempt, status FROM fetch_responses),
tried AS (
  SELECT ids.id, a.attempt, r.status,
         NOT (r.status IS NULL OR r.status IN (408, 429) OR r.status BETWEEN 500 AND 599) AS stops
  FROM ids CROSS JOIN range(6) a(attempt)
  LEFT JOIN answers r ON r.file_id = ids.id AND r.attempt = a.attempt),
outcome AS (
  SELECT id, min(attempt) FILTER (WHERE stops) AS stop_at,
         arg_min(status, attempt) FILTER (WHERE stops) AS stop_status,
         max(status) FILTER (WHERE attempt = 5) AS final_status
  FROM tried GROUP BY id),
files AS (
  SELECT split_part({_NAME}, '.', 1) AS id, arg_max(content, modificationTime) AS content
  FROM document_files GROUP BY 1)
SELECT ids.id, ids.extension,
       CASE WHEN o.stop_at IS NOT NULL AND o.stop_status = 200 THEN 'ok' ELSE 'failed' END AS status,
       CAST(COALESCE(o.stop_at + 1, 6) AS INTEGER) AS attempts,
       CASE WHEN o.stop_at IS NOT NULL THEN o.stop_status ELSE o.final_status END AS last_status,
       CASE WHEN o.stop_at IS NOT NULL AND o.stop_status = 200 THEN COALESCE(f.content, ''::BLOB) END AS content
FROM ids JOIN outcome o ON o.id = ids.id LEFT JOIN files f ON f.id = ids.id
"""


FETCH_DOCUMENTS_SQL = _fetch_sql(f"SELECT id, min(extension) AS extension FROM ({FILTER_DOWNLOADABLE_SQL}) GROUP BY id")

COUNT_FETCH_OUTCOMES_SQL = f"SELECT status, count(*) AS n FROM ({FETCH_DOCUMENTS_SQL}) GROUP BY status"

_MANIFEST = f"""
SELECT id, extension FROM (
  SELECT r.id, lower({_d.strip(_d.field('r.doc', 'extension'))}) AS extension
  FROM {_d.resolved('document', ', arg_max(doc, COALESCE(rev_n, ' + _d.NULL_REV_KEY + ')) AS doc')} r
  JOIN {_d.change_set('document')} ch ON ch.id = r.id WHERE ch.action IN ('create', 'update'))
WHERE extension IS NOT NULL AND extension <> ''
  AND extension NOT IN ('zip', 'qgz', 'gsheet', 'gslides', 'xls', 'xlsx', 'xlsm', 'jpg', 'jpeg', 'png', 'rar')
"""

DOWNLOAD_DOCUMENTS_SQL = f"""
SELECT id, extension, status, attempts, last_status,
       CASE WHEN status = 'ok' THEN CAST(octet_length(content) AS BIGINT) END AS length
FROM ({_fetch_sql(_MANIFEST)})
"""

RECONCILE_DOWNLOADS_SQL = f"""
WITH docs AS (SELECT id, {_d.field('doc', 'extension')} AS ext, TRY_CAST({_d.field('doc', '_modified_on')} AS TIMESTAMPTZ) AS modified
              FROM {_d.resolved('document', f", arg_max(doc, COALESCE(rev_n, {_d.NULL_REV_KEY})) AS doc")}),
stored AS (SELECT split_part(regexp_extract(path, '([^/]*)$', 1), '.', 1) AS id, count(DISTINCT path) AS files,
                  max(modificationTime) AS at FROM document_files GROUP BY 1)
SELECT * FROM (
  SELECT COALESCE(d.id, s.id) AS id,
         CASE WHEN d.id IS NULL THEN 'orphan'
              WHEN s.id IS NULL THEN CASE WHEN lower({_d.strip('ext')}) NOT IN ({", ".join(f"'{e}'" for e in ("", *catalog.SKIPPED_EXTENSIONS))})
                                          THEN 'missing' END
              WHEN s.at < modified THEN 'stale' ELSE 'current' END AS status,
         COALESCE(files, 0) AS files
  FROM docs d FULL OUTER JOIN stored s ON d.id = s.id) WHERE status IS NOT NULL
"""
