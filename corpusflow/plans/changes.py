"""Change detection jobs: what changed remotely since the last sync."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.revisions import revision_number as parse_revision
from corpusflow.operators import catalog, changes, keys
from corpusflow.plans import duck as _d
from corpusflow.session import new_run_dir
from corpusflow.sinks import files as sinks
from corpusflow.sinks import versioned
from corpusflow.sources.files import scan_jsonl
from corpusflow.sources.tables import all_snapshots, ledger, read_table, snapshot

CHANGE_SCHEMA = "id string, action string, rev int"


def detect_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document snapshot rows whose id is not in the ledger."""
    return changes.detect_creates(snapshot(spark, tables_dir, "document"), ledger(spark, tables_dir, "document"))


def detect_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document snapshot rows with a strictly newer revision than the ledger."""
    return changes.detect_updates(snapshot(spark, tables_dir, "document"), ledger(spark, tables_dir, "document"))


def detect_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger documents that are gone from the snapshot."""
    return changes.detect_deletes(snapshot(spark, tables_dir, "document"), ledger(spark, tables_dir, "document"))


def changed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids of created or updated documents: the payloads to fetch."""
    remote, led = snapshot(spark, tables_dir, "document"), ledger(spark, tables_dir, "document")
    return changes.changed_ids(changes.detect_creates(remote, led), changes.detect_updates(remote, led))


def detect_active_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates and updates among active surveys."""
    return changes.detect_active_changes(snapshot(spark, tables_dir, "survey"), ledger(spark, tables_dir, "survey"))


def detect_soft_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger surveys that are gone or marked deleted remotely."""
    return changes.detect_soft_deletes(snapshot(spark, tables_dir, "survey"), ledger(spark, tables_dir, "survey"))


def filter_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey snapshot rows in state 'active', with the parsed state."""
    return changes.filter_active(snapshot(spark, tables_dir, "survey"))


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard ids and revisions resolved from candidate columns."""
    return keys.normalize_keys(snapshot(spark, tables_dir, "console"))


def ledger_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every survey snapshot row in ledger shape ``(id, rev)``."""
    return keys.ledger_snapshot(snapshot(spark, tables_dir, "survey"))


def revision_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document revision tokens under the three parsing styles."""
    remote = snapshot(spark, tables_dir, "document")
    return remote.select("id", "rev", *[parse_revision("rev", s).alias(s) for s in ("dash", "digits", "cast")])


def _changes_written(spark: SparkSession, tables_dir: str, collection: str) -> DataFrame:
    result = changes.change_set(snapshot(spark, tables_dir, collection), ledger(spark, tables_dir, collection),
                                collection)
    run = new_run_dir(spark, f"{collection}_changes")
    result.write.parquet(os.path.join(run, "changes"))
    written = spark.read.parquet(os.path.join(run, "changes"))
    sinks.write_change_sets(written, os.path.join(run, "change_sets"))
    return written


def survey_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-aware survey change set; id sets are written per action."""
    return _changes_written(spark, tables_dir, "survey")


def dashboard_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision-based dashboard change set; id sets are written per action."""
    return _changes_written(spark, tables_dir, "console")


def document_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision-based document change set; id sets are written per action."""
    return _changes_written(spark, tables_dir, "document")


def stale_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose remote revision is behind the ledger, per collection."""
    parts = []
    for collection, remote in all_snapshots(spark, tables_dir).items():
        stale = changes.stale_revisions(keys.resolve_remote(remote, collection, carry=[]),
                                        ledger(spark, tables_dir, collection))
        parts.append(stale.select(F.lit(collection).alias("collection"), "id", "remote_rev", "ledger_rev"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def resolve_snapshot_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per collection and trimmed id with its highest revision."""
    return keys.resolve_snapshot_duplicates(all_snapshots(spark, tables_dir))


def reject_invalid_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows that cannot be used, saved to a quarantine table."""
    rejected = keys.reject_invalid_payloads(all_snapshots(spark, tables_dir))
    run = new_run_dir(spark, "quarantine")
    rejected.write.parquet(os.path.join(run, "rejected_payloads"))
    return spark.read.parquet(os.path.join(run, "rejected_payloads"))


def commit_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ledgers of all collections from the snapshots, committed as a new version."""
    rows = keys.commit_rows(all_snapshots(spark, tables_dir))
    root = os.path.join(new_run_dir(spark, "ledgers"), "ledger")
    versioned.commit(rows, root)
    return versioned.read_current(spark, root)


def select_changed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payloads of created or updated surveys and dashboards, written verbatim."""
    parts = []
    for collection in ("survey", "console"):
        changed = (changes.change_set(snapshot(spark, tables_dir, collection), ledger(spark, tables_dir, collection),
                                      collection, carry=("doc",))
                   .filter(F.col("action").isin("create", "update")))
        parts.append(changed.select(F.lit(collection).alias("collection"), "id", "doc"))
    payloads = parts[0].unionByName(parts[1])
    run = new_run_dir(spark, "payloads")
    payloads.write.parquet(os.path.join(run, "payloads"))
    written = spark.read.parquet(os.path.join(run, "payloads"))
    for collection in ("survey", "console"):
        sinks.write_raw_documents(written.filter(F.col("collection") == collection),
                                  os.path.join(run, f"{collection}_payloads"))
    return written


def build_download_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created or updated documents with display name and extension, written as JSON lines."""
    change = changes.change_set(snapshot(spark, tables_dir, "document"), ledger(spark, tables_dir, "document"),
                                "document", carry=("doc",))
    manifest = catalog.download_manifest(change)
    run = new_run_dir(spark, "manifest")
    sinks.write_jsonl(manifest, os.path.join(run, "manifest"))
    return scan_jsonl(spark, os.path.join(run, "manifest"), "id string, nom string, extension string")


def index_delete_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey ids the search index must drop: deletes that the index holds."""
    change = changes.change_set(snapshot(spark, tables_dir, "survey"), ledger(spark, tables_dir, "survey"), "survey")
    indexed = read_table(spark, tables_dir, "index_view").select("id")
    return change.filter(F.col("action") == "delete").join(indexed, "id", "left_semi").select("id")


# --- DuckDB restatements of the results, used by the tests ----------------

DETECT_CREATES_SQL = """
SELECT s.id FROM document_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM document_ledger l WHERE l.id = s.id)
"""

DETECT_UPDATES_SQL = f"""
SELECT s.id, s.rev, l.rev AS ledger_rev
FROM (SELECT id, {_d.rev_dash('rev')} AS rev FROM document_snapshot) s
JOIN document_ledger l ON l.id = s.id
WHERE s.rev > l.rev
"""

DETECT_DELETES_SQL = """
SELECT l.id, l.rev FROM document_ledger l
WHERE NOT EXISTS (SELECT 1 FROM document_snapshot s WHERE s.id = l.id)
"""

CHANGED_IDS_SQL = f"""
SELECT DISTINCT id FROM (
  {DETECT_CREATES_SQL}
  UNION ALL
  SELECT id FROM ({DETECT_UPDATES_SQL}))
"""

FILTER_ACTIVE_SQL = f"""
SELECT id, rev, doc, state FROM (SELECT *, {_d.field('doc', 'state')} AS state FROM survey_snapshot)
WHERE state = 'active'
"""

DETECT_ACTIVE_CHANGES_SQL = f"""
SELECT a.id, CASE WHEN l.id IS NULL THEN 'create' ELSE 'update' END AS action, a.rev
FROM (SELECT id, {_d.rev_cast('rev')} AS rev FROM ({FILTER_ACTIVE_SQL})) a
LEFT JOIN survey_ledger l ON l.id = a.id
WHERE l.id IS NULL OR a.rev > l.rev
"""

DETECT_SOFT_DELETES_SQL = f"""
SELECT l.id FROM survey_ledger l
WHERE NOT EXISTS (SELECT 1 FROM survey_snapshot s WHERE s.id = l.id)
   OR EXISTS (SELECT 1 FROM survey_snapshot s WHERE s.id = l.id AND {_d.field('s.doc', 'state')} = 'deleted')
"""

_OBJ = _d.is_obj("doc")

NORMALIZE_KEYS_SQL = f"""
SELECT id, rev_raw, {_d.rev_digits('rev_raw')} AS rev_num FROM (
  SELECT COALESCE(id, CASE WHEN {_OBJ} THEN json_extract_string(doc, '$.id') END) AS id,
         COALESCE(rev, CASE WHEN {_OBJ} THEN json_extract_string(doc, '$.rev') END, _rev,
                  CASE WHEN {_OBJ} THEN json_extract_string(doc, '$._rev') END) AS rev_raw
  FROM console_snapshot)
"""

LEDGER_SNAPSHOT_SQL = f"""
SELECT {_d.strip("COALESCE(id, CASE WHEN " + _OBJ + " THEN json_extract_string(doc, '$._id') END, "
                 "CASE WHEN " + _OBJ + " THEN json_extract_string(doc, '$.id') END)")} AS id,
       {_d.rev_cast("COALESCE(rev, CASE WHEN " + _OBJ + " THEN json_extract_string(doc, '$._rev') END, "
                    "CASE WHEN " + _OBJ + " THEN json_extract_string(doc, '$.rev') END)")} AS rev
FROM survey_snapshot
"""

REVISION_NUMBER_SQL = f"""
SELECT id, rev, {_d.rev_dash('rev')} AS dash, {_d.rev_digits('rev')} AS digits, {_d.rev_cast('rev')} AS "cast"
FROM document_snapshot
"""

SURVEY_CHANGES_SQL = f"SELECT * FROM {_d.change_set('survey')}"
DASHBOARD_CHANGES_SQL = f"SELECT * FROM {_d.change_set('console')}"
DOCUMENT_CHANGES_SQL = f"SELECT * FROM {_d.change_set('document')}"

STALE_REVISION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS collection, r.id, r.rev AS remote_rev, l.rev AS ledger_rev "
    f"FROM {_d.resolved(c)} r JOIN {_d.LEDGER_TABLES[c]} l ON l.id = r.id WHERE r.rev < l.rev"
    for c in ("survey", "console", "document"))

REJECT_INVALID_PAYLOADS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS collection, id, "
    f"CASE WHEN {_d.strip('COALESCE(id, ' + chr(39) + chr(39) + ')')} = '' THEN 'blank_id' "
    f"WHEN doc IS NULL THEN 'null_doc' WHEN NOT {_OBJ} THEN 'not_json_object' "
    f"WHEN {_d.remote_rev(c)} IS NULL THEN 'bad_revision' END AS reason "
    f"FROM {_d.SNAPSHOT_TABLES[c]}) WHERE reason IS NOT NULL"
    for c in ("survey", "console", "document"))

COMMIT_LEDGERS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS collection, id, max(rev) AS rev FROM "
    f"(SELECT {_d.strip('id')} AS id, {_d.remote_rev(c)} AS rev FROM {_d.SNAPSHOT_TABLES[c]}) "
    f"WHERE id <> '' GROUP BY id"
    for c in ("survey", "console", "document"))

SELECT_CHANGED_PAYLOADS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS collection, r.id, r.doc FROM {_d.resolved(c, ', arg_max(doc, COALESCE(rev_n, ' + _d.NULL_REV_KEY + ')) AS doc')} r "
    f"JOIN {_d.change_set(c)} ch ON ch.id = r.id WHERE ch.action IN ('create', 'update')"
    for c in ("survey", "console"))

BUILD_DOWNLOAD_MANIFEST_SQL = f"""
SELECT r.id, {_d.field('r.doc', 'name')} AS nom, {_d.field('r.doc', 'extension')} AS extension
FROM {_d.resolved('document', ', arg_max(doc, COALESCE(rev_n, ' + _d.NULL_REV_KEY + ')) AS doc')} r
JOIN {_d.change_set('document')} ch ON ch.id = r.id WHERE ch.action IN ('create', 'update')
"""

INDEX_DELETE_FEED_SQL = f"""
SELECT ch.id FROM {_d.change_set('survey')} ch
WHERE ch.action = 'delete' AND EXISTS (SELECT 1 FROM index_view v WHERE v.id = ch.id)
"""

RESOLVE_SNAPSHOT_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS collection, id, rev, n_rows, doc FROM "
    f"{_d.resolved(c, ', count(*) AS n_rows, arg_max(doc, COALESCE(rev_n, ' + _d.NULL_REV_KEY + ')) AS doc')} "
    f"WHERE id <> ''"
    for c in ("survey", "console", "document"))
