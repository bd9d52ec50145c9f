"""Jobs paired with the DuckDB SQL that restates their result.

Only jobs whose result SQL can state exactly are listed; the rest are tested
against brute-force Python, round trips or laws.  Where a job keeps an
arbitrary one of several rows with the same highest revision, the SQL does
too; ``revision_conflicts`` reports whether such ties differ in the tables.
"""

from __future__ import annotations

from corpusflow.plans import changes, corpus, documents, dumps, reports, streams, texts

# name -> (job of (spark, tables_dir), DuckDB SQL over the tables as views)
ORACLES = {
    "detect_creates": (changes.detect_creates, changes.DETECT_CREATES_SQL),
    "detect_updates": (changes.detect_updates, changes.DETECT_UPDATES_SQL),
    "detect_deletes": (changes.detect_deletes, changes.DETECT_DELETES_SQL),
    "changed_ids": (changes.changed_ids, changes.CHANGED_IDS_SQL),
    "filter_active": (changes.filter_active, changes.FILTER_ACTIVE_SQL),
    "detect_active_changes": (changes.detect_active_changes, changes.DETECT_ACTIVE_CHANGES_SQL),
    "detect_soft_deletes": (changes.detect_soft_deletes, changes.DETECT_SOFT_DELETES_SQL),
    "normalize_keys": (changes.normalize_keys, changes.NORMALIZE_KEYS_SQL),
    "ledger_snapshot": (changes.ledger_snapshot, changes.LEDGER_SNAPSHOT_SQL),
    "revision_number": (changes.revision_number, changes.REVISION_NUMBER_SQL),
    "survey_changes": (changes.survey_changes, changes.SURVEY_CHANGES_SQL),
    "dashboard_changes": (changes.dashboard_changes, changes.DASHBOARD_CHANGES_SQL),
    "document_changes": (changes.document_changes, changes.DOCUMENT_CHANGES_SQL),
    "stale_revision_report": (changes.stale_revision_report, changes.STALE_REVISION_REPORT_SQL),
    "reject_invalid_payloads": (changes.reject_invalid_payloads, changes.REJECT_INVALID_PAYLOADS_SQL),
    "commit_ledgers": (changes.commit_ledgers, changes.COMMIT_LEDGERS_SQL),
    "select_changed_payloads": (changes.select_changed_payloads, changes.SELECT_CHANGED_PAYLOADS_SQL),
    "build_download_manifest": (changes.build_download_manifest, changes.BUILD_DOWNLOAD_MANIFEST_SQL),
    "index_delete_feed": (changes.index_delete_feed, changes.INDEX_DELETE_FEED_SQL),
    "resolve_snapshot_duplicates": (changes.resolve_snapshot_duplicates, changes.RESOLVE_SNAPSHOT_DUPLICATES_SQL),
    "base_language": (texts.base_language, texts.BASE_LANGUAGE_SQL),
    "dashboard_tabs": (texts.dashboard_tabs, texts.DASHBOARD_TABS_SQL),
    "flatten_blocks": (texts.flatten_blocks, texts.FLATTEN_BLOCKS_SQL),
    "rich_text_items": (texts.rich_text_items, texts.RICH_TEXT_ITEMS_SQL),
    "widget_texts": (texts.widget_texts, texts.WIDGET_TEXTS_SQL),
    "widget_legends": (texts.widget_legends, texts.WIDGET_LEGENDS_SQL),
    "widget_visual_types": (texts.widget_visual_types, texts.WIDGET_VISUAL_TYPES_SQL),
    "summarize_legends": (texts.summarize_legends, texts.SUMMARIZE_LEGENDS_SQL),
    "summarize_visual_types": (texts.summarize_visual_types, texts.SUMMARIZE_VISUAL_TYPES_SQL),
    "dashboard_texts": (texts.dashboard_texts, texts.DASHBOARD_TEXTS_SQL),
    "dashboard_fragments": (texts.dashboard_fragments, texts.DASHBOARD_FRAGMENTS_SQL),
    "survey_fragments": (texts.survey_fragments, texts.SURVEY_FRAGMENTS_SQL),
    "survey_texts": (texts.survey_texts, texts.SURVEY_TEXTS_SQL),
    "survey_changes_with_text": (texts.survey_changes_with_text, texts.SURVEY_CHANGES_WITH_TEXT_SQL),
    "punctuate": (texts.punctuate, texts.PUNCTUATE_SQL),
    "normalize_text": (texts.normalize_text, texts.NORMALIZE_TEXT_SQL),
    "gate_text": (texts.gate_text, texts.GATE_TEXT_SQL),
    "parse_fragment_lines": (texts.parse_fragment_lines, texts.PARSE_FRAGMENT_LINES_SQL),
    "reduce_fragment_dumps": (texts.reduce_fragment_dumps, texts.REDUCE_FRAGMENT_DUMPS_SQL),
    "assemble_fragment_texts": (texts.assemble_fragment_texts, texts.ASSEMBLE_FRAGMENT_TEXTS_SQL),
    "split_file_name": (documents.split_file_name, documents.SPLIT_FILE_NAME_SQL),
    "scan_binary_files": (documents.scan_binary_files, documents.SCAN_BINARY_FILES_SQL),
    "project_catalog": (documents.project_catalog, documents.PROJECT_CATALOG_SQL),
    "filter_downloadable": (documents.filter_downloadable, documents.FILTER_DOWNLOADABLE_SQL),
    "fetch_documents": (documents.fetch_documents, documents.FETCH_DOCUMENTS_SQL),
    "count_fetch_outcomes": (documents.count_fetch_outcomes, documents.COUNT_FETCH_OUTCOMES_SQL),
    "download_documents": (documents.download_documents, documents.DOWNLOAD_DOCUMENTS_SQL),
    "parse_json_list": (corpus.parse_json_list, corpus.PARSE_JSON_LIST_SQL),
    "build_index_records": (corpus.build_index_records, corpus.BUILD_INDEX_RECORDS_SQL),
    "export_catalog_json": (corpus.export_catalog_json, corpus.EXPORT_CATALOG_JSON_SQL),
    "export_corpus_files": (corpus.export_corpus_files, corpus.EXPORT_CORPUS_FILES_SQL),
    "remove_deleted_texts": (corpus.remove_deleted_texts, corpus.REMOVE_DELETED_TEXTS_SQL),
    "attach_content": (corpus.attach_content, corpus.ATTACH_CONTENT_SQL),
    "upsert_corpus": (corpus.upsert_corpus, corpus.UPSERT_CORPUS_SQL),
    "scan_concatenated_json": (dumps.scan_concatenated_json, dumps.SCAN_CONCATENATED_JSON_SQL),
    "orphan_texts": (reports.orphan_texts, reports.ORPHAN_TEXTS_SQL),
    "corpus_health_report": (reports.corpus_health_report, reports.CORPUS_HEALTH_REPORT_SQL),
    "fetch_latency_report": (reports.fetch_latency_report, reports.FETCH_LATENCY_REPORT_SQL),
    "revision_conflicts": (reports.revision_conflicts, reports.REVISION_CONFLICTS_SQL),
    "reconcile_downloads": (documents.reconcile_downloads, documents.RECONCILE_DOWNLOADS_SQL),
    "source_access_list": (reports.source_access_list, reports.SOURCE_ACCESS_LIST_SQL),
    "usage_sessions_stream": (streams.usage_sessions_stream, streams.USAGE_SESSIONS_SQL),
    "usage_report": (reports.usage_report, reports.USAGE_REPORT_SQL),
    "text_change_report": (reports.text_change_report, reports.TEXT_CHANGE_REPORT_SQL),
}

ORACLE_SQL = {name: sql for name, (_, sql) in ORACLES.items()}
