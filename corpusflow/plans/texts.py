"""Text jobs: survey and dashboard texts, fragment dumps, cleaning."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as textfn
from corpusflow.operators import changes, dashboards, fragments, keys, surveys, translations
from corpusflow.plans import duck as _d
from corpusflow.session import new_run_dir
from corpusflow.sinks import files as sinks
from corpusflow.sources.tables import ledger, read_table, snapshot


def resolved_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey snapshot with one row per trimmed id, highest revision first."""
    return keys.resolve_remote(snapshot(spark, tables_dir, "survey"), "survey")


def resolved_dashboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard snapshot with one row per trimmed id, highest revision first."""
    return keys.resolve_remote(snapshot(spark, tables_dir, "console"), "console")


def survey_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed text of every survey, in base language and source order."""
    return surveys.survey_texts(resolved_surveys(spark, tables_dir))


def translate_survey_texts(spark: SparkSession, tables_dir: str, languages: tuple[str, ...] = ("fr", "en", "mg")) -> DataFrame:
    """Indexed text of every survey in each language, translations of other
    surveys reused.  What translators still have to do is written beside it, as
    the table ``to_translate``: each text once, with the surveys that need it."""
    run = new_run_dir(spark, "translations")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(run, name))
        return spark.read.parquet(os.path.join(run, name))

    fragments = written(translations.translated_fragments(resolved_surveys(spark, tables_dir), languages), "fragments")
    filled = written(translations.fill_from_shared(fragments), "filled")
    translations.left_to_translate(filled).write.parquet(os.path.join(run, "to_translate"))
    return translations.assemble_translations(fragments, filled)


def survey_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered base-language strings of every survey."""
    return surveys.survey_fragments(resolved_surveys(spark, tables_dir))


def flatten_json_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered node table of every survey with pruned subtrees left out."""
    return surveys.flatten_json_tree(resolved_surveys(spark, tables_dir))


def base_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base language of every survey snapshot row."""
    return surveys.base_language(snapshot(spark, tables_dir, "survey"))


def survey_changes_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surveys created or updated since the last sync, with the text to index now."""
    change = (changes.change_set(snapshot(spark, tables_dir, "survey"), ledger(spark, tables_dir, "survey"),
                                 "survey", carry=("doc",))
              .filter(F.col("action").isin("create", "update")))
    return surveys.walked(change).select("id", "action", "rev", surveys.text_column().alias("content"))


def _dashboard_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.walked(resolved_dashboards(spark, tables_dir))


def dashboard_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed text of every dashboard with legend and visual-type summaries."""
    return dashboards.dashboard_texts(_dashboard_walks(spark, tables_dir))


def dashboard_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered fragments of every dashboard, before punctuation and assembly."""
    return dashboards.dashboard_fragments(_dashboard_walks(spark, tables_dir))


def dashboard_tabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard-type tabs of every dashboard."""
    return dashboards.dashboard_tabs(resolved_dashboards(spark, tables_dir))


def flatten_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every widget block of every dashboard tab, at any depth."""
    return dashboards.flatten_blocks(_dashboard_walks(spark, tables_dir))


def rich_text_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings of every Text widget's rich-text tree."""
    return dashboards.rich_text_items(_dashboard_walks(spark, tables_dir))


def widget_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts each widget contributes, children first within a tab."""
    return dashboards.widget_texts(_dashboard_walks(spark, tables_dir))


def widget_legends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Axis labels and layer names per dashboard, children first."""
    return dashboards.widget_legends(_dashboard_walks(spark, tables_dir))


def widget_visual_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart kind of every widget, parent first."""
    return dashboards.widget_visual_types(_dashboard_walks(spark, tables_dir))


def summarize_legends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One legends summary line per dashboard."""
    return dashboards.summarize_legends(_dashboard_walks(spark, tables_dir))


def summarize_visual_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One visual-types summary line per dashboard."""
    return dashboards.summarize_visual_types(_dashboard_walks(spark, tables_dir))


def punctuate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuation of every fragment found in the fragment dumps."""
    return fragments.punctuate_fragments(read_table(spark, tables_dir, "fragment_lines"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text of every published corpus row."""
    corpus = read_table(spark, tables_dir, "corpus_texts")
    return corpus.select("id", textfn.normalize_text("content").alias("text"))


def gate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus texts capped, stripped and long enough to publish."""
    corpus = read_table(spark, tables_dir, "corpus_texts")
    return (corpus.select("id", textfn.gate_text("content").alias("content"))
            .filter(F.col("content").isNotNull()))


def parse_fragment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fragment line checked under its dialect; rejected lines are quarantined."""
    parsed = fragments.parse_fragment_lines(read_table(spark, tables_dir, "fragment_lines"))
    run = new_run_dir(spark, "fragment_lines")
    parsed.write.parquet(os.path.join(run, "parsed"))
    written = spark.read.parquet(os.path.join(run, "parsed"))
    lines = read_table(spark, tables_dir, "fragment_lines")
    rejected = lines.join(written.filter(~F.col("valid")).select("file", "line_no"), ["file", "line_no"], "left_semi")
    rejected.write.parquet(os.path.join(run, "quarantine"))
    return written


def reduce_fragment_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid mapper fragments ordered by item and index."""
    return fragments.reduce_fragment_dumps(read_table(spark, tables_dir, "fragment_lines"))


def assemble_fragment_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One punctuated text per item from reducer output, written as ``<id>.txt``."""
    texts = fragments.assemble_fragment_texts(read_table(spark, tables_dir, "fragment_lines"))
    run = new_run_dir(spark, "assembled")
    texts.write.parquet(os.path.join(run, "texts"))
    written = spark.read.parquet(os.path.join(run, "texts"))
    safe, _ = sinks.safe_rows(written)
    receipts = sinks.write_per_key(safe.withColumn("name", F.concat("id", F.lit(".txt"))),
                                   os.path.join(run, "files"), "name", "content")
    receipts.write.parquet(os.path.join(run, "receipts"))
    return written


# --- DuckDB restatements of the results, used by the tests ----------------

BASE_LANGUAGE_SQL = f"SELECT id, {_d.base_language('doc')} AS base FROM survey_snapshot"

PUNCTUATE_SQL = f"""
SELECT file, line_no, fragment, {_d.punctuate('fragment')} AS result FROM (
  SELECT file, line_no, regexp_extract(value, '(?s)^[^\\t]*\\t[^\\t]*\\t(.*)$', 1) AS fragment
  FROM fragment_lines WHERE regexp_matches(value, '^[^\\t]*\\t[^\\t]*\\t'))
"""

NORMALIZE_TEXT_SQL = f"SELECT id, {_d.normalize('content')} AS text FROM corpus_texts"

GATE_TEXT_SQL = f"""
SELECT id, content FROM (SELECT id, {_d.strip('substring(content, 1, 200000)')} AS content FROM corpus_texts)
WHERE length(content) >= 200
"""

PARSE_FRAGMENT_LINES_SQL = f"SELECT * FROM {_d.fragment_lines()}"

REDUCE_FRAGMENT_DUMPS_SQL = f"""
SELECT dialect, id, idx, text FROM {_d.fragment_lines("starts_with(file, 'survey_map/') OR starts_with(file, 'console_map/')")}
WHERE valid
"""

ASSEMBLE_FRAGMENT_TEXTS_SQL = f"""
SELECT id, replace(string_agg({_d.punctuate('text')}, ' ' ORDER BY file, line_no), chr(10), ' ') AS content
FROM {_d.fragment_lines("starts_with(file, 'survey_reduce/')")} WHERE valid GROUP BY id
"""

_DASHBOARDS = _d.resolved("console", ", arg_max(doc, COALESCE(rev_n, " + _d.NULL_REV_KEY + ")) AS doc")

DASHBOARD_TABS_SQL = f"""
WITH t AS (SELECT id, json_extract(doc, '$.design.tabs') AS tabs FROM {_DASHBOARDS} WHERE {_d.is_obj('doc')}),
e AS (SELECT id, i AS tab, json_extract(tabs, '$[' || i || ']') AS tab_json
      FROM t, range(CAST(CASE WHEN json_type(tabs) = 'ARRAY' THEN json_array_length(tabs) ELSE 0 END AS BIGINT)) AS g(i))
SELECT id, CAST(tab AS INTEGER) AS tab, json_extract_string(tab_json, '$.name') AS name,
       NULLIF(json_extract(tab_json, '$.design.items.blocks')::VARCHAR, 'null') AS blocks
FROM e WHERE json_type(tab_json) = 'OBJECT' AND json_extract_string(tab_json, '$.type') = 'dashboard'
"""

SURVEY_FRAGMENTS_SQL = f"""
WITH RECURSIVE {_d.survey_walk()}
SELECT sid AS id, CAST(row_number() OVER (PARTITION BY sid ORDER BY sortkey) - 1 AS INTEGER) AS idx, text
FROM fragments
"""

SURVEY_TEXTS_SQL = f"WITH RECURSIVE {_d.survey_walk()}, {_d.survey_text_ctes()} SELECT id, content FROM survey_texts"

SURVEY_CHANGES_WITH_TEXT_SQL = f"""
WITH RECURSIVE {_d.survey_walk()}, {_d.survey_text_ctes()}
SELECT ch.id, ch.action, ch.rev, t.content FROM {_d.change_set('survey')} ch LEFT JOIN survey_texts t ON t.id = ch.id
WHERE ch.action IN ('create', 'update')
"""

_WALK = f"WITH RECURSIVE {_d.dashboard_walk()}"

FLATTEN_BLOCKS_SQL = f"""{_WALK}
SELECT did AS id, tab, CAST(pos AS INTEGER[]) AS pos, wtype AS widget_type, CAST(depth AS INTEGER) AS depth FROM info
"""

RICH_TEXT_ITEMS_SQL = f"""{_WALK}
SELECT i.did AS id, i.tab, CAST(i.pos AS INTEGER[]) AS pos,
       CAST(row_number() OVER (PARTITION BY o.did, o.block ORDER BY o.ord) - 1 AS INTEGER) AS n, o.text
FROM own_texts o JOIN info i ON i.did = o.did AND i.nid = o.block WHERE i.wtype = 'Text'
"""

WIDGET_TEXTS_SQL = f"""{_WALK}
SELECT did AS id, tab, CAST(row_number() OVER (PARTITION BY did, tab ORDER BY bkey, skey) - 1 AS INTEGER) AS n, text
FROM texts
"""

WIDGET_LEGENDS_SQL = f"""{_WALK}
SELECT did AS id, CAST(row_number() OVER (PARTITION BY did ORDER BY tab, bkey, step) - 1 AS INTEGER) AS n, legend
FROM legends
"""

WIDGET_VISUAL_TYPES_SQL = f"""{_WALK}
SELECT did AS id, CAST(row_number() OVER (PARTITION BY did ORDER BY tab, pos) - 1 AS INTEGER) AS n, visual
FROM visuals WHERE visual IS NOT NULL
"""

SUMMARIZE_LEGENDS_SQL = f"{_WALK}, {_d.dashboard_text_ctes()} SELECT did AS id, text FROM legend_line"

SUMMARIZE_VISUAL_TYPES_SQL = f"{_WALK}, {_d.dashboard_text_ctes()} SELECT did AS id, text FROM visual_line"

DASHBOARD_TEXTS_SQL = f"{_WALK}, {_d.dashboard_text_ctes()} SELECT id, content FROM dashboard_texts"

DASHBOARD_FRAGMENTS_SQL = f"""{_WALK}, {_d.dashboard_text_ctes()}
SELECT did AS id, CAST(row_number() OVER (PARTITION BY did ORDER BY tab, kind, bkey, skey) - 1 AS INTEGER) AS idx, text
FROM frags
"""
