"""Dashboard documents to indexed text.

One Arrow-batched UDF walks each dashboard once and returns its dashboard
tabs, every block (parent first), legends (children first) and visual types
(parent first).  Every query below is Spark expressions over those arrays:
explodes with positions, first-occurrence deduplication, punctuation and
assembly.  A dashboard is one row, so no shuffle follows the walk.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.functions import walk
from corpusflow.functions.text import assemble_sql, strip_sql

LEGENDS_LABEL = "Legendes : "
VISUALS_LABEL = "Type de visuels : "
SUMMARY_SEPARATOR = " ; "

WALK_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("tabs", T.ArrayType(T.StructType([
        T.StructField("tab", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("texts", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("blocks", T.ArrayType(T.StructType([
        T.StructField("tab", T.IntegerType()),
        T.StructField("pos", T.ArrayType(T.IntegerType())),
        T.StructField("depth", T.IntegerType()),
        T.StructField("widget_type", T.StringType()),
        T.StructField("rich", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("legends", T.ArrayType(T.StringType())),
    T.StructField("visuals", T.ArrayType(T.StringType())),
])
TABS_TYPE = T.ArrayType(T.StructType([
    T.StructField("tab", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("blocks", T.StringType()),
]))


@F.pandas_udf(WALK_TYPE)
def dashboard_walk(docs: pd.Series) -> pd.DataFrame:
    """Walk each dashboard document into tabs, blocks, legends and visual types."""
    ok, tabs, blocks, legends, visuals = [], [], [], [], []
    for text in docs:
        doc = walk.load_object(text)
        if doc is None:
            ok.append(False)
            tabs.append(None)
            blocks.append(None)
            legends.append(None)
            visuals.append(None)
            continue
        t, b, lg, vs = walk.walk_dashboard(doc)
        ok.append(True)
        tabs.append([{"tab": a, "name": n, "texts": tx} for a, n, tx in t])
        blocks.append([{"tab": a, "pos": p, "depth": d, "widget_type": w, "rich": r}
                       for a, p, d, w, r in b])
        legends.append(lg)
        visuals.append(vs)
    return pd.DataFrame({"ok": ok, "tabs": tabs, "blocks": blocks, "legends": legends, "visuals": visuals})


# Keeps one call per document in plans that use several fields of the walk.
dashboard_walk = dashboard_walk.asNondeterministic()


def walked(dashboards: DataFrame) -> DataFrame:
    """``id, w``: the walk of every dashboard whose doc is a JSON object."""
    return (dashboards.select("id", dashboard_walk("doc").alias("w"))
            .filter("w.ok"))


@F.pandas_udf(TABS_TYPE)
def tab_blocks(docs: pd.Series) -> pd.Series:
    """Name and blocks of each dashboard tab, as JSON text where they are not strings."""
    return pd.Series([[{"tab": n, "name": walk.json_text(name), "blocks": walk.json_text(blocks)}
                       for n, name, blocks in walk.dashboard_type_tabs(walk.load_object(text) or {})] for text in docs],
                     dtype=object)


def dashboard_tabs(dashboards: DataFrame) -> DataFrame:
    """``id, tab, name, blocks`` for each tab of type 'dashboard' of ``id, doc`` rows."""
    return dashboards.select("id", F.inline(tab_blocks("doc")))


def flatten_blocks(walks: DataFrame) -> DataFrame:
    """``id, tab, pos, widget_type, depth``: one row per block at any depth."""
    return (walks.select("id", F.explode("w.blocks").alias("b"))
            .select("id", "b.tab", "b.pos", "b.widget_type", "b.depth"))


def rich_text_items(walks: DataFrame) -> DataFrame:
    """``id, tab, pos, n, text``: strings of every Text widget's rich text."""
    return (walks.select("id", F.explode("w.blocks").alias("b"))
            .filter(F.col("b.widget_type") == "Text")
            .select("id", "b.tab", "b.pos", F.posexplode("b.rich").alias("n", "text")))


def widget_texts(walks: DataFrame) -> DataFrame:
    """``id, tab, n, text``: widget texts of each tab, children first."""
    return (walks.select("id", F.explode("w.tabs").alias("t"))
            .select("id", "t.tab", F.posexplode("t.texts").alias("n", "text")))


def widget_legends(walks: DataFrame) -> DataFrame:
    """``id, n, legend``: legends over the dashboard, children first."""
    return walks.select("id", F.posexplode("w.legends").alias("n", "legend"))


def widget_visual_types(walks: DataFrame) -> DataFrame:
    """``id, n, visual``: chart kinds over the dashboard, parent first."""
    return walks.select("id", F.posexplode("w.visuals").alias("n", "visual"))


def _legends_distinct():
    trimmed = f"transform(w.legends, x -> {strip_sql('x')})"
    return f"array_distinct(filter({trimmed}, x -> x <> ''))"


def _summary(label: str, values_sql: str) -> str:
    return f"CASE WHEN size({values_sql}) > 0 THEN concat('{label}', array_join({values_sql}, '{SUMMARY_SEPARATOR}')) END"


def legends_line() -> str:
    """SQL of the legends summary line of a walked dashboard (NULL when empty)."""
    return _summary(LEGENDS_LABEL, _legends_distinct())


def visuals_line() -> str:
    """SQL of the visual-types summary line of a walked dashboard (NULL when empty)."""
    return _summary(VISUALS_LABEL, "array_distinct(w.visuals)")


def summarize_legends(walks: DataFrame) -> DataFrame:
    """``id, text``: one 'Legendes : a ; b' line per dashboard that has legends."""
    return (walks.select("id", F.expr(legends_line()).alias("text"))
            .filter(F.col("text").isNotNull()))


def summarize_visual_types(walks: DataFrame) -> DataFrame:
    """``id, text``: one 'Type de visuels : a ; b' line per dashboard."""
    return (walks.select("id", F.expr(visuals_line()).alias("text"))
            .filter(F.col("text").isNotNull()))


def fragments_sql() -> str:
    """Ordered fragments of a walked dashboard: per tab its name (if a string)
    then its texts, then the two summary lines when not empty."""
    per_tab = ("flatten(transform(w.tabs, t -> concat("
               "CASE WHEN t.name IS NOT NULL THEN array(t.name) ELSE array() END, t.texts)))")
    summaries = f"filter(array({legends_line()}, {visuals_line()}), x -> x IS NOT NULL)"
    return f"concat({per_tab}, {summaries})"


def dashboard_fragments(walks: DataFrame) -> DataFrame:
    """``id, idx, text``: the ordered fragments a dashboard's text is built
    from (tab names, widget texts, then the summary lines), unpunctuated,
    numbered without gaps."""
    return walks.select("id", F.posexplode(F.expr(fragments_sql())).alias("idx", "text"))


def text_column():
    """Dashboard text; NULL when the dashboard yields no fragment."""
    frags = fragments_sql()
    return F.when(F.expr(f"size({frags}) > 0"), F.expr(assemble_sql(frags)))


def dashboard_texts(walks: DataFrame) -> DataFrame:
    """``id, content`` for every dashboard with at least one fragment."""
    return (walks.select("id", text_column().alias("content"))
            .filter(F.col("content").isNotNull()))
