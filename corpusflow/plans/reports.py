"""Operational reports over the synced state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions.jsontext import field_text, is_json_object
from corpusflow.functions.text import MAX_CHARS, MIN_CHARS, normalize_text, strip_ws
from corpusflow.functions.revisions import order_key
from corpusflow.operators import changes, dashboards, keys, surveys
from corpusflow.plans import duck as _d
from corpusflow.sources.tables import LEDGERS, SNAPSHOTS, read_table


def orphan_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published texts whose item is in neither the snapshot nor the ledger of
    its collection: left behind by an earlier run, to clean up.

    Snapshot ids are compared trimmed, as the sync resolves them."""
    known = None
    for collection in SNAPSHOTS:
        ids = (read_table(spark, tables_dir, SNAPSHOTS[collection]).select(strip_ws("id").alias("id"))
               .unionByName(read_table(spark, tables_dir, LEDGERS[collection]).select("id"))
               .select(F.lit(collection).alias("collection"), "id"))
        known = ids if known is None else known.unionByName(ids)
    corpus = read_table(spark, tables_dir, "corpus_texts")
    return (corpus.join(known, ["collection", "id"], "left_anti")
            .select("collection", "id", F.length("content").alias("chars")))


def corpus_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: texts, texts that clean to nothing, texts too short to
    publish or longer than the cap, and characters before and after cleaning."""
    corpus = read_table(spark, tables_dir, "corpus_texts")
    clean = corpus.select("collection", F.length("content").alias("raw"),
                          F.length(normalize_text("content")).alias("clean"))
    return (clean.groupBy("collection")
            .agg(F.count(F.lit(1)).alias("texts"),
                 F.count(F.when(F.col("clean") == 0, 1)).alias("empty_after_cleaning"),
                 F.count(F.when(F.col("clean") < MIN_CHARS, 1)).alias("below_min_chars"),
                 F.count(F.when(F.col("clean") > MAX_CHARS, 1)).alias("over_max_chars"),
                 F.sum("raw").cast("long").alias("raw_chars"),
                 F.sum("clean").cast("long").alias("clean_chars")))


def fetch_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download answers by status (network errors as 'network_error'): how
    many, and their latency, to tune timeouts and retries."""
    answers = read_table(spark, tables_dir, "fetch_responses").dropDuplicates(["file_id", "attempt"])
    outcome = F.coalesce(F.col("status").cast("string"), F.lit("network_error"))
    return (answers.groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.countDistinct("file_id").alias("files"),
                 F.min("latency_ms").alias("min_ms"),
                 F.max("latency_ms").alias("max_ms"),
                 F.round(F.avg("latency_ms"), 3).alias("avg_ms")))


def revision_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose highest revision is shared by rows holding different payloads:
    the snapshot is ambiguous there and a sync keeps one of them arbitrarily.

    Per collection and trimmed non-empty id: ``rev`` (highest, NULL lowest),
    ``rows`` at that revision and ``payloads`` (distinct docs there, NULL
    counted as one)."""
    parts = []
    for collection, table in SNAPSHOTS.items():
        snap = read_table(spark, tables_dir, table)
        rows = (snap.select(F.lit(collection).alias("collection"), strip_ws("id").alias("id"),
                            keys.remote_revision(snap, collection).alias("rev"), F.sha2("doc", 256).alias("doc"))
                .filter(F.col("id") != ""))
        per_rev = rows.groupBy("collection", "id", "rev").agg(
            F.count(F.lit(1)).alias("rows"),
            (F.countDistinct("doc") + F.max(F.col("doc").isNull().cast("int"))).alias("payloads"))
        best = per_rev.groupBy("collection", "id").agg(
            F.max_by(F.struct("rev", "rows", "payloads"), order_key(F.col("rev"))).alias("b"))
        parts.append(best.select("collection", "id", "b.rev", "b.rows", "b.payloads")
                     .filter(F.col("payloads") > 1))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def text_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every created or updated survey and dashboard, how its rebuilt text
    compares with the published one: 'new' (nothing published), 'unchanged',
    'changed', or 'emptied' (text published but none rebuilt).  Shows what the
    search index will see change before a sync is run."""
    published = read_table(spark, tables_dir, "corpus_texts").select(
        "collection", "id", F.col("content").alias("old"))
    parts = []
    for collection in ("survey", "console"):
        change = (changes.change_set(read_table(spark, tables_dir, SNAPSHOTS[collection]),
                                     read_table(spark, tables_dir, LEDGERS[collection]), collection, carry=("doc",))
                  .filter(F.col("action").isin("create", "update")))
        if collection == "survey":
            rebuilt = surveys.walked(change).select("id", "action", surveys.text_column().alias("new"))
        else:
            rebuilt = change.select("id", "action", dashboards.dashboard_walk("doc").alias("w")).select(
                "id", "action", F.when(F.col("w.ok"), dashboards.text_column()).alias("new"))
        parts.append(rebuilt.withColumn("collection", F.lit(collection)))
    rebuilt = parts[0].unionByName(parts[1])
    joined = rebuilt.join(published, ["collection", "id"], "left")
    status = (F.when(F.col("old").isNull(), F.when(F.col("new").isNull(), "no_text").otherwise("new"))
              .when(F.col("new").isNull(), "emptied")
              .when(F.col("new") == F.col("old"), "unchanged")
              .otherwise("changed"))
    return joined.select("collection", "id", "action", status.alias("status"))


def fetch_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency percentiles of download answers per status, to set timeouts and
    retries.  Network errors form the row without a status.  Each percentile is
    a latency that occurred, off by at most 0.1 percent of the answers in rank,
    so the sketch a task sends on stays small however many answers there are."""
    answers = read_table(spark, tables_dir, "fetch_responses")
    names = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    at = F.percentile_approx("latency_ms", list(names.values()), 1000)
    found = answers.groupBy("status").agg(F.count(F.lit(1)).alias("answers"), at.alias("p"))
    return found.select("status", "answers", *[F.get("p", F.lit(i)).alias(name) for i, name in enumerate(names)])


def usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day with an event: distinct events and users, users seen for the
    first time, and users active in the seven days up to it.

    A user counts as active from a day of use until seven days later or the
    next day of use.  Those spans do not overlap, so the running sum of users
    who enter and leave gives the active users without counting anyone twice."""
    events = (read_table(spark, tables_dir, "events").filter(F.col("ts").isNotNull())
              .select(F.to_date("ts").alias("day"), "event_id", "user_id"))
    per_day = events.groupBy("day").agg(F.countDistinct("event_id").alias("events"))
    days_of_user = Window.partitionBy("user_id").orderBy("day")
    use = (events.filter(F.col("user_id").isNotNull()).select("user_id", "day").distinct()
           .select("day", (F.row_number().over(days_of_user) == 1).cast("int").alias("new"),
                   F.least(F.date_add("day", 7), F.lead("day").over(days_of_user)).alias("leaves")))
    moves = use.select(F.inline(F.array(
        F.struct("day", F.lit(1).alias("users"), "new", F.lit(1).alias("active")),
        F.struct(F.col("leaves").alias("day"), F.lit(0).alias("users"), F.lit(0).alias("new"), F.lit(-1).alias("active")))))
    daily = moves.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("users", "new", "active")])
    # One row per calendar day: small enough for one task at any number of events.
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.join(per_day, "day", "full_outer").withColumn("users_7d", F.sum("active").over(until))
            .filter(F.col("events").isNotNull())
            .select("day", "events", *[F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in
                                       (("users", "users"), ("new", "new_users"), ("users_7d", "users_7d"))]))


def source_access_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``group_id, id, role, nom``: which groups may see which published
    documents, so that answers cite only sources their reader can open.

    Only strings in the lists ``admins`` and ``viewers`` name a group; a
    document without any is granted to nobody."""
    lists = F.from_json("doc", "admins variant, viewers variant")

    def groups(name: str):
        items = F.try_variant_get(lists[name], "$", "array<variant>")
        texts = F.transform(F.filter(items, lambda x: F.schema_of_variant(x) == "STRING"), lambda x: x.cast("string"))
        return F.coalesce(F.array_distinct(F.filter(texts, lambda x: x != "")), F.array().cast("array<string>"))

    best = keys.resolve_remote(read_table(spark, tables_dir, SNAPSHOTS["document"]), "document", carry=[], derived={
        "nom": field_text("doc", "name"),
        "admins": F.when(is_json_object("doc"), groups("admins")),
        "viewers": F.when(is_json_object("doc"), groups("viewers"))})
    published = (read_table(spark, tables_dir, "corpus_texts")
                 .filter((F.col("collection") == "document") & (strip_ws("content") != "")).select("id"))

    def grants(names, role: str):
        return F.transform(names, lambda g: F.struct(g.alias("group_id"), F.lit(role).alias("role")))

    return (best.join(published, "id", "left_semi")
            .select("id", "nom", F.inline(F.concat(grants(F.col("admins"), "admin"),
                                                   grants(F.array_except("viewers", "admins"), "viewer"))))
            .select("group_id", "id", "role", "nom"))


# --- DuckDB restatements of the results, used by the tests ----------------

ORPHAN_TEXTS_SQL = "SELECT c.collection, c.id, length(c.content) AS chars FROM corpus_texts c WHERE NOT EXISTS (" + \
    " UNION ALL ".join(
        f"SELECT 1 FROM (SELECT {_d.strip('id')} AS id FROM {SNAPSHOTS[k]} UNION ALL SELECT id FROM {LEDGERS[k]}) s "
        f"WHERE c.collection = '{k}' AND s.id = c.id" for k in SNAPSHOTS) + ")"

CORPUS_HEALTH_REPORT_SQL = f"""
SELECT collection, count(*) AS texts, count(*) FILTER (WHERE clean = 0) AS empty_after_cleaning,
       count(*) FILTER (WHERE clean < {MIN_CHARS}) AS below_min_chars,
       count(*) FILTER (WHERE clean > {MAX_CHARS}) AS over_max_chars,
       CAST(sum(raw) AS BIGINT) AS raw_chars, CAST(sum(clean) AS BIGINT) AS clean_chars
FROM (SELECT collection, length(content) AS raw, length({_d.normalize('content')}) AS clean FROM corpus_texts)
GROUP BY collection
"""

FETCH_LATENCY_REPORT_SQL = """
SELECT COALESCE(CAST(status AS VARCHAR), 'network_error') AS outcome, count(*) AS answers,
       count(DISTINCT file_id) AS files, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
       round(avg(latency_ms), 3) AS avg_ms
FROM (SELECT DISTINCT file_id, attempt, status, latency_ms FROM fetch_responses)
GROUP BY 1
"""

REVISION_CONFLICTS_SQL = " UNION ALL ".join(f"""
SELECT collection, id, rev, rows, payloads FROM (
  SELECT collection, id, rev, count(*) AS rows,
         count(DISTINCT doc) + max(CASE WHEN doc IS NULL THEN 1 ELSE 0 END) AS payloads,
         row_number() OVER (PARTITION BY collection, id ORDER BY rev DESC NULLS LAST) AS pick
  FROM (SELECT '{k}' AS collection, {_d.strip('id')} AS id, {_d.remote_rev(k)} AS rev, doc FROM {SNAPSHOTS[k]})
  WHERE id <> '' GROUP BY collection, id, rev)
WHERE pick = 1 AND payloads > 1""" for k in SNAPSHOTS)

TEXT_CHANGE_REPORT_SQL = f"""
WITH RECURSIVE {_d.survey_walk()}, {_d.survey_text_ctes()}, {_d.dashboard_walk()}, {_d.dashboard_text_ctes()},
rebuilt AS (
  SELECT 'survey' AS collection, ch.id, ch.action, t.content AS new FROM {_d.change_set('survey')} ch
  LEFT JOIN survey_texts t ON t.id = ch.id WHERE ch.action IN ('create', 'update')
  UNION ALL
  SELECT 'console', ch.id, ch.action, t.content FROM {_d.change_set('console')} ch
  LEFT JOIN dashboard_texts t ON t.id = ch.id WHERE ch.action IN ('create', 'update'))
SELECT r.collection, r.id, r.action,
       CASE WHEN c.content IS NULL THEN CASE WHEN r.new IS NULL THEN 'no_text' ELSE 'new' END
            WHEN r.new IS NULL THEN 'emptied' WHEN r.new = c.content THEN 'unchanged' ELSE 'changed' END AS status
FROM rebuilt r LEFT JOIN corpus_texts c ON c.collection = r.collection AND c.id = r.id
"""

USAGE_REPORT_SQL = """
WITH e AS (SELECT CAST(ts AS DATE) AS day, event_id, user_id FROM events WHERE ts IS NOT NULL),
days AS (SELECT day, count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users FROM e GROUP BY day),
started AS (SELECT day, count(*) AS n FROM (SELECT min(day) AS day FROM e WHERE user_id IS NOT NULL GROUP BY user_id)
            GROUP BY day),
week AS (SELECT d.day, count(DISTINCT e.user_id) AS n FROM days d JOIN e ON e.day BETWEEN d.day - 6 AND d.day GROUP BY d.day)
SELECT day, events, users, COALESCE(started.n, 0) AS new_users, week.n AS users_7d
FROM days LEFT JOIN started USING (day) JOIN week USING (day)
"""

_GRANTED = f"""
SELECT d.id, {_d.field('doc', 'name')} AS nom, role, json_extract_string(item, '$') AS group_id
FROM (SELECT id, doc, 'admin' AS role, unnest(CASE WHEN json_type(doc, '$.admins') = 'ARRAY'
             THEN json_extract(doc, '$.admins[*]') END) AS item FROM best
      UNION ALL
      SELECT id, doc, 'viewer', unnest(CASE WHEN json_type(doc, '$.viewers') = 'ARRAY'
             THEN json_extract(doc, '$.viewers[*]') END) FROM best) d
WHERE json_type(item) = 'VARCHAR' AND json_extract_string(item, '$') <> ''"""

SOURCE_ACCESS_LIST_SQL = f"""
WITH best AS (SELECT id, doc FROM {_d.resolved('document', f", arg_max(doc, COALESCE(rev_n, {_d.NULL_REV_KEY})) AS doc")}
              WHERE {_d.is_obj('doc')} AND id IN (SELECT id FROM corpus_texts WHERE collection = 'document'
                                                  AND {_d.strip('content')} <> ''))
SELECT group_id, id, min(role) AS role, min(nom) AS nom FROM ({_GRANTED}) GROUP BY group_id, id
"""
