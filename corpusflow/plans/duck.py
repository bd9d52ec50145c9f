"""SQL fragments for DuckDB restatements of the jobs.

Each job module keeps, beside its code, a SQL constant stating in DuckDB what
the job returns over the same tables registered as views.  Tests run both and
compare.  These helpers spell the shared rules (white space, revisions, JSON
fields) once.
"""

from __future__ import annotations

# Unicode white space, as in corpusflow.functions.text.
WS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
NON_PRINTABLE = r"[^\x{20}-\x{7E}\x{A0}-\x{FFFF}]"
NULL_REV_KEY = "-9223372036854775808"


def strip(e: str) -> str:
    return f"regexp_replace({e}, '^{WS}+|{WS}+$', '', 'g')"


def whole_int(e: str) -> str:
    return f"(CASE WHEN regexp_matches({e}, '^[+-]?[0-9]+$') THEN TRY_CAST({e} AS INTEGER) END)"


def rev_dash(e: str) -> str:
    return whole_int(strip(f"split_part({strip(e)}, '-', 1)"))


def rev_digits(e: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({strip(e)}, '^[0-9]+'), '') AS INTEGER)"


def rev_cast(e: str) -> str:
    return whole_int(strip(e))


def remote_rev(collection: str) -> str:
    if collection == "survey":
        return rev_cast("rev")
    if collection == "console":
        return rev_digits("COALESCE(rev, _rev)")
    return rev_dash("rev")


def is_obj(e: str) -> str:
    return f"COALESCE(CASE WHEN json_valid({e}) THEN json_type({e}) = 'OBJECT' END, false)"


def field(e: str, name: str) -> str:
    return f"(CASE WHEN {is_obj(e)} THEN json_extract_string({e}, '$.\"{name}\"') END)"


SNAPSHOT_TABLES = {"survey": "survey_snapshot", "console": "console_snapshot", "document": "document_snapshot"}
LEDGER_TABLES = {"survey": "survey_ledger", "console": "console_ledger", "document": "document_ledger"}


def resolved(collection: str, extra: str = "") -> str:
    """Snapshot rows reduced to one per trimmed id with the highest revision."""
    table = SNAPSHOT_TABLES[collection]
    state = f", arg_max({field('doc', 'state')}, COALESCE(rev_n, {NULL_REV_KEY})) AS state" \
        if collection == "survey" else ""
    return (f"(SELECT id, max(rev_n) AS rev{state}{extra} FROM "
            f"(SELECT {strip('id')} AS id, {remote_rev(collection)} AS rev_n, * EXCLUDE (id) FROM {table}) "
            f"GROUP BY id)")


def change_set(collection: str) -> str:
    """``id, action, rev`` of one collection, as the sync classifies changes."""
    ledger = LEDGER_TABLES[collection]
    if collection == "survey":
        action = ("CASE WHEN r.id IS NULL THEN 'delete' "
                  "WHEN l.id IS NOT NULL AND r.state = 'deleted' THEN 'delete' "
                  "WHEN r.state = 'active' AND l.id IS NULL THEN 'create' "
                  "WHEN r.state = 'active' AND r.rev > l.rev THEN 'update' END")
    else:
        action = ("CASE WHEN r.id IS NULL THEN 'delete' WHEN l.id IS NULL THEN 'create' "
                  "WHEN r.rev > l.rev THEN 'update' END")
    return (f"(SELECT * FROM (SELECT COALESCE(r.id, l.id) AS id, {action} AS action, r.rev AS rev "
            f"FROM {resolved(collection)} r FULL OUTER JOIN {ledger} l ON r.id = l.id) WHERE action IS NOT NULL)")


SUMMARY_PREFIXES = ("Legendes :", "Légendes :", "Type de visuels :")
SENTENCE_ENDINGS = (":", ".", "!", "?", "…")


def punctuate(e: str) -> str:
    s = strip(e)
    keep = [f"{s} = ''"] + [f"starts_with({s}, '{p}')" for p in SUMMARY_PREFIXES]
    keep += [f"suffix({s}, '{x}')" for x in SENTENCE_ENDINGS]
    return f"(CASE WHEN {' OR '.join(keep)} THEN {s} ELSE {s} || '.' END)"


def is_int_field(e: str) -> str:
    return f"COALESCE(regexp_matches({e}, '^{WS}*[+-]?[0-9]+{WS}*$'), false)"


def int_field(e: str) -> str:
    return f"(CASE WHEN {is_int_field(e)} THEN TRY_CAST({strip(e)} AS INTEGER) END)"


def normalize(e: str) -> str:
    return strip(f"regexp_replace(regexp_replace(COALESCE({e}, ''), '{NON_PRINTABLE}', '', 'g'), '{WS}+', ' ', 'g')")


def json_list(e: str) -> str:
    element = ("CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') "
               "WHEN 'NULL' THEN NULL ELSE x::VARCHAR END")
    return (f"COALESCE(CASE WHEN json_valid({e}) THEN CASE WHEN json_type({e}) = 'ARRAY' THEN "
            f"list_transform(json_extract({e}, '$[*]'), lambda x: {element}) END END, []::VARCHAR[])")


def base_language(doc: str) -> str:
    path = "'$.design.name._base'"
    return (f"COALESCE(CASE WHEN {is_obj(doc)} THEN CASE WHEN json_type({doc}, {path}) = 'VARCHAR' "
            f"THEN json_extract_string({doc}, {path}) END END, 'fr')")


def fragment_lines(where: str = "true") -> str:
    """Fragment lines parsed under their dialect, as the parse job does."""
    tab = "chr(9)"
    raw = "regexp_replace(value, '\\n$', '')"
    n_tabs = f"(length({raw}) - length(replace({raw}, {tab}, '')))"
    f1 = f"split_part({raw}, {tab}, 1)"
    f2 = f"split_part({raw}, {tab}, 2)"
    f3 = f"regexp_extract({raw}, '(?s)^[^\\t]*\\t[^\\t]*\\t(.*)$', 1)"
    s = strip("value")
    sp = f"string_split({s}, {tab})"
    dialect = ("CASE WHEN starts_with(file, 'survey_map/') THEN 'survey' "
               "WHEN starts_with(file, 'console_map/') THEN 'console' "
               "WHEN starts_with(file, 'survey_reduce/') THEN 'merged' END")
    survey_ok = f"(len({sp}) = 3 AND {is_int_field(sp + '[2]')})"
    console_ok = f"({n_tabs} >= 2 AND {is_int_field(f2)})"
    merged_ok = f"({raw} <> '' AND {n_tabs} >= 1)"
    merged_text = (f"CASE WHEN {n_tabs} = 1 THEN {f2} WHEN {is_int_field(f2)} THEN {f3} "
                   f"ELSE {f2} || {tab} || {f3} END")
    return f"""(SELECT file, line_no, dialect, valid,
  CASE WHEN valid THEN CASE dialect WHEN 'survey' THEN {sp}[1] ELSE {f1} END END AS id,
  CASE WHEN valid THEN CASE dialect WHEN 'survey' THEN {int_field(sp + '[2]')} WHEN 'console' THEN {int_field(f2)}
       ELSE CASE WHEN {n_tabs} >= 2 THEN {int_field(f2)} END END END AS idx,
  CASE WHEN valid THEN CASE dialect WHEN 'survey' THEN {sp}[3] WHEN 'console' THEN {f3} ELSE {merged_text} END END AS text
FROM (SELECT *, {dialect} AS dialect,
  COALESCE(CASE {dialect} WHEN 'survey' THEN {survey_ok} WHEN 'console' THEN {console_ok}
           WHEN 'merged' THEN {merged_ok} END, false) AS valid
  FROM fragment_lines WHERE {where}))"""


def survey_walkable(doc: str) -> str:
    """A survey can be walked: one JSON object whose design.name, if present, is an object."""
    return (f"({is_obj(doc)} AND COALESCE((CASE WHEN {is_obj(doc)} THEN "
            f"json_type({doc}, '$.design.name') END) IN ('OBJECT'), true))")


def survey_walk() -> str:
    """Ordered base-language strings of every resolved survey, as rows
    ``sid, sortkey, text``: a recursive descent over ``json_tree`` nodes that
    skips disabled objects and excluded key paths, ranking ``name`` then
    ``text`` before other keys."""
    surveys = resolved("survey", ", arg_max(doc, COALESCE(rev_n, " + NULL_REV_KEY + ")) AS doc")
    walkable = survey_walkable("doc")
    falsy = ("(d.type = 'NULL' OR (d.type = 'BOOLEAN' AND d.atom = 'false') OR d.atom = '\"\"' "
             "OR (d.type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(d.atom AS DOUBLE) = 0) "
             "OR (d.type IN ('ARRAY', 'OBJECT') AND d.value IN ('[]', '{}')))")
    excluded = "('.design.description', '.design.calculations', '.design.localizedStrings', '.dashboard')"
    return f"""
s AS (SELECT id AS sid, doc, {base_language('doc')} AS base FROM {surveys} WHERE {walkable}),
n AS (SELECT s.sid, s.base, t.id AS nid, t.parent, t.key, t.type, t.atom,
             CASE WHEN t.key = 'disabled' THEN t.value END AS value
      FROM s, json_tree(s.doc) t),
off AS (SELECT d.sid, d.parent AS nid FROM n d JOIN n p ON p.sid = d.sid AND p.nid = d.parent
        WHERE d.key = 'disabled' AND p.type = 'OBJECT' AND NOT {falsy}),
walk AS (
  SELECT r.sid, r.base, r.nid, r.type, '' AS kpath, []::BIGINT[] AS sortkey, NULL::VARCHAR AS key,
         NULL::VARCHAR AS atom, NULL::VARCHAR AS ptype
  FROM n r WHERE r.parent IS NULL AND NOT EXISTS (SELECT 1 FROM off o WHERE o.sid = r.sid AND o.nid = r.nid)
  UNION ALL
  SELECT c.sid, c.base, c.nid, c.type,
         CASE WHEN w.type = 'OBJECT' THEN w.kpath || '.' || c.key ELSE w.kpath END,
         list_append(w.sortkey, CASE WHEN w.type = 'OBJECT' AND c.key = 'name' THEN -2
                                     WHEN w.type = 'OBJECT' AND c.key = 'text' THEN -1 ELSE c.nid END),
         c.key, c.atom, w.type
  FROM walk w JOIN n c ON c.sid = w.sid AND c.parent = w.nid
  WHERE w.type IN ('OBJECT', 'ARRAY')
    AND NOT (w.type = 'OBJECT' AND (w.kpath || '.' || c.key) IN {excluded})
    AND NOT (c.type = 'OBJECT' AND EXISTS (SELECT 1 FROM off o WHERE o.sid = c.sid AND o.nid = c.nid))),
fragments AS (
  SELECT sid, sortkey, json_extract_string(atom, '$') AS text FROM walk
  WHERE ptype = 'OBJECT' AND key = base AND type = 'VARCHAR')"""


BIG = 2147483647


def dashboard_walk() -> str:
    """CTEs describing every resolved dashboard: ``tabs`` (did, tab, nid,
    name, name_str), ``blk`` (did, tab, nid, pos, depth, wtype), ``texts``
    (did, tab, bkey, pos, skey, text) with bkey/skey giving children-first
    order, ``legends`` (did, tab, bkey, skey, legend) and ``visuals`` (did,
    tab, pos, visual) in parent-first order."""
    boards = resolved("console", ", arg_max(doc, COALESCE(rev_n, " + NULL_REV_KEY + ")) AS doc")
    s = "json_extract_string({0}.atom, '$')"
    return f"""
d AS (SELECT id AS did, doc FROM {boards} WHERE {is_obj('doc')}),
dn AS (SELECT d.did, t.id AS nid, t.parent, t.key, t.type, t.atom, t.fullkey FROM d, json_tree(d.doc) t),
tabs AS (
  SELECT t.did, CAST(regexp_extract(t.fullkey, '\\[([0-9]+)\\]$', 1) AS INTEGER) AS tab, t.nid,
         (SELECT CASE WHEN c.type = 'VARCHAR' THEN {s.format('c')} END FROM dn c
          WHERE c.did = t.did AND c.parent = t.nid AND c.key = 'name' LIMIT 1) AS name
  FROM dn t
  WHERE regexp_matches(t.fullkey, '^\\$\\.design\\.tabs\\[[0-9]+\\]$') AND t.type = 'OBJECT'
    AND EXISTS (SELECT 1 FROM dn c WHERE c.did = t.did AND c.parent = t.nid AND c.key = 'type'
                AND c.atom = '"dashboard"')),
child AS (SELECT p.did, p.nid AS parent_nid, c.nid, c.key, c.type, c.atom FROM dn p JOIN dn c
          ON c.did = p.did AND c.parent = p.nid),
blk AS (
  SELECT t.did, t.tab, b.nid, [CAST(b.key AS INTEGER)] AS pos, 0 AS depth
  FROM tabs t JOIN child des ON des.did = t.did AND des.parent_nid = t.nid AND des.key = 'design' AND des.type = 'OBJECT'
  JOIN child it ON it.did = t.did AND it.parent_nid = des.nid AND it.key = 'items' AND it.type = 'OBJECT'
  JOIN child bl ON bl.did = t.did AND bl.parent_nid = it.nid AND bl.key = 'blocks' AND bl.type = 'ARRAY'
  JOIN child b ON b.did = t.did AND b.parent_nid = bl.nid AND b.type = 'OBJECT'
  UNION ALL
  SELECT p.did, p.tab, b.nid, list_append(p.pos, CAST(b.key AS INTEGER)), p.depth + 1
  FROM blk p JOIN child bl ON bl.did = p.did AND bl.parent_nid = p.nid AND bl.key = 'blocks' AND bl.type = 'ARRAY'
  JOIN child b ON b.did = p.did AND b.parent_nid = bl.nid AND b.type = 'OBJECT'),
info AS (
  SELECT b.*, (SELECT CASE WHEN c.type = 'VARCHAR' THEN {s.format('c')} END FROM child c
               WHERE c.did = b.did AND c.parent_nid = b.nid AND c.key = 'widgetType' LIMIT 1) AS wtype,
         (SELECT c.nid FROM child c WHERE c.did = b.did AND c.parent_nid = b.nid AND c.key = 'design'
          AND c.type = 'OBJECT' LIMIT 1) AS design
  FROM blk b),
member AS (SELECT i.did, i.nid AS block, c.key, c.nid, c.type, c.atom FROM info i JOIN child c
           ON c.did = i.did AND c.parent_nid = i.design),
starts AS (
  SELECT i.did, i.nid AS block, 0 AS slot, m.nid AS root FROM info i JOIN member m
    ON m.did = i.did AND m.block = i.nid AND m.key = 'items' WHERE i.wtype = 'Text'
  UNION ALL
  SELECT i.did, i.nid, CASE m.key WHEN 'header' THEN 0 ELSE 1 END, it.nid FROM info i JOIN member m
    ON m.did = i.did AND m.block = i.nid AND m.key IN ('header', 'footer') AND m.type = 'OBJECT'
  JOIN child it ON it.did = i.did AND it.parent_nid = m.nid AND it.key = 'items'
  WHERE i.wtype IN ('PivotChart', 'LayeredChart')
  UNION ALL
  SELECT i.did, i.nid, 0, m.nid FROM info i JOIN member m
    ON m.did = i.did AND m.block = i.nid AND m.key = 'titleText' AND m.type = 'OBJECT'
  WHERE i.wtype = 'TableChart'),
edges AS (
  SELECT o.did, o.parent_nid AS src, o.nid AS dst, NULL::BIGINT AS step FROM child o
  WHERE o.key = 'items' AND EXISTS (SELECT 1 FROM dn p WHERE p.did = o.did AND p.nid = o.parent_nid AND p.type = 'OBJECT')
    AND NOT EXISTS (SELECT 1 FROM child x WHERE x.did = o.did AND x.parent_nid = o.parent_nid AND x.key = 'type'
                    AND x.atom = '"expr"')
  UNION ALL
  SELECT e.did, e.parent_nid, it.nid, e.nid FROM child e JOIN child it ON it.did = e.did AND it.parent_nid = e.nid
    AND it.key = 'items'
  WHERE e.type = 'OBJECT' AND EXISTS (SELECT 1 FROM dn a WHERE a.did = e.did AND a.nid = e.parent_nid AND a.type = 'ARRAY')),
rt AS (
  SELECT did, block, slot, root AS nid, []::BIGINT[] AS ord FROM starts
  UNION ALL
  SELECT r.did, r.block, r.slot, e.dst, CASE WHEN e.step IS NULL THEN r.ord ELSE list_append(r.ord, e.step) END
  FROM rt r JOIN edges e ON e.did = r.did AND e.src = r.nid),
leaf_lists AS (
  SELECT r.* FROM rt r JOIN dn a ON a.did = r.did AND a.nid = r.nid AND a.type = 'ARRAY'
  WHERE NOT EXISTS (SELECT 1 FROM child c WHERE c.did = r.did AND c.parent_nid = r.nid AND c.type <> 'VARCHAR')),
own_texts AS (
  SELECT l.did, l.block, l.slot, list_append(l.ord, c.nid) AS ord, {s.format('c')} AS text
  FROM leaf_lists l JOIN child c ON c.did = l.did AND c.parent_nid = l.nid
  UNION ALL
  SELECT i.did, i.nid, 0, []::BIGINT[], {s.format('m')} FROM info i JOIN member m
    ON m.did = i.did AND m.block = i.nid AND m.key = 'titleText' AND m.type = 'VARCHAR'
  WHERE i.wtype = 'TableChart'),
texts AS (
  SELECT i.did, i.tab, list_append(i.pos, {BIG}) AS bkey, i.pos, list_prepend(o.slot, o.ord) AS skey, o.text
  FROM own_texts o JOIN info i ON i.did = o.did AND i.nid = o.block),
own_legends AS (
  SELECT i.did, i.nid AS block, 0 AS step, {s.format('m')} AS legend FROM info i JOIN member m
    ON m.did = i.did AND m.block = i.nid AND m.key = 'yAxisLabelText' AND m.type = 'VARCHAR'
  WHERE i.wtype IN ('PivotChart', 'TableChart', 'LayeredChart')
  UNION ALL
  SELECT i.did, i.nid, l.nid, {s.format('nm')} FROM info i JOIN member m
    ON m.did = i.did AND m.block = i.nid AND m.type = 'ARRAY'
   AND ((i.wtype = 'LayeredChart' AND m.key = 'layers') OR (i.wtype = 'Map' AND m.key = 'layerViews'))
  JOIN child l ON l.did = i.did AND l.parent_nid = m.nid AND l.type = 'OBJECT'
  JOIN child nm ON nm.did = i.did AND nm.parent_nid = l.nid AND nm.key = 'name' AND nm.type = 'VARCHAR'),
legends AS (
  SELECT i.did, i.tab, list_append(i.pos, {BIG}) AS bkey, o.step, o.legend
  FROM own_legends o JOIN info i ON i.did = o.did AND i.nid = o.block),
visuals AS (
  SELECT i.did, i.tab, i.pos, CASE i.wtype WHEN 'PivotChart' THEN 'pivot table' WHEN 'TableChart' THEN 'table'
    WHEN 'Map' THEN 'map' ELSE (SELECT NULLIF({strip(s.format('m'))}, '') FROM member m
      WHERE m.did = i.did AND m.block = i.nid AND m.key = 'type' AND m.type = 'VARCHAR' LIMIT 1) END AS visual
  FROM info i WHERE i.wtype IN ('PivotChart', 'TableChart', 'Map', 'LayeredChart'))"""


def survey_text_ctes() -> str:
    """``survey_texts`` (id, content) on top of ``survey_walk``."""
    return f"""
survey_texts AS (
  SELECT id, replace(string_agg(p, ' ' ORDER BY sortkey), chr(10), ' ') AS content
  FROM (SELECT sid AS id, sortkey, {punctuate('text')} AS p FROM fragments) WHERE p <> '' GROUP BY id)"""


def dashboard_text_ctes() -> str:
    """``legend_line``, ``visual_line``, ``frags`` and ``dashboard_texts`` (id,
    content) on top of ``dashboard_walk``."""
    return f"""
legend_line AS (
  SELECT did, 'Legendes : ' || string_agg(lg, ' ; ' ORDER BY first) AS text FROM (
    SELECT did, lg, min(o) AS first FROM (
      SELECT did, {strip('legend')} AS lg, row_number() OVER (PARTITION BY did ORDER BY tab, bkey, step) AS o
      FROM legends) WHERE lg <> '' GROUP BY did, lg) GROUP BY did),
visual_line AS (
  SELECT did, 'Type de visuels : ' || string_agg(visual, ' ; ' ORDER BY first) AS text FROM (
    SELECT did, visual, min(o) AS first FROM (
      SELECT did, visual, row_number() OVER (PARTITION BY did ORDER BY tab, pos) AS o FROM visuals
      WHERE visual IS NOT NULL) GROUP BY did, visual) GROUP BY did),
frags AS (
  SELECT did, tab, 0 AS kind, []::BIGINT[] AS bkey, []::BIGINT[] AS skey, name AS text FROM tabs WHERE name IS NOT NULL
  UNION ALL SELECT did, tab, 1, bkey, skey, text FROM texts
  UNION ALL SELECT did, {BIG}, 0, [], [], text FROM legend_line
  UNION ALL SELECT did, {BIG}, 1, [], [], text FROM visual_line),
dashboard_texts AS (
  SELECT did AS id, replace(string_agg({punctuate('text')}, ' ' ORDER BY tab, kind, bkey, skey), chr(10), ' ')
         AS content FROM frags GROUP BY did)"""
