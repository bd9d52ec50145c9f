"""Change classification on generated snapshots against a plain statement of the rules."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.operators.changes import change_set

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"
IDS = ["a", "b", "c", "d"]
REVS = [None, "1", "2", "10", " 3 ", "3-ab", "4a5", "v2", "x", "99999999999"]
STATES = ["active", "deleted", "draft", "Active", None]


def number(rev, style):
    if rev is None:
        return None
    s = rev.strip(WS)
    if style == "dash":
        s = s.split("-", 1)[0].strip(WS)
    if style == "digits":
        m = re.match(r"[0-9]+", s)
        s = m.group(0) if m else ""
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    value = int(s)
    return value if -2**31 <= value < 2**31 else None


def expected(snapshot, ledger, collection):
    style = {"survey": "cast", "console": "digits", "document": "dash"}[collection]
    best = {}
    for item, rev, doc in snapshot:
        key = item.strip(WS)
        n = number(rev, style)
        rank = -(2**63) if n is None else n
        if key not in best or rank > best[key][0]:
            best[key] = (rank, n, doc)
    known = dict(ledger)
    out = {}
    for key, (_, n, doc) in best.items():
        state = None
        if doc is not None:
            try:
                value = json.loads(doc)
                state = value.get("state") if isinstance(value, dict) else None
            except ValueError:
                state = None
        newer = key in known and n is not None and known[key] is not None and n > known[key]
        if collection == "survey":
            if key in known and state == "deleted":
                out[key] = ("delete", n)
            elif state == "active" and key not in known:
                out[key] = ("create", n)
            elif state == "active" and newer:
                out[key] = ("update", n)
        elif key not in known:
            out[key] = ("create", n)
        elif newer:
            out[key] = ("update", n)
    for key in known:
        if key not in best:
            out[key] = ("delete", None)
    return out


rows = st.lists(st.tuples(st.sampled_from(IDS + [" a", "b "]), st.sampled_from(REVS),
                          st.sampled_from(STATES)), max_size=8)
ledgers = st.dictionaries(st.sampled_from(IDS), st.one_of(st.none(), st.integers(0, 12)), max_size=4)


@settings(max_examples=15, deadline=None)
@given(rows, ledgers, st.sampled_from(["survey", "console", "document"]))
def test_change_set_follows_the_rules(spark, snapshot_rows, ledger, collection):
    # Distinct states per (id, revision number) keep the highest-revision row unambiguous.
    style = {"survey": "cast", "console": "digits", "document": "dash"}[collection]
    seen, snapshot = {}, []
    for item, rev, state in snapshot_rows:
        key = (item.strip(WS), number(rev, style))
        if key in seen:
            continue
        seen[key] = True
        snapshot.append((item, rev, None if state is None else json.dumps({"state": state})))
    snap_df = spark.createDataFrame(snapshot, "id string, rev string, doc string")
    if collection == "console":
        snap_df = snap_df.selectExpr("id", "rev", "CAST(NULL AS STRING) AS _rev", "doc")
    ledger_df = spark.createDataFrame(list(ledger.items()), "id string, rev int")
    got = {r.id: (r.action, r.rev) for r in change_set(snap_df, ledger_df, collection).collect()}
    assert got == expected(snapshot, list(ledger.items()), collection)
