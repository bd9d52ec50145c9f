"""Keys and revisions of remote snapshots.

A snapshot may repeat an id (several versions, padded ids).  ``resolve_remote``
keeps one row per trimmed id with its highest revision.  It is a plain
``groupBy`` with ``max_by``, so Spark combines map-side before the shuffle and
a hot id costs one partial row per task, not one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.jsontext import field_text, is_json_object
from corpusflow.functions.revisions import COLLECTION_STYLE, order_key, revision_number
from corpusflow.functions.text import strip_ws


def _has(df: DataFrame, name: str) -> bool:
    return name in df.columns


def remote_revision(df: DataFrame, collection: str) -> Column:
    """Revision number of a snapshot row under its collection's rule."""
    if collection == "console":
        raw = F.coalesce(*[F.col(c) for c in ("rev", "_rev") if _has(df, c)])
    else:
        raw = F.col("rev")
    return revision_number(raw, COLLECTION_STYLE[collection])


def resolve_remote(snapshot: DataFrame, collection: str, carry: list[str] | None = None,
                   derived: dict[str, Column] | None = None, tie_break: str | None = None) -> DataFrame:
    """One row per trimmed id: ``id, rev, n_rows`` and the ``carry`` columns
    (default: every raw column but ``id`` and ``rev``) plus ``derived`` per-row
    expressions, taken from the row with the highest revision (NULL lowest;
    ties go to the highest ``tie_break`` field, or arbitrarily without one).
    ``rev`` is the parsed revision number.

    Only the carried columns travel through the shuffle, so callers that need
    no payload pass ``carry=[]`` and move ids and revisions only."""
    if carry is None:
        carry = [c for c in snapshot.columns if c not in ("id", "rev")]
    derived = derived or {}
    rows = snapshot.select(
        strip_ws("id").alias("id"),
        remote_revision(snapshot, collection).alias("rev"),
        *[F.col(c) for c in carry],
        *[expr.alias(name) for name, expr in derived.items()],
    )
    fields = list(carry) + list(derived)
    aggs = [F.max("rev").alias("rev"), F.count(F.lit(1)).alias("n_rows")]
    if fields:
        rank = order_key(F.col("rev"))
        if tie_break:
            rank = F.struct(rank.alias("rev"), F.col(tie_break).alias("tie"))
        aggs.append(F.max_by(F.struct(*fields), rank).alias("best"))
    grouped = rows.groupBy("id").agg(*aggs)
    return grouped.select("id", "rev", *([F.col("best." + f).alias(f) for f in fields]), "n_rows")


def survey_state(doc) -> Column:
    """Top-level ``state`` string of a survey; NULL unless the doc is one JSON object."""
    return field_text(doc, "state")


def normalize_keys(snapshot: DataFrame) -> DataFrame:
    """Dashboard keys from candidate columns: ``id, rev_raw, rev_num``."""
    doc = F.col("doc")
    obj = is_json_object(doc)

    def nested(field):
        return F.when(obj, F.get_json_object(doc, f"$.{field}"))

    ids = [F.col("id")] if _has(snapshot, "id") else []
    revs = ([F.col("rev")] if _has(snapshot, "rev") else []) + [nested("rev")]
    revs += ([F.col("_rev")] if _has(snapshot, "_rev") else []) + [nested("_rev")]
    rev_raw = F.coalesce(*revs)
    return snapshot.select(
        F.coalesce(*ids, nested("id")).alias("id"),
        rev_raw.alias("rev_raw"),
        revision_number(rev_raw, "digits").alias("rev_num"),
    )


def ledger_snapshot(snapshot: DataFrame) -> DataFrame:
    """Every snapshot row as a ledger row ``(id, rev)``: id and revision from
    the first present candidate among columns and the doc's fields."""
    doc = F.col("doc")
    obj = is_json_object(doc)

    def nested(field):
        return F.when(obj, F.get_json_object(doc, f"$.{field}"))

    ids = [F.col(c).cast("string") for c in ("_id", "id") if _has(snapshot, c)] + [nested("_id"), nested("id")]
    revs = [F.col(c).cast("string") for c in ("_rev", "rev") if _has(snapshot, c)] + [nested("_rev"), nested("rev")]
    return snapshot.select(
        strip_ws(F.coalesce(*ids)).alias("id"),
        revision_number(F.coalesce(*revs), "cast").alias("rev"),
    )


def resolve_snapshot_duplicates(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Per collection and trimmed non-empty id: ``collection, id, rev, n_rows, doc``."""
    parts = []
    for collection, snapshot in snapshots.items():
        resolved = resolve_remote(snapshot.select(*[c for c in ("id", "rev", "_rev", "doc")
                                                    if c in snapshot.columns]), collection)
        parts.append(resolved.filter(F.col("id") != "").select(
            F.lit(collection).alias("collection"), "id", "rev", "n_rows", "doc"))
    return _union_all(parts)


def reject_invalid_payloads(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Rows that cannot be used, with the first failing check as ``reason``."""
    parts = []
    for collection, snapshot in snapshots.items():
        reason = (F.when(strip_ws(F.coalesce(F.col("id"), F.lit(""))) == "", "blank_id")
                  .when(F.col("doc").isNull(), "null_doc")
                  .when(~is_json_object("doc"), "not_json_object")
                  .when(remote_revision(snapshot, collection).isNull(), "bad_revision"))
        parts.append(snapshot.select(F.lit(collection).alias("collection"), "id", reason.alias("reason"))
                     .filter(F.col("reason").isNotNull()))
    return _union_all(parts)


def commit_rows(snapshots: dict[str, DataFrame]) -> DataFrame:
    """New ledger rows per collection: highest revision per trimmed non-empty id."""
    parts = []
    for collection, snapshot in snapshots.items():
        rows = snapshot.select(strip_ws("id").alias("id"), remote_revision(snapshot, collection).alias("rev"))
        parts.append(rows.filter(F.col("id") != "").groupBy("id").agg(F.max("rev").alias("rev"))
                     .select(F.lit(collection).alias("collection"), "id", "rev"))
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
