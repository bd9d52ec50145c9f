"""Change detection: compare a remote snapshot with the ledger of the last sync.

Raw detectors (``detect_*``) work row by row on the snapshot as it is, with
exact id matching.  ``change_set`` is what the sync jobs use: the snapshot is
first resolved to one row per trimmed id, then one full outer join on ``id``
classifies every id as create, update or delete.  Revisions always compare as
numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.revisions import revision_number
from corpusflow.operators.keys import resolve_remote, survey_state
from corpusflow.sources.addresses import ADDRESS, read_at, with_addresses

ACTIONS = ("create", "update", "delete")


def _ledger(ledger: DataFrame) -> DataFrame:
    return ledger.select("id", F.col("rev").alias("ledger_rev"))


def detect_creates(snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Snapshot rows whose id is not in the ledger (repeats kept)."""
    return snapshot.select("id").join(ledger.select("id"), "id", "left_anti")


def detect_updates(snapshot: DataFrame, ledger: DataFrame, style: str = "dash") -> DataFrame:
    """Snapshot rows in the ledger whose revision number is strictly greater."""
    remote = snapshot.select("id", revision_number("rev", style).alias("rev"))
    return (remote.join(_ledger(ledger), "id", "inner")
            .filter(F.col("rev") > F.col("ledger_rev"))
            .select("id", "rev", "ledger_rev"))


def detect_deletes(snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows whose id matches no snapshot id exactly."""
    return ledger.select("id", "rev").join(snapshot.select("id"), "id", "left_anti")


def changed_ids(creates: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct union of created and updated ids."""
    return creates.select("id").unionByName(updates.select("id")).distinct()


def filter_active(snapshot: DataFrame) -> DataFrame:
    """Survey rows whose doc is one JSON object with ``state`` exactly 'active'."""
    return (snapshot.withColumn("state", survey_state("doc"))
            .filter(F.col("state") == "active"))


def detect_active_changes(snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Creates and updates among active survey rows (repeats kept)."""
    active = filter_active(snapshot).select("id", revision_number("rev", "cast").alias("rev"))
    joined = active.join(_ledger(ledger).withColumn("known", F.lit(True)), "id", "left")
    action = (F.when(F.col("known").isNull(), "create")
              .when(F.col("rev") > F.col("ledger_rev"), "update"))
    return (joined.select("id", action.alias("action"), "rev")
            .filter(F.col("action").isNotNull()))


def detect_soft_deletes(snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger ids absent from the snapshot or with a remote row in state 'deleted'."""
    remote = (snapshot.select("id", (survey_state("doc") == "deleted").alias("deleted"))
              .groupBy("id").agg(F.max(F.coalesce("deleted", F.lit(False))).alias("deleted")))
    return (ledger.select("id").join(remote, "id", "left")
            .filter(F.col("deleted").isNull() | F.col("deleted"))
            .select("id"))


def change_set(snapshot: DataFrame, ledger: DataFrame, collection: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """``id, action, rev`` for one collection, one row per changed id.

    Surveys are state-aware: only ``active`` surveys are created or updated, and
    a remote state ``deleted`` deletes.  Dashboards and documents compare
    revisions only.  An id only in the ledger is always a delete.

    ``carry`` adds columns of the chosen remote row to created and updated ids
    (NULL for deletes).  The diff itself moves ids, revisions and row
    addresses; the columns are read last, for the changed ids only.
    """
    derived = {"state": survey_state("doc")} if collection == "survey" else {}
    if carry:
        snapshot = with_addresses(snapshot)
        derived[ADDRESS] = F.col(ADDRESS)
    remote = resolve_remote(snapshot, collection, carry=[], derived=derived, tie_break=ADDRESS if carry else None)
    joined = remote.withColumn("remote", F.lit(True)).join(
        _ledger(ledger).withColumn("known", F.lit(True)), "id", "full_outer")
    newer = F.col("rev") > F.col("ledger_rev")
    if collection == "survey":
        active = F.col("state") == "active"
        action = (F.when(F.col("remote").isNull(), "delete")
                  .when(F.col("known").isNotNull() & (F.col("state") == "deleted"), "delete")
                  .when(active & F.col("known").isNull(), "create")
                  .when(active & newer, "update"))
    else:
        action = (F.when(F.col("remote").isNull(), "delete")
                  .when(F.col("known").isNull(), "create")
                  .when(newer, "update"))
    changed = joined.withColumn("action", action).filter(F.col("action").isNotNull())
    if not carry:
        return changed.select("id", "action", "rev")
    address = F.when(F.col("action") != "delete", F.col(ADDRESS)).alias(ADDRESS)
    return read_at(changed.select("id", "action", "rev", address), snapshot, list(carry))


def stale_revisions(resolved: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ids whose remote revision is behind the ledger: the diff ignores them."""
    return (resolved.select("id", F.col("rev").alias("remote_rev"))
            .join(_ledger(ledger), "id", "inner")
            .filter(F.col("remote_rev") < F.col("ledger_rev"))
            .select("id", "remote_rev", "ledger_rev"))
