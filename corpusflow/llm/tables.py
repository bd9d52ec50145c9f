"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.session import checkpoint_dir

# A side of at most this many narrow rows (some tens of MB) may be broadcast.
BROADCAST_ROWS = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A broadcast hint for a materialized side that was counted and is small.

    A larger side keeps the shuffled join, whose skewed partitions adaptive
    execution splits.
    """
    return F.broadcast(df) if df.count() <= rows else df


def ascii_lower(text: Column | str) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_key(df: DataFrame) -> Column:
    """Hash of all columns of a row: equal for repeated rows only."""
    return F.xxhash64(*[F.col(f"`{name}`") for name in df.columns])


def keep_columns(df: DataFrame, own: list[str]) -> DataFrame:
    """``df`` without columns whose names the operator is about to add."""
    taken = {name.lower() for name in own}
    return df.select(*[F.col(f"`{name}`") for name in df.columns if name.lower() not in taken])


def set_aside(df: DataFrame, replaced: Iterable[str] = ()) -> dict[str, str]:
    """For each column of ``df`` but the replaced ones a name to carry it under.

    While an operator works, the table's own columns bear these names, so that
    they cannot clash with the operator's columns; see ``carried`` and ``restored``.
    """
    taken = {name.lower() for name in replaced}
    return {name: f"column_{i}" for i, name in enumerate(df.columns) if name.lower() not in taken}


def carried(names: dict[str, str]) -> list[Column]:
    """The columns of a table under the names from ``set_aside``."""
    return [F.col(f"`{name}`").alias(held) for name, held in names.items()]


def restored(names: dict[str, str]) -> list[Column]:
    """The carried columns under their own names again."""
    return [F.col(held).alias(name) for name, held in names.items()]


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, train: Column,
                    per_class: int, max_chars: int):
    """Up to ``per_class`` labelled texts of each class, collected for fitting.

    Rows are chosen by a hash of their id, so the sample does not depend on
    partitioning.  Texts over ``max_chars`` are left out of the sample only.
    Returns (texts, labels as 0/1); at most ``2 * per_class`` rows leave the
    executors.
    """
    order = F.xxhash64("doc_id", F.lit(label))
    usable = (labels.where(train & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).alias("y")))
    chosen = None
    for y in (0, 1):
        part = usable.where(F.col("y") == y).orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (documents.select("doc_id", "text").where(F.length("text").between(1, max_chars))
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(4 * per_class).collect())
    return [r["text"] for r in rows], [r["y"] for r in rows]
