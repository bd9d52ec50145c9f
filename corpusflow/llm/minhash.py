"""Near-duplicate documents by bottom-k sketches of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.bytetext import IS_SPACE
from corpusflow.llm.components import connected_components
from corpusflow.llm.tables import materialize
from corpusflow.llm.wordhash import mixed, shingle_sets

#: Hashes kept of each document.
SKETCH = 64
#: Chance that a pair just similar enough shares fewer sketch values than looked for.
MISS = 1e-10
#: Hashes that one block of documents holds, counting ROW_WEIGHT more for each document.
WEIGHT, ROW_WEIGHT = 1 << 19, 256
SETS = "doc_id long, node long, n_shingles long, sketch array<long>"


def least_overlap(percent: int, size: int) -> int:
    """How many of the ``size`` smallest hashes of a union two similar sets share, but for a chance of MISS."""
    p, total = percent / 100, 0.0
    for i in range(size + 1):
        total += comb(size, i) * p**i * (1 - p) ** (size - i)
        if total > MISS:
            return max(i, 1)
    return size


def read_sets(documents: DataFrame, words: int, keep: int | None = None) -> DataFrame:
    """(doc_id, node, n_shingles, sketch): ``node`` names the shingle set, ``sketch`` holds its ``keep`` smallest hashes."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch[at:at + 256]
                sets = list(shingle_sets(part["text"], ~IS_SPACE, words))
                nodes = [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) if s.size else None for s in sets]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "node": pd.array(nodes, "Int64"), "n_shingles": [s.size for s in sets],
                                    "sketch": [s[:keep].view(np.int64) for s in sets]})

    return documents.select("doc_id", "text").mapInPandas(read, SETS)


def inverted_lists(sets: DataFrame, percent: int, size: int) -> DataFrame:
    """(value, node): the retained values by which similar sets find each other.

    Similar sets share at least ``least`` retained values.  So of the retained
    values, rarest first, all but the last ``least`` - 1 are enough to meet on.
    Values that many documents hold, such as those of a common passage, mostly
    fall away by that.
    """
    least = F.least(F.lit(least_overlap(percent, size)), F.ceil(F.col("n_shingles") * percent / 100)).cast("int")
    postings = sets.select("node", least.alias("least"), F.explode("sketch").alias("value"))
    counts = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    shared = (postings.join(counts, "value").groupBy("node", "least")
              .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared")).where(F.size("shared") >= F.col("least")))
    return shared.select("node", F.explode(F.slice("shared", F.lit(1), F.size("shared") - F.col("least") + 1)).alias("entry")).select(
        "entry.value", "node")


def comparisons(lists: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(blocks, pairs): (node, block) for every listed node, and the (x, y) of blocks that hold all candidate pairs.

    Each node joins the block of its longest list, so a family of near copies
    lies in one block or few and is not compared again for every value it
    shares.  Long lists make several blocks of about WEIGHT hashes.
    """
    lengths = lists.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    home = (lists.join(lengths, "value").groupBy("node").agg(F.max(F.struct("n", "value")).getField("value").alias("value"))
            .join(sizes, "node"))
    parts = home.groupBy("value").agg(F.ceil(F.sum(F.col("n_shingles") + ROW_WEIGHT) / WEIGHT).alias("parts"))
    blocks = materialize(home.join(parts, "value").select("node", F.xxhash64(
        "value", F.pmod(F.xxhash64("node"), F.col("parts"))).alias("block")))
    met = lists.join(blocks, "node").groupBy("value").agg(F.collect_set("block").alias("met"))
    pairs = (met.select(F.explode("met").alias("x"), "met").select("x", F.explode("met").alias("y"))
             .where("x <= y").distinct())
    return blocks, pairs


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of ``sets`` share; 0 on the diagonal."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for at in range(0, int(shared.sum()), 2048):
        first, end = np.searchsorted(column, (at, at + 2048))
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[first:end], column[first:end] - at] = 1
        total += has @ has.T
    np.fill_diagonal(total, 0)
    return total


def similar(sets: list[np.ndarray], percent: int, size: int) -> np.ndarray:
    """Which two of ``sets`` (ascending hashes) are similar: an estimate from sketches first, then the whole sets.

    Below the smaller of two sketches' largest values both sets are known in
    full, so what lies there is a sketch of their union.
    """
    sketches = [s[:size] for s in sets]
    common = common_counts(sketches)
    reach = np.array([s[-1] if len(s) == size else np.iinfo(np.uint64).max for s in sketches], np.uint64)
    known = np.stack([np.searchsorted(s, reach, side="right") for s in sketches])  # of set i up to the reach of set j
    union = np.minimum(known, np.diag(known)[:, None]) + np.minimum(known, np.diag(known)[:, None]).T - common
    likely = common >= union * (least_overlap(percent, size) / size)
    close = np.zeros_like(likely)
    some = np.flatnonzero(likely.any(axis=1))
    if some.size:
        common = common_counts([sets[i] for i in some]).astype(np.int64)
        lengths = np.array([len(sets[i]) for i in some])
        close[np.ix_(some, some)] = (100 * common >= percent * (lengths[:, None] + lengths - common)) & (common > 0)
    return close & likely


def spanning(close: np.ndarray) -> list[tuple[int, int]]:
    """Links that join each group of a symmetric matrix, one fewer than it has members."""
    links, left = [], close.any(axis=1)
    while left.any():
        frontier = [int(np.argmax(left))]
        left[frontier[0]] = False
        while frontier:
            member = frontier.pop()
            found = np.flatnonzero(close[member] & left)
            left[found] = False
            links.extend((member, int(x)) for x in found)
            frontier.extend(found.tolist())
    return links


def near_copy_links(documents: DataFrame, sets: DataFrame, percent: int, words: int, size: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of ``sets``."""
    lists = materialize(inverted_lists(sets, percent, size))
    blocks, pairs = comparisons(lists, sets.select("node", "n_shingles"))
    chosen = sets.join(blocks, "node").select("doc_id", "node", "block")
    # A repeated doc_id may bring other texts along, which the node tells apart.
    members = materialize(read_sets(documents.join(chosen.select("doc_id"), "doc_id", "left_semi"), words)
                          .join(chosen, ["doc_id", "node"]).select("block", "node", F.col("sketch").alias("hashes"))
                          .dropDuplicates(["node"]))
    ends = pairs.select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    total = members.agg(F.sum(F.size("hashes") + ROW_WEIGHT)).first()[0] or 0
    task = F.pmod(F.xxhash64("x", "y"), F.lit(1 + 8 * total // WEIGHT))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, part in rows.groupby(["x", "y"]):
            if len(part) > 1:
                nodes = part["node"].to_numpy()
                close = similar([np.asarray(h, np.int64).view(np.uint64) for h in part["hashes"]], percent, size)
                links.extend((nodes[i], nodes[j]) for i, j in spanning(close))
        return pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])

    return ends.join(members, "block").groupBy(task.alias("task")).applyInPandas(compare, "a long, b long")


def near_copy_classes(documents: DataFrame, percent: int = 85, words: int = 5, size: int = SKETCH) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    A document's set holds the distinct runs of ``words`` words of its whole
    text, A-Z lower-cased and split at ASCII white space; a text with fewer
    words has one run of all of them.  Documents link if their sets share at
    least ``percent`` in a hundred of their union.  ``component_id`` is the
    smallest doc_id reachable over links and ``kept`` marks the document that
    has it.

    Every set keeps its ``size`` smallest hashes, all from one hash function.
    Documents that share enough of them are compared, first by the sketch of
    their union, then on their whole sets.  A pair at the very threshold is
    overlooked with a chance of MISS.  Null, empty and blank texts have
    ``n_shingles`` 0 and link with nothing.  Repeated rows stay repeated; rows
    without a doc_id link too, but are never ``kept``.
    """
    read = materialize(read_sets(documents, words, size))
    sets = materialize(read.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    roots = connected_components(near_copy_links(documents, sets, percent, words, size)).withColumnRenamed("node", "of")
    linked = materialize(sets.select("node", "doc_id").join(roots, F.col("node") == F.col("of"), "left")
                         .select("node", "doc_id", F.coalesce("root", "node").alias("root")))
    classes = linked.join(linked.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("node", "component_id")
    return read.join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(False)).alias("kept"))
