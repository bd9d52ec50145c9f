"""Near-duplicate documents by SimHash fingerprints compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.components import connected_components
from corpusflow.llm.tables import carried, materialize, restored, row_key, set_aside

#: Fingerprints in one tile: a tile pair takes TILE * TILE comparisons in one task.
TILE = 4096


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the word shingles of ``text``; 0 without words.

    Words are split at ASCII white space, A-Z lower-cased.  Every shingle
    counts as often as it occurs; a bit is set if over half the shingle hashes
    have it.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    data = b" ".join(parts)
    width = min(words, len(parts))
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(parts) - width + 1
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    starts, ends = starts[:n].tolist(), ends[width - 1:].tolist()
    for at in range(0, n, 65536):  # bounded memory for very long texts
        hashes = np.array([digest(data[s:e], 42) for s, e in zip(starts[at:at + 65536], ends[at:at + 65536])], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def spanning_links(prints: np.ndarray, other: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """Links that join what lies within ``radius`` bits, one fewer than each group has members.

    Compares ``prints`` with each other, or each of ``prints`` with each of
    ``other``.  A group of n close fingerprints gives n - 1 links, not all its
    pairs.
    """
    against = prints if other is None else other
    hit, hit_other = np.zeros(len(prints), bool), np.zeros(len(against), bool)
    for at in range(0, len(prints), 256):
        close = np.bitwise_count(prints[at:at + 256, None] ^ against[None, :]) <= radius
        if other is None:
            close[np.arange(len(close)), np.arange(at, at + len(close))] = False
        hit[at:at + 256] = close.any(axis=1)
        hit_other |= close.any(axis=0)
    rest = prints[hit] if other is None else np.concatenate([prints[hit], against[hit_other]])
    links = []
    while rest.size:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and rest.size:
            member = frontier.pop()
            near = np.bitwise_count(rest ^ member) <= radius
            if near.any():
                found = rest[near]
                links.extend((int(member), int(x)) for x in found)
                frontier.extend(found)
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    Fingerprints within ``radius`` bits agree on at least one of ``radius`` + 1
    equal blocks of bits, so only tiles that share a block are compared.  A
    tile holds fingerprints of one population count; tile pairs whose counts
    differ by more than ``radius`` are skipped, as no pair in them can be close.
    Small groups make one tile whatever their counts.
    """
    blocks = radius + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    part = F.array(*[F.shiftrightunsigned("fp", lo).bitwiseAND((1 << (hi - lo)) - 1 if hi - lo < 64 else -1)
                     for lo, hi in zip(edges, edges[1:])])
    parts = prints.select("fp", F.posexplode(part).alias("block", "value"))
    count = F.bit_count("fp")
    sizes = parts.groupBy("block", "value", count.alias("ones")).agg(F.count("*").alias("n"))
    large = (sizes.groupBy("block", "value").agg(F.sum("n").alias("n"), F.map_from_entries(
        F.collect_list(F.struct("ones", "n"))).alias("by_ones")).where(F.col("n") > tile).drop("n"))
    placed = (parts.join(large, ["block", "value"], "left")
              .withColumn("ones", F.when(F.col("by_ones").isNotNull(), count).otherwise(F.lit(-1)))
              .withColumn("cut", F.when(F.col("ones") >= 0, F.pmod(
                  F.xxhash64("fp"), F.ceil(F.try_element_at("by_ones", "ones") / tile)).cast("int")).otherwise(0)))
    keys = ["block", "value", "ones", "cut"]
    tiles = materialize(placed.groupBy(*keys).agg(F.sort_array(F.collect_list("fp")).alias("fps"))
                        .where((F.size("fps") > 1) | (F.col("ones") >= 0)))
    own = tiles.select("fps", F.lit(None).cast("array<long>").alias("others"))
    split = tiles.where("ones >= 0")
    pairs = (split.alias("x").join(split.alias("y"), ["block", "value"])
             .where((F.abs(F.col("x.ones") - F.col("y.ones")) <= radius)
                    & (F.struct("x.ones", "x.cut") < F.struct("y.ones", "y.cut")))
             .select(F.col("x.fps").alias("fps"), F.col("y.fps").alias("others")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for fps, others in zip(batch["fps"], batch["others"]):
                other = None if others is None else np.asarray(others, np.int64).view(np.uint64)
                links.extend(spanning_links(np.asarray(fps, np.int64).view(np.uint64), other, radius))
            yield pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return own.union(pairs).mapInPandas(compare, "a long, b long")


def simhash_groups(documents: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, row, fp, component_id) of every document.

    ``fp`` is the fingerprint as a long, ``row`` a hash of the whole row.
    Documents link if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id reachable over links, null only
    where no document of the group has an id.  Null, empty and blank texts have
    fingerprint 0 and link like any other.  Repeated rows stay repeated.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must lie between 0 and 63")

    @F.pandas_udf("long")
    def signature(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, words) for t in batch], np.uint64).view(np.int64))

    signed = materialize(documents.select("doc_id", row_key(documents).alias("row"), signature("text").alias("fp")))
    prints = materialize(signed.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(prints.select("fp"), radius))
    linked = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = materialize(linked.join(smallest, "root").select("fp", "component_id"))
    return signed.join(groups, "fp").select("doc_id", "row", "fp", "component_id")


def keep_one_per_group(documents: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``documents`` with one row of every near-duplicate group.

    The row with the smallest doc_id stays (rows without an id come last, equal
    ids go by row hash).  Of rows repeated in full one stays.
    """
    groups = simhash_groups(documents, words, radius)
    order = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), "row")
    # A group without any id is known by the smallest row hash of its fingerprint.
    best = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp")).alias("own")).agg(
        F.min(order).getField("row").alias("_row"))
    names = set_aside(documents)
    rows = documents.select(*carried(names), row_key(documents).alias("_row"))
    kept = rows.join(best.select("_row").distinct(), "_row", "left_semi")
    return kept.dropDuplicates(["_row"]).select(*restored(names))
