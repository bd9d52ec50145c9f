"""Hard negatives for contrastive training: other-label vectors nearly as close as a positive.

Vectors are stored in blocks along a Hilbert curve, each with the smallest and
largest value of every dimension.  From these, interval arithmetic bounds the
scores a block can hold, so an anchor reads only blocks that its score windows
can meet.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.tables import broadcast_if_small, materialize
from corpusflow.session import new_run_dir

#: Vectors in a block, anchors that meet a block in one task, and blocks whose bounds one task works out.
BLOCK, ANCHORS, ZONES = 1024, 2048, 8192
#: Anchors whose scores a task holds at once.
SCORED = 256
#: The curve runs through this many dimensions, those that vary most, with as many bits each.
CURVE_DIMENSIONS, CURVE_BITS = 15, 4
NO_BOUND = 1 << 62
STORED = ("block long, low_label long, high_label long, ids array<long>, labels array<long>, vectors array<long>, "
          "low array<long>, high array<long>")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (one row each, ``bits`` bits a column) on a Hilbert curve."""
    x = cells.T.astype(np.uint64)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):  # undo the turns of every coarser level
        below = np.uint64((1 << bit) - 1)
        for axis in x:
            turned = axis >> np.uint64(bit) & one == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & below).astype(np.uint64)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> np.uint64(bit) & one == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << one | (axis >> np.uint64(bit) & one)
    return place


def table_of(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``width``; missing dimensions are 0."""
    table = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(table, vectors):
        row[:len(vector)] = vector
    return table


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of rows; in floating point where that is exact."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def write_blocks(points: DataFrame, path: str, block: int) -> int:
    """Write (vec_id, label, vector) as blocks with zone maps; returns the number of dimensions."""
    ranges = (points.select(F.posexplode("vector").alias("i", "x")).groupBy("i")
              .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.coalesce(F.variance("x"), F.lit(0.0)).alias("spread"))
              .orderBy("i").collect())
    width = len(ranges)
    axes = sorted(range(width), key=lambda i: -ranges[i]["spread"])[:CURVE_DIMENSIONS]
    low, high = (np.array([ranges[i][x] for i in axes], float) for x in ("low", "high"))

    @F.pandas_udf("long")
    def place(vectors: pd.Series) -> pd.Series:
        if not axes:
            return pd.Series(np.zeros(len(vectors), np.int64))
        share = (table_of(vectors, width)[:, axes] - low) / np.maximum(high - low, 1)
        cells = np.clip(share * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.uint64)
        return pd.Series(hilbert_index(cells, CURVE_BITS).view(np.int64))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting = TaskContext.get().partitionId() << 32, pd.DataFrame()
        for batch in [*batches, None]:
            waiting = waiting if batch is None else pd.concat([waiting, batch])
            while len(waiting) >= block or batch is None and len(waiting):
                rows, waiting = waiting[:block], waiting[block:]
                table, labels = table_of(rows["vector"], width), rows["label"].to_numpy()
                yield pd.DataFrame({
                    "block": [number], "low_label": [labels.min()], "high_label": [labels.max()], "ids": [rows["vec_id"].to_numpy()],
                    "labels": [labels], "vectors": [table.ravel()], "low": [table.min(axis=0)], "high": [table.max(axis=0)]})
                number += 1

    order = ["label", "place", "vec_id"]
    parts = max(1, points.count() // (16 * block))
    (points.withColumn("place", place("vector")).repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .select("vec_id", "label", "vector").mapInPandas(cut, STORED).write.parquet(path))
    return width


def chosen_blocks(asked: DataFrame, blocks: DataFrame, width: int, same: bool, nearest: bool) -> DataFrame:
    """(block, vec_id): the blocks that each row's windows (lows, highs) can meet, or only the most promising one."""
    zones = blocks.select("block", "low_label", "high_label", "low", "high")
    groups, chunks = (max(1, -(-df.count() // size)) for df, size in ((zones, ZONES), (asked, ANCHORS)))
    left = asked.withColumns({"chunk": F.pmod(F.xxhash64("vec_id"), F.lit(chunks)), "zone": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    right = zones.withColumns({"zone": F.pmod(F.xxhash64("block"), F.lit(groups)), "chunk": F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))})

    def bound(rows: pd.DataFrame, zone: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(zone):
            return pd.DataFrame({"block": [], "vec_id": [], "most": []}, dtype="int64")
        vectors, low, high = table_of(rows["vector"], width), table_of(zone["low"], width), table_of(zone["high"], width)
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        most, least = product(up, high) + product(down, low), product(up, low) + product(down, high)
        label = rows["label"].to_numpy()[:, None]
        first, last = zone["low_label"].to_numpy(), zone["high_label"].to_numpy()
        usable = (first <= label) & (label <= last) if same else (first != label) | (last != label)
        meets = np.zeros_like(usable)
        for i, (lows, highs) in enumerate(zip(rows["lows"], rows["highs"])):
            for a, b in zip(lows, highs):
                meets[i] |= (most[i] >= a) & (least[i] <= b)
        i, j = np.nonzero(usable & meets)
        return pd.DataFrame({"block": zone["block"].to_numpy()[j], "vec_id": rows["vec_id"].to_numpy()[i], "most": most[i, j]})

    found = left.groupBy("zone", "chunk").cogroup(right.groupBy("zone", "chunk")).applyInPandas(bound, "block long, vec_id long, most long")
    return found.groupBy("vec_id").agg(F.max_by("block", "most").alias("block")) if nearest else found.drop("most")


def best_in_block(rows: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, same: bool,
                  k: int) -> Iterator[pd.DataFrame]:
    """For each i (anchor_id, i, vec_id, score): the ``k`` best of a block in window i of every row, by its ``scores``."""
    own, label, least, most, windows = (np.array(x) for x in (
        rows["vec_id"], rows["label"], rows["lows"].map(min), rows["highs"].map(max), rows["lows"].map(len)))
    # Only what some window can take is sorted.
    row, at = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]) & (ids != own[:, None])
                         & ((labels == label[:, None]) == same))
    order = np.lexsort((ids[at], -scores[row, at], row))
    row, at = row[order], at[order]
    score = scores[row, at]
    lows, highs = (table_of(rows[x], windows.max()) for x in ("lows", "highs"))
    for i in range(windows.max()):
        fits = np.flatnonzero((score >= lows[row, i]) & (score <= highs[row, i]) & (i < windows[row]))
        rank = np.arange(len(fits)) - np.searchsorted(row[fits], row[fits])
        best = fits[rank < k]
        yield pd.DataFrame({"anchor_id": own[row[best]], "i": i, "vec_id": ids[at[best]], "score": score[best]})


def best_in_windows(asked: DataFrame, blocks: DataFrame, width: int, same: bool, k: int, nearest: bool = False) -> DataFrame:
    """(anchor_id, i, rank, vec_id, score): the ``k`` best rows in each window i of every row of ``asked``.

    Looks among rows of the same or of other labels and never returns the row itself.
    """
    reads = materialize(chosen_blocks(asked, blocks, width, same, nearest))
    # One narrow row a block: joining it must not move the stored vectors.
    busy = broadcast_if_small(materialize(reads.groupBy("block").agg(F.ceil(F.count("*") / ANCHORS).alias("chunks"))))
    stored = (blocks.select("block", "ids", "labels", "vectors").join(busy, "block")
              .select("block", "ids", "labels", "vectors", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk")))
    asks = (reads.join(busy, "block").join(asked, "vec_id")
            .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks"))).drop("chunks"))

    def look(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "i": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(block):
            ids, labels = np.asarray(block["ids"][0]), np.asarray(block["labels"][0])
            table = np.asarray(block["vectors"][0], np.int64).reshape(len(ids), width)
            for start in range(0, len(rows), SCORED):
                part = rows[start:start + SCORED]
                found += best_in_block(part, ids, labels, product(table_of(part["vector"], width), table), same, k)
        return pd.concat(found)

    found = asks.groupBy("block", "chunk").cogroup(stored.groupBy("block", "chunk")).applyInPandas(
        look, "anchor_id long, i int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "i").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, block: int = BLOCK) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training triplets.

    ``vectors`` holds vec_id, embedding and label; ``is_anchor`` picks the
    anchors by them.  Components x become the integers floor(``scale`` * x) and
    a row's score is its inner product with the anchor.  An anchor's positives
    are its best ``positives`` other rows of the same label.  For each positive
    come the best ``negatives`` rows of other labels that score at most as
    high as the positive and at least ``percent`` in a hundred of that; so a
    positive with a negative score has none.  Equal scores go to the smaller
    vec_id.

    Rows without an id, label or vector, or with null or non-finite components,
    take no part.  Missing dimensions count as 0.  Rows sharing a vec_id count
    once, by the smallest label and vector.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"), is_anchor.alias("anchor"))
    points = materialize(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
                         .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*"))
    path = os.path.join(new_run_dir(vectors.sparkSession, "hard_negatives"), "blocks")
    width = write_blocks(points.drop("anchor"), path, block)
    blocks = vectors.sparkSession.read.schema(STORED).parquet(path)

    def window(low: Column, high: Column) -> dict[str, Column]:
        return {"lows": low, "highs": high}

    anchors = points.where("anchor").select("vec_id", "label", "vector")
    everything = window(F.array(F.lit(-NO_BOUND)), F.array(F.lit(NO_BOUND)))
    # The most promising block of each anchor gives a score that its positives reach at least.
    first = best_in_windows(anchors.withColumns(everything), blocks, width, True, positives, nearest=True)
    reached = first.where(F.col("rank") == positives).select(F.col("anchor_id").alias("vec_id"), F.col("score").alias("reached"))
    asked = materialize(anchors.join(reached, "vec_id", "left").withColumns(
        window(F.array(F.coalesce("reached", F.lit(-NO_BOUND))), F.array(F.lit(NO_BOUND)))).drop("reached"))
    positive = materialize(best_in_windows(asked, blocks, width, True, positives))

    found = positive.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).getField("score").alias("highs"))
    asked = materialize(anchors.join(found.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumns(
        window(F.expr(f"transform(highs, s -> ({percent} * s + 99) div 100)"), F.col("highs"))))
    negative = best_in_windows(asked, blocks, width, False, negatives).withColumns({"of": F.col("i") + 1, "negative_score": F.col("score")})
    return (negative.select("anchor_id", "of", "rank", F.col("vec_id").alias("negative_id"), "negative_score")
            .join(positive.select("anchor_id", F.col("rank").alias("of"), F.col("vec_id").alias("positive_id"),
                                  F.col("score").alias("positive_score")), ["anchor_id", "of"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
