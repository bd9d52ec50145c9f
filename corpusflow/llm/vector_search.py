"""Exact nearest vectors by inner product from an impact-ordered index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.tables import materialize

#: Vectors in one index block and queries sent to it at once: the size of one task.
BLOCK, QUERIES = 16384, 2048


class ImpactIndex:
    """Postings (vector, dimension, impact) of a block, in segments by quantised impact.

    A posting's impact is the size of its component; its quantised impact is
    the number of bits of that size.  Segments are read from the largest
    impact down.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.level = np.frexp(np.abs(vectors).astype(float))[1]
        self.levels = np.unique(self.level)[::-1]
        squares = vectors.astype(float) ** 2
        # Length of what is left of every vector once a segment has been read.
        self.left = [np.sqrt(np.where(self.level < x, squares, 0).sum(axis=1)) for x in self.levels]

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, ids, scores) of each query's k best vectors but its own, ties to smaller ids.

        After a segment every vector's score is known up to the query's length
        times the vector's unread length.  Reading stops when few vectors can
        still be among the best; those are scored exactly.
        """
        length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))[:, None]
        score = np.zeros((len(queries), len(self.ids)))
        place = min(k + 1, len(self.ids))  # the query itself may be one of them
        possible = np.ones(score.shape, bool)  # vectors without components have no segment to read
        for level, left in zip(self.levels, self.left):
            score += queries.astype(float) @ np.where(self.level == level, self.vectors, 0).astype(float).T
            last = level == self.levels[-1]
            if not last and left.mean() * 8 > np.sqrt((self.vectors[:64].astype(float) ** 2).sum(axis=1)).mean():
                continue  # too much unread for a proof
            doubt = length * left * (1 + 1e-9) + 0.5
            bound = -np.partition(-(score - doubt), place - 1, axis=1)[:, place - 1, None]
            possible = score + doubt >= bound
            if last or possible.sum() <= 8 * place * len(queries):
                break
        for i, row in enumerate(possible):
            member = np.flatnonzero(row & (self.ids != own[i]))
            exact = self.vectors[member] @ queries[i]
            best = np.lexsort((self.ids[member], -exact))[:k]
            yield i, self.ids[member][best], exact[best]


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); rows that can take part only."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                    block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best vectors for every query row.

    Components x become the integers floor(``scale`` * x); the score is their
    inner product.  ``is_query`` picks the queries by ``vec_id``; every other
    row is a candidate.  Equal scores go to the smaller vec_id.  Rows without
    an id or vector, or with null or non-finite components, take no part.
    Missing dimensions count as 0.  Rows sharing a vec_id count once, by the
    smallest vector.

    Vectors and queries are dealt into blocks of bounded size, every pair of
    blocks is one task, and the best of all blocks are merged per query.
    """
    points = materialize(quantised(vectors, scale))
    asked = points.where(is_query)
    blocks = max(1, -(-points.count() // block))
    chunks = max(1, -(-asked.count() // QUERIES))
    deal = F.xxhash64("vec_id")
    left = points.select("vec_id", "vector", F.pmod(deal, F.lit(blocks)).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    right = asked.select("vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                         F.pmod(deal, F.lit(chunks)).cast("int").alias("chunk"))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            width = max(candidates["vector"].map(len).max(), queries["vector"].map(len).max())
            table = [np.stack([np.pad(v, (0, width - len(v))) for v in x["vector"]]) for x in (candidates, queries)]
            index = ImpactIndex(candidates["vec_id"].to_numpy(), table[0])
            ids = queries["vec_id"].to_numpy()
            for at in range(0, len(ids), 256):
                own = ids[at:at + 256]
                found += [pd.DataFrame({"query_id": own[i], "vec_id": best, "score": score})
                          for i, best, score in index.search(table[1][at:at + 256], own, k)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = (left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
