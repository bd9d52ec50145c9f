"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.tables import materialize


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, root) for every node of ``links``; root is the smallest node reachable.

    Alternates two steps that keep components whole: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours.  The
    links shrink to stars in a logarithmic number of rounds.  Each round is
    kept in the checkpoint folder, so a lost executor repeats one round only.
    Self-links and repeated links are allowed.
    """
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    links = materialize(links.where("a != b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(least).distinct())
        links = materialize(smaller)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        state = now
