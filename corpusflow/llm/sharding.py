"""Cut a corpus into shards that all hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.tables import broadcast_if_small, carried, materialize, restored, set_aside

#: Rows are ranked in slices of about SLICE rows, at most SLICES of them, so that no source is ranked by one task.
SLICE, SLICES = 1000, 10_000
ADDED = ["size", "text_crc32", "law", "shard", "slot", "grown_shard"]


def assign_shards(documents: DataFrame, shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """``documents`` with size, text_crc32, law, shard, slot and grown_shard.

    Rows of every source are shuffled by a seeded hash of their doc_id and
    ranked.  Sorted by rank / size of the source, the sources are interleaved
    in proportion, so every run of rows, and so every shard, has the mixture of
    the whole.  The order is cut so that shards differ by one row at most
    (``law`` is ``rows``); ``slot`` counts from 0 in each shard.  A further
    shard would move rows everywhere, so ``grown_shard`` is null.

    Null sources form a source of their own.  ``size`` is the UTF-8 length of
    the text plus 8, and ``text_crc32`` its unsigned CRC-32; a null text counts
    as empty for both.  Repeated rows get places of their own.  Columns that
    share a name with the added ones are replaced, all others stay as they are.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    text = F.coalesce("text", F.lit(""))
    names = set_aside(documents, ADDED)
    slices = max(1, min(SLICES, -(-documents.count() // SLICE)))
    placed = documents.select(
        *carried(names), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(f"`{source}`").alias("_source"), F.xxhash64(F.lit(seed), "doc_id").alias("_order"))
    placed = placed.withColumn("_slice", F.pmod("_order", F.lit(slices)))

    counts = materialize(placed.groupBy("_source", "_slice").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_source")
    before = materialize(counts.select("_source", "_slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"),
                                       F.sum("n").over(whole).alias("_of")))
    # How many rows lie in earlier parts of the interleaved order follows from the sources' sizes alone.
    sizes = before.groupBy("_source").agg(F.max("_of").alias("n")).groupBy("n").agg(F.count("*").alias("sources"))
    ahead = F.expr(f"((2 * n * _part - 1) div {slices} + 1) div 2")
    parts = materialize(sizes.select("n", "sources", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_part"))
                        .groupBy("_part").agg(F.sum(F.when(F.col("_part") > 0, ahead).otherwise(0) * F.col("sources")).alias("_ahead")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    within = Window.partitionBy("_source", "_slice").orderBy("_order", "text_crc32", "size")
    ranked = (placed.join(broadcast_if_small(before), ["_source", "_slice"])
              .withColumn("_rank", F.col("_before") + F.row_number().over(within) - 1)
              .withColumn("_part", F.expr(f"((2 * _rank + 1) * {slices}) div (2 * _of)").cast("int")))
    mixed = Window.partitionBy("_part").orderBy((2 * F.col("_rank") + 1) / F.col("_of"), "_source", "_rank")
    cut = (ranked.join(broadcast_if_small(parts), "_part")
           .withColumn("_place", F.col("_ahead") + F.row_number().over(mixed) - 1)
           .withColumn("shard", F.expr(f"(_place * {shards}) div {max(total, 1)}").cast("int")))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return cut.select(*restored(names), "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                      (F.col("_place") - first).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
