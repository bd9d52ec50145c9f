"""Documents that contain benchmark items, by MinHash containment search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.tables import broadcast_if_small, carried, materialize, restored, set_aside

#: Identifies a text in the search; equal texts are searched alike.
TEXT_KEY = "_text_key"


def text_words(text: Column | str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(words: str, length: int) -> Column:
    """Every run of ``length`` words of column ``words``, joined by spaces.

    Fewer words make one shingle of all of them, none make no shingle.
    """
    def shingle(i: Column) -> Column:  # words past the end are null and left out
        return F.concat_ws(" ", *[F.get(words, i + j) for j in range(length)])

    last = F.greatest(F.size(words) - length, F.lit(0))
    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), shingle)).otherwise(F.array())


def find_contained_items(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                         length: int = 5) -> DataFrame:
    """(text key, doc_id, item_id, item_shingles, shared_shingles, containment) of leaked items.

    A document contains an item if it holds at least ``similarity`` of the
    item's distinct shingles of ``length`` words.  Such a document misses at
    most a share 1 - ``similarity`` of them, so it holds one of any larger
    selection.  Each item is therefore looked up by its smallest shingle
    hashes (its MinHash sketch), as many as its size class needs for that
    guarantee: no contained item is missed.  Found pairs are checked on the
    shingles themselves.

    Case, punctuation and white space do not count.  An item of fewer than
    ``length`` words matches only a text of the same words; null and wordless
    items and texts match nothing.  Items that share an item_id are searched
    each and reported once.  Repeated document rows each get their row.
    """
    items = (benchmark.select("item_id", text_words("text").alias("words"))
             .select("item_id", F.array_distinct(shingles("words", length)).alias("item"))
             .where(F.size("item") > 0).distinct().withColumn("item_key", F.xxhash64("item_id", "item")))
    items = materialize(items)
    class_top = F.pow(F.lit(2), F.length(F.bin(F.size("item")))) - 1  # 1, 3, 7, 15 ... shingles
    needed = F.floor(class_top * (1 - similarity) + 1e-9).cast("int") + 1
    sketch = items.select("item_key", F.explode(F.slice(F.array_sort(F.transform(
        "item", lambda s: F.xxhash64(s))), F.lit(1), needed)).alias("hash"))
    sketch = broadcast_if_small(materialize(sketch))

    keyed = documents.where(F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias(TEXT_KEY))
    hashes = (keyed.select(TEXT_KEY, text_words("text").alias("words"))
              .select(TEXT_KEY, F.explode(shingles("words", length)).alias("shingle"))
              .select(TEXT_KEY, F.xxhash64("shingle").alias("hash")))
    candidates = materialize(hashes.join(sketch, "hash").select(TEXT_KEY, "item_key").distinct())
    compared = (keyed.join(broadcast_if_small(candidates), TEXT_KEY)
                .join(broadcast_if_small(items), "item_key")
                .withColumn("words", text_words("text"))
                .withColumn("own", shingles("words", length)))
    shared = F.size(F.array_intersect("own", "item"))
    # Kept before the filter, which would otherwise be pushed down and split the text again for every shingle.
    counted = materialize(compared.select(TEXT_KEY, "doc_id", "item_id", F.size("item").alias("item_shingles"),
                                          shared.alias("shared_shingles")))
    return (counted.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
            .where(F.col("containment") >= similarity))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                        length: int = 5) -> DataFrame:
    """``documents`` without those that contain a benchmark item."""
    found = materialize(find_contained_items(documents, benchmark, similarity, length).select(TEXT_KEY).distinct())
    names = set_aside(documents)
    # A null text has no key, matches nothing and so stays.
    key = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return (documents.select(*carried(names), key.alias(TEXT_KEY)).join(broadcast_if_small(found), TEXT_KEY, "left_anti")
            .select(*restored(names)))
