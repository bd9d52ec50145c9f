"""Passages of published texts and their vectors for similarity search."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSAGE_CHARS = 1000
DIMENSIONS = 256
#: Words are weighed by the bucket they hash into; one number a bucket reaches the driver.
BUCKETS = 1 << 18


def split_passages(text: str, size: int = PASSAGE_CHARS) -> list[str]:
    """Words joined by one space, as many to a passage as fit in ``size``
    characters; a longer word is cut into words of that length first."""
    passages, words, used = [], [], 0
    for run in text.split():
        for word in (run[at:at + size] for at in range(0, len(run), size)):
            if words and used + 1 + len(word) > size:
                passages.append(" ".join(words))
                words, used = [], 0
            used += len(word) + bool(words)
            words.append(word)
    return passages + [" ".join(words)] if words else passages


@F.pandas_udf(T.ArrayType(T.StringType()))
def passages_of(texts: pd.Series) -> pd.Series:
    """The passages of each text, in order."""
    return pd.Series([split_passages(text or "") for text in texts], dtype=object)


def text_passages(corpus: DataFrame) -> DataFrame:
    """``collection, id, passage, text``: one row per passage, numbered per text."""
    return corpus.select("collection", "id", F.posexplode(passages_of("content")).alias("passage", "text"))


def passage_vectors(passages: DataFrame) -> DataFrame:
    """``passages`` with ``vector``, of length 1.

    Every word adds its weight to the component, and with the sign, that its
    hash names; passages are alike as far as they share words.  Weights are
    learned from all passages: the fewer hold a word, the more it counts."""
    words = F.transform(F.split(F.lower("text"), " "), lambda w: F.xxhash64(w))
    hashed = passages.withColumn("_words", words)
    bucket = F.explode(F.array_distinct(F.transform("_words", lambda h: F.pmod(h, F.lit(BUCKETS)))))
    held = hashed.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).toPandas()
    weights = np.zeros(BUCKETS)
    weights[held["bucket"].to_numpy(np.int64)] = np.log1p(passages.count() / held["n"].to_numpy(float))

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def vector(hashes: pd.Series) -> pd.Series:
        found = []
        for words in hashes:
            code = np.asarray(words, np.int64)
            weight, place = weights[code % BUCKETS], (code >> 20) % DIMENSIONS
            value = np.bincount(place, np.where(code >> 40 & 1, weight, -weight), DIMENSIONS)
            if np.abs(value).max() < 1e-6:  # opposite words cancelled out
                value = np.bincount(place, weight, DIMENSIONS)
            found.append((value / np.linalg.norm(value)).astype(np.float32))
        return pd.Series(found, dtype=object)

    return hashed.withColumn("vector", vector("_words")).drop("_words")
