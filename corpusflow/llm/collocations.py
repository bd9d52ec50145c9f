"""Phrases whose words occur together far more often than apart, by set-oriented mining.

A relation of occurrences (position, phrase) is stored sorted by position.  Phrases
of the next length come from a merge join of the relation with itself at
adjacent positions; they are counted, and only occurrences of frequent phrases
are stored for the next length.  Of which shorter phrases a frequent one is made
is told by one of the parts of the relation that contain it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched, groupby

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.bytetext import FACTOR, LOWER, batches, joined
from corpusflow.llm.tables import materialize
from corpusflow.llm.wordhash import hashed_words, mixed
from corpusflow.session import new_run_dir

#: Bytes that separate words, and those of them that also end a piece.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
IS_WORD = ~(BREAKS | np.isin(np.arange(256), list(b" \t")))
#: Least and most bits of the filter of frequent phrases, as powers of two: up to 32 MB wherever it is sent.
FILTER_BITS = 20, 28
#: Numbers of parts; more tasks than that share them, and then more than one may tell of a phrase.
PARTS = 1 << 16
#: Ranges of codes that are counted apart, as a power of two.
RANGE_BITS = 9
#: Bytes of text read at a time, and words in one row of the relation; whole texts, so a long one may exceed both.
GROUP_BYTES, ROW_WORDS = 1 << 21, 1024
#: Rows of the relation that Python gets at once: some 10 MB.
BATCH_ROWS, BATCH_SETTING = 1000, "spark.sql.execution.arrow.maxRecordsPerBatch"
WORDS = "lang string, part int, at binary, phrase binary, word array<string>, code array<long>, n array<long>"
PHRASES = "lang string, part int, at binary, phrase binary, code array<long>, first array<long>, rest array<long>"
#: Occurrences that a task counts before it passes the counts on: 32 MB.
COUNTED = 1 << 22
COUNTS = "lang string, range int, part int, codes binary, times binary"
UNKNOWN = "und"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Rows reach Python BATCH_ROWS at a time in what is computed inside."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(min(BATCH_ROWS, int(before)) if int(before) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def steps(positions: np.ndarray) -> bytes:
    return np.diff(positions, prepend=0).astype(np.int32).tobytes()


def word_occurrences(documents: DataFrame) -> DataFrame:
    """Rows of consecutive word occurrences; some also have the spellings and counts of many rows' words.

    ``at`` holds steps from position to position (int32), which take next to no
    space, and ``phrase`` codes (uint64).  The step is 1 from word to word within
    a piece and more between pieces and texts, so adjacent positions always lie
    in one piece.  ``part`` numbers the tasks that made the rows.
    """
    def read(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId() % PARTS
        for batch in rows:
            for lang, texts in batch.groupby("lang")["text"]:
                for group in batches(texts, GROUP_BYTES):
                    data, begin = joined(group)
                    codes, starts, ends = hashed_words(data, IS_WORD)
                    at = np.arange(len(codes)) + np.searchsorted(np.flatnonzero(BREAKS[data]), starts)
                    distinct, first, times = np.unique(codes, return_index=True, return_counts=True)
                    lower = LOWER[data].tobytes()
                    words = [lower[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                    edges = np.searchsorted(starts, begin)
                    edges = np.append(edges[np.flatnonzero(np.diff(edges // ROW_WORDS, prepend=-1))], len(codes))
                    rest = [None] * (len(edges) - 2)
                    yield pd.DataFrame({"lang": lang, "part": part, "at": [steps(at[a:b]) for a, b in zip(edges, edges[1:])],
                                        "phrase": [codes[a:b].tobytes() for a, b in zip(edges, edges[1:])],
                                        "word": [words, *rest], "code": [distinct.view(np.int64), *rest], "n": [times, *rest]})

    named = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where(F.col("text").isNotNull())
    return named.mapInPandas(read, WORDS)


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit table in which the code of every phrase of ``phrases`` is marked.

    If they have a column ``part``, the code is marked together with it as well.
    """
    least, most = FILTER_BITS
    bits = min(max((64 * phrases.count()).bit_length(), least), most)
    place = F.shiftrightunsigned("code", 64 - bits)
    if "part" in phrases.columns:
        place = F.explode(F.array(place, place.bitwiseXOR(F.col("part").cast("long") + 1)))
    words = (phrases.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("i"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words["i"].to_numpy()] = words["bits"].to_numpy()
    return table


def marked(table: np.ndarray, codes: np.ndarray, part: int | None = None) -> np.ndarray:
    """Which codes ``table`` marks, or marks together with ``part``; it may mark some others too."""
    place = codes >> np.uint64(65 - (64 * len(table)).bit_length())
    if part is not None:
        place ^= np.uint64(part + 1)
    return (table[(place >> np.uint64(6)).astype(np.int64)].view(np.uint64) >> (place & np.uint64(63))) & np.uint64(1) == 1


def planes(numbers: np.ndarray) -> bytes:
    """First the lowest bytes of all numbers, then the next ones: the highest, mostly zero, compress to nothing."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def adjacent(at: bytes, phrase: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(positions, codes, first, rest) of the phrases one word longer than those of a relation's row.

    Occurrences that ``table`` does not mark are left out first.  Two at
    adjacent positions overlap in all but their outer words and make one of the
    next length; its code follows from theirs.
    """
    at, codes = np.cumsum(np.frombuffer(at, np.int32)), np.frombuffer(phrase, np.uint64)
    stay = marked(table, codes)
    at, codes = at[stay], codes[stay]
    pairs = np.flatnonzero(at[1:] == at[:-1] + 1)
    first, rest = codes[pairs], codes[pairs + 1]
    return at[pairs], mixed(first * np.uint64(FACTOR) + rest), first, rest


def frequent_longer(relation: DataFrame, table: Broadcast, least: int) -> DataFrame:
    """(lang, code, a, part): phrases one word longer that occur ``least`` times or more, and a part that has them.

    Codes are sent in ascending order as steps from one to the next, by ranges.
    """
    def count(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, int], list[np.ndarray]] = {}
        size = 0

        def flush() -> Iterator[pd.DataFrame]:
            while held:
                (lang, part), codes = held.popitem()
                distinct, times = np.unique(np.concatenate(codes), return_counts=True)
                ranges, starts = np.unique(distinct >> np.uint64(64 - RANGE_BITS), return_index=True)
                spans = [slice(*x) for x in zip(starts, [*starts[1:], len(distinct)])]
                yield pd.DataFrame({"lang": lang, "range": ranges.astype(np.int32), "part": part,
                                    "codes": [planes(np.diff(distinct[x], prepend=np.uint64(0))) for x in spans],
                                    "times": [planes(times[x].astype(np.uint32)) for x in spans]})

        for batch in rows:
            for lang, part, at, phrase in zip(batch["lang"], batch["part"], batch["at"], batch["phrase"]):
                codes = adjacent(at, phrase, table.value)[1]
                held.setdefault((lang, part), []).append(codes)
                size += len(codes)
                if size >= COUNTED:
                    yield from flush()
                    size = 0
        yield from flush()

    def sums(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = (row for batch in rows for row in batch.itertuples(index=False))
        for (lang, _), counts in groupby(sent, lambda row: (row.lang, row.range)):
            parts, codes, times = zip(*((row.part, np.cumsum(from_planes(row.codes, np.uint64)), from_planes(row.times, np.uint32))
                                        for row in counts))
            parts = np.repeat(parts, [len(x) for x in codes])
            codes, times = np.concatenate(codes), np.concatenate(times)
            order = np.argsort(codes)
            codes = codes[order]
            starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            a = np.add.reduceat(times[order], starts, dtype=np.int64)
            starts, a = starts[a >= least], a[a >= least]
            yield pd.DataFrame({"lang": lang, "code": codes[starts].view(np.int64), "a": a, "part": parts[order[starts]]})

    def add(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(pd.concat, batched(sums(rows), 64))

    counts = relation.select("lang", "part", "at", "phrase").mapInPandas(count, COUNTS)
    return (counts.repartition("lang", "range").sortWithinPartitions("lang", "range")
            .mapInPandas(add, "lang string, code long, a long, part int"))


def longer_occurrences(relation: DataFrame, table: Broadcast, longer: Broadcast) -> DataFrame:
    """The relation of phrases one word longer that ``longer`` marks; rows without
    occurrences tell of which two codes each phrase is made that it marks with their part."""
    def join(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for start in range(0, len(batch), 256):
                some = batch[start:start + 256]
                found = [adjacent(at, phrase, table.value) for at, phrase in zip(some["at"], some["phrase"])]
                found = [[x[stay] for x in row] for row in found for stay in [marked(longer.value, row[1])]]
                made = pd.DataFrame({"lang": some["lang"].array, "part": some["part"].array, "at": [steps(row[0]) for row in found],
                                     "phrase": [row[1].tobytes() for row in found], "code": None, "first": None, "rest": None})
                yield made
                for (lang, part), rows_of in made.groupby(["lang", "part"]).groups.items():
                    codes, first, rest = (np.concatenate([found[i][x] for i in rows_of]) for x in (1, 2, 3))
                    distinct, index = np.unique(codes, return_index=True)
                    told = marked(longer.value, distinct, part)
                    distinct, index = distinct[told], index[told]
                    yield pd.DataFrame({"lang": [lang], "part": [part], "at": [b""], "phrase": [b""], "code": [distinct.view(np.int64)],
                                        "first": [first[index].view(np.int64)], "rest": [rest[index].view(np.int64)]})

    return relation.select("lang", "part", "at", "phrase").mapInPandas(join, PHRASES)


def spelled(frequent: DataFrame, relation: DataFrame, shorter: DataFrame) -> DataFrame:
    """``frequent`` phrases with their words and the counts of their beginnings and ends.

    ``begins[i]`` counts the phrase's first i + 1 words and ``ends[i]`` its
    last i + 1 words; both end with the phrase itself.
    """
    parts = (relation.select("lang", F.explode(F.arrays_zip("code", "first", "rest")).alias("x")).select("lang", "x.*")
             .groupBy("lang", "code").agg(F.max("first").alias("first"), F.max("rest").alias("rest")))
    head = shorter.select("lang", F.col("code").alias("first"), "words", "begins")
    tail = shorter.select("lang", F.col("code").alias("rest"), F.element_at("words", -1).alias("last"), "ends")
    return (frequent.join(parts, ["lang", "code"]).join(head, ["lang", "first"]).join(tail, ["lang", "rest"])
            .select("lang", "code", "first", "rest", "a", F.concat("words", F.array("last")).alias("words"),
                    F.concat("begins", F.array("a")).alias("begins"), F.concat("ends", F.array("a")).alias("ends")))


def mine_collocations(documents: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50,
                      top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases of 2 to ``longest`` words.

    Texts are lower-cased (A-Z), split into pieces at line breaks and at any of
    ``.,;:!?``, and pieces into words at spaces and tabs.  ``a`` counts a
    phrase's occurrences within pieces, overlapping ones included, and ``n``
    all words of the language.  Cut after some word, a phrase has a beginning
    that occurs ``l`` times and an end that occurs ``r`` times; its score is
    floor(1000000 a a / (l r)) for the cut where that is lowest, the earliest
    one on ties.  Phrases seen fewer than ``least`` times do not count, nor do
    those inside a longer phrase that has at least ``absorbed`` percent of their
    occurrences.

    A null language is ``und``; null and empty texts have no words.  Repeated
    rows count each time.  Ranks go by score, then ``a``, then the phrase.
    Phrases are known by 64-bit codes until their words are put in.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "occurrences")

    def stored(relation: DataFrame, length: int) -> DataFrame:
        path = os.path.join(folder, str(length))
        relation.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    relation = stored(word_occurrences(documents), 1)
    words = (relation.select("lang", F.explode(F.arrays_zip("word", "code", "n")).alias("x")).select("lang", "x.*")
             .groupBy("lang", "word", "code").agg(F.sum("n").alias("a")))
    words = materialize(words)
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    shorter = materialize(words.where(F.col("a") >= least).select(
        "lang", "code", F.array("word").alias("words"), F.array("a").alias("begins"), F.array("a").alias("ends")))
    levels, table = [], spark.sparkContext.broadcast(phrase_filter(shorter))
    for length in range(2, longest + 1):
        with small_batches(spark):
            frequent = materialize(frequent_longer(relation, table, least))
            longer = spark.sparkContext.broadcast(phrase_filter(frequent))
            relation, table = longer_occurrences(relation, table, longer), longer
            if length < longest:
                relation = stored(relation, length)
            shorter = materialize(spelled(frequent, relation, shorter))
        levels.append(shorter)

    kept = []
    for level, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:  # a phrase inside a much longer one is also inside one that is longer by a word
            around = (longer.select("lang", F.explode(F.array("first", "rest")).alias("code"), F.col("a").alias("longer"))
                      .groupBy("lang", "code").agg(F.max("longer").alias("longer")))
            level = (level.join(around, ["lang", "code"], "left")
                     .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))).drop("longer"))
        kept.append(level)
    phrases = kept[0]
    for level in kept[1:]:
        phrases = phrases.unionByName(level)

    # begins[k - 1] and ends[size - k - 1] count the two parts of the cut after k words.
    cut = F.expr("""array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
        'score', cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))
                 div (cast(begins[k - 1] as decimal(19,0)) * cast(ends[size(words) - k - 1] as decimal(19,0))),
        'k', k, 'l', begins[k - 1], 'r', ends[size(words) - k - 1])))""")
    scored = phrases.select("lang", F.concat_ws(" ", "words").alias("phrase"), "a", cut.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
