"""Near-copy classes, hard negatives and collocations against plain restatements."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusflow.llm.bytetext import IS_SPACE
from corpusflow.llm.collocations import (frequent_longer, longer_occurrences, mine_collocations, phrase_filter,
                                         word_occurrences)
from corpusflow.llm.hard_negatives import hard_negatives, hilbert_index
from corpusflow.llm.minhash import least_overlap, near_copy_classes
from corpusflow.llm.tables import materialize
from corpusflow.llm.vector_search import nearest_vectors
from corpusflow.llm.wordhash import LONG_WORD, PIECE, hashed_words, shingle_sets

DOCS = "doc_id long, text string, lang string, node string, value string, at string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_hash_alike_wherever_they_lie():
    words = ["one", "x" * (LONG_WORD + 5), "é", "two"] * 3 + ["pad"] * (PIECE // 3)
    hashes, starts, ends = hashed_words(np.frombuffer((" ".join(words) + "\n").encode(), np.uint8), ~IS_SPACE)
    assert len(starts) == len(ends) == len(words)
    assert len(set(zip(words, hashes.tolist()))) == len(set(hashes.tolist())) == 5


def test_shingle_sets_ignore_case_and_spacing():
    texts = ["a b c d e f", "A  b\tc\nd e F ", "a b c", "a b", None, "", "a b c d e a b c d e"]
    first, same, short, shorter, *empty, repeated = shingle_sets(texts, ~IS_SPACE, 5)
    assert first.tolist() == same.tolist() and len(first) == 2
    assert len(short) == len(shorter) == 1 and short[0] != shorter[0]
    assert [len(x) for x in empty] == [0, 0]
    assert len(repeated) == 5  # the sixth run repeats the first


def test_near_copies_match_brute_force(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    shared = draw.choices(vocabulary, k=60)
    texts = []
    for size in (12, 60, 250, 900):
        for _ in range(4):
            base = draw.choices(vocabulary, k=size) + (shared if draw.random() < 0.5 else [])
            for edits in (0, 0, 1, 2, 3, 5, 9):
                copy = list(base)
                for _ in range(edits * size // 250 + (edits > 1)):
                    copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
                texts.append(" ".join(copy))
    texts += [None, "", " \n", "one two", "One  two", "one two three", "x" * 200_000]
    ids = draw.sample(range(10_000), len(texts))
    rows = [(i, t, "en", "kept", "kept", "kept") for i, t in zip(ids, texts)]
    rows.append(rows[0])

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", lowered(text))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = {i: shingles(t) for i, t in zip(ids, texts)}, {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(ids, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    expected = sorted((i, len(sets[i]), find(i), find(i) == i) for i in [*ids, ids[0]])
    found = near_copy_classes(spark.createDataFrame(rows, DOCS).repartition(3))
    assert sorted(map(tuple, found.collect())) == expected
    assert len({r[2] for r in expected}) < len(ids) - 20


def test_near_copies_of_nothing(spark):
    assert near_copy_classes(spark.createDataFrame([], DOCS)).count() == 0
    assert near_copy_classes(spark.createDataFrame([(None, "a b", None, None, None, None)], DOCS)).first()["kept"] is False


def test_least_overlap_leaves_room_for_chance():
    assert least_overlap(85, 64) < 0.85 * 64 - 10
    assert least_overlap(100, 64) == 64


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_touch(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    places = hilbert_index(cells, bits)
    assert sorted(places.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows):
    points = {i: (label, np.floor(np.array(v, float) * 256).astype(int)) for i, v, label in rows}
    out = []
    for anchor, (label, vector) in points.items():
        if anchor % 10:
            continue
        score = {i: int(v @ vector) for i, (_, v) in points.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if points[i][0] == label][:5]:
            top = score[positive]
            close = [i for i in order if points[i][0] != label and 80 * top <= 100 * score[i] <= 100 * top][:5]
            out += [(anchor, positive, rank, i, top, score[i]) for rank, i in enumerate(close, 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(4, 6))
    rows = [(int(i), (centres[i % 4] + draw.normal(size=6) * 0.6).tolist(), int(i % 4 + (i % 9 == 0))) for i in range(300)]
    rows += [(300 + i, rows[20][1], i % 2) for i in range(40)]  # ties
    odd = [(900, None, 1), (910, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (920, [float("nan")] * 6, 1), (930, [1.0] * 6, None),
           (940, [float("inf")] * 6, 2), (None, [1.0] * 6, 1), rows[0]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("place", F.lit("x"))
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, block=16)
    expected = plain_negatives(rows)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100


def test_hard_negatives_of_opposed_repeated_and_equal_vectors(spark):
    # Positives that score below 0 have no negative; label 3 has one positive only; half of the rows tie.
    rows = [(i, [(-1.0) ** (i // 10), i % 3 / 2, 0.5], 3 if i in (50, 51) else i % 2) for i in range(60)]
    rows += [(60 + i, [1.0, 1.0, 1.0], i % 2) for i in range(60)]
    repeated = [(i, [9.0, 9.0, 9.0], 8) for i in range(0, 120, 7)] + rows[:30]  # the smallest label counts
    vectors = spark.createDataFrame(rows + repeated, "vec_id long, embedding array<double>, label int")
    for block in (8, 1024):
        found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, block=block)
        assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_stored_vectors_move_once_a_search(spark, monkeypatch):
    plans = []

    def kept(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString().splitlines())
        return materialize(df)

    monkeypatch.setattr("corpusflow.llm.hard_negatives.materialize", kept)
    vectors = spark.createDataFrame([(i, [i % 7 / 7, 1.0], i % 3) for i in range(60)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives(vectors, F.col("vec_id") % 10 == 0, block=16).count()
    moves = []
    for plan in plans:
        depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
        for scan in (i for i, line in enumerate(plan) if "FileScan" in line and "vectors#" in line.split("]")[0]):
            level, moved = depth[scan], 0
            for i in reversed(range(scan)):  # from the scan up to the search
                if depth[i] < level:
                    level = depth[i]
                    moved += "Exchange" in plan[i]
                    if "FlatMapCoGroupsInPandas" in plan[i]:
                        break
            moves.append(moved)
    assert moves == [1, 1]


def test_hard_negatives_of_nothing_and_of_empty_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0
    rows = [(0, [], 1), (1, [], 1), (2, [], 2), (3, [], 2)]
    found = hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 0, 0), (0, 1, 2, 3, 0, 0)]


def test_nearest_of_empty_vectors(spark):
    rows = [(i, [] if i else None) for i in range(4)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 1, k=5)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 0), (1, 2, 3, 0)]


def plain_collocations(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        phrases = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 50 * seen[p[i:j]]}
        best = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, top", [(3, 2000), (5, 7)])
def test_collocations_match_brute_force(spark, longest, top):
    draw = random.Random(7)
    vocabulary = ["new", "York", "city", "É", "a", "b", "x y", "(c)", *(f"w{i}" for i in range(60))]
    marks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "!? "]

    def text(size):
        words = itertools.chain.from_iterable(
            ["New", "York", "city", "hall"] if draw.random() < 0.1 else [draw.choice(vocabulary)] for _ in range(size))
        return "".join(w + draw.choice(marks) for w in words)

    rows = [(draw.choice(["en", "fr", None]), text(draw.randrange(1, 300))) for _ in range(60)]
    rows += [("en", None), (None, ""), ("fr", " . "), ("en", "a a a a a a a a a a a a a a"), rows[0]]
    documents = spark.createDataFrame([(i, t, lang, "n", "v", "p") for i, (lang, t) in enumerate(rows)], DOCS).repartition(4)
    found = mine_collocations(documents, longest=longest, top=top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, longest, 10, top)


def test_collocations_of_nothing(spark):
    assert mine_collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_one_task_tells_of_which_parts_a_phrase_is_made(spark):
    documents = spark.createDataFrame([(i, "red green blue " * 9, "en", "n", "v", "p") for i in range(40)], DOCS)
    relation = materialize(word_occurrences(documents.repartition(8)))
    assert relation.select("part").distinct().count() == 8
    words = spark.sparkContext.broadcast(phrase_filter(relation.select(F.explode("code").alias("code")).distinct()))
    frequent = materialize(frequent_longer(relation, words, 10))
    assert sorted(row.a for row in frequent.collect()) == [320, 360, 360]
    pairs = spark.sparkContext.broadcast(phrase_filter(frequent))
    told = longer_occurrences(relation, words, pairs).select(F.explode("code").alias("code"))
    assert sorted(told.collect()) == sorted(frequent.select("code").collect())
