"""Operators that compare or place documents, against plain restatements."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpusflow.llm.components import connected_components
from corpusflow.llm.decontamination import find_contained_items, remove_contaminated
from corpusflow.llm.html_text import extract_main_text
from corpusflow.llm.mixing import mix_documents, mixing_rates
from corpusflow.llm.sharding import assign_shards
from corpusflow.llm.simhash import fingerprint, keep_one_per_group, near_links, simhash_groups
from corpusflow.llm.url_filter import Rule, filter_urls
from corpusflow.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string, lang string, source string"
WORDS = [a + b for a in "bcdfghklm" for b in ("a", "en", "ist", "or", "up")]


def roots(nodes, linked):
    """Smallest reachable node by plain search."""
    found, left = {}, sorted(nodes)
    for start in left:
        todo = [start] if start not in found else []
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = start
                todo += [y for y in nodes if y not in found and linked(x, y)]
    return found


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (3, 2), (3, 2), (200, 150)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}, 150: 150, 200: 150}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_copies_share_a_group(spark):
    draw = random.Random(5)
    base = [" ".join(draw.choices(WORDS, k=400)) for _ in range(12)]
    texts = base + [t.replace(" ", "  ", 9).upper() for t in base[:4]] + [t + " extra" for t in base] + [
        None, "", " \n", "One two", "É É É É", "x" * 50_000]
    rows = [(i * 3 % 37, t, None, "s") for i, t in enumerate(texts)]
    rows += [rows[0], (None, base[1], None, None)]
    prints = {t: fingerprint(t, 3) for t in texts}
    assert prints == {t: plain_fingerprint(t) for t in texts}
    expected = roots(set(prints.values()), lambda x, y: (x ^ y).bit_count() <= 3)
    smallest = defaultdict(lambda: 10**9)
    for i, t, *_ in rows:
        if i is not None:
            smallest[expected[prints[t]]] = min(smallest[expected[prints[t]]], i)
    table = spark.createDataFrame(rows, DOCS)
    groups = simhash_groups(table).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in groups) == Counter(
        (i, smallest[expected[prints[t]]]) for i, t, *_ in rows)
    kept = keep_one_per_group(table).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(smallest.values())
    assert keep_one_per_group(table.limit(0)).count() == 0


def test_small_tiles_lose_no_link(spark):
    draw = random.Random(9)
    centre = draw.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(300)}
    prints |= {draw.getrandbits(64) for _ in range(50)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    table = spark.createDataFrame([(s,) for s in signed], "fp long")
    expected = roots(signed, lambda x, y: (signed[x] ^ signed[y]).bit_count() <= 3)
    for tile in (7, 4096):
        found = {r["node"]: r["root"] for r in connected_components(near_links(table, 3, tile)).collect()}
        assert {s: found.get(s, s) for s in signed} == expected


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 0.3, (300, 12)) ** 3
    vectors[50:90] = vectors[10]  # ties
    rows = [(i * 7, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1, None, "x"), (2, [1.0, None], "x"), (3, [float("nan")] * 12, "x"), (4, [float("inf")] * 12, "x"), (None, [1.0] * 12, "x"), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    for block in (64, 10_000):
        found = defaultdict(list)
        for r in nearest_vectors(table, F.col("vec_id") % 5 == 0, k=4, block=block).orderBy("query_id", "rank").collect():
            found[r["query_id"]].append((r["vec_id"], r["score"]))
        for i in range(0, 300, 5):
            scores = whole @ whole[i]
            best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:4]
            assert found[i * 7] == [(j * 7, scores[j]) for j in best]
        assert len(found) == 60
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_items_inside_long_documents_are_found(spark):
    draw = random.Random(2)
    items = [(i, " ".join(draw.choices(WORDS, k=n))) for i, n in enumerate([5, 12, 30, 45, 60, 100])] + [
        (90, "one two"), (91, None), (92, "!?"), (93, "the answer: forty two"), (94, "forty")]
    filler = [" ".join(draw.choices(WORDS, k=n)) for n in (0, 40, 3000)]
    docs = []
    for i, text in items[:6]:
        words = text.split()
        cut = " ".join(words[:-max(1, len(words) // 8)])  # most of the item
        half = " ".join(words[:len(words) // 2 + 2])  # too little of it
        docs += [f"{filler[2]} {text.upper().replace(' ', ',  ')} {filler[1]}", f"{filler[1]}. {cut}", half]
    docs += ["One, TWO!", "one two three", f"{filler[2]} The answer, forty-two {filler[1]}", "someone two", None, "", filler[2]]
    rows = [(i, t, "en", None) for i, t in enumerate(docs)] + [(0, docs[0], "en", None)]

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    expected = Counter((i, k) for i, t, *_ in rows for k, item in items
                       if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item)))
    table, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert Counter((r["doc_id"], r["item_id"]) for r in find_contained_items(table, benchmark).collect()) == expected
    leaked = {i for i, _ in expected}
    assert {r["doc_id"] for r in remove_contaminated(table, benchmark).collect()} == set(range(len(docs))) - leaked
    assert remove_contaminated(table, benchmark.limit(0)).count() == len(rows)


def test_mixture_meets_its_targets(spark):
    tongues = {"en": "the of and house with", "de": "der und das haus mit", "fr": "le et la maison avec"}
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(tongues[t].split(), k=draw.randint(5, 60))), t if i % 4 else None, "s")
            for i, t in enumerate(draw.choices(list(tongues), [7, 2, 1], k=900))]
    rows += [(None, None, None, None), (1000, "", "en", None)] + rows[:2]
    table = spark.createDataFrame(rows, DOCS)
    targets = {"en": 0.4, "de": 0.3, "fr": 0.3}
    rates = mixing_rates(table, table, targets, "lang").collect()
    total = sum((np.array(r["membership"]) * r["tokens"] * r["rate"] for r in rates), np.zeros(3))
    assert len(rates) == len(rows) and min(r["rate"] for r in rates) >= 0
    assert total / total.sum() == pytest.approx(list(targets.values()), abs=0.005)
    mixed = mix_documents(table, table, targets, "lang")
    words = Counter({r["lang"]: r["n"] for r in mixed.where("lang is not null").groupBy("lang").agg(
        F.sum(F.size(F.split("text", " "))).alias("n")).collect()})
    assert words["de"] / sum(words.values()) == pytest.approx(0.3, abs=0.05)
    assert mixed.columns == table.columns
    assert mix_documents(table.limit(0), table, targets, "lang").count() == 0


def test_only_known_domains_have_members(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices("the of and house with".split(), k=30)), "en", "s") for i in range(300)]
    table = spark.createDataFrame(rows, DOCS)
    rates = mixing_rates(table, table, {"de": 0.3, "en": 0.4, "fr": 0.3}, "lang").collect()
    assert {tuple(r["membership"]) for r in rates} == {(0.0, 1.0, 0.0)}
    assert [r["rate"] for r in rates] == pytest.approx([1.0] * 300)
    table = table.union(spark.createDataFrame([(300, "der und das haus mit " * 6, "de", "s")], DOCS))
    rates = mixing_rates(table, table, {"de": 0.01, "en": 0.99}, "lang").collect()
    assert all(r["membership"][0] == pytest.approx(float(r["doc_id"] == 300), abs=0.01) for r in rates)


def test_mixed_texts_drop_no_document(spark):
    # Every German text is half English, so repeating it adds English tokens as well.
    english, german = "the of and house with", "der und das haus mit"
    rows = [(i, f"{english} {i}", "en", "s") for i in range(400)] + [(i, f"{german} {i}", "de", "s") for i in range(400, 404)]
    labelled = spark.createDataFrame(rows, DOCS)
    table = labelled.where("lang = 'en'").union(spark.createDataFrame(
        [(i, f"{german} {english} {i}", None, "s") for i in range(500, 520)], DOCS))
    mixed = mix_documents(table, labelled, {"en": 0.7, "de": 0.3}, "lang", keep_all=True)
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert len(copies) == 420 and max(copies.values()) > 1


def test_very_rare_domain_reaches_its_share(spark):
    rows = [(i, "the of and house with " * 200, "en", "s") for i in range(500)] + [(500, "der und das haus mit " * 5, "de", "s")]
    table = spark.createDataFrame(rows, DOCS)
    for r in mixing_rates(table, table, {"en": 0.8, "de": 0.2}, "lang").where("doc_id = 500").collect():
        assert r["rate"] * r["tokens"] == pytest.approx(500 * 1000 / 4, rel=0.02)


def test_every_shard_has_the_mixture(spark):
    sources = ["a"] * 1500 + ["b"] * 600 + [None] * 90 + ["rare"] * 3
    rows = [(i, None if i % 50 == 0 else f"é{i}", "en", s) for i, s in enumerate(sources)] + [(1, "é1", "en", "a")] * 5
    table = spark.createDataFrame(rows, DOCS).withColumn("shard", F.lit("old"))
    placed = assign_shards(table, 7).collect()
    shards = defaultdict(list)
    for r in placed:
        shards[r["shard"]].append(r)
    assert Counter(r["doc_id"] for r in placed) == Counter(i for i, *_ in rows)
    assert sorted(shards) == list(range(7)) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for members in shards.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
        count = Counter(r["source"] for r in members)
        assert abs(count["a"] - 1505 / 7) <= 2 and abs(count["b"] - 600 / 7) <= 2 and abs(count[None] - 90 / 7) <= 2
    assert {r["size"] for r in placed if r["text"] is None} == {8}
    assert assign_shards(table.limit(0), 7).count() == 0
    assert assign_shards(table.limit(2), 7).count() == 2


def test_columns_with_the_names_of_helpers_stay(spark):
    names = ["_source", "_t", "_words", "_host", "_path", "_row", "_text_key", "_order", "_E", "tokens", "terms", "membership", "column_0", "a.b"]
    rows = [(i, f"Some text number {i} of {WORDS[i]} {WORDS[-i]}", "en", "s", f"http://h.org/{i}", f"<p>text {i}</p>",
             *[f"{name} {i}" for name in names]) for i in range(12)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "url", "html", *names])
    benchmark = spark.createDataFrame([(1, "five words that nobody uses")], "item_id long, text string")
    results = {
        "shards": assign_shards(table, 3), "one of each group": keep_one_per_group(table, radius=0),
        "without leaks": remove_contaminated(table, benchmark), "mixed": mix_documents(table, table, {"en": 1.0}, "lang"),
        "urls": filter_urls(table, [Rule("allow", "org")]), "pages": extract_main_text(table)}
    kept = ["doc_id", "source", *names]
    for job, result in results.items():
        found = result.select(*[f"`{c}`" for c in kept]).orderBy("doc_id").collect()
        assert [tuple(r) for r in found] == [(r[0], r[3], *r[6:]) for r in rows], job
