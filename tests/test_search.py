"""Top-k retrieval against a brute-force cosine over hand-made texts."""

import math
import re
from collections import Counter

from corpusflow.operators.search import top_k

# Invented texts for the test.
TEXTS = [
    ("a", "survey", "eau potable eau puits"),
    ("b", "console", "écoles et puits"),
    ("c", "document", "rapport annuel"),
    ("d", "survey", "EAU, eau; eau!"),
    ("e", "document", ""),
    ("f", "survey", "le puits\nest\u0007loin\tdu\r\nvillage"),
]


def brute(query, k):
    docs = {i: Counter(w for w in re.split(r"[^\w]+", t.lower()) if w) for i, _, t in TEXTS}
    n = sum(1 for d in docs.values() if d)  # texts that hold words
    q = Counter(w for w in re.split(r"[^\w]+", query.lower()) if w)
    weights = {t: c * math.log((n + 1) / (sum(1 for d in docs.values() if t in d) + 1))
               for t, c in q.items() if any(t in d for d in docs.values())}
    qn = math.sqrt(sum(w * w for w in weights.values())) or 1.0
    scores = {}
    for i, d in docs.items():
        dot = sum(d[t] * w for t, w in weights.items() if t in d)
        if any(t in d for t in weights):
            scores[i] = dot / (math.sqrt(sum(c * c for c in d.values())) * qn)
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


def test_top_k_matches_brute_force(spark):
    docs = spark.createDataFrame(TEXTS, "id string, collection string, content string")
    got = [(r.id, round(r.score, 9)) for r in top_k(spark, docs, "eau puits est", 4).orderBy("rank").collect()]
    assert got == [(i, round(s, 9)) for i, s in brute("eau puits est", 4)]


def test_index_round_trip_and_pushdown(spark, scratch_dir):
    import contextlib
    import io
    import os

    from corpusflow.operators.search import build_index
    from corpusflow.plans.search import search_index

    docs = spark.createDataFrame(TEXTS, "id string, collection string, content string")
    postings, norms = build_index(docs)
    index_dir = os.path.join(scratch_dir, "index")
    postings.write.parquet(os.path.join(index_dir, "postings"))
    norms.write.parquet(os.path.join(index_dir, "norms"))
    result = search_index(spark, index_dir, "eau puits est", 4)
    assert [(r.id, round(r.score, 9)) for r in result.orderBy("rank").collect()] == \
        [(i, round(s, 9)) for i, s in brute("eau puits est", 4)]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        result.explain("formatted")
    assert "PushedFilters: [In(term" in out.getvalue()
