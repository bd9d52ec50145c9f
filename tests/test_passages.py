"""Passages and their vectors."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from corpusflow.operators.passages import passage_vectors, split_passages, text_passages


@given(st.text(alphabet="aé \n 　", max_size=60), st.integers(1, 9))
def test_passages_hold_all_words_and_are_full(text, size):
    words = [run[i:i + size] for run in text.split() for i in range(0, len(run), size)]
    passages = split_passages(text, size)
    assert " ".join(passages).split() == words and all(0 < len(p) <= size for p in passages)
    assert all(len(p) + 1 + len(q.split(" ")[0]) > size for p, q in zip(passages, passages[1:]))


def test_vectors_follow_shared_words(spark):
    rng = np.random.default_rng(5)
    words = [f"mot{i}" for i in range(400)]
    base = [list(rng.choice(words, 40)) for _ in range(30)]
    half = [b[:20] + list(rng.choice(words, 20)) for b in base]
    rows = [("survey", f"{kind}{i}", " ".join(text)) for kind, texts in (("a", base), ("b", half), ("c", base))
            for i, text in enumerate(texts)] + [("survey", "blank", " \n"), ("console", "one", "x")]
    found = passage_vectors(text_passages(spark.createDataFrame(rows, "collection string, id string, content string")))
    vector = {r.id: np.array(r.vector) for r in found.collect()}
    assert len(vector) == 91 and all(abs(np.linalg.norm(v) - 1) < 1e-3 and len(v) == 256 for v in vector.values())
    same, shared, other = (np.mean([vector[f"a{i}"] @ vector[f"{kind}{(i + step) % 30}"] for i in range(30)])
                           for kind, step in (("c", 0), ("b", 0), ("a", 1)))
    assert same > 0.999 > 0.7 > shared > 0.3 > other
