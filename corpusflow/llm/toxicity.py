"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.bytetext import IS_WORD, LOWER, SpanHash, batches, joined, spans
from corpusflow.llm.tables import labelled_sample

BITS = 20  # terms are hashed into 2^BITS buckets
#: A word gives itself and its first bytes as terms, which catches inflected and compound forms.
STEMS = (4, 5, 7)


def hashed_terms(group: list[bytes], keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) of every distinct term of a group of texts, ordered by text.

    ``keep`` gives each bucket's place in a model, or -1 for buckets outside.
    """
    data, text_starts = joined(group)
    first, last = spans(IS_WORD[data])
    text = np.searchsorted(text_starts, first, side="right") - 1
    code = SpanHash(LOWER[data])
    found = []
    for i, length in enumerate((None, *STEMS)):
        rows = slice(None) if length is None else last - first > length
        start = first[rows]
        value = code(start, last[rows] if length is None else start + length) + np.uint64(i * 0x632BE59BD9B4E019 % 2**64)
        bucket = (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)
        owner = text[rows]
        if keep is not None:
            bucket = keep[bucket]
            owner, bucket = owner[bucket >= 0], bucket[bucket >= 0]
        found.append(owner << BITS | bucket)
    both = np.unique(np.concatenate(found))
    return both >> BITS, both & ((1 << BITS) - 1)


class FactorizationMachine:
    """Bias, one weight and one vector per term; two terms interact by their vectors' product."""

    def __init__(self, buckets: np.ndarray, factors: int) -> None:
        self.place = np.full(1 << BITS, -1, np.int32)
        self.place[buckets] = np.arange(len(buckets))
        self.bias = 0.0
        self.weights = np.zeros(len(buckets), np.float32)
        self.vectors = np.random.default_rng(7).normal(0, 0.01, (len(buckets), factors)).astype(np.float32)

    def raw(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score before the logistic function and summed vectors, for rows of 0/1 terms."""
        total = terms @ self.vectors
        pairs = (total ** 2 - terms @ self.vectors ** 2).sum(axis=1) / 2
        return self.bias + terms @ self.weights + pairs, total

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        found = []
        for group in batches(texts):
            text, term = hashed_terms(group, self.place)
            n = len(group)
            value = self.bias + np.bincount(text, self.weights[term], n)
            for v in self.vectors.T:
                value += (np.bincount(text, v[term], n) ** 2 - np.bincount(text, v[term] ** 2, n)) / 2
            found.append(1 / (1 + np.exp(-np.clip(value, -40, 40))))
        return np.concatenate(found) if found else np.zeros(0)


def fit_factorization_machine(texts: Sequence[str], labels: Sequence[int], terms: int = 1024, factors: int = 4,
                              rounds: int = 300, decay: float = 1e-4) -> FactorizationMachine:
    """Fit on labelled texts with the ``terms`` buckets whose presence tells the classes apart best."""
    label = np.asarray(labels, float)
    if len(set(labels)) < 2:  # nothing to tell apart
        machine = FactorizationMachine(np.zeros(0, np.int64), factors)
        machine.bias = 4.0 if len(labels) and labels[0] else -4.0
        return machine
    rows, columns, done = [], [], 0
    for group in batches(texts):
        text, term = hashed_terms(group)
        rows.append(text + done)
        columns.append(term)
        done += len(group)
    row, column = np.concatenate(rows), np.concatenate(columns)
    toxic, clean = label.sum(), (1 - label).sum()
    with_term = np.bincount(column, label[row], 1 << BITS), np.bincount(column, 1 - label[row], 1 << BITS)
    share = with_term[0] / toxic, with_term[1] / clean
    spread = np.sqrt((share[0] + share[1] + 1 / toxic + 1 / clean) / 2 * (1 / toxic + 1 / clean))
    strength = np.abs(share[0] - share[1]) / spread
    machine = FactorizationMachine(np.sort(np.argsort(-strength, kind="stable")[:terms]), factors)
    place = machine.place[column]
    design = np.zeros((len(label), terms), np.float32)
    design[row[place >= 0], place[place >= 0]] = 1
    weight = np.where(label == 1, 0.5 / toxic, 0.5 / clean)
    moments: dict[str, list] = {}
    for i in range(1, rounds + 1):
        value, total = machine.raw(design)
        error = (weight * (label - 1 / (1 + np.exp(-np.clip(value, -40, 40))))).astype(np.float32)
        linear = design.T @ error
        slopes = {"bias": error.sum(), "weights": linear - decay * machine.weights,
                  "vectors": design.T @ (error[:, None] * total) - machine.vectors * linear[:, None]
                  - decay * machine.vectors}
        for name, slope in slopes.items():
            m = moments.setdefault(name, [0.0, 0.0])
            m[0] = 0.9 * m[0] + 0.1 * slope
            m[1] = 0.99 * m[1] + 0.01 * slope ** 2
            # Small steps for the vectors: a text has many pairs, which all move at once.
            step = (0.001 if name == "vectors" else 0.02) * (m[0] / (1 - 0.9 ** i)) / (np.sqrt(m[1] / (1 - 0.99 ** i)) + 1e-6)
            setattr(machine, name, (getattr(machine, name) + step).astype(np.float32))
    return machine


def score_toxicity(documents: DataFrame, labels: DataFrame, train: Column | None = None,
                   per_class: int = 2000, max_chars: int = 100_000) -> DataFrame:
    """``documents`` with ``score``, the probability that the whole text is toxic.

    The machine is fitted on at most ``per_class`` labelled texts of each kind
    (``toxic`` 0 and 1) of up to ``max_chars`` characters, chosen among label
    rows where ``train`` holds.  Scores come from the text alone.  Null and
    empty texts have no terms and get the score of the bias; without labels of
    both kinds every text gets the same score.  An existing ``score`` column is
    replaced.
    """
    machine = fit_factorization_machine(*labelled_sample(
        documents, labels, "toxic", F.lit(True) if train is None else train, per_class, max_chars))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(machine.score(batch.tolist()))

    return documents.withColumn("score", score("text"))
