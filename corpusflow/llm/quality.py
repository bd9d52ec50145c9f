"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.bytetext import IS_WORD, SpanHash, batches, joined, spans
from corpusflow.llm.tables import labelled_sample

# Byte classes whose shares describe a line; other punctuation is whatever is left.
CLASSES = ("lower case", "upper case", "digits", "beyond ASCII", "white space", "sentence signs", "other signs")
CLASS_OF = np.full(256, 6, np.uint8)
CLASS_OF[97:123] = 0
CLASS_OF[65:91] = 1
CLASS_OF[48:58] = 2
CLASS_OF[128:] = 3
CLASS_OF[[32, *range(9, 14)]] = 4
CLASS_OF[[ord(c) for c in ".,;:'\"?()-"]] = 5


def line_features(group: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line of a group of texts, and lines per text.

    A line's own features: byte-class shares, length, words and their mean
    length, share of words that repeat the word before them or one anywhere
    earlier in the text.  The same features of the lines before and after
    follow (zeros at the ends of a text).
    """
    data, text_starts = joined(group)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    text_of = np.searchsorted(text_starts, starts, side="right") - 1
    size = (ends - starts + 1).astype(float)
    kind = CLASS_OF[data]
    shares = [np.add.reduceat((kind == k).astype(np.int32), starts) / size for k in range(len(CLASSES))]
    first, last = spans(IS_WORD[data])
    line = np.searchsorted(starts, first, side="right") - 1
    words = np.bincount(line, minlength=len(starts)).astype(float)
    letters = np.bincount(line, last - first, len(starts))
    code = SpanHash(data)(first, last)
    again = np.zeros(len(code), bool)
    again[1:] = (code[1:] == code[:-1]) & (line[1:] == line[:-1])
    seen = code + text_of[line].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    known = np.ones(len(code), bool)
    known[np.unique(seen, return_index=True)[1]] = False
    some = np.maximum(words, 1)
    own = np.stack([*shares, np.log1p(size), np.log1p(words), letters / some / 10,
                    np.bincount(line, again, len(starts)) / some, np.bincount(line, known, len(starts)) / some], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = text_of[1:] == text_of[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.concatenate([own, before, after], axis=1), size, np.bincount(text_of, minlength=len(group))


class LineChain:
    """Chain of line labels, 1 good and 0 bad.

    ``weights`` score a good line from its features, ``links[i, j]`` scores
    label j after label i.
    """

    def __init__(self, mean: np.ndarray, scale: np.ndarray) -> None:
        self.mean, self.scale = mean, scale
        self.weights = np.zeros(len(mean) + 1)
        self.links = np.zeros((2, 2))

    def design(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.concatenate([scaled, np.ones((len(scaled), 1))], axis=1)

    def marginals(self, design: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and expected label pairs, by forward-backward.

        All texts advance together, one line a step.
        """
        score = np.zeros((len(design), 2))
        score[:, 1] = np.clip(design @ self.weights, -30, 30)
        emit, step = np.exp(score - score.max(axis=1, keepdims=True)), np.exp(self.links)
        order = np.argsort(-lines, kind="stable")
        at, left = (np.cumsum(lines) - lines)[order], lines[order]
        active = np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), side="left")
        forward, backward = emit.copy(), np.ones_like(emit)
        forward /= forward.sum(axis=1, keepdims=True)
        for t, n in enumerate(active[1:], 1):
            rows = at[:n] + t
            value = (forward[rows - 1] @ step) * emit[rows]
            forward[rows] = value / value.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            rows = at[:active[t]] + t
            value = emit[rows] * backward[rows]
            joint = forward[rows - 1][:, :, None] * step * value[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            value = value @ step.T
            backward[rows - 1] = value / value.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Share of each text, by bytes, that lies in good lines."""
        found = []
        for group in batches(texts):
            features, size, lines = line_features(group)
            good, _ = self.marginals(self.design(features), lines)
            at = np.cumsum(lines) - lines
            found.append(np.add.reduceat(good * size, at) / np.add.reduceat(size, at))
        return np.concatenate(found) if found else np.zeros(0)


def fit_line_chain(texts: Sequence[str], labels: Sequence[int], rounds: int = 400, decay: float = 1e-5) -> LineChain:
    """Fit by gradient ascent on the likelihood of labelled texts.

    Every line takes its text's label; both classes weigh alike, and a text
    counts once however many lines it has.
    """
    parts = [line_features(group) for group in batches(texts)]
    if not parts or len(set(labels)) < 2:  # nothing to tell apart: keep every document
        chain = LineChain(np.zeros(3 * (len(CLASSES) + 5)), np.ones(3 * (len(CLASSES) + 5)))
        chain.weights[-1] = 4.0 if not len(labels) or labels[0] else -4.0
        return chain
    features, lines = np.concatenate([p[0] for p in parts]), np.concatenate([p[2] for p in parts])
    chain = LineChain(features.mean(axis=0), features.std(axis=0) + 1e-3)
    design, label = chain.design(features), np.asarray(labels)
    weight = np.where(label == 1, 0.5 / (label == 1).sum(), 0.5 / (label == 0).sum()) / lines
    truth, weight = np.repeat(label, lines), np.repeat(weight, lines)
    stay = np.array([((lines - 1) * (label == k)).sum() for k in (0, 1)], float)
    total = max(stay.sum(), 1)
    moments = [np.zeros_like(chain.weights), np.zeros_like(chain.weights)]
    for i in range(1, rounds + 1):
        good, pairs = chain.marginals(design, lines)
        slope = design.T @ (weight * (truth - good)) - decay * chain.weights
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
        chain.weights += 0.1 * (moments[0] / (1 - 0.9 ** i)) / (np.sqrt(moments[1] / (1 - 0.99 ** i)) + 1e-8)
        chain.links += 0.5 * ((np.diag(stay) - pairs) / total - 0.05 * chain.links)
    return chain


def score_quality(documents: DataFrame, labels: DataFrame, train: Column | None = None,
                  per_class: int = 1500, max_chars: int = 100_000) -> DataFrame:
    """``documents`` with ``score``, the share of each whole text in good lines.

    The chain is fitted on at most ``per_class`` labelled texts of each quality
    (0 and 1) of up to ``max_chars`` characters, chosen among label rows where
    ``train`` holds.  Every text is scored from its own lines alone; null and
    empty texts count as one empty line.  Without labels of both kinds every
    text gets the same score.  An existing ``score`` column is replaced.
    """
    chain = fit_line_chain(*labelled_sample(documents, labels, "quality", F.lit(True) if train is None else train,
                                            per_class, max_chars))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(chain.score(batch.tolist()))

    return documents.withColumn("score", score("text"))
