"""Hashes of the words of many texts at once, with memory bounded for long texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import xxhash

from corpusflow.llm.bytetext import FACTOR, INVERSE, LOWER, SpanHash, batches, joined

#: Bytes hashed at a time, and the length from which a word is hashed by itself.
PIECE, LONG_WORD = 1 << 18, 1 << 16


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` (uint64) with every bit depending on all others."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@cache
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse, as far as a piece reaches."""
    return SpanHash.powers(FACTOR, PIECE + LONG_WORD + 1), SpanHash.powers(INVERSE, PIECE + LONG_WORD + 1)


def hashed_words(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of the words of a byte array, A-Z lower-cased.

    ``is_word`` tells for each of the 256 byte values whether it belongs to a
    word; the last byte of ``data`` must not.
    """
    inside = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    up, down = powers()
    long = np.flatnonzero(ends - starts > LONG_WORD).tolist()
    for i in long:
        hashes[i] = xxhash.xxh64_intdigest(LOWER[data[starts[i]:ends[i]]].tobytes())
    at = 0
    for stop in [*long, len(starts)]:
        while at < stop:
            first = starts[at]
            upto = min(int(np.searchsorted(starts, first + PIECE)), stop)
            piece = LOWER[data[first:ends[upto - 1]]].astype(np.uint64)
            piece += np.uint64(1)
            piece *= up[:len(piece)]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(piece)))
            begin = starts[at:upto] - first
            hashes[at:upto] = (sums[ends[at:upto] - first] - sums[begin]) * down[begin]
            at = upto
        at = stop + 1
    return mixed(hashes), starts, ends


def shingle_sets(texts: Sequence[str | None], is_word: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The distinct hashes of every text's runs of ``words`` words, in ascending order.

    A text with fewer words has one hash, of all its words; one without words has none.
    """
    for group in batches(texts, PIECE):
        data, begin = joined(group)
        hashes, starts, _ = hashed_words(data, is_word)
        runs = hashes.copy()
        for i in range(1, words):
            runs[:-i] = runs[:-i] * np.uint64(FACTOR) + hashes[i:]
        runs = mixed(runs)
        edges = np.searchsorted(starts, np.append(begin, len(data))).tolist()
        for first, end in zip(edges, edges[1:]):
            if end - first >= words:
                run = np.sort(runs[first:end - words + 1])
                yield run[np.append(True, run[1:] != run[:-1])]
            else:
                whole = np.zeros(min(end - first, 1), np.uint64)
                for i in range(first, end):
                    whole = whole * np.uint64(FACTOR) + hashes[i]
                yield mixed(whole)
