"""Texts as byte arrays: words, lines and hashes of many texts at once in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Odd multiplier of the word hash and its inverse modulo 2^64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

# Byte classes: ASCII letters, digits and all bytes of other characters make words.
IS_WORD = np.zeros(256, bool)
IS_WORD[[b for b in range(128) if chr(b).isalnum()]] = True
IS_WORD[128:] = True
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def batches(texts: Sequence[str | None], limit: int = 1 << 21) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in order, in groups of about ``limit`` bytes.

    A longer text gets a group of its own, so memory follows the longest text.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if group and size + len(data) > limit:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield group


def joined(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a group, each text ended by a line break, and where each text starts."""
    data = np.frombuffer(b"\n".join(group) + b"\n", np.uint8)
    starts = np.concatenate(([0], np.cumsum([len(x) + 1 for x in group])[:-1]))
    return data, starts


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of True; the last element must be False."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    return edges[::2], edges[1::2]


class SpanHash:
    """Hashes of any spans of a byte array from one prefix sum."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data) + 1
        self.inverse, powers = (self.powers(x, n) for x in (INVERSE, FACTOR))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    @staticmethod
    def powers(factor: int, n: int) -> np.ndarray:
        values = np.full(n, factor, np.uint64)
        values[0] = 1
        return np.multiply.accumulate(values)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(32))
