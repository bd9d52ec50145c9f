"""Allow and block rules over URLs, matched all at once by a bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.tables import ascii_lower, carried, restored, set_aside


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains and a path prefix.

    ``*`` in the host stands for any characters of a host, in the path for any
    characters at all.
    """

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


class UrlAutomaton:
    """Shift-And automaton over bytes for many wildcard patterns.

    Every pattern character is one bit of a row of 64-bit words.  A step
    shifts all bits by one, keeps those whose character fits the next byte,
    and keeps bits at a wildcard that the byte may extend.
    """

    def __init__(self, rules: Sequence[Rule]) -> None:
        bits: list[int] = []  # the byte that leads into each state; -1: start of a pattern
        loops: list[int] = []  # 0: no wildcard after this state, 1: host wildcard, 2: any bytes
        starts, ends = [], []
        for rule in rules:
            starts.append(len(bits))
            bits.append(-1)
            loops.append(1)  # any subdomain may precede the host
            for part, kind in ((f".{rule.host}".encode(), 1), (rule.path.encode(), 2)):
                for byte in part:
                    if byte == ord("*"):
                        loops[-1] = max(loops[-1], kind)
                    else:
                        bits.append(byte)
                        loops.append(0)
            loops[-1] = 2  # a matched rule stays matched
            ends.append(len(bits) - 1)
        self.words = max(1, -(-len(bits) // 64))
        self.start = self._mask(starts)
        self.ends = ends
        self.final = self._mask(ends)
        self.enter = np.stack([self._mask([i for i, x in enumerate(bits) if x == b]) for b in range(256)])
        host = self._mask([i for i, x in enumerate(loops) if x == 1])
        anything = self._mask([i for i, x in enumerate(loops) if x == 2])
        self.stay = np.tile(host | anything, (256, 1))
        self.stay[ord("/")] = anything

    def _mask(self, positions: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for p in positions:
            mask[p // 64] |= np.uint64(1 << (p % 64))
        return mask

    def first_match(self, urls: Sequence[str]) -> np.ndarray:
        """Per canonical URL the position of the first rule that fits, or -1."""
        data = [u.encode("utf-8", "replace") for u in urls]
        lengths = np.array([len(x) for x in data], np.int64)
        flat = np.frombuffer(b"".join(data) + b"\0", np.uint8)
        offsets = np.concatenate(([0], np.cumsum(lengths)[:-1])) if data else lengths
        states = np.tile(self.start, (len(data), 1))
        live = np.flatnonzero(lengths > 0)
        step = 0
        while live.size:
            byte = flat[offsets[live] + step]
            state = states[live]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = (moved & self.enter[byte]) | (state & self.stay[byte])
            states[live] = state
            step += 1
            # A URL is done at its end, or when only matched rules are left.
            live = live[(lengths[live] > step) & ((state & ~self.final) != 0).any(axis=1)]
        found = np.full(len(data), -1)
        for i in reversed(range(len(self.ends))):
            hit = states[:, self.ends[i] // 64] >> np.uint64(self.ends[i] % 64) & np.uint64(1)
            found[hit.astype(bool)] = i
        return found


def filter_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Host, path, winning rule and verdict of every row's URL.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end,
    A-Z lower-cased; the path follows up to ``?``, ``#`` or the end.  Both are
    empty for a null URL or one without ``://``.  A rule fits its host and all
    subdomains if the path starts with the rule's path; the longest rule text
    wins, then the earlier rule.  Without a fitting rule ``rule`` is null and
    the verdict is ``otherwise``.  Columns of ``pages`` that share a name with
    the four added ones are replaced; repeated rows are judged alike.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    ordered = sorted(rules, key=lambda r: -len(r.text))
    automaton = UrlAutomaton(ordered)

    @F.pandas_udf("int")
    def match(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in urls:
            yield pd.Series(automaton.first_match(batch.tolist()), dtype="int32")

    address = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    host = ascii_lower(F.regexp_extract(address, r"(?s)^.*?://([^/?#]*)", 1))
    path = F.regexp_extract(address, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    texts = F.array(*[F.lit(r.text) for r in ordered])
    verdicts = F.array(*[F.lit(r.verdict) for r in ordered])
    position = F.col("_rule") + 1
    names = set_aside(pages, ["host", "path", "rule", "verdict"])
    judged = (pages.select(*carried(names), host.alias("_host"), path.alias("_path"))
              .withColumn("_rule", match(F.concat(F.lit("."), "_host", "_path"))))
    return judged.select(
        *restored(names),
        F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.when(position > 0, F.get(texts, F.col("_rule"))).alias("rule"),
        F.when(position > 0, F.get(verdicts, F.col("_rule"))).otherwise(otherwise).alias("verdict"))
