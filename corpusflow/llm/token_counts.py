"""Exact token counts of whole texts by a compiled word transducer."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.tables import keep_columns

SPACE = "▁"  # the tokenizer's own sign for a space
#: Characters mapped at once; longer texts are cut into chunks of this length.
CHUNK = 1 << 18
#: Compiled transitions kept per worker, and the longest word worth keeping.
TRANSITIONS, LONGEST = 1 << 20, 64


class Transducer(dict):
    """Transitions from the state before a word back to it, with the tokens each emits.

    No vocabulary piece goes on past a space, so the machine is in one and the
    same state before every run of spaces.  A transition reads the spaces and
    the word after them and emits as many tokens as the tokenizer gives for
    them.  Transitions are compiled when first needed.
    """

    def __init__(self, count: Callable[[str], int]) -> None:
        super().__init__()
        self.count = count

    def __missing__(self, word: str) -> int:
        tokens = self.count(word)
        if len(word) <= LONGEST:
            if len(self) >= TRANSITIONS:
                self.clear()
            self[word] = tokens
        return tokens


class StateMap(NamedTuple):
    """What a chunk does from any state: an open start, tokens emitted, an open end.

    ``tail`` is None while the chunk has no word start, so that all of it may
    belong to a word begun before.
    """

    head: str
    tokens: int
    tail: str | None


def map_chunk(chunk: str, machine: Transducer) -> StateMap:
    """The state map of one chunk whose spaces are written as SPACE."""
    first = re.search(f"(?:^|[^{SPACE}]){SPACE}", chunk)
    if not first:
        return StateMap(chunk, 0, None)
    start = first.end() - 1
    words = re.findall(f"{SPACE}+[^{SPACE}]*", chunk[start:])
    if start == 0:  # spaces at the cut may go on a run of spaces before it
        head, words = words[0], words[1:]
        if not words:
            return StateMap(head, 0, None)
    else:
        head = chunk[:start]
    return StateMap(head, sum(map(machine.__getitem__, words[:-1])), words[-1])


def compose(a: StateMap, b: StateMap, machine: Transducer) -> StateMap:
    """The map of two neighbouring chunks read one after the other; associative."""
    joint = (a.head if a.tail is None else a.tail) + b.head
    # A word starts at the cut if the left side ends in a letter and the right begins with a space.
    left, right = (a.head if a.tail is None else a.tail), b.head
    closed = bool(left) and left[-1] != SPACE and right.startswith(SPACE)
    if a.tail is None:
        if not closed:
            return StateMap(joint, b.tokens, b.tail)
        if b.tail is None:
            return StateMap(left, 0, right)
        return StateMap(left, machine[right] + b.tokens, b.tail)
    if b.tail is None:
        return StateMap(a.head, a.tokens + machine[left], right) if closed else StateMap(a.head, a.tokens, joint)
    middle = machine[left] + machine[right] if closed else machine[joint]
    return StateMap(a.head, a.tokens + middle + b.tokens, b.tail)


def count_tokens(text: str | None, machine: Transducer, chunk: int = CHUNK) -> int:
    """Tokens of a whole text; chunk maps are composed in pairs, as in a prefix scan."""
    if not text:
        return 0
    text = SPACE + text.replace(" ", SPACE)
    maps = [map_chunk(text[at:at + chunk], machine) for at in range(0, len(text), chunk)]
    while len(maps) > 1:
        pairs = [compose(a, b, machine) for a, b in zip(maps[::2], maps[1::2])]
        maps = pairs + maps[len(pairs) * 2:]
    whole = maps[0]
    return machine[whole.head] + whole.tokens + (machine[whole.tail] if whole.tail else 0)


@lru_cache(maxsize=2)
def transducer(model: str) -> Transducer:
    """The machine of a sentencepiece model file, one per worker process."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    for i in range(pieces.get_piece_size()):
        if re.search(f"[^{SPACE}]{SPACE}", pieces.id_to_piece(i)):
            raise ValueError("pieces of this model go on past a space")
    # The tokenizer puts one space before what it reads, so the word's own first one goes.
    return Transducer(lambda word: len(pieces.encode(word[1:])) if len(word) > 1 else len(pieces.encode(" ")))


def with_token_counts(documents: DataFrame, model: str | None = None, limit: int = 4096) -> DataFrame:
    """``documents`` with n_bytes (UTF-8), n_tokens and over_limit of the whole text.

    ``model`` is a sentencepiece model file that every executor can open
    (default: piece_bpe_32k.model in the folder TOKENIZER_DIR names).  Counts
    equal the tokenizer's own without begin, end or other added tokens.  Null
    and empty texts have no bytes and no tokens.  Columns that share a name
    with an added one are replaced; repeated rows are counted alike.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = transducer(path)
        for batch in texts:
            yield pd.Series([count_tokens(t, machine) for t in batch], dtype="int64")

    added = keep_columns(documents, ["n_bytes", "n_tokens", "over_limit"])
    if "text" not in documents.columns:
        raise ValueError("documents need a text column")
    return (added.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("n_tokens", tokens("text"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
