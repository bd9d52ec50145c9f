"""Main text of web pages from the container that a host's pages agree on."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.tables import ascii_lower, broadcast_if_small, carried, materialize, restored, set_aside

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
#: Elements that never hold article text.
SKIPPED = frozenset("head nav footer aside script style noscript template button select textarea iframe object "
                    "svg canvas audio video dialog menu map".split())
#: Words in a class, id or role that mark what surrounds an article.
MARKS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar "
                  "menu nav navbar navigation breadcrumb breadcrumbs footer masthead topbar toolbar cookie cookies "
                  "consent gdpr notice notification alert popup modal overlay newsletter subscribe signup login "
                  "search social share sharing related recommended comment comments disqus respond replies "
                  "pagination pager widget complementary contentinfo copyright skip hidden".split())
#: Marks of what others wrote or of notices, which can be longer than the article.
FOREIGN = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies "
                    "consent gdpr notice notification alert popup modal overlay related recommended comment comments "
                    "disqus respond replies footer complementary contentinfo copyright hidden".split())
#: Marks of what readers wrote.
COMMENTS = frozenset("comment comments disqus respond replies".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Running text outside links, in characters, from which a container inside an article is read though its
#: name has a word of page furniture, such as "search" or "share".
READABLE = 200
#: Elements that a new element of the same kind ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Elements beyond which such an end does not reach.
SCOPES = frozenset("html body div article section main table ul ol dl blockquote td th".split())

#: Elements of running text.
PROSE = frozenset("p li dt dd td th h1 h2 h3 h4 h5 h6 pre blockquote figcaption caption".split())
#: Elements that are part of an article and never hold all of it.
PARTS = PROSE | frozenset("tr ul ol dl table thead tbody tfoot figure hgroup address details summary option".split())


def name_words(names: str) -> list[str]:
    """Lower-cased words of class names and ids such as ``siteMenu`` or ``ad-box``."""
    return re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())


class Element(NamedTuple):
    tag: str
    node: int  # position of its container
    skipped: bool
    foreign: bool  # inside a container with a foreign mark
    prose: bool  # running text, not bare text of a container


class PageParser(HTMLParser):
    """Text blocks of a page and the containers that hold them.

    ``labels`` holds each container's tag with its classes, numbers as ``#``,
    and ``paths`` a digest of the labels from the page's root down to it, which
    stays short however deep a page nests.  ``blocks`` holds (container, text,
    whether most of it is links, whether it is running text) in page order.

    Forms and containers with a marked class, id or role are in ``doubtful``
    with whether the mark is foreign: some wrap the whole page, which only
    shows at its end (``drop_surroundings``).  Names of links, emphasis and
    headings say nothing about their text, and a paragraph or other running text
    counts as marked only by a class that is a foreign mark as a whole.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.labels, self.paths, self.parents = [""], [""], [-1]
        self.blocks: list[tuple[int, str, bool, bool]] = []
        self.doubtful: dict[int, bool] = {}
        self.ends_doubt: set[int] = set()  # articles, read whatever is around them
        self.anchors: dict[int, list[str]] = {}  # words of ids that alone mark their container
        self.in_article: set[int] = set()  # marked containers of an article that may be part of it
        self.open: list[Element] = []
        self.parts: list[str] = []
        self.linked = self.plain = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed; counting them takes a tenth of the time."""
        return j

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            last = self.open[-1] if self.open else Element("", 0, False, False, False)
            self.blocks.append((last.node, text, self.linked > self.plain, last.prose))
        self.parts, self.linked, self.plain = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
        if tag in SELF_ENDING:
            self.close_to(tag, SCOPES - {tag})
        above = self.open[-1] if self.open else Element("", 0, False, False, False)
        values = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden", "style")}
        skipped = above.skipped or tag in SKIPPED or "hidden" in values or values.get("aria-hidden") == "true"
        marks: set[str] = set()
        anchor: list[str] = []
        if values and not skipped and tag not in ("html", "body", "article", "main"):
            skipped = "display:none" in values.get("style", "").replace(" ", "")
            if tag in PROSE - HEADINGS:
                marks = FOREIGN.intersection(values.get("class", "").lower().split())
            elif tag not in INLINE and tag not in HEADINGS:
                marks = MARKS.intersection(name_words(f"{values.get('class', '')} {values.get('role', '')}"))
                if not marks:
                    anchor = name_words(values.get("id", ""))
                    marks = MARKS.intersection(anchor)
        if tag == "header" and not skipped:  # a header inside the article holds its title
            skipped = not any(x.tag in ("article", "main") for x in self.open)
        doubtful = not skipped and (tag == "form" or bool(marks))
        foreign = above.foreign or doubtful and not FOREIGN.isdisjoint(marks)
        node = above.node
        if not skipped and (doubtful or tag not in INLINE and tag not in SELF_ENDING):
            label = ".".join([tag, *sorted(re.sub(r"\d+", "#", values.get("class", "")).split())])
            self.labels.append(label)
            self.paths.append(xxhash.xxh3_128_hexdigest(f"{self.paths[node]}>{label}".encode("utf-8", "replace")))
            self.parents.append(node)
            node = len(self.paths) - 1
            if doubtful:
                self.doubtful[node] = not FOREIGN.isdisjoint(marks)
                if tag != "form":
                    if len(anchor) > 1 and COMMENTS.isdisjoint(marks):
                        self.anchors[node] = anchor
                    if not self.doubtful[node] and "sidebar" not in marks and any(x.tag in ("article", "main") for x in self.open):
                        self.in_article.add(node)
            elif tag == "main" or tag == "article" and not foreign:  # an article among comments is a comment
                self.ends_doubt.add(node)
                foreign = False
        self.open.append(Element(tag, node, skipped, foreign, tag in PROSE or above.prose and tag in INLINE))

    def close_to(self, tag: str, scopes: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in scopes:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        # An inline end tag does not close the blocks around it.
        self.close_to(tag, SCOPES if tag in INLINE or tag in SELF_ENDING else frozenset())

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].skipped:
            return
        self.parts.append(data)
        if any(x.tag == "a" for x in self.open[-3:]):
            self.linked += len(data)
        else:
            self.plain += len(data)


def text_lengths(page: PageParser, links: bool = False, prose: bool = False) -> list[int]:
    """Characters in each container and below it, without links unless ``links``, of running text only if ``prose``."""
    held = [0] * len(page.paths)
    for node, text, linked, running in page.blocks:
        held[node] += len(text) if (links or not linked) and (running or not prose) else 0
    for node in range(len(held) - 1, 0, -1):  # children come after their parents
        held[page.parents[node]] += held[node]
    return held


def drop_surroundings(page: PageParser) -> None:
    """Leave out the blocks of forms and marked containers that do not wrap the page's text.

    One that holds most of the text outside links is read.  With a foreign mark
    it must also hold a first heading or a main element, or all of the text.
    Read as well are sections whose id only repeats their heading, as page
    generators write them, unless most of their text is links, and containers
    inside an article that hold ``READABLE`` characters of running text under a
    mark that is not foreign.
    """
    if not page.doubtful:
        return
    held = text_lengths(page)
    titled = [label.split(".")[0] in ("h1", "main") for label in page.labels]
    for node in range(len(held) - 1, 0, -1):
        titled[page.parents[node]] |= titled[node]
    running = text_lengths(page, prose=True) if page.in_article else held
    everything = text_lengths(page, links=True) if page.anchors else held
    first = [len(page.blocks)] * len(held)  # first block in each container and below it
    for i in reversed(range(len(page.blocks))):
        first[page.blocks[i][0]] = i
    for node in range(len(held) - 1, 0, -1):
        first[page.parents[node]] = min(first[page.parents[node]], first[node])

    def is_part(node: int) -> bool:
        if node in page.in_article and running[node] >= READABLE:
            return True
        return (node in page.anchors and 2 * held[node] > everything[node]
                and name_words(page.blocks[first[node]][1]) == page.anchors[node])

    out = [False] * len(held)
    for node in range(1, len(held)):
        out[node] = out[page.parents[node]] and node not in page.ends_doubt
        if node in page.doubtful and not out[node]:
            most = 2 * held[node] > held[0]
            out[node] = not (is_part(node) or most and (not page.doubtful[node] or titled[node] or held[node] == held[0]))
    page.blocks = [block for block in page.blocks if not out[block[0]]]


def parse(html: str | None) -> PageParser:
    page = PageParser()
    page.feed(html or "")
    page.close()
    page.end_block()
    drop_surroundings(page)
    return page


def best_container(page: PageParser, share: float = 0.7) -> int:
    """The innermost container that holds at least ``share`` of the page's text outside links.

    Lists, tables and other parts of an article do not count as containers.  A
    container around the found one is taken instead while most of what it adds
    is running text: the headline, an introduction.  ``article`` and ``main``
    come before other containers, the longest first.
    """
    held = text_lengths(page)
    if not held[0]:
        return 0
    semantic = [n for n, label in enumerate(page.labels) if held[n] and label.split(".")[0] in ("article", "main")]
    if semantic:
        return max(semantic, key=lambda n: (held[n], n))
    node = best = max(n for n, label in enumerate(page.labels)
                      if held[n] >= share * held[0] and label.split(".")[0] not in PARTS)
    everything, running = text_lengths(page, links=True), text_lengths(page, prose=True)
    while node:
        node = page.parents[node]
        added = everything[node] - everything[best]
        if added and page.labels[node].split(".")[0] not in PARTS:
            if 2 * (running[node] - running[best]) <= added:
                break
            best = node
    return best


def inside(page: PageParser, path: str) -> list[str]:
    """Texts of the blocks in containers with this path, in page order."""
    member = [False] * len(page.paths)
    for node, own in enumerate(page.paths):  # parents come before their children
        member[node] = own == path or (node > 0 and member[page.parents[node]])
    return [text for node, text, *_ in page.blocks if member[node]]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of every page, and ``n_chars``, its length.

    Each page names the container that holds its article; the pages of a host
    vote, and the host's winning path is read from all its pages.  A page
    without that container, or without a host, is read by its own choice.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out, but not a form or marked container around the
    article.  White space in a block becomes one space, and
    blocks are joined by one space.  Null and empty pages give an empty text;
    repeated rows are read alike; columns named like an added one are replaced.
    """

    @F.pandas_udf("string")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([page.paths[best_container(page)] for page in map(parse, batch)], dtype=object)

    @F.pandas_udf("string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, paths in batches:
            texts = []
            for html, path in zip(htmls, paths):
                page = parse(html)
                texts.append(" ".join((inside(page, path) if path else [])
                                      or inside(page, page.paths[best_container(page)])))
            yield pd.Series(texts, dtype=object)

    host = ascii_lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    votes = (pages.where(host != "").select(host.alias("_host"), vote("html").alias("_path"))
             .groupBy("_host", "_path").agg(F.count("*").alias("n")))
    # Equal votes go to the path that sorts last, so the choice does not depend on partitioning.  Pages without a
    # path do not count; a filter on the path would move below the vote and parse every page once more.
    order = F.when(F.col("_path") != "", F.struct("n", "_path"))
    winners = materialize(votes.groupBy("_host").agg(F.max_by("_path", order).alias("_path")).where("_path IS NOT NULL"))
    names = set_aside(pages, ["text", "n_chars"])
    return (pages.select(*carried(names), host.alias("_host")).join(broadcast_if_small(winners), "_host", "left")
            .select(*restored(names), read(names["html"], "_path").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
