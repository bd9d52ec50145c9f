"""Operators that judge or read one text at a time."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusflow.llm import html_text
from corpusflow.llm.html_text import best_container, extract_main_text, inside, parse
from corpusflow.llm.quality import score_quality
from corpusflow.llm.tables import materialize
from corpusflow.llm.token_counts import SPACE, count_tokens, transducer, with_token_counts
from corpusflow.llm.toxicity import score_toxicity
from corpusflow.llm.url_filter import Rule, filter_urls
from corpusflow.sources.tables import read_table

DOCS = "doc_id long, text string, score string"

# Made-up page: an article between a notice, a menu, comments and a footer.
PAGE = """<html><head><title>T</title></head><body><div class="cookie-notice">We use cookies</div><nav><a>Home</a></nav>
<div class="wrap"><div class="post-{n} entry"><h1>Title &amp; more</h1><p>One <b>bold<br>line.<p>Two &lt;three&gt;
four.</p><script>x = "</p>";</script><form>Mail <input></form><ul><li>a<li>b</ul></div>
<div class="comments">Nice post</div><div class="x1">{side}</div></div><footer>&copy; us</footer>"""
TEXT = "Title & more One bold line. Two <three> four. a b"


def test_page_text_leaves_out_what_surrounds_the_article():
    page = parse(PAGE.format(n=7, side="short"))
    assert page.labels[best_container(page)] == "div.entry.post-#"
    assert " ".join(inside(page, page.paths[best_container(page)])) == TEXT


@pytest.mark.parametrize("wrapper", ["form", "div class='content with-sidebar'", "div class='post has-comments'"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrapped_page_keeps_its_article(wrapper, inner):
    # Made-up page inside one form or marked container.
    page = parse(f"""<body><div>Site</div><{wrapper}><{inner}><h1>Title</h1><p>One two three.</p></{inner}>
        <div class="comments"><article class="comment">Nice</article></div></{wrapper.split()[0]}></body>""")
    assert " ".join(inside(page, page.paths[best_container(page)])) == "Title One two three."


@pytest.mark.parametrize("body", ["<table><tr><td>{}</table>", "<ul><li>{}</ul>", "<blockquote>{}</blockquote>", "<div>{}</div>"])
def test_article_keeps_its_headline_and_introduction(body):
    # Made-up post whose table, list, quote or inner container holds most of its words.
    words = "word " * 50
    page = parse(f"<body><div class=post><h1>Title</h1><p>Some introduction.</p>{body.format(words)}</div><div>side</div>")
    assert " ".join(inside(page, page.paths[best_container(page)])) == "Title Some introduction. " + words.strip()


@pytest.mark.parametrize("part", [
    '<h2 id="how-search-works">How search works</h2>', '<pre>x = 1 <span class="hljs-comment"># keep me</span></pre>',
    '<p>See <a class="social">this link</a> first.</p>', '<p class="notice-text">A notice is a text.</p>',
    '<section id="related-work"><h2>Related work</h2><p>Others tried.</p></section>',
    '<div class="search-history"><p>' + "word " * 60 + "</p></div>"])
def test_names_of_parts_do_not_drop_them(part):
    # Made-up article with a part whose class or id holds a word of page furniture.
    page = parse(f"""<body><div class="menu">Home</div><article><h1>Title</h1><p>Some text of the article.</p>{part}
        <p>More.</p><div class="ad">Buy <b>now</b></div><p class="ad">Buy</p><div class="share">Tell others</div>
        <section id="related-posts"><h2>Related posts</h2><ul><li><a>One more post</a><li><a>Two more posts</a></ul></section>
        <section id="reader-comments"><h2>Reader comments</h2><p>Nice</p></section></article></body>""")
    expected = " ".join(re.sub("<[^>]*>", "", part.replace("</h2>", " ")).split())
    assert " ".join(inside(page, page.paths[best_container(page)])) == f"Title Some text of the article. {expected} More."


def made_up_page(draw):
    """Html of an invented page, and the words of its article in order."""
    words = iter(f"w{i}" for i in range(10**6))

    def text(n):
        return [next(words) for _ in range(n)]

    def inline(own):
        cut = int(draw.integers(0, len(own)))
        tag = draw.choice(["a href=x", "b class=share", "span class=ad-word", "code id=menu"])
        return f"{' '.join(own[:cut])} <{tag}>{own[cut]}</{tag.split()[0]}> {' '.join(own[cut + 1:])}"

    article, html = [], []
    for _ in range(draw.integers(3, 12)):
        own = text(int(draw.integers(8, 60)))
        article += own
        shape = draw.choice(["<p>{}</p>", "<p class='search-term'>{}", "<h2 id='menu-{n}'>{}</h2>", "<ul><li>{}</ul>", "<blockquote>{}</blockquote>",
                             "<table><tr><td>{}</table>", "<div><p>{}</p></div>", "<pre class=code>{}</pre>"])
        html.append(shape.replace("{n}", own[0]).replace("{}", inline(own)))
        if draw.random() < 0.4:
            html.append(draw.choice(["<div class=ad>{}</div>", "<form>{}<input></form>", "<aside>{}</aside>", "<script>{}</script>",
                                     "<div class='newsletter'>{}</div>"]).replace("{}", " ".join(text(6))))
    around = [" ".join(text(12)) for _ in range(4)]
    tag = draw.choice(["article", "div class=post", "main"])
    return (f"<body><nav>{around[0]}</nav><div class=sidebar><p>{around[1]}</p></div><{tag}>{''.join(html)}</{tag.split()[0]}>"
            f"<div id=comments><p>{around[2]}</p></div><footer>{around[3]}</footer>"), article


def test_articles_known_word_by_word():
    draw = np.random.default_rng(11)
    for _ in range(300):
        html, article = made_up_page(draw)
        page = parse(html)
        assert " ".join(inside(page, page.paths[best_container(page)])).split() == article, html


def test_deeply_nested_page_stays_small():
    # Made-up page that never closes its containers.
    page = parse("<div class=x>word " * 30_000)
    assert sum(map(len, page.paths)) < 1_000_000
    assert len(" ".join(inside(page, ""))) == 5 * 30_000 - 1
    assert best_container(page) == 9_001  # the innermost one around 21,000 of the 30,000 words


def test_pages_of_a_host_agree_on_the_container(spark):
    # On the last page the side text is longer than the article; the host's other pages outvote it.
    rows = [(i, "http://H.example/" + str(i), PAGE.format(n=i, side="short"), "old") for i in range(5)]
    rows += [(5, "http://h.example/5", PAGE.format(n=5, side="long side text " * 40), "old")]
    rows += [(6, None, None, None), (7, "nohost", "", ""), (8, "http://h.example/8", "plain words", "x")]
    found = {r["page_id"]: r for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert [found[i]["text"] for i in range(9)] == [TEXT] * 6 + ["", "", "plain words"]
    assert found[0]["n_chars"] == len(TEXT)


def test_vote_parses_every_page_once(spark, monkeypatch):
    plans = []

    def kept(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(html_text, "materialize", kept)
    # Pages without text have no container to vote for, so they do not outvote the one that has.
    rows = [("http://a.example/0", PAGE.format(n=0, side="short"))] + [("http://a.example/1", html) for html in ("", None, "<p></p>") * 2]
    rows += [("http://b.example/", ""), (None, "words")]
    found = extract_main_text(spark.createDataFrame(rows, "url string, html string"))
    assert sorted(r["text"] for r in found.collect()) == [""] * 7 + sorted([TEXT, "words"])
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1]


def test_url_rules_longest_wins_and_subdomains_count(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "ads*.net", "/*track")]
    cases = {
        "http://Example.COM/en/1?q#x": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://other.com/EN/": ("other.com", "/EN/", "com/", "allow"),
        "https://other.com": ("other.com", "", None, "block"),
        "https://evil.org/x.com/": ("evil.org", "/x.com/", None, "block"),
        "http://m.ads7.net/a/track/1": ("m.ads7.net", "/a/track/1", "ads*.net/*track", "block"),
        "http://ads.org.net/track": ("ads.org.net", "/track", "ads*.net/*track", "block"),
        "http://bads.net/track": ("bads.net", "/track", None, "block"),
        "mailto:a@b.com": ("", "", None, "block"), "": ("", "", None, "block"), None: ("", "", None, "block"),
        "http://a.com/" + "x" * 50_000: ("a.com", "/" + "x" * 50_000, "com/", "allow"),
    }
    table = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, host string")
    for r in filter_urls(table, rules, otherwise="block").collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]], r["url"]


def test_many_rules_agree_with_plain_matching(spark):
    hosts = ["a.org", "b.a.org", "org", "xa.org", "c.net"]
    rules = [Rule("block", h, f"/{p}") for h in hosts for p in ("", "d/", "d/e", "f" * 70)]
    urls = [f"http://{h}/{p}" for h in [*hosts, "q.b.a.org", "net"] for p in ("", "d", "d/", "d/ef", "f" * 80)]

    def expected(url):
        host, _, path = url[7:].partition("/")
        fits = [r.text for r in rules if ("." + host).endswith("." + r.host) and ("/" + path).startswith(r.path)]
        return max(fits, key=len, default=None)

    for r in filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect():
        assert r["rule"] == expected(r["url"]), r["url"]


def test_token_counts_equal_the_tokenizer(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, machine = sentencepiece.SentencePieceProcessor(model_file=model), transducer(model)
    draw = np.random.default_rng(3)
    signs = ["a", "the", " ", "  ", "\n", SPACE, "é", "中", "</s>", "!", "\x00", "😀"]
    texts = ["".join(draw.choice(signs, draw.integers(0, 12))) for _ in range(1500)] + ["", "word " * 9000, "x" * 9000]
    for text in texts:
        expected = len(pieces.encode(text))
        assert {count_tokens(text, machine, size) for size in ((1, 3) if len(text) < 99 else (997,))} == {expected}
    rows = spark.createDataFrame([(1, "a b", "x"), (2, None, "x"), (2, None, "x")], "doc_id long, text string, n_tokens string")
    counted = [tuple(r) for r in with_token_counts(rows, model, limit=1).orderBy("doc_id").collect()]
    assert counted == [(1, "a b", 3, len(pieces.encode("a b")), True)] + [(2, None, 0, 0, False)] * 2


@pytest.mark.parametrize("label, score, folds, fold", [("quality", score_quality, 3, 1), ("toxic", score_toxicity, 5, 0)])
def test_classifiers_hold_on_unseen_rows(spark, data_root, label, score, folds, fold):
    tables = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, tables, "labels")
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    scored = score(read_table(spark, tables, "documents"), labels, ~out).join(labels.where(out), "doc_id")
    rows = scored.select("score", label, "doc_id").collect()
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % folds == fold for r in rows)
    for value in (0, 1):
        right = [(r["score"] >= 0.5) == bool(value) for r in rows if r[label] == value]
        assert sum(right) / len(right) > 0.85


@pytest.mark.parametrize("label, score", [("quality", score_quality), ("toxic", score_toxicity)])
def test_classifiers_score_odd_rows(spark, label, score):
    words = "some plain words of a quiet text"
    rows = [(i, f"{words} {i}\n{words}", "old") for i in range(20)] + [(i, "### !!! zap zap ### " * 3, "old") for i in range(20, 40)]
    odd = [(None, None, None), (50, "", ""), (51, "\n \n", ""), (52, "é" * 30_000 + "\n" * 5000, ""), (1, rows[1][1], "old")]
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)] + [(None, 1), (3, None)], f"doc_id long, {label} int")
    scored = score(spark.createDataFrame(rows + odd, DOCS), labels).collect()
    assert len(scored) == 45 and all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] >= 0.5) == (r["doc_id"] < 20) for r in scored if r["doc_id"] is not None and r["doc_id"] < 40)
    assert score(spark.createDataFrame([], DOCS), labels.limit(0)).count() == 0
    assert len({round(r["score"], 9) for r in score(spark.createDataFrame(rows, DOCS), labels.limit(0)).collect()}) == 1
