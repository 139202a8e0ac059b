"""Main text of made-up pages, and exact marginals."""

import itertools
import re
from html import unescape
from math import exp

import pytest

from pyspark.sql import functions as F

from strider.llm.common import read_table
from strider.llm.pages import EXAMPLES, PageModel, Tree, count, extract_text

PROSE = "Some words of prose with a <a href='/x'>link</a> and &amp; signs, long enough to look like one. " * 3


def test_messages_give_exact_marginals():
    counts = sum((count(p) for p in EXAMPLES), start=count(""))
    model = PageModel(counts)
    tree = Tree("<body><div class=menu><p>a b</div><article><h1>T</h1><p>" + PROSE + "</article>")
    own = [exp(sum(model.shows.get(s, 0) for s in shown)) for shown in tree.shown]
    totals = [[0.0, 0.0] for _ in own]
    for states in itertools.product((0, 1), repeat=len(own)):
        weight = 1.0
        for i, y in enumerate(states):
            weight *= own[i] if y else 1
            if i:
                p = model.child(tree.shown[i])[states[tree.parent[i]]]
                weight *= p if y else 1 - p
        for i, y in enumerate(states):
            totals[i][y] += weight
    assert model.content(tree) == pytest.approx([b / (a + b) for a, b in totals])


def test_main_text(spark):
    page = f"""<!doctype html><html><head><title>T</title><style>p > b {{}}</style></head><body><nav><ul><li><a href=/a>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies.</div><article><h1>Head&shy;line &lt;1&gt;</h1><p>{PROSE}<p>Second<br>line <b>b</b>old</p>
      <div class="comments"><p>{PROSE}</p></div><form><p>Name</p></form><ul><li>One item of the article</ul>
      <p><a href=/s>A paragraph that is a link</a></p><ul><li><a href=/1>Linked source</a><li><a href=/2>Another one</a></ul></article>
      <aside class=sidebar>{PROSE}</aside><footer>&copy; us</footer><script>var x = "<p>no</p>";</script></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, page[: page.index("Second") + 6]), (5, "<" * 2000), (6, "<p>" * 3000 + "x")]
    table = spark.createDataFrame([(i, h, "t") for i, h in rows], "page_id long, html string, text string")
    found = {r.page_id: r for r in extract_text(table).collect()}
    prose = re.sub(r"\s+", " ", unescape(re.sub(r"<[^>]*>", "", PROSE))).strip()
    first = ["Head\xadline <1>", prose]
    assert found[1].text.split("\n\n") == [*first, "Second line bold", "One item of the article", "A paragraph that is a link", "Linked source", "Another one"]
    assert found[4].text.split("\n\n") == [*first, "Second"]
    assert found[2].text == found[3].text == "" and found[1].n_chars == len(found[1].text)
    assert extract_text(table.limit(0)).count() == 0


def test_stored_pages(spark, sf001):
    pages = read_table(spark, sf001, "pages")
    # Made up for the test: an article with a paragraph that is a link.
    links = '<article><p><a href="/s">A linked source</a></p>'
    more = pages.where("html like '%<article>%'").orderBy("page_id").limit(1).select(F.lit(-1).cast("long").alias("page_id"), "url", F.replace("html", F.lit("<article>"), F.lit(links)).alias("html"))
    pages = pages.select("page_id", "url", "html").unionByName(more)
    html = {r.page_id: r.html for r in pages.collect()}
    for r in extract_text(pages).collect():
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", html[r.page_id] or "", re.S)
        blocks = re.split(r"</?(?:p|h\d|div|ul|li)[^>]*>", article[1]) if article else []
        texts = [re.sub(r"\s+", " ", unescape(re.sub(r"<br>", " ", re.sub(r"</?(?:b|a href[^>]*|a)>", "", b)))).strip() for b in blocks]
        assert r.text == "\n\n".join(t for t in texts if t)
