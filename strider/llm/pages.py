"""Main text of web pages by a tree-structured graphical model.

The nodes are a page's block elements and the runs of text in them, and each is
either content or not.  What a node shows (tag, names of its class and id, text
length, share of links) gives its own potential, and parent and child are tied
by a second one.  Messages passed up and down the tree give the exact
probability that a run is content.  Both potentials are counted on pages whose
markup names its parts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.common import bounded_sample, read_table

SAMPLE_PAGES = 2_000  # pages that the potentials are counted on
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACE = re.compile(r"\s+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark meta link q s samp small "
    "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr param source track".split())
# Open elements that end where the named element starts.
IMPLIED_END = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
               "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
# Markup that names its part of a page; pages that use it are the training labels.
CONTENT_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "select"}
OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "sidebar", "menu", "nav", "navigation", "breadcrumb",
               "breadcrumbs", "cookie", "cookies", "consent", "notice", "popup", "newsletter", "subscribe", "comment", "comments", "replies",
               "share", "social", "related", "header", "footer", "login", "search"}
# Made-up pages that show every named part once, for parts that a sample may lack.
_TEXTS = ["Short.", "A line of some words here", "A sentence of text, with some detail. " * 4, "A sentence of text, with some detail. " * 20]
_ARTICLE = "<h1>Title</h1>" + "".join(f"<p>{t}</p><ul><li>{t}</ul><div>{t}</div><section><p>{t}</section><p><a>{t}</a></p>" for t in _TEXTS) + f"<ul><li><a>{_TEXTS[1]}</a></ul>"
_PARTS = [("<{}>".format(t), "</{}>".format(t)) for t in sorted(OTHER_TAGS)] + [
    (f"<{t} class={n}>", f"</{t}>") for n in sorted(OTHER_NAMES) for t in ("div", "section", "ul")]
EXAMPLES = [
    f"<html><head></head><body>{start}<p>{text}</p><ul><li><a>{text}</a></ul>{end}<article>{_ARTICLE}{start}{text}<p>{text}</p>{end}</article></body></html>"
    for start, end in _PARTS for text in _TEXTS
]


class Tree:
    """Block elements and text runs of a page, each after its parent."""

    def __init__(self, page: str):
        self.parent, self.shown, self.runs = [-1], [["tag=root"]], []  # runs: (node, text)
        self._stack, self._text, self._links, self._in_link = [(0, "root")], [], 0, False
        at = 0
        for token in _TOKEN.finditer(page):
            self._add_text(page[at : token.start()])
            at = token.end()
            if token[3]:
                self._tag(token[3].lower(), bool(token[2]), token[4])
            elif token[1]:
                self._flush()
        self._add_text(page[at:])
        self._flush()

    def _add_text(self, raw: str) -> None:
        if raw:
            self._text.append(raw)
            self._links += len(raw) * self._in_link

    def _tag(self, tag: str, closes: bool, attributes: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self._in_link = not closes
            elif tag == "br":
                self._text.append(" ")
            return
        self._flush()
        if closes:
            if any(name == tag for _, name in self._stack[1:]):
                while self._stack.pop()[1] != tag:
                    pass
            return
        ends = IMPLIED_END.get(tag, {"p"})
        while self._stack[-1][1] in ends:
            self._stack.pop()
        if tag not in VOID and not attributes.endswith("/"):
            names = {w for m in _NAMES.finditer(attributes) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())}
            node = self._node([f"tag={tag}", *(f"name={w}" for w in sorted(names))])
            self._stack.append((node, tag))

    def _node(self, shown: list[str]) -> int:
        self.parent.append(self._stack[-1][0])
        self.shown.append(shown)
        return len(self.parent) - 1

    def _flush(self) -> None:
        text = _SPACE.sub(" ", html.unescape("".join(self._text))).strip() if self._text else ""
        if text:
            links = min(4, 4 * self._links // max(1, sum(map(len, self._text))))
            self.runs.append((self._node([f"length={min(len(text), 4000).bit_length() // 2}", f"links={links}"]), text))
        self._text, self._links = [], 0

    def labels(self) -> list[int]:
        """1 for the nodes that the markup's own names put into the content."""
        found: list[int] = []
        for parent, shown in zip(self.parent, self.shown):
            inside = found[parent] if parent >= 0 else 0  # 2: inside a part that is never content
            names = {s.partition("=")[2] for s in shown if s.startswith("name=")}
            tag = shown[0].removeprefix("tag=")
            found.append(2 if inside == 2 or tag in OTHER_TAGS or names & OTHER_NAMES else 1 if inside or tag in CONTENT_TAGS else 0)
        return [int(x == 1) for x in found]


def _tie(shown: list[str], parent: int) -> str:
    """What a child's state depends on: its parent's state, and whether it is an element or a run of text."""
    return f"{'element' if shown[0].startswith('tag=') else 'run'} in {parent}"


def count(page: str) -> Counter:
    """What the nodes of a labelled page show, and the labels of parents and children."""
    tree, found = Tree(page), Counter()
    labels = tree.labels()
    for parent, shown, label in zip(tree.parent, tree.shown, labels):
        found.update((s, label) for s in shown)
        found["nodes", label] += 1
        if parent >= 0:
            found[_tie(shown, labels[parent]), label] += 1
    return found


class PageModel:
    def __init__(self, counts: dict[tuple[str, int], int]):
        get = lambda key, label: counts.get((key, label), 0) + 0.01
        self.shows = {key: log(get(key, 1) / get("nodes", 1)) - log(get(key, 0) / get("nodes", 0)) for key, _ in counts}
        ties = {f"{kind} in {parent}" for kind in ("element", "run") for parent in (0, 1)}
        self.ties = {tie: get(tie, 1) / (get(tie, 0) + get(tie, 1)) for tie in ties}

    def child(self, shown: list[str]) -> tuple[float, float]:
        """Probability of a child being content under a parent that isn't, and under one that is."""
        return self.ties[_tie(shown, 0)], self.ties[_tie(shown, 1)]

    def content(self, tree: Tree) -> list[float]:
        """Probability of each node being content, by sum-product messages."""
        size, ties = len(tree.parent), [self.child(shown) for shown in tree.shown]
        own = [exp(max(-30.0, min(30.0, sum(self.shows.get(s, 0.0) for s in shown)))) for shown in tree.shown]
        up = own[:]  # odds of content from the node and everything below it
        message = [1.0] * size
        for i in range(size - 1, 0, -1):
            odds, (p0, p1) = up[i], ties[i]
            message[i] = (1 - p1 + p1 * odds) / (1 - p0 + p0 * odds)
            parent = tree.parent[i]
            up[parent] = max(1e-30, min(1e30, up[parent] * message[i]))
        odds = up[:]
        for i in range(1, size):
            p0, p1 = ties[i]
            rest = odds[tree.parent[i]] / message[i]  # the parent's odds without this child
            odds[i] = max(1e-30, min(1e30, up[i] * (p0 + p1 * rest) / (1 - p0 + (1 - p1) * rest)))
        return [o / (1 + o) for o in odds]

    def main_text(self, page: str) -> str:
        tree = Tree(page)
        content = self.content(tree)
        return "\n\n".join(text for node, text in tree.runs if content[node] >= 0.5)


def _count_pages(batches):
    total = Counter()
    for batch in batches:
        for page in batch.column("html"):
            total.update(count(page.as_py()))
    keys = list(total)
    yield pa.RecordBatch.from_pydict({
        "shown": pa.array([k for k, _ in keys], pa.string()), "label": pa.array([x for _, x in keys], pa.int32()),
        "n": pa.array([total[k] for k in keys], pa.int64())})


def fit(pages: DataFrame) -> PageModel:
    """Count the potentials on at most SAMPLE_PAGES pages that mark their content, and on the examples."""
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s>]")).select("html")
    rows = bounded_sample(marked, SAMPLE_PAGES).mapInArrow(_count_pages, "shown string, label int, n long").groupBy("shown", "label").agg(F.sum("n").alias("n")).collect()
    counts = Counter({(r["shown"], r["label"]): r["n"] for r in rows})
    for page in EXAMPLES:
        counts.update(count(page))
    return PageModel(counts)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and add its length ``n_chars``.

    Blocks are joined by an empty line; white space inside a block is one
    space.  A null or empty page, and one without content, has an empty text.
    """
    model = pages.sparkSession.sparkContext.broadcast(fit(pages))

    @F.arrow_udf("string")
    def main_text(column: pa.Array) -> pa.Array:
        return pa.array([model.value.main_text(page.as_py() or "") for page in column], pa.string())

    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    return pages.select(*kept, main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages: page_id, url, text and n_chars."""
    return extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
