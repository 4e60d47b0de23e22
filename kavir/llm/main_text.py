"""Main text of web pages by a tree-structured graphical model over their elements.

Every block element is a node with two states, content and boilerplate. Its tag, its class
and id words, the length of its text and its share of links speak for a state, and a
parent-child potential links its state with its parent's. One pass of messages up the tree
and one down give each node's exact probability of being content, and the text of likely
content nodes is kept in page order.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.llm.staging import read_corpus

#: Pages that mark their article and are used for training, at most.
MOST_PAGES = 300

#: Attributes as browsers read them: a quote opens a value only right after "=", and is part of a
#: name or an unquoted value elsewhere. Possessive, so that a page is read in linear time.
_ATTRIBUTES = (
    r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))?+)*+"""
)
#: Comments, elements whose content is not read (a self-closed svg has none), tags, text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|(?!<svg\b{_ATTRIBUTES}(?<=/)>)"
    rf"<(script|style|title|noscript|template|textarea|select|svg|iframe|object)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>"
    r"|<[!?/][^>]*>?|<[a-z][^>]*\Z"
    r"|([^<]+|<)",
    re.S | re.I,
)
_HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MARK = re.compile(r'\bdata-content="([01])"')
_WORD = re.compile(r"[a-z]+")
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th".split())


@dataclass
class Page:
    """Block elements of a page, parents before children, and its texts in page order."""

    parents: list[int] = field(default_factory=list)
    hints: list[list[str]] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(self, parent: int, tag: str, attributes: str) -> int:
        words = {w for m in _HINTS.finditer(attributes) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())}
        mark = _MARK.search(attributes)
        self.parents.append(parent)
        self.hints.append(["tag " + tag, *("word " + w.removesuffix("s") for w in sorted(words))])
        self.labels.append(int(mark[1]) if mark else self.labels[parent] if parent >= 0 else 0)
        self.sizes.append(0)
        self.linked.append(0)
        return len(self.parents) - 1

    def evidence(self) -> list[list[str]]:
        """What speaks for each node's state: hints, and size and link share of its whole text."""
        sizes, linked = self.sizes[:], self.linked[:]
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
            linked[self.parents[i]] += linked[i]
        return [
            [*h, f"size {min(n, 3000).bit_length() // 2}", f"links {4 * k // max(n, 1)}"]
            for h, n, k in zip(self.hints, sizes, linked)
        ]


def parse(source: str) -> Page:
    """The element tree of a page; unclosed, misnested and cut-off markup is tolerated."""
    page = Page()
    stack, tags, links = [page.add(-1, "page", "")], ["page"], 0
    for m in _TOKEN.finditer(source):
        if m[5] is not None:
            text = html.unescape(m[5])
            page.texts.append((stack[-1], text))
            size = len(text) - text.count(" ")
            page.sizes[stack[-1]] += size
            page.linked[stack[-1]] += size * (links > 0)
        elif m[3] is not None:
            tag, closing = m[3].lower(), bool(m[2])
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                page.texts.append((stack[-1], " "))
            elif tag in _BLOCKS:
                page.texts.append((stack[-1], " "))
                if closing:
                    if tag in tags:
                        while tags.pop() != tag:
                            stack.pop()
                        stack.pop()
                else:
                    if tags[-1] == "p" or tags[-1] == tag and tag in _CLOSED_BY_NEXT:
                        tags.pop()
                        stack.pop()
                        if tags[-1] == tag and tag in _CLOSED_BY_NEXT:
                            tags.pop()
                            stack.pop()
                    if tag != "hr":
                        stack.append(page.add(stack[-1], tag, m[4]))
                        tags.append(tag)
                        links = 0
                page.texts.append((stack[-1], " "))
    return page


@dataclass(frozen=True)
class TreeModel:
    """Log odds of each piece of evidence, and log potentials ``links[parent][child]``."""

    odds: dict[str, float]
    links: tuple[tuple[float, float], tuple[float, float]]

    def content_odds(self, page: Page) -> list[float]:
        """Log odds that each node is content, by sum-product messages up and down the tree."""
        own = [sum(self.odds.get(e, 0.0) for e in evidence) for evidence in page.evidence()]
        (t00, t01), (t10, t11) = self.links
        below, up = own[:], [0.0] * len(own)
        for i in range(len(own) - 1, 0, -1):
            up[i] = _log_sum(t10, t11 + below[i]) - _log_sum(t00, t01 + below[i])
            below[page.parents[i]] += up[i]
        total = below[:]
        total[0] = below[0] - 30.0  # the page itself is never content
        for i in range(1, len(own)):
            rest = total[page.parents[i]] - up[i]  # all the parent knows without this child
            total[i] = below[i] + _log_sum(t01, t11 + rest) - _log_sum(t00, t10 + rest)
        return total

    def extract(self, source: str) -> str:
        """The page's main text: blocks joined by one space, white space runs made one."""
        page = parse(source)
        odds = self.content_odds(page)
        return " ".join("".join([text if odds[node] > 0 else " " for node, text in page.texts]).split())


def _log_sum(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log1p(math.exp(min(a, b) - high))


def fit(pages: list[str]) -> TreeModel:
    """Count evidence and parent-child states over pages marked with ``data-content``."""
    seen, pairs, states = (Counter(), Counter()), Counter(), Counter()
    for source in pages:
        page = parse(source)
        for i, evidence in enumerate(page.evidence()):
            state = page.labels[i]
            states[state] += 1
            seen[state].update(evidence)
            if i:
                pairs[page.labels[page.parents[i]], state] += 1
    odds = {
        e: math.log((seen[1][e] + 0.5) / (states[1] + 1)) - math.log((seen[0][e] + 0.5) / (states[0] + 1))
        for e in {*seen[0], *seen[1]}
    }
    links = tuple(
        tuple(math.log((pairs[a, b] + 0.5) / (pairs[a, 0] + pairs[a, 1] + 1)) for b in (0, 1)) for a in (0, 1)
    )
    return TreeModel(odds, links)


#: Parts of a page around an article: tags, common class words, and what they hold.
_AROUND = (
    ("nav div ul", "nav menu navigation navbar breadcrumb pagination toc", "links"),
    ("header div", "header masthead banner topbar logo", "links"),
    ("footer div", "footer copyright legal bottom", "short"),
    ("aside div section", "sidebar aside related recommended widget popular trending", "links"),
    ("div section aside", "cookie notice consent alert popup modal gdpr warning", "short"),
    ("div aside section ins", "ad ads advert advertisement sponsor sponsored promo promotion", "short"),
    ("form div section", "form newsletter subscribe signup login search contact", "form"),
    ("div ul", "share social follow tags meta", "links"),
    ("section div ol", "comment comments reply replies discussion respond disqus", "prose"),
)
_INSIDE = ("article", "content", "main", "post", "entry", "story", "body", "text", "page", "")


def compose(paragraphs: list[str], rng: random.Random) -> str:
    """A labelled page: ``paragraphs`` as the article, with the usual parts around and in it.

    Parts hold pieces of the same text, so wording does not give a part away.
    """

    def words(n: int) -> str:
        return " ".join((rng.choice(paragraphs).split() or ["-"])[:n])

    def part(kind: tuple[str, str, str]) -> str:
        tag, name = rng.choice(kind[0].split()), rng.choice([*kind[1].split(), ""] if kind[0][:3] != "div" else kind[1].split())
        holds = {
            "links": lambda: "<ul>" + "".join(f'<li><a href="/">{words(2)}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>",
            "short": lambda: rng.choice(("{}", "<p>{}</p>")).format(words(rng.randint(3, 15))),
            "form": lambda: f"<label>{words(3)}</label><input><button>{words(2)}</button><p>{words(8)}</p>",
            "prose": lambda: "".join(f"<div class=comment><p>{words(40)}</p></div>" for _ in range(rng.randint(1, 5))),
        }[kind[2]]()
        return f'<{tag} class="{name}" data-content="0">{holds}</{tag}>'

    def parts(most: int) -> str:
        return "".join(part(rng.choice(_AROUND)) for _ in range(rng.randint(0, most)))

    body = []
    for i, text in enumerate(paragraphs):
        text = html.escape(text)
        shape = rng.random()
        if i == 0 or shape < 0.08:
            body.append(f"<h{min(i + 1, 3)}>{text}</h{min(i + 1, 3)}>")
        elif shape < 0.14:
            body.append("<ul>" + "".join(f"<li>{x}</li>" for x in text.split(". ")) + "</ul>")
        elif shape < 0.18:
            body.append(f"<blockquote><p>{text}</p></blockquote>")
        elif shape < 0.22:
            body.append(f"<table><tr><td>{text}</td></tr></table>")
        elif shape < 0.26:
            body.append(f"<p><a href='/'>{text[:30]}</a>{text[30:]}</p>")
        else:
            body.append(f"<p>{text}</p>")
        if rng.random() < 0.04:
            body.append(part(rng.choice(_AROUND)))
    tag, name = rng.choice(("article", "main", "div", "div", "section")), rng.choice(_INSIDE)
    inner = "".join(body) + (parts(1) if rng.random() < 0.3 else "")
    article = f'<{tag} class="{name}" data-content="1">{inner}</{tag}>'
    if rng.random() < 0.4:
        article = f'<div class="{rng.choice(("wrapper", "container", "row", "layout"))}">{parts(2)}{article}{parts(2)}</div>'
    return f"<html><body>{parts(4)}{article}{parts(4)}</body></html>"


def train(pages: DataFrame, most_pages: int = MOST_PAGES) -> TreeModel:
    """Fit on pages that mark their article, as they are and taken apart and composed anew.

    A bounded sample, the pages of lowest URL hash with an ``article`` element, comes to the
    driver. Composed pages teach layouts and class names that the sample may lack; a made-up
    page stands in when no page is marked.
    """
    marked = pages.filter(F.col("html").rlike("(?i)<article[\\s>]")).select("html", F.xxhash64("url", "html").alias("h"))
    rng, examples = random.Random(7), []
    # Numbers are sorted first, so that tasks send no pages that the sample doesn't hold.
    chosen = [r["h"] for r in marked.select("h").distinct().orderBy("h").limit(most_pages).collect()]
    rows = marked.filter(F.col("h").isin(chosen)).groupBy("h").agg(F.first("html").alias("html")).collect()
    sample = [r["html"] for r in sorted(rows, key=lambda r: r["h"])]
    for source in sample:
        examples.append(re.sub(r"(?i)<article\b", '<article data-content="1"', source))
    texts = [_article_blocks(s) for s in examples] or [["A heading", *["Some words of a made-up text, and more of them. " * 4] * 6]]
    for _ in range(4 if sample else 200):
        examples += [compose(t, rng) for t in texts if t]
    return fit(examples)


def _article_blocks(marked: str) -> list[str]:
    page = parse(marked)
    blocks: dict[int, str] = {}
    for node, text in page.texts:
        if page.labels[node]:
            blocks[node] = blocks.get(node, "") + text
    return [" ".join(b.split()) for b in blocks.values() if b.strip()]


def main_text(source: Column, model: TreeModel) -> Column:
    """The main text of HTML in a column; empty for null, empty and text-free pages."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.fillna("").map(model.extract).astype(object)

    return run(source)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``."""
    text = main_text(F.col("html"), train(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract_pages(read_corpus(spark, base, "pages"))
