"""Main text extraction: marked pages, composed held-out layouts, exact marginals, odd pages."""

from __future__ import annotations

import html
import itertools
import math
import random
import re
import time

import pytest

from kavir.llm import main_text


@pytest.fixture(scope="module")
def model(spark, sf001):
    return main_text.train(spark.read.parquet(f"{sf001}/pages.parquet"))


def inside(source: str, start: str, end: str) -> str:
    """Plain text between two marks of a page without boilerplate inside."""
    part = source[source.index(start) :].split(end)[0]
    part = re.sub(r"</?(?:p|h1|br|article)[^>]*>", " ", part)
    return " ".join(html.unescape(re.sub(r"<[^>]+>", "", part)).split())


def test_corpus(spark, sf001):
    source = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = main_text.page_texts(spark, sf001).collect()
    assert len(rows) == len(source)
    wrong = [r.page_id for r in rows if r.text != inside(source[r.page_id], "<article>", "</article>")]
    assert not wrong
    assert all(r.n_chars == len(r.text) for r in rows)


def test_held_out_layouts(model):
    rng = random.Random(99)
    hits = found = wanted = 0
    for i in range(200):
        words = [f"{rng.choice(['river', 'stone', 'cloud', 'paper'])}{i}x{j}" for j in range(400)]
        paragraphs = [" ".join(words[a : a + 40]) + "." for a in range(0, 400, 40)]
        page = main_text.compose(paragraphs, rng)
        tree = main_text.parse(page)
        truth = " ".join("".join(t if tree.labels[n] else " " for n, t in tree.texts).split()).split()
        got = model.extract(page).split()
        hits += len(set(got) & set(truth))
        found += len(set(got))
        wanted += len(set(truth))
    assert hits / wanted > 0.95 and hits / found > 0.95


def test_marginals_match_enumeration(model):
    page = main_text.parse("<div class=content><p>one two</p><ul><li><a>x</a></li></ul></div><footer>y</footer>")
    own = [sum(model.odds.get(e, 0.0) for e in ev) for ev in page.evidence()]
    own[0] -= 30
    mass = [[0.0, 0.0] for _ in own]
    for states in itertools.product((0, 1), repeat=len(own)):
        log = sum(o for o, s in zip(own, states) if s)
        log += sum(model.links[states[page.parents[i]]][states[i]] for i in range(1, len(own)))
        for i, s in enumerate(states):
            mass[i][s] += math.exp(log)
    want = [math.log(b) - math.log(a) for a, b in mass]
    assert model.content_odds(page) == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize("icon", ['<svg class="icon" viewBox="0 0 16 16"/>', "<SVG aria-label='a > b' />", "<svg/>"])
def test_self_closed_icon_hides_no_text(model, icon):
    article = "<article><h1>A heading</h1><p>" + "Some words of the article. " * 20 + "</p>{}</article>"
    for inside in ("", "<p>Before <svg><title>logo</title><path d='M0'/></svg>after.</p>"):
        page = "<html><body>{}" + article.format(inside) + "</body></html>"
        text = model.extract(page.format(icon))
        assert text == model.extract(page.format("")) and text.startswith("A heading Some words")
        assert "logo" not in text


@pytest.mark.parametrize("tag", ['<p class="a"">', "<p title=it's>", "<p 'x>", "<p class=a\" id='b'>", "<p class = 'a>b' / >", '<p "">'])
def test_stray_quotes_lose_no_text(model, tag):
    words = [f"Paragraph {i} has some words of the article. " * 3 for i in range(4)]
    article = "<article><h1>A heading</h1>{}</article><footer><a href='/'>About</a></footer>"
    for where in ({1}, {1, 2}, {0, 3}):
        text = "".join(f"{tag if i in where else '<p>'}{w}</p>" for i, w in enumerate(words))
        assert model.extract(article.format(text)).split() == ["A", "heading", *" ".join(words).split()]


def test_reading_time_is_linear():
    """A made-up page of stray quotes and unclosed tags, then twenty times as much of it."""
    for piece in ("<p class='a\"\"'' x=\">word</p>", "<a ", '<i b="'):
        times = []
        for n in (2_000, 40_000):
            start = time.perf_counter()
            main_text.parse(piece * n)
            times.append(time.perf_counter() - start)
        assert times[1] < 100 * times[0] + 0.5


def test_odd_pages(spark, model):
    pages = [None, "", "   ", "<", "<article><p>a &amp; b&nbsp;<b>c</b>d<br>e", "<!-- <article>x", "<script>x</article>"]
    docs = spark.createDataFrame([(i, "u", p, "t") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    rows = {r.page_id: r.text for r in main_text.extract_pages(docs).collect()}
    assert len(rows) == len(pages) and rows[0] == rows[1] == rows[2] == rows[5] == rows[6] == ""
    assert model.extract(pages[4]) == "a & b cd e"
    assert main_text.extract_pages(docs.limit(0)).count() == 0
