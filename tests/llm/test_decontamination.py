"""Benchmark passages in documents, against a plain-Python search."""

from __future__ import annotations

import hashlib
import re

import pytest

from kavir.llm import decontamination

#: Invented items: two with a common passage, a short one, one without words, one without an id.
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards watch"
ITEMS = [
    (7, f"{PASSAGE}, from afar."),
    (10, f"Surely {PASSAGE}"),
    (2, "Tiny Item"),
    (3, " ... "),
    (4, None),
    (None, "one two three four five six seven eight nine ten eleven"),
]
TEXTS = [
    None,
    "",
    "-- --",
    f"Intro: {PASSAGE.upper()}! End.",
    "the quick brown fox jumps over the lazy dog while",
    "the quick brown fox jumps over the lazy dog",
    "tiny-item, tiny item tiny",
    "x one two three four five six seven eight nine ten y",
    "été " * 3 + PASSAGE + " a b. " + PASSAGE + "  \n",
    "word " * 5000 + PASSAGE + " word" * 3000,
    "Tiny item. " * 4000,
]


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(doc_id, text):
    tokens, hit, items = _words(text), set(), set()
    for item_id, item in ITEMS:
        run = _words(item)
        size = min(10, len(run))
        grams = {tuple(run[i:i + size]) for i in range(len(run) - size + 1)} if size else set()
        for i in range(len(tokens) - size + 1):
            if tuple(tokens[i:i + size]) in grams:
                hit.update(range(i, i + size))
                items.add(item_id)
    ids = sorted(str(i) for i in items if i is not None)
    digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
    return doc_id, len(tokens), len(hit), len(ids), digest, bool(hit)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, t, 1, "h", "g") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], None, None, None), (3, TEXTS[3], 1, "h", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit int, row string, gram string")
    return docs, spark.createDataFrame(ITEMS + ITEMS[:1], "item_id long, text string")


def test_report_matches_plain_search(tables):
    docs, benchmark = tables
    want = [_expected(r.doc_id, r.text) for r in docs.collect()]
    got = [tuple(r) for r in decontamination.contamination_report(docs, benchmark).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_small_parts_change_nothing(tables, monkeypatch):
    docs, benchmark = tables
    want = sorted(map(repr, decontamination.contamination_report(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "MOST_BLOCKS", 8)
    monkeypatch.setattr(decontamination, "STRETCH", 13)
    assert sorted(map(repr, decontamination.contamination_report(docs, benchmark).collect())) == want


def test_removal(tables):
    docs, benchmark = tables
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {0, 1, 2, 5}
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, benchmark).collect()}
    assert cut[0] is None and cut[1] == "" and cut[5] == TEXTS[5]
    assert cut[3] == "Intro! End."
    assert cut[8] == "été été été a b  \n"
    assert cut[10] == ". "
    assert len(_words(cut[9])) == 8000


def test_empty_tables(tables):
    docs, benchmark = tables
    assert decontamination.contamination_report(docs.limit(0), benchmark).count() == 0
    untouched = decontamination.contamination_report(docs, benchmark.limit(0))
    assert untouched.filter("contaminated or n_items > 0").count() == 0 and untouched.count() == docs.count()
    assert decontamination.cut_passages(docs, benchmark.limit(0)).count() == docs.count()
