"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kavir.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q):
                part = words[i:i + length]
                if not any(part[p:] == part[:-p] for p in range(1, q)):
                    runs.append((i, length, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=6))
def test_matches_trying_every_period(parts):
    words = [w for part, times in parts for w in part * times]
    assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def _expected(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    sha = [hashlib.sha256(t.encode()).hexdigest() for t in (
        "".join(f"{s},{n},{q}\n" for s, n, q in runs),
        " ".join(w for i, w in enumerate(words) if i not in dropped),
    )]
    if not runs:
        return doc_id, 0, None, None, None, None, *sha
    s, n, q = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]))
    return doc_id, len(runs), s, n, q, 1000 * n // q, *sha


@pytest.fixture(scope="module")
def docs(spark, odd_docs):
    made_up = [
        "na " * 7 + "hey jude",
        "a b c a b c a b c a b c a b x x x x x x y",
        "spam eggs " * 3 + "spam",
        " ".join(str(i) for i in range(9000)) + " again and" * 700,
    ]
    more = spark.createDataFrame([(100 + i, t, "en", 1, True, "k") for i, t in enumerate(made_up)], odd_docs.schema)
    return odd_docs.unionByName(more)


def test_report(docs):
    want = [_expected(r.doc_id, r.text if len(r.text or "") < 30000 else None) for r in docs.collect() if r.doc_id != 103]
    got = [tuple(r) for r in periodic_runs.run_report(docs).collect()]
    assert sorted((r for r in got if r[0] != 103), key=repr) == sorted(want, key=repr)
    assert [r[1:6] for r in got if r[0] == 103] == [(1, 9000, 1400, 2, 700000)]


def test_collapse_changes_only_texts_with_runs(docs):
    after = periodic_runs.collapse_runs(docs)
    assert after.columns == docs.columns
    before, after = ({r.doc_id: r.text for r in d.collect()} for d in (docs, after))
    assert after[100] == "na hey jude"
    assert after[101] == "a b c x y"
    assert all(after[k] == before[k] for k in before if k not in (100, 101, 103))


def test_empty_table(docs):
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
