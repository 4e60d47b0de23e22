"""Exact deduplication against a window query and a plain-Python version."""

from __future__ import annotations

import hashlib
import re

from kavir.llm import exact_dedup
from tests.conftest import assert_same, duck


def test_matches_window_query(spark, sf001):
    assert_same(exact_dedup.exact_copies(spark, sf001), duck(sf001), exact_dedup.EXACT_COPIES_SQL)


def test_odd_rows(odd_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    norm = [re.sub(r"[\x20\x09-\x0D]", "", t) for _, t in rows]
    want = []
    for (doc_id, text), key in zip(rows, norm):
        group = [(-len(t), d is not None, d or 0, d) for (d, t), k in zip(rows, norm) if k == key]
        best = min(group)
        want.append((doc_id, best[3], len(group), doc_id == best[3] and len(text) == -best[0],
                     hashlib.sha256(key.encode()).hexdigest()))
    got = [tuple(r) for r in exact_dedup.copy_groups(odd_docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_drop_copies_leaves_one_row_per_text(odd_docs):
    left = exact_dedup.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in left.collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) == {re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in odd_docs.collect()}


def test_empty_table(odd_docs):
    none = odd_docs.limit(0)
    assert exact_dedup.copy_groups(none).count() == 0
    assert exact_dedup.drop_copies(none).count() == 0
