"""SimHash groups against plain Python and all-pairs comparison."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from kavir.llm import simhash


def slow_fingerprint(text: str | None) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows: list[tuple]) -> list[tuple]:
    prints = np.array([slow_fingerprint(t) for _, t in rows], np.uint64)
    label = np.arange(len(rows))
    changed = True
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 3) for p in prints]
    while changed:
        new = np.array([label[n].min() for n in near])
        changed = bool((new != label).any())
        label = new
    out = []
    for (doc_id, _), p, group in zip(rows, prints.tolist(), label):
        ids = [rows[i][0] for i in np.flatnonzero(label == group) if rows[i][0] is not None]
        out.append((doc_id, f"{p:016x}", min(ids, default=None)))
    return sorted(out, key=repr)


def test_linked_values_share_an_anchor():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 1 << 32, 3000, dtype=np.uint32)
    y = x ^ (np.uint32(1) << rng.integers(0, 32, 3000, dtype=np.uint32))
    at = [dict() for _ in range(2)]
    for held, values in zip(at, (x, y)):
        rows, found = simhash.anchors(values)
        for r, a in zip(rows.tolist(), found.tolist()):
            held.setdefault(r, set()).add(a)
            assert bin(int(values[r]) ^ a).count("1") <= 2
    assert all(at[0][i] & at[1][i] for i in range(3000))


def test_corpus_groups(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = sorted((tuple(r) for r in simhash.near_copies(spark, sf001).collect()), key=repr)
    assert got == slow_groups(rows)


def test_split_anchors_give_the_same_groups(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST_BLOCK", 3)
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(50 + i, f"{base} word{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((tuple(r) for r in simhash.near_copy_groups(docs).collect()), key=repr) == slow_groups(rows)


def test_drop_near_copies(spark, odd_docs):
    base = " ".join(f"word{i}" for i in range(60))
    more = spark.createDataFrame([(50 + i, f"{base} word{i}") for i in range(20)], "doc_id long, text string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    groups = {r[2] for r in slow_groups([(r.doc_id, r.text) for r in docs.collect()])}
    assert sorted(r.doc_id for r in left.collect()) == sorted(groups)
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0
