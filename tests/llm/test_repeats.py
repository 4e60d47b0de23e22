"""Removal of repeated strings against a dictionary of all 200-byte windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from kavir.llm import repeats


def brute_force(texts: list[str | None]) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    windows = Counter(hash(d[i : i + 200]) for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if windows[hash(d[i : i + 200])] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("letters,n", [(1, 600), (2, 5000), (200, 3000)])
def test_sort_of_windows(letters, n):
    rng = np.random.default_rng(letters)
    data = rng.integers(0, letters, n, dtype=np.uint8)
    data[n // 2 : n // 2 + 260] = data[:260]
    starts = rng.permutation(n - 199)
    groups = np.sort(rng.integers(0, 3, len(starts)))
    keys = [(g, data[s : s + 200].tobytes()) for g, s in zip(groups.tolist(), starts.tolist())]
    count = Counter(keys)
    found, copy = repeats.repeated_windows(data, starts, groups)
    assert found.tolist() == [count[k] > 1 for k in keys]
    assert sorted(k for k, c in zip(keys, copy) if not c) == sorted(count)
    assert repeats.repeated_windows(data, starts[:0], groups[:0])[0].size == 0


@pytest.mark.parametrize("block", [20_000, 2])
def test_planted_repeats(spark, odd_docs, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_CONTEXTS", block)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé", k=5)) for _ in range(3000)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    passage, copy = prose(60), prose(300)
    texts = [r.text for r in odd_docs.collect()]
    texts += [f"{prose(rng.randint(0, 80))} {passage} {prose(rng.randint(0, 80))}" for _ in range(8)]
    texts += [copy, copy, copy[:700] + "X" + copy[701:], copy[3:900], "ab" * 400, passage[:199], passage[:200], prose(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, want in enumerate(brute_force(texts)):
        r = got[i]
        assert (len(r.data), len(r.data) - len(r.kept), len(r.removed), hashlib.sha256(r.kept).hexdigest()) == want, i


def test_corpus(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    got = [tuple(r)[1:] for r in repeats.repeat_report(spark, sf0001).orderBy("doc_id").collect()]
    assert got == brute_force([r.text for r in rows])
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filter_has_a_bit_for_each_key_on_every_page(spark):
    n_slots = 1 << 20
    keys = [0, 63, 64, 1 << 19, n_slots - 1, n_slots + 5, -1, -(1 << 62)]
    bits = repeats._filter_bits(spark.createDataFrame([(k,) for k in keys], "k long"), n_slots)
    places = {k % n_slots for k in keys}
    assert set(np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))) == places
    assert not repeats._filter_bits(spark.createDataFrame([], "k long"), 1 << 16).any()
