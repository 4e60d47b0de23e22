"""Bit-sliced top-k search against all scores."""

from __future__ import annotations

import math

import numpy as np

from kavir.llm import vector_index


def brute_force(rows: list[tuple], k: int = 5) -> list[tuple]:
    ok = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows
          if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, x in ok:
        if q % 50 == 0:
            best = sorted((-int(x @ y), i) for i, y in ok if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


def test_corpus(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted(tuple(r) for r in vector_index.nearest_vectors(spark, sf001).collect()) == brute_force(rows)


def test_odd_rows_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_index, "BLOCK_QUERIES", 2)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 5, 6).round(1).tolist()) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(30)]  # ties
    rows += [(350, [0.0] * 6), (500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [float("nan")] * 6),
             (503, [float("inf")] * 6), (None, [1.0] * 6), (550, [1000.0, -1000.0, 3.0, 0.0, 0.0, 0.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_index.top_k(docs, docs.filter("vec_id % 50 = 0"))
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)
    assert vector_index.top_k(docs.limit(0), docs.limit(0)).count() == 0
