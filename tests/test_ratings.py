"""Rating jobs against DuckDB, brute-force nearest neighbours and the quality law."""

from __future__ import annotations

import os

import numpy as np
import pytest
from kavir.operators import neighbors, recommend


def test_top_unrated_matches_all_pairs(spark, monkeypatch):
    """Made-up factors with ties, and a user who rated all but two items."""
    monkeypatch.setattr(neighbors, "LEFT_ROWS", 7)
    monkeypatch.setattr(neighbors, "RIGHT_ROWS", 9)
    users = {u: [float(u % 4), 1.0] for u in range(20)}
    items = {i: [float(i % 3), float(i % 5)] for i in range(30)}
    rated = {u: {(u * 7 + j) % 30 for j in range(5)} for u in users} | {3: set(range(28))}

    def as_df(vectors: dict, name: str):
        return spark.createDataFrame(list(vectors.items()), f"{name}_id long, vec array<double>")

    known = spark.createDataFrame([(u, i) for u, seen in rated.items() for i in seen], "user_id long, item_id long")
    got: dict = {}
    for r in recommend.top_unrated(as_df(users, "user"), as_df(items, "item"), known, 4).orderBy("rank").collect():
        got.setdefault(r.user_id, []).append((r.item_id, r.predicted_label))
    for u, (a, b) in users.items():
        order = sorted((-(a * x + b * y), i) for i, (x, y) in items.items() if i not in rated[u])
        assert got[u] == [(i, -s) for s, i in order[:4]]
