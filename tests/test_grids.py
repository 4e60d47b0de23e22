"""Grid operators against direct Python and NumPy versions, and SQL where it applies."""

from __future__ import annotations

import os
from collections import deque

import numpy as np
import pandas as pd
import pytest

from kavir.operators.graph import connected_components


def _grids(base):
    emb = pd.read_parquet(f"{base}/embeddings.parquet")
    out = {}
    for vid, v in zip(emb.vec_id, emb.embedding):
        if v is not None and len(v) == 64:
            out[vid] = np.array([np.nan if x is None else x for x in v], dtype=float).reshape(8, 8)
    return out


def _bfs_regions(g):
    on = np.nan_to_num(g, nan=0.0) > 0
    lab = -np.ones((8, 8), int)
    for y in range(8):
        for x in range(8):
            if on[y, x] and lab[y, x] < 0:
                q, members = deque([(y, x)]), []
                lab[y, x] = 0
                while q:
                    a, b = q.popleft()
                    members.append((a, b))
                    for c, d in ((a + 1, b), (a - 1, b), (a, b + 1), (a, b - 1)):
                        if 0 <= c < 8 and 0 <= d < 8 and on[c, d] and lab[c, d] < 0:
                            lab[c, d] = 0
                            q.append((c, d))
                rid = min(a * 8 + b for a, b in members)
                for a, b in members:
                    lab[a, b] = rid
    return lab


def test_connected_components_chain_and_groups(spark):
    # A chain of 30 nodes, a separate pair, an isolated node, and the same ids in another group.
    edges = [(1, i, i + 1) for i in range(29)] + [(1, 100, 101), (2, 5, 6)]
    nodes = [(1, i) for i in range(30)] + [(1, 100), (1, 101), (1, 200), (2, 5), (2, 6), (2, 7)]
    e = spark.createDataFrame(edges, "g long, src long, dst long")
    n = spark.createDataFrame(nodes, "g long, node long")
    got = {(r.g, r.node): r.label for r in connected_components(n, e).collect()}
    assert all(got[(1, i)] == 0 for i in range(30))
    assert got[(1, 101)] == 100 and got[(1, 200)] == 200
    assert got[(2, 6)] == 5 and got[(2, 7)] == 7
