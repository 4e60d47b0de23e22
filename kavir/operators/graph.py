"""Connected components of large graphs as iterated joins.

Each round every node takes the smallest label among itself and its neighbours, then
jumps to the label of its label (pointer jumping), which shortens long chains quickly.
Each round's labels are checkpointed: the next round refers to them several times, so
without cutting lineage the plan would double every round. Labels only ever fall, so the
loop ends when none changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes``: ``(g, node)``; ``edges``: ``(g, src, dst)`` (undirected). ``g`` scopes ids
    (e.g. one image), so components never cross groups. Returns ``(g, node, label)``.
    """
    labels = nodes.select("g", "node", F.col("node").alias("label")).distinct().checkpoint()
    both = edges.select("g", "src", "dst").unionByName(
        edges.select("g", F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct().checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "src"), ["g", "src"]).select(
            "g", F.col("dst").alias("node"), "label"
        )
        best = labels.unionByName(offers).groupBy("g", "node").agg(F.min("label").alias("label"))
        parent = best.select("g", F.col("node").alias("label"), F.col("label").alias("_up"))
        jumped = best.join(parent, ["g", "label"], "left").select(
            "g", "node", F.least(F.col("label"), F.coalesce(F.col("_up"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), ["g", "node"]).filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def components_within_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components when every group (e.g. one image) is small.

    Nodes and edges are co-grouped by ``g`` and each group is solved with union-find in
    one task: one shuffle, no rounds. Groups must be bounded (a few thousand nodes); use
    :func:`connected_components` for graphs whose groups can be arbitrarily large.
    """
    import pandas as pd

    def solve(key, n_pdf: pd.DataFrame, e_pdf: pd.DataFrame) -> pd.DataFrame:
        parent = {int(v): int(v) for v in n_pdf["node"]}

        def find(a: int) -> int:
            while parent[a] != a:
                parent[a] = parent[parent[a]]
                a = parent[a]
            return a

        for a, b in zip(e_pdf["src"], e_pdf["dst"]):
            a, b = int(a), int(b)
            if a in parent and b in parent:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
        g = key[0]
        return pd.DataFrame({"g": [g] * len(parent), "node": list(parent), "label": [find(v) for v in parent]})

    return (
        nodes.select("g", "node")
        .groupBy("g")
        .cogroup(edges.select("g", "src", "dst").groupBy("g"))
        .applyInPandas(solve, "g long, node long, label long")
    )
