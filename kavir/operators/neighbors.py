"""Exact comparison of all vectors of two tables: nearest neighbours and neighbours within a radius.

Both tables are dealt into blocks of bounded size, and each pair of blocks meets in one task, which
compares them as matrices and returns only what may be part of the answer. Nothing passes through
the driver, no pair of rows is stored, and the method is the same at every size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block. Left blocks are small, so that small tables still use all tasks.
LEFT_ROWS, RIGHT_ROWS = 4_000, 16_000
#: Left rows compared at once.
CHUNK = 128
#: Rows are compared by the nearest of so many groups.
GROUPS = 256

KNN_SCHEMA = "id long, rank int, neighbor_id long, distance double"


def prepare_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """``(id, vec)`` with the vector as ``array<double>``; rows without a vector are skipped."""
    return df.select(F.col(id_col).alias("id"), F.col(vec_col).cast("array<double>").alias("vec")).filter(
        F.col("vec").isNotNull()
    )


def compare_blocks(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    few: tuple[int, int] = (0, 0),
    most: tuple[int, int] = (1, 1),
) -> DataFrame:
    """The rows that ``compare`` returns for every pair of a left and a right block.

    Both tables have an ``id``, which deals their rows to blocks. Each row meets each row of the
    other table exactly once. Each block is copied once for every block of the other table. With
    ``few`` and ``most``, blocks beyond ``few`` are added only when others would exceed ``most`` rows.
    """

    def blocks(rows: int, usual: int, few: int, most: int) -> int:
        parts = -(-rows // usual)
        return max(min(parts, few), -(-rows // most)) if few else parts

    parts = {
        "_left": blocks(left.count(), LEFT_ROWS, few[0], most[0]),
        "_right": blocks(right.count(), RIGHT_ROWS, few[1], most[1]),
    }

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(max(parts[own], 1))).cast("int")
        copies = F.sequence(F.lit(0), F.lit(max(parts[other] - 1, 0)))
        return df.withColumn(own, block).withColumn(other, F.explode(copies))

    def both(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return compare(a, b) if len(a) and len(b) else pd.DataFrame()

    pair = ["_left", "_right"]
    a, b = dealt(left, "_left", "_right").groupBy(*pair), dealt(right, "_right", "_left").groupBy(*pair)
    return a.cogroup(b).applyInPandas(both, schema)


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def chunked(a: pd.DataFrame, b: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Places, vectors, squared distances to ``b`` and their rounding margins, a few rows of ``a`` at a time."""
    left, right = matrix(a["vec"]), matrix(b["vec"])
    right_squares = (right * right).sum(1)
    for start in range(0, len(left), CHUNK):
        rows = left[start: start + CHUNK]
        squares = (rows * rows).sum(1)[:, None] + right_squares
        yield np.arange(start, start + len(rows)), rows, squares - 2 * rows @ right.T, 1e-9 * squares + 1e-12


def _stacked(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    """One frame of all parts, each a tuple of columns."""
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))


def _nearest(a: pd.DataFrame, b: pd.DataFrame, k: int, exclude_self: bool) -> pd.DataFrame:
    """The ``k`` nearest rows of ``b`` for each row of ``a``.

    Distances are first estimated in single precision around the mean of ``b``. Rows that rounding
    may hide among the first ``k`` are measured exactly.
    """
    b = b[np.isfinite(matrix(b["vec"])).all(1)]
    if not len(b):
        return pd.DataFrame()
    ids, others, left, right, found = a["id"].to_numpy(), b["id"].to_numpy(), matrix(a["vec"]), matrix(b["vec"]), []
    small = np.abs(left).max() < 1e15 and np.abs(right).max() < 1e15  # whose squares single precision holds
    kind = np.float32 if small else np.float64
    middle = right.mean(0)
    near_left, near_right = (left - middle).astype(kind), np.zeros((-(-len(right) // GROUPS) * GROUPS, right.shape[1]), kind)
    near_right[: len(right)] = right - middle
    left_squares, right_squares = (near_left**2).sum(1), (near_right**2).sum(1)
    margins = 4 * (right.shape[1] + 8) * np.finfo(kind).eps * (left_squares + right_squares.max()) + 1e-12
    right_squares[len(right):] = np.inf
    near_right *= -2
    for start in range(0, len(left), CHUNK):
        rows = slice(start, start + CHUNK)
        squares = near_left[rows] @ near_right.T
        squares += right_squares
        squares += left_squares[rows, None]
        if exclude_self:
            squares[:, : len(others)][ids[rows, None] == others] = np.inf
        groups = squares.reshape(len(squares), -1, GROUPS)
        lowest = groups.min(1)
        # The nearest k groups hold k rows within this, if there are as many groups.
        bound = np.partition(lowest, k - 1, axis=1)[:, k - 1] + margins[rows] if k <= GROUPS else np.full(len(squares), np.inf)
        bound = np.minimum(bound, np.finfo(kind).max)
        i, group = np.nonzero(lowest <= bound[:, None])
        hit, part = np.nonzero(groups[i, :, group] <= bound[i, None])
        i, j = i[hit] + start, part * GROUPS + group[hit]
        distance = np.sqrt(((right[j] - left[i]) ** 2).sum(1))
        order = np.lexsort((others[j], distance, i))
        i, j, distance = i[order], j[order], distance[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append((ids[i[best]], others[j[best]], distance[best]))
    return _stacked(found, ["id", "neighbor_id", "distance"])


def knn(queries: DataFrame, corpus: DataFrame, k: int, exclude_self: bool = False) -> DataFrame:
    """Exact ``k`` nearest corpus rows per query: ``(id, rank, neighbor_id, distance)``.

    Both inputs are ``(id, vec)`` with distinct ids. Ties are broken by neighbour id. With
    ``exclude_self`` a row never neighbours the corpus row of the same id.
    """

    def nearest(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _nearest(a, b, k, exclude_self)

    own = queries.select("id", "vec").toDF("id", "vec")  # new columns, as both may come from one table
    found = compare_blocks(own, corpus.select("id", "vec"), nearest, "id long, neighbor_id long, distance double")
    order = Window.partitionBy("id").orderBy("distance", "neighbor_id")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("id", "rank", "neighbor_id", "distance")


def _within(a: pd.DataFrame, b: pd.DataFrame, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and whether each row of ``b`` is within the radius of them."""
    right = matrix(b["vec"])
    for places, rows, squares, margin in chunked(a, b):
        near = squares <= radius * radius
        i, j = np.nonzero(np.abs(squares - radius * radius) <= margin)
        near[i, j] = np.sqrt(((right[j] - rows[i]) ** 2).sum(1)) <= radius
        yield places, near


def count_within(vectors: DataFrame, radius: float) -> DataFrame:
    """``(id, n)``: how many vectors, the row's own included, lie within the radius."""

    def count(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": a["id"], "n": np.concatenate([near.sum(1) for _, near in _within(a, b, radius)])})

    return compare_blocks(vectors, vectors, count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def links_within(vectors: DataFrame, radius: float) -> DataFrame:
    """Links ``(src, dst)`` that connect all vectors within the radius of each other, directly or not.

    A pair of blocks returns no more links than it has rows: a vector is linked once to each group
    of vectors that earlier links already connect.
    """

    def link(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        ids, others, found = a["id"].to_numpy(), b["id"].to_numpy(), []
        group = np.arange(len(others))
        for places, near in _within(a, b, radius):
            for place, row in zip(places, near):
                hits = np.flatnonzero(row)
                groups, first = np.unique(group[hits], return_index=True)
                if len(groups):
                    found.append((np.repeat(ids[place], len(groups)), others[hits[first]]))
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
        return _stacked(found, ["src", "dst"]) if found else pd.DataFrame()

    return compare_blocks(vectors, vectors, link, "src long, dst long").filter("src != dst")
