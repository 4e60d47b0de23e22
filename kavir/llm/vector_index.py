"""Exact top-k search by inner product over a bit-sliced index.

Components are turned into integers and their upper bits stored as bitmaps over the rows of
a block: one bitmap per component and bit. A query adds these slices with its own integers
as weights, using full adders on whole bitmaps, and walks the sum's slices from the most
significant one down to find its k-th highest value. Rows that the dropped low bits could
still lift to the top are then scored exactly.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kavir.llm.staging import staged
from kavir.sources import read_table

SCALE = 256
#: Bits of a component kept in the index; lower bits only matter for boundary rows.
INDEX_BITS = 7
#: Rows of one index block, and queries that one task runs over it.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 14, 1 << 9


def integer_vector(vector: Column) -> Column:
    """floor(256 x) of each component; null when the vector, or any component, is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


class SlicedBlock:
    """Bitmaps of the upper bits of every component of a block's rows."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low = values.min()
        spread = int(values.max() - self.low)
        self.shift = max(0, spread.bit_length() - INDEX_BITS)
        upper = ((values - self.low) >> self.shift).T.astype(np.uint64)
        self.slices = np.stack([self.bitmap((upper >> np.uint64(b)) & np.uint64(1)) for b in range(INDEX_BITS)], 1)
        self.rows = self.bitmap(np.ones(len(ids), np.uint8))

    @staticmethod
    def bitmap(bits: np.ndarray) -> np.ndarray:
        """Bits along the last axis as 64-bit words, padded with zeros."""
        packed = np.packbits(bits.astype(np.uint8), axis=-1, bitorder="little")
        pad = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
        return np.ascontiguousarray(np.pad(packed, pad)).view(np.uint64)

    def weighted_sum(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, lowest first, of the sum of all components weighted with ``|query|``.

        A negative weight takes the complement of its component, which adds a constant.
        """
        weights = np.abs(query)
        signed = self.slices ^ np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None, None]
        chosen = [np.flatnonzero(weights >> j & 1) for j in range(int(weights.max()).bit_length())]
        total, carried, column = [], [], 0
        while carried or column < len(chosen) + INDEX_BITS - 1:
            parts = carried + [signed[rows, column - j] for j, rows in enumerate(chosen) if 0 <= column - j < INDEX_BITS]
            stack, carried = np.concatenate(parts) if parts else self.slices[0, :0], []
            while len(stack) > 1:
                third = max(1, len(stack) // 3)
                a, b = stack[:third], stack[third : 2 * third]
                c = stack[2 * third : 3 * third] if len(stack) > 2 else np.zeros_like(a)
                half = a ^ b
                carried.append((a & b) | (half & c))
                stack = np.concatenate([half ^ c, stack[3 * third :]])
            total.append(stack[0] if len(stack) else np.zeros_like(self.rows))
            column += 1
        return total

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(vec_id, score)`` of the k best rows other than the query's own, ties to smaller ids."""
        allowed = self.rows & ~self.bitmap(self.ids == query_id)
        total = self.weighted_sum(query)
        among, wanted, kth = allowed, k, 0
        for i in range(len(total) - 1, -1, -1):  # the k-th highest sum, from its top bit down
            high = among & total[i]
            n = int(np.bitwise_count(high).sum())
            if n >= wanted:
                among, kth = high, kth | 1 << i
            else:
                among, wanted = among & ~total[i], wanted - n
        # The dropped bits add up to less than this many units of the sum.
        bound = max(0, kth - int(np.abs(query).sum()) - 1) if self.shift else kth
        above, equal = np.zeros_like(allowed), allowed
        for i in range(len(total) - 1, -1, -1):
            if bound >> i & 1:
                equal = equal & total[i]
            else:
                above |= equal & total[i]
                equal = equal & ~total[i]
        near = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))
        scores = self.values[near] @ query
        best = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near[best]], scores[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix, shorter ones padded with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _every(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both hold ``vec_id, embedding``. Components are scaled to integers (their size below
    2^27), shorter vectors count as padded with zeros, and vectors with a null or non-finite
    component take no part. A query's own row, known by its id, is left out; rows repeating
    a query's id and vector are one query. Returns ``query_id, rank, vec_id, score``.

    Blocks of rows meet blocks of queries, one pair per task, and only each pair's k best
    rows leave it.
    """
    ready = [
        df.select(F.col("vec_id").cast("long"), integer_vector(F.col("embedding")).alias("v")).filter(
            "v is not null and vec_id is not null"
        )
        for df in (vectors, queries)
    ]
    rows, asked = staged(ready[0], "index_rows"), staged(ready[1].distinct(), "index_queries")
    n_rows, n_queries = (max(1, -(-df.count() // size)) for df, size in ((rows, BLOCK_ROWS), (asked, BLOCK_QUERIES)))
    # Rows are dealt at random, not by id, so that a repeated id fills no block. Both tables
    # were just written: a repeated read deals them alike.
    left = rows.withColumn("r", F.floor(F.rand(1) * n_rows).cast("int")).select("*", _every(n_queries).alias("q"))
    right = asked.withColumn("q", F.floor(F.rand(2) * n_queries).cast("int")).select("*", _every(n_rows).alias("r"))

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(block) and len(wanted):
            longest = max(pc.max(pc.list_value_length(t["v"])).as_py() for t in (block, wanted))
            index = SlicedBlock(block["vec_id"].to_numpy(), _matrix(block["v"], longest))
            for i, query in zip(wanted["vec_id"].to_pylist(), _matrix(wanted["v"], longest)):
                ids, scores = index.top(i, query, k)
                out += [(i, zlib.crc32(query.tobytes()), a, b) for a, b in zip(ids.tolist(), scores.tolist())]
        columns = list(zip(*out)) or [[]] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "query", "vec_id", "score"), columns)})

    found = left.groupBy("r", "q").cogroup(right.groupBy("r", "q")).applyInArrow(
        search, "query_id long, query long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every row whose id is divisible by 50."""
    vectors = read_table(spark, base, "embeddings")
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"))
