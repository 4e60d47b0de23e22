"""Full-text search (BM25 over a postings table), ranking metrics and reranking.

Each document carries its terms with their BM25 weights. Document frequencies are joined on the
term, the mean document length is one number, and queries meet documents in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavir.operators.neighbors import compare_blocks

K1 = 1.2
B = 0.75


def postings(docs: DataFrame) -> DataFrame:
    """``(term, doc, tf, dl)`` from ``(doc, tokens)`` rows."""
    with_len = docs.select("doc", "tokens", F.size("tokens").alias("dl"))
    return (
        with_len.select("doc", "dl", F.explode("tokens").alias("term"))
        .groupBy("term", "doc", "dl")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def _top(scored: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("doc").asc())
    return scored.filter(F.col("score") > 0).withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def weighted_postings(docs: DataFrame, k1: float = K1, b: float = B) -> DataFrame:
    """``(term, doc, w, df)``: each posting's BM25 weight (idf x saturated, length-normalised tf)."""
    post = postings(docs)
    stats = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("tokens")).alias("avgdl")).first()
    n, avgdl = stats["n"], stats["avgdl"] or 1.0
    df_t = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return post.join(df_t, "term").withColumn(
        "w",
        idf * F.col("tf") * (k1 + 1) / (F.col("tf") + k1 * (1 - b + b * F.col("dl") / F.lit(avgdl))),
    ).select("term", "doc", "w", "df")


class _Block:
    """The term weights of some documents, by term and by document.

    Weights are rounded up to whole levels, whose sums find the documents that may be among the
    best. These are then scored exactly. The commonest terms are dealt to small sets, and the sums of
    all subsets of a set are ready for all documents: a query adds one row per set, not one per term.
    Other terms are added from the lists of their documents.
    """

    SETS, TERMS = 20, 4  # sets of common terms, and the terms of each
    SHARED = 3  # first sets, whose sum is kept for the next query
    LEVELS = 4096  # of the highest weight
    GROUPS = 256  # documents are compared by the highest score of so many

    def __init__(self, terms: pd.Series, weights: pd.Series) -> None:
        sizes = terms.str.len().to_numpy(np.int64)
        self.starts, self.sizes = np.cumsum(sizes) - sizes, sizes
        self.weights, listed = np.concatenate(weights.to_numpy()), np.concatenate(terms.to_numpy())
        order = np.argsort(listed, kind="stable")
        listed = listed[order]
        first = np.append(True, listed[1:] != listed[:-1])
        self.terms, self.ends = listed[first], np.append(np.flatnonzero(first), len(listed))
        self.codes = np.empty(len(listed), np.int64)
        self.codes[order] = np.cumsum(first) - 1
        self.places = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.levels = np.ceil(self.weights[order] * (self.LEVELS / self.weights.max())).astype(np.uint16)
        self.highest = np.maximum.reduceat(self.levels, self.ends[:-1]).astype(np.int64)
        self.asked = np.zeros(len(self.terms))
        self.set, self.bit = np.full(len(self.terms), -1), np.zeros(len(self.terms), np.int64)
        width = -(-len(sizes) // self.GROUPS) * self.GROUPS
        self.sums = np.zeros((self.SETS, 1 << self.TERMS, width), np.uint16)
        common = np.argsort(-np.diff(self.ends), kind="stable")[: self.SETS * self.TERMS]
        for i, term in enumerate(common):
            sums, bit = self.sums[i // self.TERMS], 1 << i % self.TERMS
            self.set[term], self.bit[term] = i // self.TERMS, bit
            span = slice(self.ends[term], self.ends[term + 1])
            sums[bit, self.places[span]] = self.levels[span]
            sums[bit + 1: 2 * bit] = sums[1: bit] + sums[bit]

    def exact(self, known: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Scores added up in the order of the terms, so that equal documents score the same."""
        sizes = self.sizes[places]
        rows = np.repeat(np.arange(len(places)), sizes)
        at = np.arange(len(rows)) + np.repeat(self.starts[places] - np.cumsum(sizes) + sizes, sizes)
        self.asked[known] = 1.0
        scores = np.bincount(rows, self.weights[at] * self.asked[self.codes[at]], len(places))
        self.asked[known] = 0.0
        return scores

    def best(self, queries: pd.Series, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, places and scores of its ``k`` best documents, ties by place."""
        terms, rows = np.concatenate(queries.to_numpy()), np.repeat(np.arange(len(queries)), queries.str.len())
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        found = self.terms[at] == terms
        at, rows = at[found], rows[found]
        common = self.set[at] >= 0
        subsets = np.zeros((len(queries), self.SETS), np.int64)
        np.add.at(subsets, (rows[common], self.set[at[common]]), self.bit[at[common]])
        ends = np.searchsorted(rows, np.arange(len(queries) + 1))
        answers: list = [None] * len(queries)
        shared = last = None
        # Queries with the same subsets of the first sets follow each other and share their sum.
        for i in np.lexsort(subsets[:, self.SHARED - 1:: -1].T):
            known, subset = at[ends[i]: ends[i + 1]], subsets[i]
            first = tuple(subset[: self.SHARED])
            if first != last:
                shared, last = self.sums[range(self.SHARED), first].sum(0, np.uint16), first
            maybe = self._near_best(shared, known, subset, k)
            scores = self.exact(known, maybe)
            best = np.lexsort((maybe, -scores))[:k]
            answers[i] = maybe[best], scores[best]
        yield from answers

    def _near_best(self, shared: np.ndarray, known: np.ndarray, subset: np.ndarray, k: int) -> np.ndarray:
        """Places of all documents that may be among the ``k`` best."""
        total = shared.astype(np.uint16 if self.highest[known].sum() < 1 << 16 else np.int64)
        for i in np.flatnonzero(subset[self.SHARED:]) + self.SHARED:
            total += self.sums[i, subset[i]]
        for term in known[self.set[known] < 0]:
            span = slice(self.ends[term], self.ends[term + 1])
            total[self.places[span]] += self.levels[span]
        groups = total.reshape(self.GROUPS, -1)
        highest = groups.max(0)
        # The best k groups hold k documents that reach this, if there are as many groups. Each
        # term adds less than one level too much; one more covers the rounding of exact sums.
        least = int(np.partition(highest, -k)[-k]) - len(known) - 1 if len(highest) >= k else 1
        near = np.flatnonzero(highest >= max(least, 1))
        i, j = np.nonzero(groups[:, near] >= max(least, 1))
        return i * len(highest) + near[j]


def bm25(docs: DataFrame, queries: DataFrame, k: int = 5, k1: float = K1, b: float = B) -> DataFrame:
    """Top ``k`` documents per query by BM25 (score > 0; ties by document id ascending).

    ``docs``: ``(doc, tokens)``; ``queries``: ``(qid, tokens)`` with any key columns in
    ``qid``. Returns ``(qid, rank, doc, score)``. Blocks of queries meet blocks of documents, and
    each pair of blocks returns the best ``k`` of its documents for every query. Terms are compared
    by their 64-bit hash.
    """
    index = weighted_postings(docs, k1, b).groupBy(F.col("doc").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(F.xxhash64("term").alias("term"), "w"))).alias("p")
    )

    def score(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("id", ignore_index=True)  # so that places order ties
        block, names, rows = _Block(found["terms"], found["weights"]), found["id"].to_numpy(), []
        for qid, (places, scores) in zip(asked["id"], block.best(asked["terms"], k)):
            rows += zip([qid] * len(places), names[places], scores)
        return pd.DataFrame(rows, columns=["qid", "doc", "score"])

    types = [queries.schema["qid"].dataType.simpleString(), docs.schema["doc"].dataType.simpleString()]
    found = compare_blocks(
        queries.select(F.col("qid").alias("id"), F.transform(F.array_distinct("tokens"), lambda t: F.xxhash64(t)).alias("terms")),
        index.select("id", F.col("p.term").alias("terms"), F.col("p.w").alias("weights")).checkpoint(),
        score,
        f"qid {types[0]}, doc {types[1]}, score double",
        few=(32, 2),
        most=(100_000, 200_000),
    )
    return _top(found, k).select("qid", "rank", "doc", "score")


def ranking_metrics(results: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Precision, recall, NDCG and reciprocal rank at ``k`` with one relevant document.

    ``results``: ``(qid, rank, doc, relevant_doc)``; ``queries``: ``(qid, relevant_doc)``
    for every query, including those without results (they count as zeros).
    """
    hits = results.filter(F.col("doc") == F.col("relevant_doc")).groupBy("qid").agg(F.min("rank").alias("hit"))
    per = queries.select("qid").join(hits, "qid", "left")
    found = F.col("hit").isNotNull()
    return per.agg(
        F.count(F.lit(1)).alias("queries"),
        F.avg(F.when(found, 1.0 / k).otherwise(0.0)).alias(f"precision_at_{k}"),
        F.avg(F.when(found, 1.0).otherwise(0.0)).alias(f"recall_at_{k}"),
        F.avg(F.when(found, 1.0 / F.log2(F.col("hit") + 1)).otherwise(0.0)).alias(f"ndcg_at_{k}"),
        F.avg(F.when(found, 1.0 / F.col("hit")).otherwise(0.0)).alias("mrr"),
    )


def hashed_vectors(df: DataFrame, tokens: str, out: str, dims: int = 256) -> DataFrame:
    """Add ``out``: L2-normalised hashed term counts of ``tokens`` as ``array<double>``.

    A lexical text vector that needs no fitted vocabulary (MLlib ``HashingTF`` and
    ``Normalizer``, both JVM-side); a caller can swap in any embedding column instead.
    """
    from pyspark.ml.feature import HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array

    tf = HashingTF(numFeatures=dims, inputCol=tokens, outputCol="_tf").transform(df)
    unit = Normalizer(p=2.0, inputCol="_tf", outputCol="_unit").transform(tf)
    return unit.withColumn(out, vector_to_array("_unit")).drop("_tf", "_unit")


def cosine(a: Column, b: Column) -> Column:
    """Dot product of two unit-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def nonzero(vector: Column) -> Column:
    """The places ``at`` and values ``x`` of an array that aren't zero, in order."""
    return F.filter(F.transform(vector, lambda x, i: F.struct(i.alias("at"), x.alias("x"))), lambda e: e["x"] != 0)


def sparse_cosine(entries: Column, b: Column) -> Column:
    """What :func:`cosine` gives for ``b`` and the array whose :func:`nonzero` entries these are."""
    return F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + e["x"] * F.get(b, e["at"]))


def rerank(candidates: DataFrame, score: Column) -> DataFrame:
    """Order each query's candidates by ``score`` (ties by the keyword rank)."""
    w = Window.partitionBy("qid").orderBy(score.desc(), F.col("rank").asc())
    return candidates.withColumn("keyword_rank", F.col("rank")).withColumn("rank", F.row_number().over(w).cast("int"))
