"""Recommendations from matrix factors: what each user would like best among unrated items."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavir.operators.neighbors import CHUNK, compare_blocks, matrix
from kavir.operators.ordering import positions

#: Ratings that pull a user's or item's mean towards the overall one.
DAMPING = 10


def _offset(rest: Column) -> Column:
    return F.sum(rest) / (F.count("*") + DAMPING)


def rating_factors(known: DataFrame, rank: int = 8, penalty: float = 0.3, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``(user_id, vec)`` and ``(item_id, vec)`` whose dot product predicts the label.

    A label is the overall mean, plus how users and items differ from it, plus what alternating
    least squares finds in the rest. ``known`` holds ``user_id, item_id, label``.
    """
    known = known.select("user_id", "item_id", F.col("label").cast("double").alias("label")).checkpoint()
    mean = known.agg(F.avg("label")).first()[0] or 0.0
    items = known.groupBy("item_id").agg(_offset(F.col("label") - mean).alias("item_offset"))
    items = positions(items, ["item_id"], "item").withColumn("item", F.col("item").cast("int"))
    rest = known.join(items, "item_id").withColumn("label", F.col("label") - mean - F.col("item_offset"))
    users = rest.groupBy("user_id").agg(_offset(F.col("label")).alias("user_offset"))
    users = positions(users, ["user_id"], "user").withColumn("user", F.col("user").cast("int"))
    rest = rest.join(users, "user_id").groupBy("user", "item").agg(F.avg(F.col("label") - F.col("user_offset")).alias("rest"))
    model = ALS(rank=rank, maxIter=8, regParam=penalty, seed=seed, userCol="user", itemCol="item", ratingCol="rest").fit(rest)

    def factors(table: DataFrame, number: str, found: DataFrame, *more: Column) -> DataFrame:
        vec = F.concat(F.col("features").cast("array<double>"), F.array(*more)).alias("vec")
        return table.join(found.withColumnRenamed("id", number), number).select(f"{number}_id", vec)

    one = F.lit(1.0)
    return (
        factors(users, "user", model.userFactors, F.col("user_offset") + mean, one),
        factors(items, "item", model.itemFactors, one, F.col("item_offset")),
    )


def top_unrated(users: DataFrame, items: DataFrame, known: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items with the highest predicted label among those a user hasn't rated.

    ``user_id, rank, item_id, predicted_label``; ties go to the smaller item id. Blocks of users
    meet blocks of items, so that no pair of user and item is stored.
    """
    rated = known.groupBy("user_id").agg(F.collect_set("item_id").alias("rated"))

    def best(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        b = b.sort_values("id", ignore_index=True)  # so that places order ties
        ids, right, rows = b["id"].to_numpy(), matrix(b["vec"]).T, []
        for start in range(0, len(a), CHUNK):
            part = a.iloc[start: start + CHUNK]
            scores = matrix(part["vec"]) @ right
            for user, seen, score in zip(part["id"], part["rated"], scores):
                score[np.isin(ids, seen)] = -np.inf
                least = np.partition(score, -n)[-n] if len(score) > n else -np.inf
                open_items = np.flatnonzero((score >= least) & (score > -np.inf))
                rows += [(user, ids[i], score[i]) for i in open_items[np.lexsort((open_items, -score[open_items]))[:n]]]
        return pd.DataFrame(rows, columns=["user_id", "item_id", "predicted_label"])

    left = users.join(rated, "user_id").withColumnRenamed("user_id", "id")
    found = compare_blocks(left, items.withColumnRenamed("item_id", "id"), best, "user_id long, item_id long, predicted_label double")
    order = Window.partitionBy("user_id").orderBy(F.col("predicted_label").desc(), "item_id")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("user_id", "rank", "item_id", "predicted_label")
