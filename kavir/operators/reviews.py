"""Review scoring: text features, class weights, seeded splits and samples, uncertainty.

Splits and samples rank rows by a seeded hash of their id, so membership never depends on
row order or partitioning, and ranking inside a class is spread over all tasks.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavir.operators.models import unit_hash
from kavir.operators.ordering import group_positions

WORD = r"(?U)\w+"
FEATURE_DIMS = 1 << 12


def words(text: Column) -> Column:
    """Lower-cased word tokens."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0), F.array().cast("array<string>"))


def class_weights(labelled: DataFrame, label: str) -> DataFrame:
    """``count`` and balanced ``weight = n / (classes x count)`` per class."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    tot = counts.agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("c")).first()
    return counts.withColumn("weight", F.lit(tot["n"]) / (F.lit(tot["c"]) * F.col("count")))


def stratified_split(labelled: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """``split`` = test for exactly ``round-half-even(test_share x m)`` rows of each class."""
    ranked = group_positions(labelled.withColumn("_h", unit_hash(F.col(key), seed)), [label], ["_h", key], "_p")
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_m"))
    return ranked.join(sizes, label).withColumn(
        "split", F.when(F.col("_p") < F.bround(F.col("_m") * F.lit(test_share), 0), "test").otherwise("train")
    ).drop("_h", "_p", "_m")


def seeded_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows with the smallest seeded hash of ``key`` (a top-k)."""
    return df.orderBy(unit_hash(F.col(key), seed), F.col(key)).limit(n)


def text_features(train: DataFrame, others: list[DataFrame], text: str, dims: int = FEATURE_DIMS):
    """Hashed term frequencies weighted by IDF fitted on ``train``; applied to every frame."""
    tf = HashingTF(numFeatures=dims, inputCol="_words", outputCol="_tf")

    def prep(df: DataFrame) -> DataFrame:
        return tf.transform(df.withColumn("_words", words(F.col(text))))

    idf = IDF(inputCol="_tf", outputCol="features").fit(prep(train))
    return [idf.transform(prep(df)).drop("_words", "_tf") for df in [train, *others]]


def with_weights(df: DataFrame, weights: DataFrame, label: str) -> DataFrame:
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias("w"))), label, "left")


def entropy(probs: Column) -> Column:
    return -F.aggregate(probs, F.lit(0.0), lambda acc, p: acc + F.when(p > 0, p * F.log(p)).otherwise(0.0))
