"""Game-review jobs: weights, splits, samples, score classifiers, self-training, active learning."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import evaluation as ev
from kavir.operators import models as md
from kavir.operators import reviews as rv
from kavir.session import work_dir
from kavir.sources import read_table
from kavir.sources.sinks import save_result

MAX_ROUNDS = 5
#: Reviews from which one task learns word vectors.
LEARNED_TOGETHER = 50_000


def reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "game_reviews")


def score_index(spark: SparkSession, base: str) -> list[int]:
    """The distinct labelled scores, sorted: class ``i`` of the models is score ``index[i]``."""
    rows = reviews(spark, base).filter(F.col("review_score").isNotNull()).select("review_score").distinct().collect()
    return sorted(r["review_score"] for r in rows)


def to_class(index: list[int]) -> F.Column:
    m = F.create_map(*[x for i, v in enumerate(index) for x in (F.lit(v), F.lit(float(i)))])
    return F.element_at(m, F.col("review_score"))


def to_score(index: list[int], prediction: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in index]), prediction.cast("int") + 1)


def labelled(spark: SparkSession, base: str) -> DataFrame:
    """Labelled reviews with ``label``: the dense class index of the score."""
    index = score_index(spark, base)
    return reviews(spark, base).filter(F.col("review_score").isNotNull()).withColumn("label", to_class(index))


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balanced class weights of the labelled reviews."""
    return rv.class_weights(labelled(spark, base), "review_score").select("review_score", "count", "weight")


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT review_score, count(*) AS count FROM game_reviews WHERE review_score IS NOT NULL GROUP BY 1)
SELECT review_score, count, (SELECT sum(count) FROM c) / ((SELECT count(*) FROM c) * count) AS weight FROM c
"""


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 split of labelled reviews within every score."""
    return rv.stratified_split(labelled(spark, base), "review_id", "review_score", 0.2).select("review_id", "split")


def sample_reviews(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Seeded sample of n reviews without replacement."""
    return rv.seeded_sample(reviews(spark, base).select("review_id", "review_text"), "review_id", n, seed)


def _split_frames(spark: SparkSession, base: str):
    lab = rv.stratified_split(labelled(spark, base), "review_id", "review_score", 0.2).checkpoint()
    return lab.filter("split = 'train'"), lab.filter("split = 'test'")


def _logistic(weighted: bool = True) -> LogisticRegression:
    model = LogisticRegression(maxIter=100, regParam=0.01, family="multinomial")
    return model.setWeightCol("w") if weighted else model


def _report(pred: DataFrame) -> tuple[float, float]:
    rep = {r["class"]: r for r in ev.classification_report(pred.select(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))).collect()}
    return rep["macro"]["accuracy"], rep["macro"]["f1"]


def review_score_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Class-weighted logistic regression on TF-IDF of review words; scores the unlabelled pool.

    Also writes hold-out accuracy and macro F1 (fitted on the 80% training split).
    """
    train, test = _split_frames(spark, base)
    weights = rv.class_weights(train, "review_score")
    pool = reviews(spark, base).filter(F.col("review_score").isNull())
    tr, te = rv.text_features(rv.with_weights(train, weights, "review_score"), [test], "review_text")
    model = _logistic().fit(tr)
    acc, f1 = _report(model.transform(te))
    save_result(spark.createDataFrame([("logistic", acc, f1)], "model string, accuracy double, macro_f1 double"), work_dir(spark, "reviews/holdout_report"))
    everything = rv.with_weights(labelled(spark, base), rv.class_weights(labelled(spark, base), "review_score"), "review_score")
    full, scored = rv.text_features(everything, [pool], "review_text")
    final = _logistic().fit(full)
    index = score_index(spark, base)
    return final.transform(scored).select(
        "review_id", to_score(index, F.col("prediction")).alias("predicted_score"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def review_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Logistic, forest, boosted and margin classifiers on review vectors, against the
    majority class, ranked by hold-out accuracy."""
    train, test = _split_frames(spark, base)
    tr, te = rv.text_features(train, [test], "review_text", dims=1 << 10)
    majority = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()["label"]
    rows = [("majority", *_report(te.withColumn("prediction", F.lit(majority))))]
    for name, make in md.CLASSIFIERS.items():
        rows.append((name, *_report(make().fit(tr).transform(te))))
    metrics = spark.createDataFrame(rows, "model string, accuracy double, macro_f1 double")
    return md.leaderboard(metrics, "accuracy", "majority")


def review_word_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Skip-gram word vectors over review words and mean-pooled review vectors (zeros if
    no word is known).

    The words are learned in as many parts as the reviews fill, and the parts' vectors averaged.
    """
    toks = reviews(spark, base).select("review_id", rv.words(F.col("review_text")).alias("words"))
    parts = max(-(-toks.count() // LEARNED_TOGETHER), 1)
    learner = Word2Vec(vectorSize=100, windowSize=5, minCount=2, seed=42, numPartitions=parts, inputCol="words", outputCol="_v")
    model = learner.fit(toks)
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("v"))
    known = toks.select("review_id", F.explode("words").alias("word")).join(vectors, "word")
    dims = 100
    pooled = known.groupBy("review_id").agg(
        F.array(*[F.avg(F.col("v")[i]) for i in range(dims)]).alias("vector")
    )
    zeros = F.array(*[F.lit(0.0) for _ in range(dims)])
    return toks.select("review_id").join(pooled, "review_id", "left").select(
        "review_id", F.coalesce(F.col("vector"), zeros).alias("vector")
    )


def review_pseudo_labeling(spark: SparkSession, base: str, threshold: float = 0.97) -> DataFrame:
    """Self-training: confident pool predictions join the training set each round.

    The training set is checkpointed each round; reaching the round cap with rows still
    moving ends the loop (at most five rounds are run).
    """
    train, test = _split_frames(spark, base)
    pool = reviews(spark, base).filter(F.col("review_score").isNull()).select("review_id", "review_text").checkpoint()
    current = train.select("review_id", "review_text", "label").checkpoint()
    rows = []
    for rnd in range(1, MAX_ROUNDS + 1):
        n_train = current.count()
        tr, te, po = rv.text_features(current, [test, pool], "review_text")
        model = _logistic(weighted=False).fit(tr)
        acc, _ = _report(model.transform(te))
        scored = model.transform(po).withColumn("_conf", F.array_max(vector_to_array("probability")))
        confident = scored.filter(F.col("_conf") >= threshold).select("review_id", "review_text", F.col("prediction").alias("label")).checkpoint()
        moved = confident.count()
        pool = pool.join(confident.select("review_id"), "review_id", "left_anti").checkpoint()
        rows.append((rnd, n_train, moved, pool.count(), acc))
        if moved == 0:
            break
        current = current.unionByName(confident).checkpoint()
    return spark.createDataFrame(rows, "round int, train_rows bigint, moved bigint, pool_rows bigint, accuracy double")


def review_active_learning(spark: SparkSession, base: str, k: int = 1, rounds: int = 5) -> DataFrame:
    """Each round, label the k most uncertain answer-pool reviews (highest entropy) and refit.

    Labelled reviews are split by a seeded hash into a seed set (10%), a hold-out (20%)
    and an answer pool whose scores are revealed only when chosen.
    """
    lab = labelled(spark, base).withColumn("_u", md.unit_hash(F.col("review_id"), 11))
    seed = lab.filter(F.col("_u") < 0.1).select("review_id", "review_text", "label")
    hold = lab.filter((F.col("_u") >= 0.1) & (F.col("_u") < 0.3)).select("review_id", "review_text", "label").checkpoint()
    pool = lab.filter(F.col("_u") >= 0.3).select("review_id", "review_text", "label").checkpoint()
    chosen = seed.limit(0).checkpoint()
    out = []
    for rnd in range(1, rounds + 1):
        training = seed.unionByName(chosen)
        remaining = pool.join(chosen.select("review_id"), "review_id", "left_anti")
        tr, rem = rv.text_features(training, [remaining], "review_text")
        model = _logistic(weighted=False).fit(tr)
        scored = model.transform(rem).withColumn("entropy", rv.entropy(vector_to_array("probability")))
        picked = scored.orderBy(F.col("entropy").desc(), F.col("review_id").asc()).limit(k).select(
            "review_id", "review_text", "label", "entropy"
        ).checkpoint()
        chosen = chosen.unionByName(picked.drop("entropy")).checkpoint()
        tr2, ho = rv.text_features(seed.unionByName(chosen), [hold], "review_text")
        acc, _ = _report(_logistic(weighted=False).fit(tr2).transform(ho))
        out += [(rnd, r["review_id"], r["entropy"], acc) for r in picked.collect()]
    return spark.createDataFrame(out, "round int, review_id bigint, entropy double, accuracy double")
