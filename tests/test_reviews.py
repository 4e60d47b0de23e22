"""Review jobs: exact split sizes, seeded samples, and the learning laws."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from kavir.plans import reviews as jobs
from tests.conftest import assert_same, duck


def test_class_weights_sql(spark, sf001):
    assert_same(jobs.class_weights(spark, sf001), duck(sf001), jobs.CLASS_WEIGHTS_SQL)


def test_split_sizes_and_stability(spark, sf001):
    r = pd.read_parquet(f"{sf001}/game_reviews.parquet")
    lab = r[r.review_score.notna()]
    split = jobs.stratified_split(spark, sf001).toPandas().merge(lab[["review_id", "review_score"]], on="review_id")
    assert len(split) == len(lab)
    for score, g in split.groupby("review_score"):
        assert (g.split == "test").sum() == round(0.2 * len(g))
    shuffled = spark.read.parquet(f"{sf001}/game_reviews.parquet").repartition(7)
    from kavir.operators import reviews as rv

    again = rv.stratified_split(
        shuffled.filter(F.col("review_score").isNotNull()), "review_id", "review_score", 0.2
    ).select("review_id", "split").toPandas()
    assert dict(zip(split.review_id, split.split)) == dict(zip(again.review_id, again.split))


def test_sample_is_exact_and_seeded(spark, sf001):
    n_rows = spark.read.parquet(f"{sf001}/game_reviews.parquet").count()
    a = {r.review_id for r in jobs.sample_reviews(spark, sf001, 100, 5).collect()}
    b = {r.review_id for r in jobs.sample_reviews(spark, sf001, 100, 5).collect()}
    c = {r.review_id for r in jobs.sample_reviews(spark, sf001, 100, 6).collect()}
    assert len(a) == min(100, n_rows) and a == b and a != c
    assert len(jobs.sample_reviews(spark, sf001, 10 * n_rows).collect()) == n_rows


def test_classifier_beats_majority(spark, sf001):
    jobs.review_score_classifier(spark, sf001).count()
    from kavir.session import work_dir

    (rep,) = spark.read.parquet(work_dir(spark, "reviews/holdout_report")).collect()
    train, _ = jobs._split_frames(spark, sf001)
    counts = train.groupBy("label").count().collect()
    assert rep.accuracy > max(r["count"] for r in counts) / sum(r["count"] for r in counts)


def test_pseudo_labeling_laws(spark, sf001):
    rows = sorted(jobs.review_pseudo_labeling(spark, sf001).collect(), key=lambda r: r.round)
    assert 1 <= len(rows) <= 5
    for a, b in zip(rows, rows[1:]):
        assert b.train_rows == a.train_rows + a.moved
    pool0 = spark.read.parquet(f"{sf001}/game_reviews.parquet").filter("review_score IS NULL").count()
    assert rows[0].pool_rows == pool0 - rows[0].moved
    assert rows[-1].moved == 0 or len(rows) == 5


def test_active_learning_laws(spark, sf001):
    rows = jobs.review_active_learning(spark, sf001).collect()
    ids = [r.review_id for r in rows]
    assert len(rows) == 5 and len(set(ids)) == 5
    classes = len(jobs.score_index(spark, sf001))
    assert all(0 <= r.entropy <= math.log(classes) + 1e-9 for r in rows)


def test_word_vectors_are_learned_in_parts(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "LEARNED_TOGETHER", 100)
    rows = jobs.review_word_vectors(spark, sf001).collect()
    assert len(rows) == jobs.reviews(spark, sf001).count()
    assert all(len(r.vector) == 100 for r in rows) and any(any(r.vector) for r in rows)
