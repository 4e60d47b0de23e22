"""Daily series jobs against DuckDB and pandas, and the model laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kavir.plans import series
from tests.conftest import assert_same, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (series.daily_demand_features, series.DAILY_DEMAND_FEATURES_SQL),
        (series.regression_metrics, series.REGRESSION_METRICS_SQL),
        (series.chronological_split, series.CHRONOLOGICAL_SPLIT_SQL),
    ],
    ids=["daily_demand_features", "regression_metrics", "chronological_split"],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_direction_labels_against_pandas(spark, sf001):
    o = pd.read_parquet(f"{sf001}/orders.parquet")
    d = o.groupby(o.o_orderdate.dt.date).agg(close=("o_totalprice", "sum"), volume=("o_orderkey", "count")).sort_index()
    ahead = d.close.shift(-3)
    label = np.where(ahead.isna(), np.nan, (ahead > d.close).astype(float))
    got = {r.date: r for r in series.price_direction_labels(spark, sf001).collect()}
    dates = list(d.index)
    assert len(got) == len(dates) - 30
    for i, day in enumerate(dates[30:], start=30):
        r = got[day]
        assert (r.label is None and np.isnan(label[i])) or r.label == label[i]
        assert r.sequence[0] == pytest.approx([d.close.iloc[i - 30], d.volume.iloc[i - 30]])
        assert r.sequence[-1] == pytest.approx([d.close.iloc[i - 1], d.volume.iloc[i - 1]])


def test_direction_model_law(spark, sf001):
    labelled = series.price_direction_labels(spark, sf001)
    split = series.chronological_split(spark, sf001)
    train = labelled.join(split, "date").filter((F.col("split") == "train") & F.col("label").isNotNull())
    shares = train.groupBy("label").count().collect()
    majority = max(r["count"] for r in shares) / sum(r["count"] for r in shares)
    pred = series.price_direction_model(spark, sf001).join(labelled.select("date", "label"), "date")
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= majority - 0.05
    test_dates = {r.date for r in split.filter("split = 'test'").collect()}
    assert {r.date for r in pred.collect()} <= test_dates


def test_demand_regression_scores_every_held_out_day(spark, sf001):
    feats = series.daily_demand_features(spark, sf001).toPandas()
    n_score = int(np.ceil(0.15 * len(feats)))
    pred = series.demand_regression(spark, sf001).toPandas()
    assert sorted(pred.date) == sorted(feats.sort_values("date").date.iloc[-n_score:])


def test_demand_regression_beats_mean_on_planted_signal(spark, tmp_path):
    # Made-up orders: a strong weekly pattern plus noise, so the level alone is not enough.
    rng = np.random.default_rng(3)
    days = pd.date_range("2020-01-01", periods=700, freq="D")
    rows, key = [], 0
    for d in days:
        for _ in range(int(rng.poisson(5 + 25 * (d.weekday() >= 5)))):
            key += 1
            rows.append((key, d.to_pydatetime(), 100.0))
    orders = spark.createDataFrame(rows, "o_orderkey long, o_orderdate timestamp, o_totalprice double")
    orders.write.parquet(str(tmp_path / "orders.parquet"))
    base = str(tmp_path)
    feats = series.daily_demand_features(spark, base).toPandas().sort_values("date")
    n_score = int(np.ceil(0.15 * len(feats)))
    train, score = feats.iloc[:-n_score], feats.iloc[-n_score:]
    pred = series.demand_regression(spark, base).toPandas().set_index("date").prediction
    y = score.set_index("date").demand
    model_rmse = np.sqrt(((y - pred.reindex(y.index)) ** 2).mean())
    mean_rmse = np.sqrt(((y - train.demand.mean()) ** 2).mean())
    assert model_rmse < mean_rmse
