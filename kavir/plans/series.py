"""Daily demand and price-direction jobs derived from the order table."""

from __future__ import annotations

import math
import statistics

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import evaluation as ev
from kavir.operators import models as md
from kavir.operators import timeseries as ts
from kavir.operators.ordering import positions
from kavir.session import work_dir
from kavir.sources import read_table
from kavir.sources.sinks import save_result, write_csv

DEMAND_FEATURES = [
    "weekday", "day_of_year", "iso_week", "quarter", "month_sin", "month_cos", "weekday_sin", "weekday_cos",
    "doy_sin_1", "doy_cos_1", "doy_sin_2", "doy_cos_2", "lag_mean_3", "lag_sd_3", "lag_mean_7", "lag_sd_7",
    "lag_mean_14", "lag_sd_14",
]


def daily_orders(spark: SparkSession, base: str) -> DataFrame:
    """Per order date: number of orders and total order price. Orders without a date don't count."""
    orders = read_table(spark, base, "orders").filter(F.col("o_orderdate").isNotNull())
    return orders.groupBy(F.to_date("o_orderdate").alias("date")).agg(
        F.count(F.lit(1)).alias("demand"), F.sum("o_totalprice").alias("close")
    )


def daily_demand_features(spark: SparkSession, base: str) -> DataFrame:
    """Daily order counts with calendar, periodic and lagged rolling features."""
    daily = daily_orders(spark, base).select("date", "demand")
    d = F.col("date")
    feats = {**ts.calendar_features(d), **ts.periodic_features(d, 2)}
    with_cal = daily.select("date", "demand", *[c.alias(n) for n, c in feats.items()])
    out = ts.lagged_stats(with_cal, "demand", (3, 7, 14))
    cols = ["date", "demand", "weekday", "day_of_year", "iso_week", "quarter", "is_weekend"] + DEMAND_FEATURES[4:]
    return out.select(*cols)


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Error metrics of the 7-day trailing mean as a demand forecast."""
    f = daily_demand_features(spark, base).filter(F.col("lag_mean_7").isNotNull())
    return ev.regression_metrics(f.select(F.col("demand").cast("double").alias("y"), F.col("lag_mean_7").alias("y_hat")))


def demand_regression(spark: SparkSession, base: str) -> DataFrame:
    """Forest regression of daily demand, tuned by cross-validation, scored on the last 15%.

    The forest with the lowest mean fold RMSE is fitted on all training days. Writes a per-fold
    RMSE report, which also states the error of predicting the training mean, feature
    importances and ``(id, label)`` predictions.
    """
    feats = daily_demand_features(spark, base).checkpoint()
    n = feats.count()
    n_score = math.ceil(0.15 * n)
    ordered = positions(feats, ["date"], "_pos")
    scoring = ordered.filter(F.col("_pos") >= n - n_score)
    train = ordered.filter((F.col("_pos") < n - n_score) & F.col("lag_mean_14").isNotNull())
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in DEMAND_FEATURES]
    train_v = md.assemble(train.select("date", F.col("demand").cast("double").alias("label"), *filled), DEMAND_FEATURES).checkpoint()
    score_v = md.assemble(scoring.select("date", F.col("demand").cast("double").alias("label"), *filled), DEMAND_FEATURES)
    from pyspark.ml.regression import RandomForestRegressor

    grid = [(40, 3), (40, 6)]
    fold_rows = []
    keyed = train_v.withColumn("_key", F.col("date").cast("string")).withColumn("_fold", md.fold_of(F.col("_key"), 3)).checkpoint()
    mean_folds = []
    for f in range(3):
        part, held = keyed.filter(F.col("_fold") != f), keyed.filter(F.col("_fold") == f)
        m = part.agg(F.avg("label")).first()[0]
        mean_folds.append(md.rmse(held.withColumn("prediction", F.lit(m))))
    fold_rows += [("mean", 0, 0, i + 1, v) for i, v in enumerate(mean_folds)]
    best, best_rmse = grid[0], math.inf
    for trees, depth in grid:
        def make(t=trees, d=depth):
            return RandomForestRegressor(numTrees=t, maxDepth=d, minInstancesPerNode=10, seed=42)

        folds = md.cross_validated_rmse(keyed.drop("_fold"), "_key", make, 3)
        fold_rows += [("forest", trees, depth, i + 1, v) for i, v in enumerate(folds)]
        if statistics.mean(folds) < best_rmse:
            best, best_rmse = (trees, depth), statistics.mean(folds)
    save_result(
        spark.createDataFrame(fold_rows, "model string, trees int, depth int, fold int, rmse double"),
        work_dir(spark, "demand_regression/cv_report"),
    )
    model = RandomForestRegressor(numTrees=best[0], maxDepth=best[1], minInstancesPerNode=10, seed=42).fit(train_v)
    importances = [(c, float(v)) for c, v in zip(DEMAND_FEATURES, model.featureImportances.toArray())]
    save_result(spark.createDataFrame(importances, "feature string, importance double"), work_dir(spark, "demand_regression/importances"))
    pred = model.transform(score_v).select("date", "prediction")
    write_csv(pred.select(F.col("date").cast("string").alias("id"), F.col("prediction").alias("label")), work_dir(spark, "demand_regression/predictions"))
    return pred


def price_direction_labels(spark: SparkSession, base: str) -> DataFrame:
    """Up/down labels three days ahead with 30-day lookback sequences of daily totals."""
    daily = daily_orders(spark, base).select("date", "close", F.col("demand").alias("volume"))
    return ts.direction_labels(daily, 3, 30).select("date", "close", "volume", "label", "sequence")


def chronological_split(spark: SparkSession, base: str) -> DataFrame:
    """Train, validation and test split of the labelled price series by date."""
    return ts.chronological_split(price_direction_labels(spark, base).select("date")).select("date", "split")


def price_direction_model(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression on min-max scaled lookback windows; predictions for test days."""
    labelled = price_direction_labels(spark, base)
    split = ts.chronological_split(labelled.select("date"))
    data = labelled.join(split, "date").withColumn("x", F.flatten("sequence")).checkpoint()
    train = data.filter((F.col("split") == "train") & F.col("label").isNotNull())
    width = 60
    bounds = train.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    lo = [0.0] * width
    hi = [1.0] * width
    for r in bounds:
        lo[r["i"]], hi[r["i"]] = r["lo"], r["hi"]
    lo_a, span_a = F.array(*[F.lit(v) for v in lo]), F.array(*[F.lit(h - v) for v, h in zip(lo, hi)])
    scaled = F.zip_with(F.zip_with("x", lo_a, lambda a, b: a - b), span_a, lambda a, s: F.when(s > 0, a / s).otherwise(0.0))
    from pyspark.ml.functions import array_to_vector

    prepared = data.withColumn("features", array_to_vector(scaled)).withColumn("label", F.col("label").cast("double"))
    model = LogisticRegression(maxIter=100, regParam=0.01).fit(prepared.filter((F.col("split") == "train") & F.col("label").isNotNull()))
    test = prepared.filter((F.col("split") == "test") & F.col("label").isNotNull())
    return model.transform(test).select(
        "date", F.col("prediction").cast("int").alias("prediction"), vector_to_array("probability")[1].alias("probability")
    )


DAILY_SQL = """d AS (SELECT CAST(o_orderdate AS DATE) AS date, count(*) AS demand, sum(o_totalprice) AS close FROM orders GROUP BY 1)"""

DAILY_DEMAND_FEATURES_SQL = f"""
WITH {DAILY_SQL},
f AS (SELECT date, demand, CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
             CAST(weekofyear(date) AS INTEGER) AS iso_week, CAST(quarter(date) AS INTEGER) AS quarter,
             isodow(date) >= 6 AS is_weekend,
             sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
             sin(2 * pi() * (isodow(date) - 1) / 7) AS weekday_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS weekday_cos,
             sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin_1, cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos_1,
             sin(2 * pi() * 2 * dayofyear(date) / 365.25) AS doy_sin_2, cos(2 * pi() * 2 * dayofyear(date) / 365.25) AS doy_cos_2
      FROM d)
SELECT *,
  CASE WHEN count(demand) OVER w3 = 3 THEN avg(demand) OVER w3 END AS lag_mean_3,
  CASE WHEN count(demand) OVER w3 = 3 THEN stddev_samp(demand) OVER w3 END AS lag_sd_3,
  CASE WHEN count(demand) OVER w7 = 7 THEN avg(demand) OVER w7 END AS lag_mean_7,
  CASE WHEN count(demand) OVER w7 = 7 THEN stddev_samp(demand) OVER w7 END AS lag_sd_7,
  CASE WHEN count(demand) OVER w14 = 14 THEN avg(demand) OVER w14 END AS lag_mean_14,
  CASE WHEN count(demand) OVER w14 = 14 THEN stddev_samp(demand) OVER w14 END AS lag_sd_14
FROM f
WINDOW w3 AS (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w7 AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
"""

REGRESSION_METRICS_SQL = f"""
WITH {DAILY_SQL},
l AS (SELECT demand AS y, CASE WHEN count(demand) OVER w = 7 THEN avg(demand) OVER w END AS y_hat
      FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
p AS (SELECT * FROM l WHERE y_hat IS NOT NULL)
SELECT count(*) AS rows, avg((y - y_hat) ^ 2) AS mse, sqrt(avg((y - y_hat) ^ 2)) AS rmse, avg(abs(y - y_hat)) AS mae,
       1 - sum((y - y_hat) ^ 2) / (var_pop(y) * count(*)) AS r2,
       avg(CASE WHEN y <> 0 THEN abs((y - y_hat) / y) END) * 100 AS mape, sum(y - y_hat) AS cumulative_error
FROM p
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {DAILY_SQL},
l AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos FROM d),
k AS (SELECT date, pos FROM l WHERE pos >= 30),
n AS (SELECT count(*) AS n FROM k)
SELECT date, CASE WHEN pos - 30 >= n - ceil(0.15 * n) THEN 'test'
                  WHEN pos - 30 >= n - 2 * ceil(0.15 * n) THEN 'validation' ELSE 'train' END AS split
FROM k, n
"""
