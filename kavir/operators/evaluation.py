"""Evaluation of predictions: thresholds, ROC, classification and regression metrics.

Every function takes a table of labels and predictions, so it works for any model.
Curves are built from per-score counts and running sums over a distributed global order,
never from a sorted copy of all predictions in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavir.operators.ordering import positions, trailing


def _thresholds_below(p: Column, steps: int) -> Column:
    """How many of the thresholds ``k / steps`` (k = 0..steps) are strictly below ``p``."""
    c0 = F.least(F.greatest(F.ceil(p * steps), F.lit(0)), F.lit(steps + 1)).cast("int")
    c1 = F.when((c0 > 0) & ((c0 - 1) / F.lit(float(steps)) >= p), c0 - 1).otherwise(c0)
    return F.when((c1 <= steps) & (c1 / F.lit(float(steps)) < p), c1 + 1).otherwise(c1)


def best_f_beta_threshold(preds: DataFrame, beta: float = 1.5, count: int = 100) -> DataFrame:
    """The first of ``count`` even thresholds in [0, 1] maximising F-beta with ``p > t``.

    Each prediction is binned by how many thresholds lie below its score; suffix sums
    over the ``count + 1`` bins give every threshold's confusion counts in one pass.
    """
    steps = count - 1
    binned = preds.select(_thresholds_below(F.col("p"), steps).alias("c"), "y").groupBy("c").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") != 1).alias("neg")
    )
    tot = binned.agg(F.sum("pos").alias("P")).first()["P"] or 0
    bins = preds.sparkSession.range(0, count + 1).select(F.col("id").cast("int").alias("c"))
    full = bins.join(binned, "c", "left").fillna(0, ["pos", "neg"])
    # Threshold k predicts positive for rows with c > k: suffix sums over the count + 1 bins.
    suffix = Window.orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sums = full.select(
        (F.col("c") - 1).alias("k"), F.sum("pos").over(suffix).alias("tp"), F.sum("neg").over(suffix).alias("fp")
    ).filter((F.col("k") >= 0) & (F.col("k") < count))
    b2 = beta * beta
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    rec = F.when(F.lit(tot) > 0, F.col("tp") / F.lit(tot)).otherwise(0.0)
    fb = F.when((F.lit(b2) * F.col("precision") + F.col("recall")) > 0,
                (1 + b2) * F.col("precision") * F.col("recall") / (F.lit(b2) * F.col("precision") + F.col("recall"))).otherwise(0.0)
    scored = sums.withColumn("precision", prec).withColumn("recall", rec).withColumn("f_beta", fb)
    best = scored.orderBy(F.col("f_beta").desc(), F.col("k").asc()).limit(1)
    return best.select((F.col("k") / F.lit(float(steps))).alias("threshold"), "f_beta", "precision", "recall")


def trailing_sums(ordered: DataFrame, cols: list[str]) -> DataFrame:
    """Cumulative sums of ``cols`` over ``pos`` using block totals plus in-block running sums."""
    block = 100_000
    b = F.floor(F.col("pos") / block)
    staged = ordered.withColumn("_block", b)
    totals = staged.groupBy("_block").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_block", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    inner = Window.partitionBy("_block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    out = staged.join(F.broadcast(offsets), "_block")
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(inner) + F.col(f"_o_{c}"))
    return out.drop("_block", *[f"_o_{c}" for c in cols])


def binary_roc(preds: DataFrame) -> DataFrame:
    """ROC points per distinct score (descending) plus (0, 0), trapezoid AUC and average precision."""
    per_score = preds.groupBy(F.col("p").alias("score")).agg(
        F.count_if(F.col("y") == 1).alias("n_pos"), F.count_if(F.col("y") != 1).alias("n_neg")
    )
    t = per_score.agg(F.sum("n_pos").alias("P"), F.sum("n_neg").alias("N")).first()
    P, N = t["P"] or 0, t["N"] or 0
    ordered = positions(per_score, [F.col("score").desc()], "pos")
    cum = trailing_sums(ordered, ["n_pos", "n_neg"])
    tpr = F.col("cum_n_pos") / F.lit(P) if P else F.lit(0.0)
    fpr = F.col("cum_n_neg") / F.lit(N) if N else F.lit(0.0)
    pts = cum.withColumn("tpr", tpr).withColumn("fpr", fpr).withColumn(
        "precision", F.try_divide(F.col("cum_n_pos"), F.col("cum_n_pos") + F.col("cum_n_neg"))
    )
    lagged = trailing(
        pts, "pos", 1, 0, lambda _, o: {"_ptpr": F.lag("tpr", 1, 0.0).over(o), "_pfpr": F.lag("fpr", 1, 0.0).over(o)}
    )
    area = lagged.agg(
        F.sum((F.col("fpr") - F.col("_pfpr")) * (F.col("tpr") + F.col("_ptpr")) / 2).alias("auc"),
        F.sum((F.col("tpr") - F.col("_ptpr")) * F.col("precision")).alias("ap"),
    ).first()
    origin = preds.sparkSession.createDataFrame([(math.inf, 0.0, 0.0)], "score double, fpr double, tpr double")
    return (
        origin.unionByName(pts.select("score", "fpr", "tpr"))
        .withColumn("auc", F.lit(area["auc"]))
        .withColumn("average_precision", F.lit(area["ap"]))
    )


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Counts per (label, prediction) pair that occurs."""
    return preds.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))


def classification_report(preds: DataFrame) -> DataFrame:
    """Per-class, macro and weighted precision, recall and F1 (0 on zero division), accuracy.

    Missing labels and predictions form one class, null, in which nothing counts as right.
    """
    # A few counts per class, stored so that the predictions are made once.
    counts, none = confusion_matrix(preds).checkpoint(), F.lit(0).cast("long")
    hits = F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(none)
    as_label = counts.select(F.col("label").alias("cls"), F.col("count").alias("support"), none.alias("predicted"), hits.alias("tp"))
    as_prediction = counts.select(F.col("prediction").alias("cls"), none.alias("support"), F.col("count").alias("predicted"), none.alias("tp"))
    per = as_label.unionByName(as_prediction).groupBy("cls").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "tp")])
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.withColumn("precision", prec).withColumn("recall", rec)
    per = per.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0),
    )
    tot = per.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"), F.count(F.lit(1)).alias("k")).first()
    n, correct = tot["n"] or 0, tot["tp"] or 0
    rows = per.select(F.col("cls").cast("string").alias("class"), "precision", "recall", "f1", F.col("support").cast("long"))
    macro = per.agg(
        F.lit("macro").alias("class"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.sum("support").cast("long").alias("support"),
    )
    weighted = per.agg(
        F.lit("weighted").alias("class"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1"),
        F.sum("support").cast("long").alias("support"),
    )
    acc = correct / n if n else 0.0
    return rows.unionByName(macro).unionByName(weighted).withColumn("accuracy", F.lit(acc))


def regression_metrics(preds: DataFrame) -> DataFrame:
    """MSE, RMSE, MAE, R2, MAPE (percent, non-zero labels) and cumulative error."""
    e = F.col("y") - F.col("y_hat")
    m = preds.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        F.var_pop("y").alias("_vy"),
        F.avg(F.when(F.col("y") != 0, F.abs(e / F.col("y")))).alias("_ape"),
        F.sum(e).alias("cumulative_error"),
    )
    return m.select(
        "rows",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        (1 - F.col("_sse") / (F.col("_vy") * F.col("rows"))).alias("r2"),
        (F.col("_ape") * 100).alias("mape"),
        "cumulative_error",
    )


def softmax(values: Column) -> Column:
    """Softmax of an array column (shifted by the maximum for stability)."""
    mx = F.array_max(values)
    ex = F.transform(values, lambda v: F.exp(v - mx))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(ex, lambda v: v / total)


def uncertainty(probs: Column) -> dict[str, Column]:
    """Least confidence, top-two margin and entropy (nats) of a probability array."""
    desc = F.sort_array(probs, asc=False)
    entropy = -F.aggregate(probs, F.lit(0.0), lambda acc, p: acc + F.when(p > 0, p * F.log(p)).otherwise(0.0))
    return {
        "least_confidence": 1 - F.array_max(probs),
        "margin": F.element_at(desc, 1) - F.coalesce(F.try_element_at(desc, F.lit(2)), F.lit(0.0)),
        "entropy": entropy,
    }


def choice_perplexity(logits: DataFrame) -> DataFrame:
    """Rows, perplexity ``exp(mean(-ln softmax[true]))`` and first-argmax accuracy."""
    probs = softmax(F.col("logits"))
    truth = F.element_at(probs, F.col("truth") + 1)
    first_max = F.array_position(F.col("logits"), F.array_max("logits")) - 1
    return logits.agg(
        F.count(F.lit(1)).alias("rows"),
        F.exp(F.avg(-F.log(truth))).alias("perplexity"),
        F.avg((first_max == F.col("truth")).cast("double")).alias("accuracy"),
    )
