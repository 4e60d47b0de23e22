"""Patient survival models: features, balancing, classifiers, leaderboards, OLS significance."""

from __future__ import annotations

import math
import statistics

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import evaluation as ev
from kavir.operators import models as md
from kavir.operators import patients as pt
from kavir.operators.neighbors import knn
from kavir.plans.stats import PATIENT_CATEGORIES
from kavir.session import work_dir
from kavir.sources import read_table
from kavir.sources.sinks import save_result, write_csv

NUMERIC = [
    "age_at_diagnosis", "height_cm", "bmi", "surgery_delay_days", "n_symptoms", "n_drugs", "stage_num",
    "Weight", "Tumor_Size", "Radiation_Sessions",
]
FLAGS = ["had_surgery", "had_chemo"]


def feature_table(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    """Per patient: ``id, label`` and a ``x`` array of numeric features (nulls as training
    means), flags and one-hot categories fitted on labelled rows. Also the feature names."""
    patients = read_table(spark, base, "patients")
    feats = pt.patient_features(patients).join(patients.select("id", "label", "Weight", "Tumor_Size", "Radiation_Sessions", *PATIENT_CATEGORIES), "id")
    means = feats.filter(F.col("label").isNotNull()).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in NUMERIC]).first()
    vocab = pt.fit_vocabulary(patients.filter(F.col("label").isNotNull()), PATIENT_CATEGORIES)
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(means[c] or 0.0)) for c in NUMERIC]
    flags = [F.col(c).cast("double") for c in FLAGS]
    hot = [F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)) for c, v in vocab]
    names = NUMERIC + FLAGS + [f"{c}={v}" for c, v in vocab]
    return feats.select("id", "label", F.array(*numeric, *flags, *hot).alias("x")), names


def _held_split(table: DataFrame) -> DataFrame:
    lab = table.filter(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    return md.stratified_flag(lab, "id", "label", 0.2, 7).checkpoint()


def _weighted(df: DataFrame) -> DataFrame:
    counts = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    n, k = sum(counts.values()), len(counts)
    m = F.create_map(*[x for lab, c in counts.items() for x in (F.lit(lab), F.lit(n / (k * c)))])
    return df.withColumn("w", F.element_at(m, F.col("label")))


def _classifier() -> LogisticRegression:
    return LogisticRegression(maxIter=200, regParam=0.01, weightCol="w", featuresCol="features", labelCol="label")


def survival_classification(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Fit a class-balanced classifier on labelled patients; predict the unlabelled ones.

    Writes ``(id, label)`` as a headed CSV and a hold-out report (accuracy, per-class
    precision, recall and F1, and AUC) from a stratified 20% hold-out.
    """
    table, _ = feature_table(spark, base)
    vec = table.withColumn("features", array_to_vector("x"))
    split = _held_split(vec)
    train, held = _weighted(split.filter(~F.col("_held"))), split.filter("_held")
    model = _classifier().fit(train)
    scored = model.transform(held).withColumn("p1", vector_to_array("probability")[1])
    pred = scored.select(F.col("label").cast("int").alias("label"), (F.col("p1") > threshold).cast("int").alias("prediction"))
    report = ev.classification_report(pred)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    save_result(report.withColumn("auc", F.lit(auc)), work_dir(spark, "survival/holdout_report"))
    final = _classifier().fit(_weighted(vec.filter(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))))
    todo = vec.filter(F.col("label").isNull())
    out = final.transform(todo).select("id", (vector_to_array("probability")[1] > threshold).cast("int").alias("label"))
    path = work_dir(spark, "survival/predictions")
    write_csv(out, path)
    return spark.read.option("header", True).schema("id long, label int").csv(path)


def smote(table: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Balance two classes with synthetic minority rows between minority neighbours.

    Each synthetic row starts at a minority row, picks one of its ``k`` nearest minority
    neighbours by a seeded hash, and moves a hashed fraction of the way towards it. Exactly
    as many rows are made as the majority exceeds the minority. Returns the balanced table
    ``(id, label, x, synthetic)``; synthetic ids are negative hashes of (row, copy).
    """
    counts = {r["label"]: r["count"] for r in table.groupBy("label").count().collect()}
    if len(counts) != 2:
        return table.withColumn("synthetic", F.lit(False))
    minority = min(counts, key=lambda lab: (counts[lab], lab))
    need = max(counts.values()) - counts[minority]
    base = table.withColumn("synthetic", F.lit(False))
    if need == 0:
        return base
    mino = table.filter(F.col("label") == minority).select("id", F.col("x").alias("vec")).checkpoint()
    per_row = -(-need // counts[minority])
    starts = mino.select("id", F.explode(F.sequence(F.lit(0), F.lit(per_row - 1))).alias("copy"))
    picked = starts.withColumn("_h", md.unit_hash(F.concat_ws(":", "id", "copy"), seed)).orderBy("_h", "id", "copy").limit(need)
    choice = (F.floor(md.unit_hash(F.concat_ws("/", "id", "copy"), seed + 1) * k) + 1).cast("int")
    picked = picked.withColumn("rank", choice).checkpoint()
    nbrs = knn(mino.join(picked, "id", "left_semi"), mino, k, exclude_self=True)
    paired = picked.join(nbrs, ["id", "rank"], "left").join(mino, "id").join(
        mino.select(F.col("id").alias("neighbor_id"), F.col("vec").alias("nvec")), "neighbor_id", "left"
    )
    gap = md.unit_hash(F.concat_ws("|", "id", "copy"), seed + 2)
    synth = paired.select(
        (-(F.xxhash64("id", "copy", F.lit(seed)).bitwiseAND(F.lit((1 << 62) - 1))) - 1).alias("id"),
        F.lit(minority).alias("label"),
        F.when(F.col("nvec").isNull(), F.col("vec")).otherwise(
            F.zip_with("vec", "nvec", lambda a, b: a + gap * (b - a))
        ).alias("x"),
        F.lit(True).alias("synthetic"),
    )
    return base.unionByName(synth)


def smote_oversampling(spark: SparkSession, base: str) -> DataFrame:
    """Labelled patients balanced by synthetic survivors or non-survivors."""
    table, _ = feature_table(spark, base)
    return smote(table.filter(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("int")))


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out AUC, accuracy and F1 of several survival classifiers against the majority class."""
    table, _ = feature_table(spark, base)
    split = _held_split(table.withColumn("features", array_to_vector("x")))
    train, held = _weighted(split.filter(~F.col("_held"))), split.filter("_held")
    majority = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()["label"]
    makers = {
        "logistic": _classifier,
        "forest": lambda: RandomForestClassifier(numTrees=60, maxDepth=6, seed=42, weightCol="w"),
        "boosted": lambda: GBTClassifier(maxIter=20, maxDepth=3, seed=42, weightCol="w"),
    }
    auc_eval = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    rows = []
    base_pred = held.select(F.col("label").cast("int").alias("label"), F.lit(int(majority)).alias("prediction"))
    rep = {r["class"]: r for r in ev.classification_report(base_pred).collect()}
    rows.append(("majority", 0.5, rep["macro"]["accuracy"], rep.get("1", {"f1": 0.0})["f1"]))
    for name, make in makers.items():
        scored = make().fit(train).transform(held)
        pred = scored.select(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
        rep = {r["class"]: r for r in ev.classification_report(pred).collect()}
        rows.append((name, auc_eval.evaluate(scored), rep["macro"]["accuracy"], rep["1"]["f1"] if "1" in rep else 0.0))
    metrics = spark.createDataFrame(rows, "model string, auc double, accuracy double, f1_class1 double")
    return md.leaderboard(metrics, "auc", "majority")


def significant_features(spark: SparkSession, base: str, alpha: float = 0.5) -> DataFrame:
    """OLS of tumour size on the other patient features with intercept; features with
    coefficient p-value below ``alpha``, one-hot dummies mapped back to their column.

    Each category drops its first level so the design is not collinear with the intercept.
    """
    table, names = feature_table(spark, base)
    idx = names.index("Tumor_Size")
    seen: set[str] = set()
    keep = []
    for i, name in enumerate(names):
        if i == idx:
            continue
        if "=" in name:
            column = name.split("=")[0]
            if column not in seen:
                # The first level of each category is the reference level (absorbed by the intercept).
                seen.add(column)
                continue
        keep.append(i)
    patients = read_table(spark, base, "patients").select("id", F.col("Tumor_Size").alias("y"))
    data = table.join(patients, "id").filter(F.col("y").isNotNull()).select(
        F.col("y").cast("double").alias("y"), F.array(*[F.col("x")[i] for i in keep]).alias("x")
    )
    fit = ols(data, len(keep))
    rows = []
    for j, i in enumerate(keep):
        name = names[i]
        coef, pval = fit[j]
        rows.append((name, name.split("=")[0], coef, pval, bool(pval is not None and pval < alpha)))
    return spark.createDataFrame(rows, "feature string, column string, coefficient double, p_value double, kept boolean")


def ols(data: DataFrame, d: int) -> list[tuple[float | None, float | None]]:
    """Least squares with intercept from distributed sums of X'X and X'y.

    Each partition adds up its own ``(d+1) x (d+1)`` cross-product matrix in NumPy; the
    driver adds the per-partition matrices (bounded by the number of partitions), drops
    columns that are linear combinations of earlier ones (their coefficient is null), and
    returns ``(coefficient, two-sided p-value)`` per feature from Student's t.
    """
    import numpy as np
    import pandas as pd

    from kavir.functions.distributions import t_two_sided_p

    width = d + 1

    def partial(batches):
        xtx = np.zeros((width, width))
        xty = np.zeros(width)
        yy, n = 0.0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.column_stack([np.stack(pdf["x"].to_numpy()).astype(float), np.ones(len(pdf))])
            y = pdf["y"].to_numpy(float)
            xtx += X.T @ X
            xty += X.T @ y
            yy += float(y @ y)
            n += len(pdf)
        yield pd.DataFrame({"xtx": [xtx.ravel().tolist()], "xty": [xty.tolist()], "yy": [yy], "n": [n]})

    parts = data.mapInPandas(partial, "xtx array<double>, xty array<double>, yy double, n long").collect()
    xtx = sum(np.array(r["xtx"]).reshape(width, width) for r in parts)
    xty = sum(np.array(r["xty"]) for r in parts)
    yy = sum(r["yy"] for r in parts)
    n = sum(r["n"] for r in parts)
    order = [d] + list(range(d))
    kept: list[int] = []
    scale = np.sqrt(np.maximum(np.diag(xtx), 1e-300))
    for c in order:
        trial = kept + [c]
        sub = xtx[np.ix_(trial, trial)] / np.outer(scale[trial], scale[trial])
        if np.linalg.matrix_rank(sub, tol=1e-9) == len(trial):
            kept.append(c)
    a = xtx[np.ix_(kept, kept)]
    beta = np.linalg.solve(a, xty[kept])
    sse = yy - 2 * beta @ xty[kept] + beta @ a @ beta
    dof = n - len(kept)
    sigma2 = sse / dof if dof > 0 else float("nan")
    cov = np.linalg.inv(a) * sigma2
    out: list[tuple[float | None, float | None]] = [(None, None)] * d
    for pos, c in enumerate(kept):
        if c == d:
            continue
        se = math.sqrt(cov[pos, pos]) if cov[pos, pos] > 0 else float("nan")
        t = beta[pos] / se if se == se and se > 0 else float("nan")
        out[c] = (float(beta[pos]), None if t != t else float(t_two_sided_p(float(t), float(dof))))
    return out


def important_features(spark: SparkSession, base: str) -> DataFrame:
    """Features that matter at least as much as the median one to a forest fitted on survival.

    ``feature, importance, threshold, selected``. Missing values count as the feature's mean. If
    no tree can split, because all known patients fared alike, every feature is as important.
    """
    known = read_table(spark, base, "patients").filter("label is not null")
    table = pt.patient_features(known).join(known.select("id", "label", "Weight", "Tumor_Size", "Radiation_Sessions"), "id")
    names = [c for c in table.columns if c not in ("id", "label")]
    numbers = table.select(F.col("label").cast("double").alias("label"), *(F.col(c).cast("double").alias(c) for c in names))
    summary = numbers.agg(F.count_distinct("label").alias("labels"), *(F.avg(c).alias(c) for c in names)).first()
    shares = [0.0] * len(names)
    if summary["labels"] > 1:
        filled = numbers.fillna({c: summary[c] or 0.0 for c in names})
        shares = md.CLASSIFIERS["forest"]().fit(md.assemble(filled, names)).featureImportances.toArray().tolist()
    if not sum(shares):
        shares = [1 / len(names)] * len(names)
    middle = statistics.median(shares)
    rows = [(name, share, middle, share >= middle) for name, share in zip(names, shares)]
    return spark.createDataFrame(rows, "feature string, importance double, threshold double, selected boolean")
