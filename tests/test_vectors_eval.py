"""Vector search and evaluation against brute-force NumPy and pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kavir.operators import evaluation as ev
from kavir.operators import neighbors
from kavir.operators.neighbors import prepare_vectors
from kavir.plans import vectors


def _brute_knn(emb: pd.DataFrame, k: int):
    emb = emb[emb.embedding.notna()]
    X = np.stack(emb.embedding.to_numpy()).astype(np.float64)
    ids = emb.vec_id.to_numpy()
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(D, np.inf)
    return {vid: list(ids[np.lexsort((ids, D[i]))[:k]]) for i, vid in enumerate(ids)}, ids, D


def test_vector_search_exact(spark, sf001):
    want, _, _ = _brute_knn(pd.read_parquet(f"{sf001}/embeddings.parquet"), 5)
    got = vectors.vector_search(spark, sf001).toPandas().sort_values(["vec_id", "rank"])
    have = {k: list(g.neighbor_id) for k, g in got.groupby("vec_id")}
    assert have == want


def test_small_blocks_give_the_same_neighbours(spark, monkeypatch):
    # Made-up 3-d points in tight clusters; duplicates included.
    monkeypatch.setattr(neighbors, "LEFT_ROWS", 50)
    monkeypatch.setattr(neighbors, "RIGHT_ROWS", 70)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 3)) * 20
    pts = np.concatenate([c + rng.normal(size=(40, 3)) for c in centres] + [centres[:2]])
    pts = np.concatenate([pts, pts[:3]])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(pts)]
    df = prepare_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = neighbors.knn(df, df, 4, exclude_self=True).toPandas().sort_values(["id", "rank"])
    D = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(D, np.inf)
    ids = np.arange(len(pts))
    for i, g in got.groupby("id"):
        assert list(g.neighbor_id) == list(ids[np.lexsort((ids, D[i]))[:4]])
    assert got.id.nunique() == len(pts)


def test_classification_report_and_confusion(spark, sf001):
    emb = pd.read_parquet(f"{sf001}/embeddings.parquet")
    want, ids, _ = _brute_knn(emb, 1)
    label = dict(zip(emb.vec_id, emb.label))
    pairs = pd.DataFrame({"t": [label[i] for i in want], "p": [label[v[0]] for v in want.values()]})
    rep = {r["class"]: r for r in vectors.multiclass_report(spark, sf001).collect()}
    acc = (pairs.t == pairs.p).mean()
    for cls in set(pairs.t) | set(pairs.p):
        tp = ((pairs.t == cls) & (pairs.p == cls)).sum()
        prec = tp / (pairs.p == cls).sum() if (pairs.p == cls).sum() else 0.0
        rec = tp / (pairs.t == cls).sum() if (pairs.t == cls).sum() else 0.0
        r = rep[str(cls)]
        assert r.precision == pytest.approx(prec) and r.recall == pytest.approx(rec)
        assert r.accuracy == pytest.approx(acc)
    assert rep["weighted"].support == len(pairs)
    cm = vectors.confusion_matrix(spark, sf001).toPandas()
    assert cm["count"].sum() == len(pairs)
    mis = vectors.misclassified_examples(spark, sf001).collect()
    assert len(mis) == min(5, int((pairs.t != pairs.p).sum())) and all(m.label != m.prediction for m in mis)


def test_report_makes_predictions_once(spark):
    made = spark.sparkContext.accumulator(0)

    def predict(x: int) -> int:
        made.add(1)
        return x % 3

    preds = spark.range(40).select((F.col("id") % 2).alias("label"), F.udf(predict, "long")("id").alias("prediction"))
    assert ev.classification_report(preds).count() == 5
    assert made.value == 40


def _scores(sf001):
    p = pd.read_parquet(f"{sf001}/patients.parquet")
    p = p[p.label.notna() & p.Tumor_Size.notna()]
    return p.label.to_numpy().astype(int), 1.0 / (1.0 + p.Tumor_Size.to_numpy())


def test_f_beta_threshold_brute_force(spark, sf001):
    y, p = _scores(sf001)
    best = None
    for k in range(100):
        t = k / 99
        pred = p > t
        tp = int((pred & (y == 1)).sum())
        fp = int((pred & (y != 1)).sum())
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (y == 1).sum() if (y == 1).sum() else 0.0
        f = (1 + 2.25) * prec * rec / (2.25 * prec + rec) if (2.25 * prec + rec) else 0.0
        if best is None or f > best[1]:
            best = (t, f, prec, rec)
    (row,) = vectors.best_f_beta_threshold(spark, sf001).collect()
    assert (row.threshold, row.f_beta, row.precision, row.recall) == pytest.approx(best)


def test_roc_brute_force(spark, sf001):
    y, p = _scores(sf001)
    pts = [(0.0, 0.0)]
    ap, prev_r = 0.0, 0.0
    for s in sorted(set(p), reverse=True):
        pred = p >= s
        tpr = (pred & (y == 1)).sum() / (y == 1).sum()
        fpr = (pred & (y != 1)).sum() / (y != 1).sum()
        prec = (pred & (y == 1)).sum() / pred.sum()
        ap += (tpr - prev_r) * prec
        prev_r = tpr
        pts.append((fpr, tpr))
    auc = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    rows = vectors.binary_roc(spark, sf001).collect()
    assert len(rows) == len(pts)
    assert rows[0].auc == pytest.approx(auc) and rows[0].average_precision == pytest.approx(ap)
    got = sorted((r.fpr, r.tpr) for r in rows)
    for g, w in zip(got, sorted(pts)):
        assert g == pytest.approx(w)


def test_uncertainty_and_perplexity(spark, sf001):
    rows = vectors.uncertainty_scores(spark, sf001).collect()
    assert rows and all(0 <= r.least_confidence <= 0.9 and r.entropy <= math.log(10) + 1e-12 and r.margin >= 0 for r in rows)
    emb = pd.read_parquet(f"{sf001}/embeddings.parquet")
    emb = emb[emb.embedding.map(lambda v: v is not None and len(v) >= 4)]
    L = np.stack(emb.embedding.map(lambda v: np.asarray(v[:4], dtype=np.float64)).to_numpy())
    t = emb.label.to_numpy() % 4
    sm = np.exp(L - L.max(1, keepdims=True))
    sm /= sm.sum(1, keepdims=True)
    (row,) = vectors.choice_perplexity(spark, sf001).collect()
    assert row.perplexity == pytest.approx(math.exp(np.mean(-np.log(sm[np.arange(len(t)), t]))))
    assert row.accuracy == pytest.approx(np.mean(L.argmax(1) == t))


def test_regression_metrics_formula(spark):
    df = spark.createDataFrame([(1.0, 2.0), (0.0, 1.0), (3.0, 3.0), (4.0, 2.0)], "y double, y_hat double")
    (r,) = ev.regression_metrics(df).collect()
    y, yh = np.array([1.0, 0, 3, 4]), np.array([2.0, 1, 3, 2])
    assert r.mse == pytest.approx(np.mean((y - yh) ** 2))
    assert r.r2 == pytest.approx(1 - ((y - yh) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert r.mape == pytest.approx(np.mean(np.abs((y - yh) / y)[y != 0]) * 100)
    assert r.cumulative_error == pytest.approx((y - yh).sum())


def test_patient_features_against_pandas(spark, sf001):
    got = {r.id: r for r in vectors.patient_features(spark, sf001).collect()}
    raw = pd.read_parquet(f"{sf001}/patients.parquet")
    for rec in raw.itertuples():
        r = got[rec.id]
        born = pd.to_datetime(rec.Birth_Date, errors="coerce", format="%Y-%m-%d")
        diag = pd.to_datetime(rec.Diagnosis_Date, errors="coerce", format="%Y-%m-%d")
        if pd.isna(born) or pd.isna(diag) or diag < born:
            assert r.age_at_diagnosis is None
        else:
            assert r.age_at_diagnosis == diag.year - born.year - ((diag.month, diag.day) < (born.month, born.day))
        items = [s.strip() for s in (rec.Symptoms or "").split(",") if s.strip()]
        assert r.n_symptoms == len(items)
        assert r.had_surgery == (rec.Surgery_Date is not None)


def test_one_hot_unseen_values_are_zero(spark, sf001):
    oh = vectors.category_one_hot(spark, sf001)
    per_id = oh.groupBy("id").agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    assert len({r.n for r in per_id}) == 1
    assert all(r.s <= 11 for r in per_id)
