"""Patient models: quality law, class balance, OLS against NumPy, and choice expansion."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kavir.operators import patients as patient_ops
from kavir.plans import choices, survival
from kavir.session import work_dir
from tests.conftest import assert_same, duck


def test_survival_quality_law(spark, sf001):
    out = survival.survival_classification(spark, sf001)
    unlabelled = spark.read.parquet(f"{sf001}/patients.parquet").filter("label IS NULL").count()
    assert out.count() == unlabelled and out.select("id").distinct().count() == unlabelled
    rep = {r["class"]: r for r in spark.read.parquet(work_dir(spark, "survival/holdout_report")).collect()}
    assert rep["1"].auc > 0.5
    support1, total = rep["1"].support, rep["weighted"].support
    all_ones_f1 = 2 * (support1 / total) / (support1 / total + 1)
    assert rep["1"].f1 > all_ones_f1


def test_smote_balances_and_interpolates(spark, sf001):
    bal = survival.smote_oversampling(spark, sf001)
    counts = {r["label"]: r["count"] for r in bal.groupBy("label").count().collect()}
    assert len(set(counts.values())) == 1
    synth = bal.filter("synthetic").toPandas()
    real = bal.filter(~F.col("synthetic")).toPandas()
    minority = synth.label.iloc[0]
    pts = np.stack(real[real.label == minority].x.to_numpy())
    lo, hi = pts.min(0), pts.max(0)
    for x in synth.x:
        assert np.all(np.asarray(x) >= lo - 1e-9) and np.all(np.asarray(x) <= hi + 1e-9)
    assert bal.select("id").distinct().count() == bal.count()


def test_smote_searches_neighbours_of_picked_rows_only(spark, monkeypatch):
    """12 rows of one class and 9 of the other need 3 synthetic rows, so 3 searches."""
    rows = [(i, int(i < 12), [float(i), float(i % 4)]) for i in range(21)]
    asked = []

    def search(queries, corpus, *args, **kwargs):
        asked.append((queries.count(), corpus.count()))
        return knn(queries, corpus, *args, **kwargs)

    knn = survival.knn
    monkeypatch.setattr(survival, "knn", search)
    made = survival.smote(spark.createDataFrame(rows, "id long, label int, x array<double>"))
    assert made.filter("synthetic AND label = 0").count() == 3 and asked == [(3, 9)]


def test_significant_features_match_numpy(spark, sf001):
    table, names = survival.feature_table(spark, sf001)
    pdf = table.toPandas()
    import pandas as pd

    y = pd.read_parquet(f"{sf001}/patients.parquet").set_index("id").Tumor_Size
    pdf = pdf[pdf.id.map(y).notna()]
    X = np.stack(pdf.x.to_numpy())
    seen, keep = set(), []
    for i, n in enumerate(names):
        if n == "Tumor_Size":
            continue
        if "=" in n and n.split("=")[0] not in seen:
            seen.add(n.split("=")[0])
            continue
        keep.append(i)
    A = np.column_stack([X[:, keep], np.ones(len(X))])
    coef, *_ = np.linalg.lstsq(A, pdf.id.map(y).to_numpy(), rcond=None)
    got = {r.feature: r for r in survival.significant_features(spark, sf001).collect()}
    for j, i in enumerate(keep):
        assert got[names[i]].coefficient == pytest.approx(coef[j], rel=1e-4, abs=1e-6)
    assert all(r.kept == (r.p_value < 0.5) for r in got.values())


def test_expand_choices_sql(spark, sf001):
    assert_same(choices.expand_choices(spark, sf001), duck(sf001), choices.EXPAND_CHOICES_SQL)


def test_answer_choices_shape(spark, sf001):
    import pandas as pd

    conv = pd.read_parquet(f"{sf001}/conversations.parquet")
    questions = (conv.groupby("conv_id").size() >= 5).sum()
    got = choices.answer_choices(spark, sf001).collect()
    assert len(got) == questions == len({r.conv_id for r in got})
    for r in got:
        assert 0 <= r.predicted_choice <= 3
        assert all(f"{k}) " in r.instruction_prompt for k in "ABCD") and r.few_shot_prompt.count("Example: ") == 1


def test_important_features(spark, sf001, tmp_path):
    """Survival planted on stage and tumour size; patients without a label change nothing."""
    patients = spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/patients.parquet")
    risk = F.coalesce(patient_ops.stage_number(F.col("Stage_at_Diagnosis")) * 10 + F.col("Tumor_Size"), F.lit(0))
    planted = patients.withColumn("label", F.when(F.col("label").isNotNull(), (risk < 30).cast("int")))
    results = []
    for name, table in (("all", planted), ("known", planted.filter("label is not null"))):
        table.write.parquet(f"{tmp_path}/{name}/patients.parquet")
        results.append({r.feature: r for r in survival.important_features(spark, f"{tmp_path}/{name}").collect()})
    rows = results[0].values()
    assert sum(r.importance for r in rows) == pytest.approx(1) and 2 * sum(r.selected for r in rows) >= len(rows)
    assert results[0]["stage_num"].selected and results[0]["Tumor_Size"].selected
    assert {k: r.selected for k, r in results[0].items()} == {k: r.selected for k, r in results[1].items()}
