"""Profiling and inference jobs against DuckDB, and distributions against published values."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kavir.functions import distributions as dist
from kavir.operators.ordering import backfill
from kavir.operators.quantiles import quantile_columns, quantiles, value_ranks
from kavir.plans import stats
from tests.conftest import assert_same, duck

CASES = [
    (stats.column_profile, stats.COLUMN_PROFILE_SQL),
    (stats.value_counts, stats.VALUE_COUNTS_SQL),
    (stats.correlation_matrix, stats.CORRELATION_MATRIX_SQL),
    (stats.histogram, stats.HISTOGRAM_SQL),
    (stats.box_stats, stats.BOX_STATS_SQL),
    (stats.skew_report, stats.SKEW_REPORT_SQL),
    (stats.median_impute, stats.MEDIAN_IMPUTE_SQL),
    (stats.fill_poll_gaps, stats.FILL_POLL_GAPS_SQL),
    (stats.patient_interactions, stats.PATIENT_INTERACTIONS_SQL),
    (stats.survival_trends, stats.SURVIVAL_TRENDS_SQL),
    (stats.density_estimate, stats.DENSITY_ESTIMATE_SQL),
    (stats.trim_upper_quantile, stats.TRIM_UPPER_QUANTILE_SQL),
    (stats.proportion_interval, stats.PROPORTION_INTERVAL_SQL),
    (stats.poll_confidence_interval, stats.POLL_CONFIDENCE_INTERVAL_SQL),
    (stats.poll_trend, stats.POLL_TREND_SQL),
    (stats.monthly_poll_means, stats.MONTHLY_POLL_MEANS_SQL),
    (stats.poll_linear_trend, stats.POLL_LINEAR_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES[:10], ids=[c[0].__name__ for c in CASES[:10]])
def test_odd_tables(spark, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duck(odd), sql)


def test_t_distribution_against_tables():
    # Two-sided 95% critical values of Student's t (standard tables).
    assert dist.t_critical(0.95, 1) == pytest.approx(12.706, abs=1e-3)
    assert dist.t_critical(0.95, 10) == pytest.approx(2.228, abs=1e-3)
    assert dist.t_critical(0.95, 30) == pytest.approx(2.042, abs=1e-3)
    assert dist.t_two_sided_p(2.228138851986, 10) == pytest.approx(0.05, abs=1e-9)
    assert dist.normal_two_sided_p(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert dist.normal_quantile(0.975) == pytest.approx(1.959963984540054, abs=1e-9)


def test_t_test_and_intervals(spark, sf001):
    import pandas as pd

    (row,) = stats.two_sample_t_test(spark, sf001).collect()
    pdf = pd.read_parquet(f"{sf001}/patients.parquet")
    a = pdf[pdf.Immunotherapy == "Yes"].Tumor_Size.dropna()
    b = pdf[pdf.Immunotherapy == "No"].Tumor_Size.dropna()
    pooled = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / math.sqrt(pooled * (1 / len(a) + 1 / len(b)))
    assert row.t_stat == pytest.approx(t) and row.df == len(a) + len(b) - 2
    assert row.p_value == pytest.approx(dist.t_two_sided_p(t, len(a) + len(b) - 2))
    assert row.reject_05 == (row.p_value < 0.05)
    for r in stats.mean_confidence_interval(spark, sf001).collect():
        assert r.lower < r.mean < r.upper
    (s,) = stats.poll_spread_test(spark, sf001).collect()
    assert s.spread == pytest.approx(2 * s.p - 1) and 0 <= s.p_value <= 1


def test_qq_points_and_prune(spark, sf001):
    import numpy as np
    import pandas as pd

    qq = {r.i: r for r in stats.qq_points(spark, sf001).collect()}
    w = pd.read_parquet(f"{sf001}/patients.parquet").Weight.dropna().to_numpy()
    assert len(qq) == 99
    assert qq[50].sample == pytest.approx(np.quantile(w, 0.5)) and qq[50].theoretical == pytest.approx(0.0, abs=1e-12)
    pruned = {r.column: r for r in stats.prune_columns(spark, sf001).collect()}
    assert "id" not in pruned and pruned["Birth_Date"].reason == "high_cardinality"
    assert pruned["Stage_at_Diagnosis"].kept


def test_backfill_over_long_gaps(spark):
    rng = np.random.default_rng(1)
    values = pd.DataFrame({"i": range(200), "a": rng.random(200), "b": rng.random(200)})
    values.loc[20:130, "a"] = None
    values.loc[rng.random(200) < 0.5, "b"] = None
    values.loc[190:, "b"] = None
    df = spark.createDataFrame(values.astype(object).where(values.notna(), None), "i long, a double, b double")
    once = backfill(df, ["i"], ["a", "b"], block=7)
    got = once.toPandas().sort_values("i", ignore_index=True)
    pd.testing.assert_frame_equal(got, values.bfill())
    assert once.exceptAll(backfill(once, ["i"], ["a", "b"], block=50)).isEmpty()


def test_backfill_extends_its_frames(spark):
    """Frames that end with the last row are summed up anew for every row, so none may."""
    filled = backfill(spark.range(9).withColumn("a", F.col("id")), ["id"], ["a"])
    with redirect_stdout(StringIO()) as plan:
        filled.explain()
    assert "unboundedpreceding" in plan.getvalue() and "unboundedfollowing" not in plan.getvalue()


def test_quantiles_of_repeated_values(spark):
    """A value that fills most of a group is one row before any shuffle."""
    rng = np.random.default_rng(3)
    groups = {"flat": [2.0] * 5000, "ties": [*rng.integers(0, 4, 999).astype(float)], "one": [7.5], None: [*rng.normal(size=50)]}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("flat", None), ("none", None), ("one", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    assert value_ranks(df, "v", ["g"]).filter("g = 'flat'").count() == 1
    probs = [0.0, 0.1, 0.5, 0.99, 1.0]
    got = {(r.g, r.p): r["quantile"] for r in quantiles(df, "v", probs, ["g"]).collect()}
    assert got == {(g, p): pytest.approx(np.quantile(vs, p)) for g, vs in groups.items() for p in probs}
    whole = np.concatenate([*groups.values()])
    assert quantile_columns(df, "v", {"m": 0.9}).first().m == pytest.approx(np.quantile(whole, 0.9))
    assert quantile_columns(df.limit(0), "v", {"m": 0.9}).first().m is None
