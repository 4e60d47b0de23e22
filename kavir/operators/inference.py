"""Statistical inference on aggregates: t tests, confidence intervals, poll summaries and trends.

Moments are ordinary Spark aggregates; tail probabilities and critical values are applied
to the aggregated rows (one per test or group) by Arrow-batched UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavir.functions.distributions import normal_two_sided_p_udf, t_critical_udf, t_two_sided_p_udf
from kavir.operators.ordering import positions, trailing


def two_sample_t_test(df: DataFrame, value: str, group: str, a: str, b: str) -> DataFrame:
    """Pooled two-sample t test of ``value`` between groups ``a`` and ``b``; 5% and 10% decisions."""
    x = F.col(value).cast("double")
    in_a = (F.col(group) == a) & x.isNotNull()
    in_b = (F.col(group) == b) & x.isNotNull()
    m = df.agg(
        F.count_if(in_a).alias("n1"),
        F.count_if(in_b).alias("n2"),
        F.avg(F.when(in_a, x)).alias("mean1"),
        F.avg(F.when(in_b, x)).alias("mean2"),
        F.var_samp(F.when(in_a, x)).alias("v1"),
        F.var_samp(F.when(in_b, x)).alias("v2"),
    )
    dof = F.col("n1") + F.col("n2") - 2
    pooled = ((F.col("n1") - 1) * F.col("v1") + (F.col("n2") - 1) * F.col("v2")) / dof
    t = (F.col("mean1") - F.col("mean2")) / F.sqrt(pooled * (1 / F.col("n1") + 1 / F.col("n2")))
    out = m.select("n1", "n2", "mean1", "mean2", t.alias("t_stat"), dof.cast("long").alias("df"))
    out = out.withColumn("p_value", t_two_sided_p_udf("t_stat", "df"))
    return out.withColumn("reject_05", F.col("p_value") < 0.05).withColumn("reject_10", F.col("p_value") < 0.1)


def mean_confidence_interval(df: DataFrame, value: str, group: str, level: float = 0.95) -> DataFrame:
    """Student-t interval for the mean per group (null group included; groups with n >= 2)."""
    x = F.col(value).cast("double")
    g = df.filter(x.isNotNull()).groupBy(F.col(group).alias("group")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd")
    )
    g = g.filter(F.col("n") >= 2).withColumn("_t", t_critical_udf(F.lit(level), (F.col("n") - 1).cast("double")))
    half = F.col("_t") * F.col("sd") / F.sqrt("n")
    return g.select("group", "n", "mean", "sd", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))


def proportion_interval(df: DataFrame, flag: str, group: str, z: float = 1.96) -> DataFrame:
    """Wald interval of the share of 1s in ``flag`` per group (not clipped)."""
    f = F.col(flag)
    g = df.filter(f.isNotNull()).groupBy(F.col(group).alias("group")).agg(
        F.count(F.lit(1)).alias("n"), F.avg((f == 1).cast("double")).alias("p")
    )
    half = F.lit(z) * F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("n"))
    return g.select("group", "n", "p", (F.col("p") - half).alias("lower"), (F.col("p") + half).alias("upper"))


def usable_polls(polls: DataFrame) -> DataFrame:
    """Polls without a party affiliation and with both shares and a sample size."""
    return polls.filter(
        F.col("affiliation").isNull()
        & F.col("number_of_observations").isNotNull()
        & F.col("share_a").isNotNull()
        & F.col("share_b").isNotNull()
    )


def poll_confidence_interval(polls: DataFrame, z: float = 1.96) -> DataFrame:
    """Mean share per candidate with ``mean -/+ z x sd / sqrt(total respondents)``.

    The deviation between polls is divided by the root of all respondents together, the
    definition this report has always used; :func:`mean_confidence_interval` gives the
    textbook interval.
    """
    u = usable_polls(polls)
    rows = []
    for cand, col in (("a", "share_a"), ("b", "share_b")):
        s = F.col(col) / 100.0
        rows.append(
            u.agg(
                F.lit(cand).alias("candidate"),
                F.count(F.lit(1)).alias("polls"),
                F.sum("number_of_observations").alias("respondents"),
                F.avg(s).alias("mean_share"),
                F.stddev_samp(s).alias("sd"),
            )
        )
    out = rows[0].unionByName(rows[1])
    half = F.lit(z) * F.col("sd") / F.sqrt("respondents")
    return out.withColumn("lower", F.col("mean_share") - half).withColumn("upper", F.col("mean_share") + half)


def poll_spread_test(polls: DataFrame, z: float = 1.96) -> DataFrame:
    """Spread ``d = 2p - 1`` of candidate A, its interval and a two-sided Z test against 0."""
    u = usable_polls(polls)
    a = u.agg(F.avg(F.col("share_a") / 100.0).alias("p"), F.sum("number_of_observations").alias("respondents"))
    se = F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("respondents"))
    out = a.withColumn("spread", 2 * F.col("p") - 1).withColumn("se", se)
    out = out.withColumn("lower", F.col("spread") - F.lit(z) * 2 * F.col("se")).withColumn(
        "upper", F.col("spread") + F.lit(z) * 2 * F.col("se")
    )
    out = out.withColumn("z_stat", F.col("spread") / (2 * F.col("se")))
    return out.withColumn("p_value", normal_two_sided_p_udf("z_stat")).select(
        "p", "respondents", "spread", "se", "lower", "upper", "z_stat", "p_value"
    )


def poll_trend(polls: DataFrame, n: int = 30) -> DataFrame:
    """Trailing mean of both shares over this poll and up to ``n - 1`` earlier usable polls."""
    ordered = positions(usable_polls(polls).select("poll_id", "start_date", "share_a", "share_b"), ["start_date", "poll_id"])
    return trailing(
        ordered,
        "pos",
        n - 1,
        0,
        lambda w, _: {"rolling_a": F.avg("share_a").over(w), "rolling_b": F.avg("share_b").over(w)},
    ).select("poll_id", "start_date", "rolling_a", "rolling_b")


def monthly_poll_means(polls: DataFrame) -> DataFrame:
    """Polls and mean shares per month of poll start, rounded half-to-even to 2 places."""
    return polls.groupBy(F.date_format("start_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.bround(F.avg("share_a"), 2).alias("mean_a"),
        F.bround(F.avg("share_b"), 2).alias("mean_b"),
    )


def poll_linear_trend(polls: DataFrame) -> DataFrame:
    """Least-squares line of candidate A's share over poll order; dates of its max and min."""
    ordered = positions(polls.filter(F.col("share_a").isNotNull()).select("poll_id", "start_date", "share_a"), ["start_date", "poll_id"])
    y, x = F.col("share_a"), F.col("pos").cast("double")
    return ordered.agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.min_by("start_date", F.struct(-y, F.col("pos"))).alias("max_date"),
        F.min_by("start_date", F.struct(y, F.col("pos"))).alias("min_date"),
    )
