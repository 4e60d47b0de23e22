"""Data profiling: per-column summaries, value counts, correlations, histograms, box plots.

Wide-to-long reshaping (one row per column and value) turns per-column statistics into
ordinary grouped aggregates, so any number of columns costs one pass and one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavir.operators.quantiles import _join, quantile_columns, quantiles


def number_before(text: Column, unit: str) -> Column:
    """The number written before ``unit`` (e.g. ``170cm`` -> 170.0); unreadable gives null."""
    return F.regexp_extract(text, rf"^\s*([0-9]+(?:\.[0-9]+)?)\s*{unit}\s*$", 1).try_cast("double")


def long_values(df: DataFrame, cols: dict[str, Column], value_type: str = "double") -> DataFrame:
    """One row per input row and column: ``column``, ``value``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("column"), c.cast(value_type).alias("value")) for name, c in cols.items()])
    return df.select(F.inline(pairs))


def column_profile(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Rows, nulls, count, mean, sample deviation, min, exact quartiles and max per column."""
    long = long_values(df, cols)
    basic = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = quantile_columns(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["column"])
    return basic.join(qs, "column", "left").select(
        "column", "rows", "nulls", "count", "mean", "sd", "min", "q1", "median", "q3", "max"
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values (null included) of each column with counts and share of all rows."""
    long = long_values(df, {c: F.col(c) for c in cols}, "string")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("column"))
    return counts.withColumn("share", F.col("count") / total)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are non-null.

    One aggregate holds, for each unordered pair, the pair count, the correlation and the
    deviations over pair-complete rows; the result is mirrored to ordered pairs.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n{k}"),
            F.corr(xa, xb).alias(f"r{k}"),
            F.stddev_samp(xa).alias(f"sa{k}"),
            F.stddev_samp(xb).alias(f"sb{k}"),
        ]
    one = df.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        r = F.when((F.col(f"n{k}") >= 2) & (F.col(f"sa{k}") > 0) & (F.col(f"sb{k}") > 0), F.col(f"r{k}"))
        if a == b:
            r = F.when((F.col(f"n{k}") >= 2) & (F.col(f"sa{k}") > 0), F.lit(1.0))
        rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"n{k}").alias("pairs"), r.alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), F.col(f"n{k}").alias("pairs"), r.alias("r")))
    return one.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, col: str, bins: int = 30, group: str | None = None) -> DataFrame:
    """Equal-width bin counts per group; the last bin is closed on the right.

    The bounds are one global aggregate (two numbers) read on the driver; binning is a
    column expression, so counting is a single partial-plus-final aggregate.
    """
    bounds = df.agg(F.min(F.col(col).cast("double")).alias("lo"), F.max(F.col(col).cast("double")).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame([], "group int, bin int, bin_start double, bin_end double, count bigint")
    width = (hi - lo) / bins
    x = F.col(col).cast("double")
    raw = F.floor((x - F.lit(lo)) / F.lit(width)) + 1 if width > 0 else F.lit(1)
    b = F.least(raw, F.lit(bins)).cast("int")
    g = F.col(group) if group else F.lit(None)
    counted = df.filter(x.isNotNull()).groupBy(g.cast("int").alias("group"), b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        "group",
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
        "count",
    )


def box_stats(df: DataFrame, col: str, group: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per group (null is a group)."""
    vals = df.select(F.col(group).alias("group"), F.col(col).cast("double").alias("value")).filter(
        F.col("value").isNotNull()
    )
    q = quantile_columns(vals, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["group"])
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * F.col("_iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("_iqr"))
    joined = _join(vals, q, ["group"])
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    return joined.groupBy("group").agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    )


def skew_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean, exact median and population skewness per column, labelled by size."""
    long = long_values(df, {c: F.col(c) for c in cols})
    moments = long.groupBy("column").agg(F.avg("value").alias("mean"), F.skewness("value").alias("skewness"))
    med = quantile_columns(long, "value", {"median": 0.5}, ["column"])
    s = F.abs(F.col("skewness"))
    return moments.join(med, "column", "left").select(
        "column",
        "mean",
        "median",
        "skewness",
        F.when(s > 1, "high").when(s > 0.5, "moderate").otherwise("low").alias("level"),
    )


def prune_columns(df: DataFrame, exclude: Sequence[str] = ("id",), max_levels: int = 20) -> DataFrame:
    """Distinct non-null levels per column; constant and high-cardinality text columns are dropped.

    Values are reshaped to ``(column, value)`` and deduplicated with a partial aggregate,
    instead of one exact distinct count per column (which would replicate every row).
    """
    fields = [f for f in df.schema.fields if f.name not in exclude]
    text = [f.name for f in fields if f.dataType.typeName() == "string"]
    long = long_values(df, {f.name: F.col(f.name) for f in fields}, "string").filter(F.col("value").isNotNull())
    levels = long.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("levels"))
    names = df.sparkSession.createDataFrame([(f.name, f.name in text) for f in fields], "column string, is_text boolean")
    out = names.join(levels, "column", "left").withColumn("levels", F.coalesce("levels", F.lit(0)).cast("long"))
    constant = F.col("levels") <= 1
    wide = F.col("is_text") & (F.col("levels") >= max_levels)
    return out.select(
        "column",
        "levels",
        (~constant & ~wide).alias("kept"),
        F.when(constant, "constant").when(wide, "high_cardinality").alias("reason"),
    )


def medians(df: DataFrame, cols: dict[str, Column]) -> dict[str, float | None]:
    """Exact medians of a few columns, read on the driver (one number per column)."""
    long = long_values(df, cols)
    got = {r["column"]: r["median"] for r in quantile_columns(long, "value", {"median": 0.5}, ["column"]).collect()}
    return {c: got.get(c) for c in cols}


def median_impute(df: DataFrame, key: str, cols: dict[str, Column]) -> DataFrame:
    """``key`` and each column with nulls replaced by that column's exact median."""
    meds = medians(df, cols)
    return df.select(
        key,
        *[F.coalesce(c.cast("double"), F.lit(meds[name]).cast("double")).alias(name) for name, c in cols.items()],
    )


def density_estimate(df: DataFrame, col: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott's bandwidth.

    Each value contributes to every grid point through an exploded array (no join); the
    per-point sums are combined map-side, so only ``points`` rows per task are shuffled.
    """
    x = F.col(col).cast("double")
    s = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, sd, lo, hi = s["n"], s["sd"], s["lo"], s["hi"]
    if not n or sd is None or sd == 0:
        return df.sparkSession.createDataFrame([], "index int, x double, density double")
    h = sd * n ** (-1 / 5)
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    norm = 1.0 / (h * math.sqrt(2 * math.pi))
    contrib = df.filter(x.isNotNull()).select(
        F.inline(
            F.transform(
                grid,
                lambda i: F.struct(
                    i.alias("index"),
                    (F.lit(norm) * F.exp(-F.pow((F.lit(lo) + i * F.lit(step) - x) / F.lit(h), 2) / 2)).alias("k"),
                ),
            )
        )
    )
    return contrib.groupBy("index").agg((F.sum("k") / F.lit(n)).alias("density")).select(
        F.col("index").cast("int"), (F.lit(lo) + F.col("index") * F.lit(step)).alias("x"), "density"
    )


def qq_points(df: DataFrame, col: str, n: int = 99) -> DataFrame:
    """Sample quantiles at ``i/(n+1)`` against standard normal quantiles."""
    from kavir.functions.distributions import normal_quantile

    probs = [i / (n + 1) for i in range(1, n + 1)]
    theory = df.sparkSession.createDataFrame(
        [(i, p, normal_quantile(p)) for i, p in enumerate(probs, start=1)], "i int, p double, theoretical double"
    )
    sample = quantiles(df, col, probs)
    return F.broadcast(theory).join(sample.withColumnRenamed("quantile", "sample"), "p").select("i", "p", "theoretical", "sample")


def trim_upper_quantile(df: DataFrame, col: str, q: float = 0.99) -> DataFrame:
    """Rows whose value is strictly below its exact ``q`` quantile (nulls dropped)."""
    cut = quantile_columns(df, col, {"cut": q}).first()["cut"]
    if cut is None:
        return df.limit(0)
    return df.filter(F.col(col) < F.lit(cut))
