"""Exact quantiles with linear interpolation, computed without gathering a group in one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer, which for a
global statistic means one task holds the whole column. Here equal values are counted before
any shuffle, so a value that fills most of a column is one row. The distinct values are then
range-partitioned across all tasks, and each knows the ranks that its rows take: the running
count within its partition plus the group's rows in earlier partitions. The distinct values are
checkpointed, so partitions cannot change between the jobs that read them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join(left: DataFrame, right: DataFrame, cols: Sequence[str], extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Inner equi-join, null-safe on ``cols``, plain on ``extra`` (left, right) pairs.

    Right-side key columns are dropped, so the result has each key once.
    """
    r = right
    renamed = list(cols) + [b for _, b in extra]
    for c in renamed:
        r = r.withColumnRenamed(c, f"_r_{c}")
    conds = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols] + [left[a] == r[f"_r_{b}"] for a, b in extra]
    cond = reduce(lambda a, b: a & b, conds)
    return left.join(r, cond, "inner").drop(*[f"_r_{c}" for c in renamed])


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values of ``value`` (as double, without null and NaN) and the ranks of their rows.

    Returns ``by``, ``_v``, the 0-based ranks ``_first`` to ``_last`` and the group's size ``_n``.
    """
    by = list(by)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counted = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_copies"))
    placed = counted.repartitionByRange(parts, *by, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = placed.groupBy(*by, "_pid").agg(F.sum("_copies").alias("_rows"))
    stats = stats.select(
        *by, "_pid", F.sum("_rows").over(group).alias("_n"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    upto = Window.partitionBy(*by, "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_upto") + F.col("_before")
    return _join(placed.withColumn("_upto", F.sum("_copies").over(upto)), stats, by, [("_pid", "_pid")]).select(
        *by, "_v", (end - F.col("_copies")).alias("_first"), (end - 1).alias("_last"), "_n"
    )


def quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles: one row per group and probability ``p`` with ``quantile``.

    The quantile at ``p`` interpolates linearly between the order statistics around
    position ``p x (n - 1)`` (the usual "linear" definition).
    """
    def place(p: Column) -> Column:
        return p * (F.col("_n") - 1)

    wanted = F.filter(
        F.array(*[F.lit(float(p)) for p in probs]),
        lambda p: (F.floor(place(p)) <= F.col("_last")) & (F.ceil(place(p)) >= F.col("_first")),
    )
    around = value_ranks(df, value, by).select(*by, "_v", "_n", F.explode(wanted).alias("p"))
    ends = around.groupBy(*by, "p").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.first("_n").alias("_n"))
    part = place(F.col("p")) - F.floor(place(F.col("p")))
    return ends.select(*by, "p", (F.col("_lo") + part * (F.col("_hi") - F.col("_lo"))).alias("quantile"))


def quantile_columns(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Quantiles as named columns, one row per group (e.g. ``{"q1": .25, "median": .5}``)."""
    by = list(by)
    q = quantiles(df, value, list(probs.values()), by)
    cols = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(name) for name, p in probs.items()]
    if by:
        return q.groupBy(*by).agg(*cols)
    return q.agg(*cols)
