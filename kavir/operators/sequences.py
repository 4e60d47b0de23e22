"""Ordered-neighbour operators that stay parallel when one key holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Attach the previous row of the same ``key`` in ``order`` (its ``carry`` columns).

    A plain ``lag`` over ``partitionBy(key)`` sends every row of a key to one task, which
    fails when one customer holds a third of the data. Here rows are partitioned by
    ``(key, bucket)`` (a coarse time bucket that must be monotone in ``order``): the
    previous row inside a bucket comes from ``lag``; the first row of a bucket takes the
    last row of the key's previous non-empty bucket, found on a small per-bucket table.
    The result equals the unsplit ``lag``.
    """
    fields = list(order) + [c for c in carry if c not in order]
    row = F.struct(*[F.col(c) for c in fields])
    staged = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    staged = staged.withColumn("_prev_in", F.lag(row).over(inner))
    last = staged.groupBy(key, "_bucket").agg(F.max_by(row, F.struct(*[F.col(c) for c in order])).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    carried = last.select(key, "_bucket", F.lag("_last").over(across).alias("_prev_bucket"))
    joined = staged.join(carried, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    out = joined.withColumn("_prev", prev)
    for c in fields:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_prev.{c}"))
    return out.drop("_bucket", "_prev_in", "_prev_bucket", "_prev")
