"""Global row order and trailing row windows without a single-partition window.

``Window.orderBy`` with no partition key moves every row to one task. ``positions``
numbers rows in a global order with a range-partitioned sort plus per-partition offsets,
and ``trailing`` evaluates a rows-based frame over that order in fixed-size blocks: each
block also receives the last rows of the block before it, so frames that cross a block
boundary see exactly the rows they would in one partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1
BLOCK_ROWS = 100_000


def positions(df: DataFrame, order: Sequence[str | Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (ties in input order).

    The numbered frame is checkpointed, so positions are stable across later jobs.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    ).checkpoint()
    stats = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    return (
        tagged.join(F.broadcast(stats), "_pid")
        .withColumn(name, F.col("_idx") - F.col("_first") + F.col("_offset"))
        .drop("_pid", "_idx", "_first", "_offset")
    )


def trailing(
    df: DataFrame,
    pos: str,
    preceding: int,
    following: int,
    columns: Callable[[Window, Window], dict[str, Column]],
    block: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns over the frame ``rowsBetween(-preceding, following)`` in ``pos`` order.

    ``columns`` receives the framed window spec and the unframed ordered spec (for
    ``lag``/``lead``) and returns the new columns. Rows are split into
    blocks of ``block`` positions; the ``preceding`` rows before each block and the
    ``following`` rows after it are copied into it, so results equal the unsplit window.
    """
    if preceding >= block or following >= block:
        raise ValueError("frame wider than a block")
    b = F.floor(F.col(pos) / block)
    within = F.col(pos) - b * block
    own = df.withColumn("_block", b).withColumn("_own", F.lit(True))
    spill_fwd = df.filter(F.col(pos) - F.floor(F.col(pos) / block) * block >= block - preceding).withColumn(
        "_block", b + 1
    ).withColumn("_own", F.lit(False)) if preceding > 0 else None
    spill_back = df.filter(within < following).withColumn("_block", b - 1).withColumn(
        "_own", F.lit(False)
    ) if following > 0 else None
    stacked = own
    for extra in (spill_fwd, spill_back):
        if extra is not None:
            stacked = stacked.unionByName(extra)
    ordered = Window.partitionBy("_block").orderBy(pos)
    framed = ordered.rowsBetween(-preceding, following)
    for name, col in columns(framed, ordered).items():
        stacked = stacked.withColumn(name, col)
    return stacked.filter("_own").drop("_block", "_own")


def group_positions(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the 0-based position of each row inside its ``by`` group in ``order``.

    Like :func:`positions` but per group, still range-partitioned across all tasks, so a
    group holding a third of the rows is ranked by many tasks, not one.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *by, *order).sortWithinPartitions(*by, *order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    ).checkpoint()
    stats = tagged.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    return (
        tagged.join(stats, [*by, "_pid"])
        .withColumn(name, F.col("_idx") - F.col("_first") + F.col("_offset"))
        .drop("_pid", "_idx", "_first", "_offset")
    )


def backfill(df: DataFrame, order: Sequence[str | Column], cols: Sequence[str], block: int = BLOCK_ROWS) -> DataFrame:
    """Fill nulls of ``cols`` with the next later value in ``order``; nulls after the last value stay.

    Rows are filled inside blocks; what is still null takes the first value of the next block
    that has one, from a table of one row per block. Windows run from the last row back, so that
    each row extends the frame of the one before it.
    """
    placed = positions(df, order, "_pos").withColumn("_block", F.floor(F.col("_pos") / block))
    onward = Window.partitionBy("_block").orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    firsts = placed.groupBy("_block").agg(*(F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_pos"))).alias(f"_{c}") for c in cols))
    later = Window.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = firsts.select("_block", *(F.last(f"_{c}", ignorenulls=True).over(later).alias(f"_{c}") for c in cols))
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(onward), F.col(f"_{c}")) for c in cols}
    return placed.join(F.broadcast(carried), "_block").withColumns(filled).select(*df.columns)
