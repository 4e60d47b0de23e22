"""Bloom filters over 64-bit slots, built and probed with SQL aggregates and joins.

A filter is a table ``(word, bits)`` of the 64-bit words that have any bit set. Its size is
bounded by ``MAX_SLOTS`` bits, so it is safe to broadcast. A fuller filter lets more false
positives through; callers treat a positive as "maybe" and settle it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Upper bound on the filter: 4 million words, about 128 MB once broadcast.
MAX_SLOTS = 1 << 28


def _slots(key: Column, n_slots: int) -> list[Column]:
    """The two slots of a key."""
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(n_slots)) for seed in (1, 2)]


def slots_for(n_keys: int) -> int:
    """A power of two of at least 16 slots a key, within the bound."""
    return min(MAX_SLOTS, 1 << max(16, (16 * max(n_keys, 1) - 1).bit_length()))


def build_filter(keys: DataFrame, key: str, n_slots: int, at_least: int = 1) -> DataFrame:
    """The filter of keys that occur ``at_least`` so many times.

    Slots are counted with a map-side combine, so one key holding most rows costs one
    partial count per task. A slot's bit is set when enough keys hit it: a key seen twice
    always has both its bits set.
    """
    hits = keys.select(F.explode(F.array(*_slots(F.col(key), n_slots))).alias("slot"))
    full = hits.groupBy("slot").count().filter(F.col("count") >= at_least) if at_least > 1 else hits
    return full.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")
    )


def maybe_in(df: DataFrame, key: Column, keys: DataFrame, n_slots: int, name: str) -> DataFrame:
    """Add boolean ``name``: false when ``key`` is surely not in the filter ``keys``."""
    found = F.lit(True)
    for i, slot in enumerate(_slots(key, n_slots)):
        word, bits = f"{name}_word{i}", f"{name}_bits{i}"
        side = keys.select(F.col("word").alias(word), F.col("bits").alias(bits))
        df = df.join(F.broadcast(side), F.shiftright(slot, 6) == F.col(word), "left")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
        found = found & (F.coalesce(F.col(bits), F.lit(0)).bitwiseAND(bit) != 0)
    return df.withColumn(name, found).drop(*(f"{name}_{part}{i}" for part in ("word", "bits") for i in (0, 1)))
