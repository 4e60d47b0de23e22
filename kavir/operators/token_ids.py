"""Texts as padded lists of token ids, the input of a sequence model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavir.operators.ordering import positions

PADDING, UNKNOWN, FIRST = 0, 1, 2


def tokens(text: Column) -> Column:
    """Lower-cased pieces between white space."""
    return F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")


def vocabulary(texts: DataFrame) -> DataFrame:
    """``(token, id)`` of every token of ``text``, numbered from ``FIRST`` by falling count, then token.

    The order is spread over all tasks, so that a vocabulary of any size can be numbered.
    """
    counts = texts.select(F.explode(tokens(F.col("text"))).alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    ranked = positions(counts, [F.col("n").desc(), F.col("token").asc()], "rank")
    return ranked.select("token", (F.col("rank") + FIRST).cast("int").alias("id"))


def encode_and_pad(texts: DataFrame, key: Sequence[str], known: DataFrame | None = None, max_len: int = 512) -> DataFrame:
    """``input_ids`` and ``attention_mask`` of each ``text``, all of one length.

    The first ``max_len`` tokens count; those outside the vocabulary become ``UNKNOWN``. Lists are
    padded to the longest one. ``known`` is a table of ``token`` and ``id``.
    """
    known = vocabulary(texts) if known is None else known.select("token", "id")
    placed = texts.select(*key, F.posexplode_outer(F.slice(tokens(F.col("text")), 1, max_len)).alias("place", "token"))
    entry = F.when(F.col("place").isNotNull(), F.struct("place", F.coalesce("id", F.lit(UNKNOWN)).cast("int").alias("id")))
    lists = placed.join(known, "token", "left").groupBy(*key).agg(F.array_sort(F.collect_list(entry))["id"].alias("ids")).checkpoint()
    width = lists.agg(F.max(F.size("ids"))).first()[0] or 0
    padding = F.lit(width) - F.size("ids")
    return lists.select(
        *key,
        F.concat("ids", F.array_repeat(F.lit(PADDING), padding)).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(1), F.size("ids")), F.array_repeat(F.lit(0), padding)).alias("attention_mask"),
    )
