"""Exact deduplication of documents by two-pass Bloom filtering.

The first pass hashes every text and counts hash slots. The second sends each document
through the resulting filter: texts that surely occur once pass straight through, and
only possibly repeated ones are shuffled and grouped by their SHA-256.

Texts are equal when identical after deleting spaces, tabs and line breaks. Null counts as
empty, and all empty texts are equal. Of equal texts the longest original stays, then the
smallest ``doc_id``, a null id first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.llm.key_filter import build_filter, maybe_in, slots_for
from kavir.llm.staging import read_corpus, staged

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text without white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _repeat_filter(digests: DataFrame) -> tuple[DataFrame, int]:
    n_slots = slots_for(digests.count())
    return staged(build_filter(digests, "text_sha256", n_slots, at_least=2), "repeated_slots"), n_slots


def copy_groups(docs: DataFrame) -> DataFrame:
    """Which document stands for each text.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``. Rows
    that repeat the kept row's id and length are the same document delivered again and are
    all marked kept; :func:`drop_copies` leaves one of them. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = staged(
        docs.select("doc_id", F.char_length(text).alias("chars"), text_digest(F.col("text")).alias("text_sha256")),
        "text_digests",
    )
    repeated, n_slots = _repeat_filter(digests)
    flagged = maybe_in(digests, F.col("text_sha256"), repeated, n_slots, "maybe")
    once = flagged.filter(~F.col("maybe")).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    suspects = flagged.filter("maybe")
    groups = suspects.groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("less"), F.col("doc_id").alias("keep_id"))).alias("best"),
    )
    groups = staged(groups, "text_groups")  # read back, both sides of the join shuffle and a hot text can be split
    same = F.col("doc_id").eqNullSafe(F.col("best.keep_id")) & (F.col("chars") == -F.col("best.less"))
    grouped = suspects.join(groups, "text_sha256").select(
        "doc_id", F.col("best.keep_id").alias("keep_id"), "group_size", same.alias("kept"), "text_sha256"
    )
    return once.unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    Possibly repeated rows meet in an aggregate that keeps the best row of each text on the
    map side already, so a text held by a third of all rows sends one row per task.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    digest = text_digest(F.col("doc.text"))
    repeated, n_slots = _repeat_filter(staged(rows.select(digest.alias("text_sha256")), "text_digests"))
    flagged = maybe_in(rows.withColumn("text_sha256", digest), F.col("text_sha256"), repeated, n_slots, "maybe")
    order = F.struct(-F.char_length(F.coalesce(F.col("doc.text"), F.lit(""))), F.col("doc.doc_id"))
    best = flagged.filter("maybe").groupBy("text_sha256").agg(F.min_by("doc", order).alias("doc"))
    return flagged.filter(~F.col("maybe")).select("doc.*").unionByName(best.select("doc.*"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """The kept document, group size and digest of every row of ``documents``."""
    return copy_groups(read_corpus(spark, base, "documents"))


#: The same result from one window over all rows.
EXACT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       text_sha256
FROM t
WINDOW best AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""
