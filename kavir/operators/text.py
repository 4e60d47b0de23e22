"""Text normalisation and corpus statistics for Persian Q&A threads.

Everything is a column expression or a grouped aggregate: normalisation with
``translate``/``regexp_replace``, tokens with ``split`` on Unicode whitespace, n-grams with
array functions inside each text, counts with partial-plus-final aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arabic yeh (U+064A) and kaf (U+0643), and the Persian forms they become (U+06CC, U+06A9).
ARABIC_YEH, PERSIAN_YEH = "\u064a", "\u06cc"
ARABIC_KAF, PERSIAN_KAF = "\u0643", "\u06a9"
# Arabic diacritics, fathatan (U+064B) to sukun (U+0652), removed.
DIACRITICS = "[\u064b-\u0652]"
# Sentence marks removed: Arabic question mark (U+061F), full stop, exclamation mark.
SENTENCE_MARKS = "[\u061f.!]"
# A run of three or more of the same character that is not a digit.
LONG_RUN = r"(\P{Nd})\1{2,}"
WHITESPACE_RUN = r"(?U)\s+"
TOKEN = r"(?U)\S+"


def apply_slang(text: Column, slang: Mapping[str, str]) -> Column:
    """Replace whole words found in ``slang`` (a caller's map; keys are literal words)."""
    import re

    out = text
    for word, replacement in slang.items():
        out = F.regexp_replace(out, rf"(?U)(?<!\w){re.escape(word)}(?!\w)", replacement.replace("$", r"\$"))
    return out


def clean_persian(text: Column, slang: Mapping[str, str] | None = None) -> Column:
    """Persian normalisation: slang words, Persian yeh and kaf, no diacritics, no sentence
    marks, no stretched letters (runs of 3+ identical non-digit characters become one).

    Marks are removed before runs are collapsed, so removing a mark can never leave a new
    run behind and cleaning twice gives the same text as cleaning once.
    """
    out = apply_slang(text, slang or {})
    out = F.translate(out, ARABIC_YEH + ARABIC_KAF, PERSIAN_YEH + PERSIAN_KAF)
    out = F.regexp_replace(out, DIACRITICS, "")
    out = F.regexp_replace(out, SENTENCE_MARKS, "")
    return F.regexp_replace(out, LONG_RUN, "$1")


def tokens(text: Column) -> Column:
    """Maximal runs of non-whitespace characters (Unicode whitespace)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN), 0), F.array().cast("array<string>"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exactly repeated rows once (every column compared)."""
    return df.dropDuplicates()


def answers(questions: DataFrame) -> DataFrame:
    """One row per answer: ``QID, position`` (1-based) and the comment fields."""
    return questions.select("QID", F.posexplode("Comments").alias("pos", "c")).select(
        "QID",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.CBody").alias("CBody"),
        F.col("c.CDate").alias("CDate"),
        F.col("c.CUsername").alias("CUsername"),
    )


def texts(questions: DataFrame) -> DataFrame:
    """Every question body (field ``question``) and non-null answer body (``answer``)."""
    q = questions.select(F.lit("question").alias("field"), F.col("QBody").alias("text"))
    a = answers(questions).filter(F.col("CBody").isNotNull()).select(F.lit("answer").alias("field"), F.col("CBody").alias("text"))
    return q.unionByName(a)


def top_k(counts: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each partition in ``order``, ranked 1..k."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def word_counts(text_df: DataFrame, stopwords: Sequence[str] = ()) -> DataFrame:
    """Token counts over cleaned texts, optionally without ``stopwords``."""
    toks = text_df.select(F.explode(tokens(clean_persian(F.col("text")))).alias("token"))
    if stopwords:
        toks = toks.filter(~F.col("token").isin(list(stopwords)))
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def ngram_counts(text_df: DataFrame, n: int) -> DataFrame:
    """Counts of n consecutive tokens joined by one space, never crossing texts."""
    t = tokens(clean_persian(F.col("text")))
    grams = F.transform(
        F.sequence(F.lit(0), F.size(t) - n),
        lambda i: F.array_join(F.slice(t, i + 1, n), " "),
    )
    usable = F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))
    return text_df.select(F.explode(usable).alias("ngram")).groupBy("ngram").agg(F.count(F.lit(1)).alias("count"))


def comment_activity(questions: DataFrame) -> DataFrame:
    """Answers per hour of day and per weekday name, from ``yyyy-MM-dd HH:mm:ss`` dates."""
    ts = F.try_to_timestamp(F.col("CDate"), F.lit("yyyy-MM-dd HH:mm:ss"))
    stamped = answers(questions).select(ts.alias("ts")).filter(F.col("ts").isNotNull())
    both = stamped.select(
        F.explode(
            F.array(
                F.struct(F.lit("hour").alias("dimension"), F.hour("ts").cast("string").alias("value")),
                F.struct(F.lit("weekday").alias("dimension"), F.date_format("ts", "EEEE").alias("value")),
            )
        ).alias("d")
    )
    return both.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")).agg(
        F.count(F.lit(1)).alias("answers")
    )
