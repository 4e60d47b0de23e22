"""Jobs over the Persian Q&A threads: cleaning, engagement, lengths, words, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import search, text
from kavir.operators.quantiles import quantile_columns
from kavir.session import work_dir
from kavir.sources import read_table
from kavir.sources.files import read_json_arrays
from kavir.sources.sinks import save_result


def questions(spark: SparkSession, base: str) -> DataFrame:
    """Questions with exactly repeated rows once."""
    return text.distinct_rows(read_table(spark, base, "questions"))


def clean_persian_text(spark: SparkSession, base: str) -> DataFrame:
    """Normalised question bodies."""
    return questions(spark, base).select("QID", text.clean_persian(F.col("QBody")).alias("clean_body"))


def _answer_counts(spark: SparkSession, base: str) -> DataFrame:
    return questions(spark, base).select("QID", F.coalesce(F.size("Comments"), F.lit(0)).cast("long").alias("answers"))


def answer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Questions, answered and unanswered counts, mean and median answers per question."""
    counts = _answer_counts(spark, base)
    basic = counts.agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("answers") > 0).alias("answered"),
        F.count_if(F.col("answers") == 0).alias("unanswered"),
        F.avg("answers").alias("mean_answers"),
    )
    med = quantile_columns(counts, "answers", {"median_answers": 0.5}).first()["median_answers"]
    return basic.withColumn("median_answers", F.lit(med).cast("double"))


def top_answered_questions(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` questions with the most answers (ties by QID)."""
    ranked = text.top_k(_answer_counts(spark, base), [], [F.col("answers").desc(), F.col("QID").asc()], n)
    return ranked.select("rank", "QID", "answers")


def top_contributors(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Users who wrote the most answers; a missing name counts as Unknown."""
    per_user = text.answers(questions(spark, base)).groupBy(
        F.coalesce(F.col("CUsername"), F.lit("Unknown")).alias("username")
    ).agg(F.count(F.lit(1)).alias("answers"))
    return text.top_k(per_user, [], [F.col("answers").desc(), F.col("username").asc()], n).select("rank", "username", "answers")


def comment_activity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Answers per hour of day and per weekday."""
    return text.comment_activity(questions(spark, base))


def question_length_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean and median characters and words of questions and of answers."""
    t = text.texts(questions(spark, base)).select(
        "field", F.char_length("text").cast("double").alias("chars"), F.size(text.tokens(F.col("text"))).cast("double").alias("words")
    )
    means = t.groupBy("field").agg(
        F.count(F.lit(1)).alias("texts"), F.avg("chars").alias("mean_chars"), F.avg("words").alias("mean_words")
    )
    mc = quantile_columns(t, "chars", {"median_chars": 0.5}, ["field"])
    mw = quantile_columns(t, "words", {"median_words": 0.5}, ["field"])
    return means.join(mc, "field").join(mw, "field").select(
        "field", "texts", "mean_chars", "median_chars", "mean_words", "median_words"
    )


def top_words(spark: SparkSession, base: str, k: int = 20, stopwords: tuple[str, ...] = ()) -> DataFrame:
    """Most frequent cleaned tokens, with and without stopwords."""
    t = text.texts(questions(spark, base))
    order = [F.col("count").desc(), F.col("token").asc()]
    every = text.top_k(text.word_counts(t), [], order, k).withColumn("stage", F.lit("all"))
    kept = text.top_k(text.word_counts(t, stopwords), [], order, k).withColumn("stage", F.lit("no_stopwords"))
    return every.unionByName(kept).select("stage", "rank", "token", "count")


def top_ngrams(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Most frequent 1-, 2- and 3-grams within each question or answer."""
    t = text.texts(questions(spark, base))
    parts = [
        text.top_k(text.ngram_counts(t, n), [], [F.col("count").desc(), F.col("ngram").asc()], k).withColumn("n", F.lit(n))
        for n in (1, 2, 3)
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(F.col("n").cast("int"), "rank", "ngram", "count")


def corpus(spark: SparkSession, base: str) -> DataFrame:
    """One document per QID: the body of its first stored row, cleaned and tokenised."""
    raw = read_table(spark, base, "questions").withColumn("_row", F.monotonically_increasing_id())
    first = raw.groupBy("QID").agg(F.min_by("QBody", "_row").alias("QBody"))
    return first.select(F.col("QID").alias("doc"), text.tokens(text.clean_persian(F.col("QBody"))).alias("tokens"))


def answer_queries(spark: SparkSession, base: str) -> DataFrame:
    """Every answer with at least one token, as a query keyed by (QID, position)."""
    a = text.answers(questions(spark, base)).select(
        F.struct("QID", "position").alias("qid"), text.tokens(text.clean_persian(F.col("CBody"))).alias("tokens")
    )
    return a.filter(F.size("tokens") > 0)


def keyword_search(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """BM25 top five questions for every answer used as a query."""
    hits = search.bm25(corpus(spark, base), answer_queries(spark, base), k)
    return hits.select(
        F.col("qid.QID").alias("query_qid"), F.col("qid.position").alias("query_position"), "rank",
        F.col("doc").alias("QID"), "score",
    )


def search_ranking_metrics(spark: SparkSession, base: str) -> DataFrame:
    """How well keyword search finds each answer's own question."""
    qs = answer_queries(spark, base).select("qid")
    hits = search.bm25(corpus(spark, base), answer_queries(spark, base), 5).withColumn("relevant_doc", F.col("qid.QID"))
    return search.ranking_metrics(hits, qs.withColumn("relevant_doc", F.col("qid.QID")), 5)


def hybrid_rerank(spark: SparkSession, base: str) -> DataFrame:
    """Keyword top five per answer, reordered by cosine similarity of hashed term vectors.

    A question is found by many answers, so only the few non-zero entries of its vector go to each.
    """
    docs = corpus(spark, base)
    queries = answer_queries(spark, base)
    hits = search.bm25(docs, queries, 5)
    dv = search.hashed_vectors(docs, "tokens", "dvec").select("doc", search.nonzero(F.col("dvec")).alias("entries"))
    qv = search.hashed_vectors(queries, "tokens", "qvec").select("qid", "qvec")
    joined = hits.join(dv, "doc").join(qv, "qid").withColumn("semantic_score", search.sparse_cosine(F.col("entries"), F.col("qvec")))
    ranked = search.rerank(joined, F.col("semantic_score"))
    return ranked.select(
        F.col("qid.QID").alias("query_qid"), F.col("qid.position").alias("query_position"), "rank", "keyword_rank",
        F.col("doc").alias("QID"), F.col("score").alias("keyword_score"), "semantic_score",
    )


def question_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every cleaned question as (QID, body, vector), stored as a searchable vector table."""
    q = questions(spark, base).select("QID", text.clean_persian(F.col("QBody")).alias("body"))
    vecs = search.hashed_vectors(q.withColumn("_tok", text.tokens(F.col("body"))), "_tok", "embedding")
    table = vecs.select("QID", "body", F.col("embedding").cast("array<float>"))
    path = work_dir(spark, "question_vectors")
    save_result(table, path)
    return spark.read.parquet(path)


DISTINCT_QUESTIONS_SQL = "q AS (SELECT DISTINCT * FROM questions)"

ANSWER_SUMMARY_SQL = f"""
WITH {DISTINCT_QUESTIONS_SQL},
a AS (SELECT coalesce(len("Comments"), 0) AS n FROM q)
SELECT count(*) AS questions, count(*) FILTER (WHERE n > 0) AS answered, count(*) FILTER (WHERE n = 0) AS unanswered,
       avg(n) AS mean_answers, CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median_answers
FROM a
"""

TOP_ANSWERED_QUESTIONS_SQL = f"""
WITH {DISTINCT_QUESTIONS_SQL}
SELECT CAST(row_number() OVER (ORDER BY coalesce(len("Comments"), 0) DESC, "QID") AS INTEGER) AS rank, "QID",
       coalesce(len("Comments"), 0) AS answers
FROM q ORDER BY rank LIMIT 10
"""

TOP_CONTRIBUTORS_SQL = f"""
WITH {DISTINCT_QUESTIONS_SQL},
c AS (SELECT unnest("Comments") AS c FROM q),
u AS (SELECT coalesce(c."CUsername", 'Unknown') AS username, count(*) AS answers FROM c GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY answers DESC, username) AS INTEGER) AS rank, username, answers
FROM u ORDER BY rank LIMIT 10
"""

COMMENT_ACTIVITY_PROFILE_SQL = f"""
WITH {DISTINCT_QUESTIONS_SQL},
c AS (SELECT try_strptime(x."CDate", '%Y-%m-%d %H:%M:%S') AS ts FROM (SELECT unnest("Comments") AS x FROM q)),
d AS (SELECT ts FROM c WHERE ts IS NOT NULL)
SELECT 'hour' AS dimension, CAST(hour(ts) AS VARCHAR) AS value, count(*) AS answers FROM d GROUP BY 2
UNION ALL
SELECT 'weekday', strftime(ts, '%A'), count(*) FROM d GROUP BY 2
"""


QUESTION_THREADS = "QID string, QBody string, Comments array<struct<CBody:string,CDate:string,CUsername:string>>"


def import_questions_json(spark: SparkSession, path: str) -> DataFrame:
    """Question threads from JSON files that each hold one array."""
    return read_json_arrays(spark, path, QUESTION_THREADS)
