"""Persian Q&A jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kavir.operators import neighbors, search, text
from kavir.plans import questions as jobs


def py_clean(s: str) -> str:
    s = s.replace("ي", "ی").replace("ك", "ک")
    s = re.sub("[ً-ْ]", "", s)
    s = re.sub("[؟.!]", "", s)
    return re.sub(r"([^\d])\1{2,}", r"\1", s)


def _rows(base):
    q = pd.read_parquet(f"{base}/questions.parquet")
    seen, out = set(), []
    for r in q.itertuples():
        comments = tuple(tuple(c.items()) for c in r.Comments) if r.Comments is not None else None
        key = (r.QID, r.QBody, comments)
        if key not in seen:
            seen.add(key)
            out.append((r.QID, r.QBody, [] if r.Comments is None else list(r.Comments), r.Comments is None))
    return out


def test_clean_text_rules_and_laws(spark):
    # Made-up strings exercising each rule.
    cases = ["يك", "سَلام", "هههه", "1000", "a!!!b", "سس.س", "", "x‌y  z"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    once = [r.c for r in df.select(text.clean_persian(F.col("t")).alias("c")).collect()]
    twice = [r.c for r in df.select(text.clean_persian(text.clean_persian(F.col("t"))).alias("c")).collect()]
    assert once == twice
    assert once[0] == "یک" and once[1] == "سلام" and once[2] == "ه"
    assert once[3] == "1000" and once[4] == "ab" and once[6] == "" and once[7] == "x‌y  z"


def test_clean_and_summaries_match_python(spark, sf001):
    rows = _rows(sf001)
    got = sorted((r.QID, r.clean_body) for r in jobs.clean_persian_text(spark, sf001).collect())
    assert got == sorted((q, py_clean(b)) for q, b, _, _ in rows)
    counts = [len(c) for _, _, c, _ in rows]
    (s,) = jobs.answer_summary(spark, sf001).collect()
    assert (s.questions, s.answered, s.unanswered) == (len(rows), sum(c > 0 for c in counts), sum(c == 0 for c in counts))
    assert s.mean_answers == pytest.approx(sum(counts) / len(counts))
    assert s.median_answers == pytest.approx(pd.Series(counts).median())
    top = jobs.top_answered_questions(spark, sf001).collect()
    want = sorted(((-c, q) for (q, _, _, _), c in zip(rows, counts)))[:10]
    assert [(r.QID, r.answers) for r in top] == [(q, -c) for c, q in want]
    users = collections.Counter(c["CUsername"] or "Unknown" for _, _, cs, _ in rows for c in cs)
    want_u = sorted(((-n, u) for u, n in users.items()))[:10]
    assert [(r.username, r.answers) for r in jobs.top_contributors(spark, sf001).collect()] == [(u, -n) for n, u in want_u]


def test_lengths_words_ngrams(spark, sf001):
    rows = _rows(sf001)
    texts = [("question", b) for _, b, _, _ in rows] + [("answer", c["CBody"]) for _, _, cs, _ in rows for c in cs if c["CBody"] is not None]
    stats = {r.field: r for r in jobs.question_length_stats(spark, sf001).collect()}
    for field in ("question", "answer"):
        ts = [t for f, t in texts if f == field]
        assert stats[field].texts == len(ts)
        assert stats[field].mean_chars == pytest.approx(sum(len(t) for t in ts) / len(ts))
        assert stats[field].median_words == pytest.approx(pd.Series([len(t.split()) for t in ts]).median())
    toks = [py_clean(t).split() for _, t in texts]
    words = collections.Counter(w for ts in toks for w in ts)
    want = sorted(((-n, w) for w, n in words.items()))[:20]
    got = [(r.token, r["count"]) for r in jobs.top_words(spark, sf001).collect() if r.stage == "all"]
    assert sorted(got, key=lambda x: (-x[1], x[0])) == [(w, -n) for n, w in want]
    bigrams = collections.Counter(" ".join(ts[i : i + 2]) for ts in toks for i in range(len(ts) - 1))
    want2 = sorted(((-n, g) for g, n in bigrams.items()))[:20]
    got2 = sorted(((-r["count"], r.ngram) for r in jobs.top_ngrams(spark, sf001).collect() if r.n == 2))
    assert got2 == want2


def _py_bm25(base):
    q = pd.read_parquet(f"{base}/questions.parquet")
    first = q.drop_duplicates("QID", keep="first")
    docs = {r.QID: py_clean(r.QBody).split() for r in first.itertuples()}
    n = len(docs)
    avgdl = sum(len(d) for d in docs.values()) / n
    df = collections.Counter(t for d in docs.values() for t in set(d))
    tfs = {k: collections.Counter(d) for k, d in docs.items()}
    out = {}
    for qid, _, cs, _ in _rows(base):
        for pos, c in enumerate(cs, start=1):
            terms = set(py_clean(c["CBody"] or "").split())
            if not terms:
                continue
            scores = []
            for d, tf in tfs.items():
                s = 0.0
                for t in terms & set(tf):
                    idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                    f = tf[t]
                    s += idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(docs[d]) / avgdl))
                if s > 0:
                    scores.append((-s, d))
            out[(qid, pos)] = [d for _, d in sorted(scores)[:5]]
    return out


def test_keyword_search_brute_force(spark, sf001):
    want = _py_bm25(sf001)
    got: dict = {}
    for r in jobs.keyword_search(spark, sf001).orderBy("rank").collect():
        got.setdefault((r.query_qid, r.query_position), []).append(r.QID)
    assert got == {k: v for k, v in want.items() if v}


def test_small_blocks_give_the_same_answers(spark, sf001, monkeypatch):
    docs = jobs.corpus(spark, sf001)
    queries = jobs.answer_queries(spark, sf001)
    whole = {(r.qid, r.rank): r.doc for r in search.bm25(docs, queries, 5).collect()}
    monkeypatch.setattr(neighbors, "LEFT_ROWS", 150)
    monkeypatch.setattr(neighbors, "RIGHT_ROWS", 60)
    assert {(r.qid, r.rank): r.doc for r in search.bm25(docs, queries, 5).collect()} == whole


def test_ranking_metrics_formula(spark):
    res = spark.createDataFrame(
        [("a", 1, "x", "x"), ("b", 1, "y", "z"), ("b", 3, "z", "z")], "qid string, rank int, doc string, relevant_doc string"
    )
    qs = spark.createDataFrame([("a", "x"), ("b", "z"), ("c", "w")], "qid string, relevant_doc string")
    (m,) = search.ranking_metrics(res, qs, 5).collect()
    assert m.queries == 3
    assert m.mrr == pytest.approx((1 + 1 / 3) / 3)
    assert m.ndcg_at_5 == pytest.approx((1 + 1 / math.log2(4)) / 3)
    assert m.precision_at_5 == pytest.approx(2 / 5 / 3)


def test_summaries_match_sql(spark, sf001):
    from tests.conftest import assert_same, duck

    con = duck(sf001)
    assert_same(jobs.answer_summary(spark, sf001), con, jobs.ANSWER_SUMMARY_SQL)
    assert_same(jobs.top_answered_questions(spark, sf001), con, jobs.TOP_ANSWERED_QUESTIONS_SQL)
    assert_same(jobs.top_contributors(spark, sf001), con, jobs.TOP_CONTRIBUTORS_SQL)
    assert_same(jobs.comment_activity_profile(spark, sf001), con, jobs.COMMENT_ACTIVITY_PROFILE_SQL)


def test_blocks_grow_before_their_copies_do(spark, monkeypatch):
    """Every block is copied to all blocks of the other table, so more rows must not mean more of them."""
    monkeypatch.setattr(neighbors, "LEFT_ROWS", 10)
    monkeypatch.setattr(neighbors, "RIGHT_ROWS", 10)
    ids = spark.range(200)

    def sizes(a, b):
        return pd.DataFrame({"n": [len(a)], "m": [len(b)]})

    met = neighbors.compare_blocks(ids, ids, sizes, "n long, m long", few=(4, 2), most=(100, 100)).collect()
    assert len(met) == 4 * 2 and sum(r.n * r.m for r in met) == 200 * 200


def test_block_scores_equal_plain_sums():
    """Common terms, rare terms and copies of documents, over more documents than groups."""
    rng = np.random.default_rng(3)
    terms = [np.unique(np.minimum(rng.geometric(0.02, 12), 300)) for _ in range(900)]
    terms += terms[:50]
    weights = [1.0 / (1 + t) + len(t) / 7 for t in terms]
    block = search._Block(pd.Series(terms), pd.Series(weights))
    queries = pd.Series([np.unique(rng.integers(1, 320, 9)) for _ in range(150)] + [np.array([9_999])])
    for asked, (places, scores) in zip(queries, block.best(queries, 5)):
        sums = [sum(w[np.isin(t, asked)]) for t, w in zip(terms, weights)]
        want = [i for i in sorted(range(len(sums)), key=lambda i: (-sums[i], i)) if sums[i] > 0][:5]
        assert list(places) == want and list(scores) == pytest.approx([sums[i] for i in want])


def test_long_queries_are_added_up_whole():
    """The terms of one query may weigh more together than fits in 16 bits of levels."""
    weights = np.linspace(1.0, 2.0, 40)
    terms = [np.arange(i % 7, 40) for i in range(600)]
    block = search._Block(pd.Series(terms), pd.Series([weights[: len(t)] for t in terms]))
    ((places, scores),) = block.best(pd.Series([np.arange(40)]), 3)
    assert list(places) == [0, 7, 14] and list(scores) == pytest.approx([weights.sum()] * 3)


def test_few_entries_of_a_vector_give_its_cosine(spark):
    df = spark.createDataFrame([([0.0, 0.6, 0.0, 0.8], [0.1, 0.7, 0.5, 0.5]), ([0.0] * 4, [1.0] * 4)], "a array<double>, b array<double>")
    few = df.select("a", "b", search.nonzero(F.col("a")).alias("few"))
    rows = few.select(F.size("few").alias("n"), search.sparse_cosine(F.col("few"), F.col("b")).alias("got"), search.cosine(F.col("a"), F.col("b")).alias("want")).collect()
    assert [r.n for r in rows] == [2, 0] and all(r.got == r.want for r in rows)


def test_rerank_orders_hits_by_cosine(spark, sf0001):
    """Each hit has the cosine of both whole vectors, and ties keep the keyword order."""
    docs, queries = jobs.corpus(spark, sf0001), jobs.answer_queries(spark, sf0001)
    found = {r.doc: np.array(r.v) for r in search.hashed_vectors(docs, "tokens", "v").collect()}
    asked = {(r.qid.QID, r.qid.position): np.array(r.v) for r in search.hashed_vectors(queries, "tokens", "v").collect()}
    rows = jobs.hybrid_rerank(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert r.semantic_score == pytest.approx(asked[r.query_qid, r.query_position] @ found[r.QID])
    by_query = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        by_query[r.query_qid, r.query_position].append((-r.semantic_score, r.keyword_rank))
    assert all(order == sorted(order) for order in by_query.values())
