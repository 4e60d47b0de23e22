"""Held-out accuracy of the toxicity model, and the sentences it points at."""

from __future__ import annotations

import os

import numpy as np
import pytest

from kavir.llm import toxicity


@pytest.fixture(scope="module")
def larger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_accuracy(spark, larger):
    rows = toxicity.toxicity_scores(spark, larger).join(spark.read.parquet(f"{larger}/labels.parquet"), "doc_id")
    rows = rows.filter("held_out").toPandas()
    toxic = rows[rows.toxic == 1]
    clean = rows[rows.toxic == 0]
    assert toxic.predicted.mean() > 0.9
    assert clean.predicted.mean() < 0.02
    assert (toxic[toxic.predicted == 1].offending.map(len) > 0).mean() > 0.95


def test_offending_sentence_is_found():
    # Invented sentences; the insult is the only word that tells the classes apart.
    clean = [f"the sky is blue {i}. we walk home {i}." for i in range(400)]
    toxic = [f"the sky is blue {i}. you are a dunce {i}. we walk home." for i in range(40)]
    model = toxicity.SentenceModel(*toxicity.fit(clean + toxic, np.repeat([0, 1], [400, 40])))
    text = "We walk home. You dunce! The sky"
    assert model.score(text) >= 0.7 > model.score("We walk home. The sky is blue.")
    assert [text[s["start"] : s["end"]] for s in model.offending(text)] == [" You dunce"]


@pytest.mark.parametrize("n_sentences", [1000, 20_000])
def test_long_clean_text_stays_clean(spark, n_sentences):
    # Invented sentences; "grim" is weak evidence, "dunce" is strong.
    weights = np.zeros(toxicity.BUCKETS)
    weights[toxicity.word_features("grim")[0]], weights[toxicity.word_features("dunce")[0]] = 5, 12
    model = toxicity.SentenceModel(weights, -6.6)
    sentences = ["We walk home." if i % 200 else "A grim day." for i in range(n_sentences)]
    assert 0 < model.score("A grim day.") and model.score(" ".join(sentences)) < toxicity.THRESHOLD
    sentences[n_sentences // 2 + 1] = "You are a dunce."
    assert model.score(" ".join(sentences)) >= toxicity.THRESHOLD
    untrained = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, " ".join(sentences))], "doc_id long, text string")
    assert toxicity.score_documents(docs, untrained).first().score == 0
    assert toxicity.drop_toxic(docs, untrained).count() == 1


def test_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    rows = toxicity.score_documents(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    kept = toxicity.drop_toxic(odd_docs, labels.limit(0))
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert toxicity.score_documents(odd_docs.limit(0), labels).count() == 0
