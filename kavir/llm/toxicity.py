"""Toxicity by multiple-instance learning.

Only whole documents are labelled. Each sentence gets a probability from the words in it,
and a document is toxic when any sentence is: the sentences combine by noisy-or. Training
on document labels therefore also learns which sentences offend, and they are reported.
Sentences without learned evidence count for nothing, and a long text scores as its worst
passage does, so no text is toxic for its length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.llm.staging import read_corpus

#: Labelled documents of each class that the model is fitted on, at most.
MOST_TOXIC, MOST_CLEAN = 2000, 4000
THRESHOLD = 0.7
#: Neighbouring sentences whose evidence adds up. Over a whole book, stray words would.
PASSAGE = 100
BUCKETS = 1 << 18
STEPS = 100
#: Standard deviations by which a feature must exceed its chance count in toxic documents.
SIGMAS = 7
_WORDS = re.compile(r"\w+|[.!?\n]+")
#: Words a worker remembers, about 40 MB.
_MOST_KNOWN = 300_000
_SPANS = "array<struct<start:int,end:int,score:double>>"


def word_features(word: str) -> list[int]:
    """Hash buckets of a word and of its beginnings, which inflected forms share."""
    parts = {word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) >= n)}
    return [zlib.crc32(p.encode()) % BUCKETS for p in sorted(parts)]


class SentenceModel(dict):
    """Word weights by word, worked out on first use; NaN for sentence ends."""

    def __init__(self, weights: np.ndarray, bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, token: str) -> float:
        if token[0] in ".!?\n":
            value = np.nan
        else:
            value = float(self.weights[word_features(token)].sum())
        if len(self) < _MOST_KNOWN:
            self[token] = value
        return value

    def sentence_scores(self, tokens: list[str]) -> np.ndarray:
        """The probability of each sentence, 0 if no word in it speaks for toxicity.

        Sentences without words are left out.
        """
        values = np.fromiter(map(self.__getitem__, tokens), np.float64, len(tokens))
        ends = np.isnan(values)
        sentence = np.cumsum(ends)[~ends]
        if not len(sentence):
            return np.zeros(0)
        starts = np.flatnonzero(np.r_[True, sentence[1:] != sentence[:-1]])
        evidence = np.add.reduceat(values[~ends], starts)
        return np.where(evidence > 0, 1 / (1 + np.exp(-np.clip(evidence + self.bias, -30, 30))), 0.0)

    def score(self, text: str) -> float:
        """The noisy-or of the sentences in the worst passage."""
        scores = self.sentence_scores(_WORDS.findall(text.lower()))
        total = np.append(0.0, np.cumsum(-np.log1p(-np.minimum(scores, 1 - 1e-12))))
        worst = total[-1] if len(scores) <= PASSAGE else (total[PASSAGE:] - total[:-PASSAGE]).max()
        return float(-np.expm1(-worst))

    def offending(self, text: str) -> list[dict]:
        """Spans of the sentences more likely toxic than not, in code points."""
        found = []
        for m in re.finditer(r"[^.!?\n]+", text):
            for score in self.sentence_scores(_WORDS.findall(m[0].lower())):
                if score >= 0.5:
                    found.append({"start": m.start(), "end": m.end(), "score": float(score)})
        return found


def fit(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Word-feature weights and sentence bias that explain the document labels.

    Only features far more common in toxic documents than chance allows take part, so rare
    words are not learned by heart. The rest is full-batch Adam on the log loss of the
    noisy-or. Without both classes the weights stay zero and every text scores 0.
    """
    weights, bias = np.zeros(BUCKETS), -6.0
    if len(set(labels.tolist())) < 2:
        return weights, bias
    vocabulary: dict[str, int] = {}
    words, sentence, owner, n_sentences = [], [], [], 0
    for doc, text in enumerate(texts):
        for part in re.split(r"[.!?\n]+", text.lower()):
            own = {vocabulary.setdefault(w, len(vocabulary)) for w in re.findall(r"\w+", part)}
            if own:
                words += own
                sentence += [n_sentences] * len(own)
                owner.append(doc)
                n_sentences += 1
    words, sentence, owner = np.array(words), np.array(sentence), np.array(owner)
    features = [word_features(w) for w in vocabulary]
    of_word = np.repeat(np.arange(len(features)), [len(f) for f in features])
    features = np.concatenate(features)
    pairs = np.unique(owner[sentence] * np.int64(len(vocabulary)) + words)
    held, is_toxic = pairs % len(vocabulary), labels[pairs // len(vocabulary)] == 1
    n_docs, n_toxic = (
        np.bincount(features, np.bincount(w, minlength=len(vocabulary))[of_word], BUCKETS) for w in (held, held[is_toxic])
    )
    chance = n_docs * labels.mean()
    telling = n_toxic - chance > SIGMAS * np.sqrt(chance + 1e-9)
    of_word, features = of_word[telling[features]], features[telling[features]]
    useful = np.isin(words, of_word)
    words, sentence = words[useful], sentence[useful]
    toxic = labels[owner] == 1
    balance = np.where(toxic, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum()))
    first, second = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, STEPS + 1):
        of_words = np.bincount(of_word, weights[features], len(vocabulary))
        z = np.clip(np.bincount(sentence, of_words[words], n_sentences) + bias, -30, 30)
        clean = np.exp(-np.bincount(owner, np.logaddexp(0, z), len(texts)))[owner]
        p = 1 / (1 + np.exp(-z))
        slope = balance * np.where(toxic, -p * clean / np.maximum(1 - clean, 1e-9), p)
        by_word = np.bincount(words, slope[sentence], len(vocabulary))
        gradient = np.append(np.bincount(features, by_word[of_word], BUCKETS) + 1e-6 * weights, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on a bounded sample of the labelled documents that are not held out.

    The sample takes the documents of lowest id hash in each class. Their texts, and nothing
    else of the corpus, come to the driver.
    """
    known = labels.select("doc_id", "toxic").filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    parts = [
        known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, most in ((1, MOST_TOXIC), (0, MOST_CLEAN))
    ]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toPandas()
    return fit(rows["text"].fillna("").tolist(), rows["toxic"].to_numpy())


def assess(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """A struct of the document's ``score`` and the ``offending`` spans of its sentences.

    Null and empty texts have no sentences and score 0.
    """
    weights, bias = model[0].astype(np.float32), model[1]

    @F.pandas_udf(f"score double, offending {_SPANS}")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = SentenceModel(weights, bias)
        for texts in batches:
            texts = texts.fillna("")
            scores = [words.score(t) for t in texts]
            spans = [words.offending(t) if s >= 0.5 else [] for t, s in zip(texts, scores)]
            yield pd.DataFrame({"score": scores, "offending": spans})

    return run(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, offending`` of every row of ``docs``."""
    rated = docs.select("doc_id", assess(F.col("text"), train(docs, labels)).alias("rating"))
    return rated.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "rating.score",
        (F.col("rating.score") >= THRESHOLD).cast("int").alias("predicted"),
        "rating.offending",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents scored toxic, all columns unchanged."""
    rows = docs.select(F.struct("*").alias("doc"))
    rated = rows.withColumn("rating", assess(F.col("doc.text"), train(docs, labels)))
    return rated.filter(F.col("rating.score") < THRESHOLD).select("doc.*")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from ``labels``."""
    return score_documents(read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels"))
