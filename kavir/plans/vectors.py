"""Vector search and evaluation jobs over the embedding table, and patient model evaluation.

The embedding table stands in for model outputs: nearest-neighbour labels act as
classifier predictions, leading values as choice logits or class scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.operators import evaluation as ev
from kavir.operators import patients as pt
from kavir.operators.neighbors import knn, prepare_vectors
from kavir.sources import read_table


def embeddings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "embeddings")


def vector_search(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For every stored vector, the ``k`` closest other vectors by Euclidean distance."""
    vecs = prepare_vectors(embeddings(spark, base), "vec_id", "embedding")
    return knn(vecs, vecs, k, exclude_self=True).withColumnRenamed("id", "vec_id")


def neighbour_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's label and the label of its nearest other vector, as a prediction."""
    emb = embeddings(spark, base)
    top = vector_search(spark, base, 1).filter(F.col("rank") == 1)
    labels = emb.select(F.col("vec_id").alias("neighbor_id"), F.col("label").alias("prediction"))
    return (
        top.join(labels, "neighbor_id")
        .join(emb.select("vec_id", "label"), "vec_id")
        .select("vec_id", "label", "prediction")
    )


def multiclass_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and F1 per class, macro and weighted, of nearest-neighbour labels."""
    return ev.classification_report(neighbour_predictions(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """True against nearest-neighbour labels."""
    return ev.confusion_matrix(neighbour_predictions(spark, base))


def misclassified_examples(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Total wrong predictions and the ``n`` wrong rows with the smallest ids."""
    # Counted and listed from one search.
    wrong = neighbour_predictions(spark, base).filter(F.col("prediction") != F.col("label")).checkpoint()
    total = wrong.count()
    return wrong.orderBy("vec_id").limit(n).withColumn("errors", F.lit(total).cast("long"))


def choice_perplexity(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity and accuracy of the true choice under four-way logits."""
    emb = embeddings(spark, base).filter(F.size("embedding") >= 4)
    logits = emb.select(
        F.slice(F.col("embedding").cast("array<double>"), 1, 4).alias("logits"), (F.col("label") % 4).alias("truth")
    )
    return ev.choice_perplexity(logits)


def uncertainty_scores(spark: SparkSession, base: str) -> DataFrame:
    """Least-confidence, margin and entropy of ten-class probability vectors."""
    emb = embeddings(spark, base).filter(F.size("embedding") >= 10)
    probs = ev.softmax(F.slice(F.col("embedding").cast("array<double>"), 1, 10))
    u = ev.uncertainty(F.col("p"))
    return emb.select("vec_id", probs.alias("p")).select("vec_id", *[c.alias(n) for n, c in u.items()])


def patient_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in binary scores: labelled patients, ``p = 1 / (1 + tumour size)``."""
    p = read_table(spark, base, "patients").filter(F.col("label").isNotNull() & F.col("Tumor_Size").isNotNull())
    return p.select(F.col("label").alias("y"), (1.0 / (1.0 + F.col("Tumor_Size"))).alias("p"))


def best_f_beta_threshold(spark: SparkSession, base: str) -> DataFrame:
    """The probability threshold maximising F1.5 of the stand-in patient scores."""
    return ev.best_f_beta_threshold(patient_scores(spark, base), 1.5, 100)


def binary_roc(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve, AUC and average precision of the stand-in patient scores."""
    return ev.binary_roc(patient_scores(spark, base))


def patient_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-patient model features."""
    return pt.patient_features(read_table(spark, base, "patients"))


def category_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """One-hot patient categories with a vocabulary fitted on labelled rows."""
    from kavir.plans.stats import PATIENT_CATEGORIES

    patients = read_table(spark, base, "patients")
    vocab = pt.fit_vocabulary(patients.filter(F.col("label").isNotNull()), PATIENT_CATEGORIES)
    return pt.one_hot(patients, "id", vocab)


def symptom_prevalence(spark: SparkSession, base: str) -> DataFrame:
    """Symptom rates among survivors and non-survivors for the 15 commonest symptoms."""
    return pt.symptom_prevalence(read_table(spark, base, "patients"), 15)


def stage_drug_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Survival rate by stage and chemotherapy drug."""
    return pt.stage_drug_pivot(read_table(spark, base, "patients"))
