"""Toxicity of documents by FTRL-proximal logistic regression.

Features are hashed words, bigrams and skip-grams of the whole text. Every feature has its own learning rate, and an L1 penalty
leaves most weights at exactly zero, so the model is a short list of weights that is broadcast to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.llm.text_features import FEATURE_BITS, held_in, text_features, train_in_one_task, training_sample

GAPS = (1, 2)
TRAINING_ROWS = 8_000
THRESHOLD = 0.5
_BIAS = 1 << FEATURE_BITS


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, size: int, passes: int = 2, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 4.0, l2: float = 1.0) -> np.ndarray:
    """Weights by FTRL-proximal over examples given as arrays of active features; feature ``size - 1`` is the bias."""
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == size - 1, 0.0, l1)
        return np.where(np.abs(z[at]) <= penalty, 0.0,
                        -(z[at] - np.sign(z[at]) * penalty) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    return weights(np.arange(size))


def _features(text: str | None) -> np.ndarray:
    return np.append(text_features(text, GAPS), _BIAS)


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> pd.DataFrame:
    """(feature, weight) of the non-zero weights, learned from at most ``rows`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1). Without any labels every score is one half.
    """

    def train(texts: list[str | None], toxic: np.ndarray) -> pd.DataFrame:
        weights = fit_ftrl([_features(t) for t in texts], toxic, _BIAS + 1)
        used = np.flatnonzero(weights)
        return pd.DataFrame({"feature": used, "weight": weights[used]})

    return train_in_one_task(training_sample(documents, labels, "toxic", rows), train, "feature long, weight double")


def toxicity_of(spark: SparkSession, model: pd.DataFrame) -> Callable[[str | Column], Column]:
    """Function from a text column to its score, from 0 to 1; null and empty texts get the score of a text without features."""
    weights = np.zeros(_BIAS + 1, np.float64)
    weights[model["feature"].to_numpy(np.int64)] = model["weight"].to_numpy()
    used = np.flatnonzero(weights)
    shared = spark.sparkContext.broadcast((used, weights[used]))
    table: list[np.ndarray] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not table:
            table.append(np.zeros(_BIAS + 1))
            table[0][shared.value[0]] = shared.value[1]
        sums = np.array([table[0][_features(t)].sum() for t in texts], np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score


def toxicity_scores(documents: DataFrame, model: pd.DataFrame) -> DataFrame:
    """``documents`` with toxicity_score, which replaces a column of that name."""
    return documents.withColumn("toxicity_score", toxicity_of(documents.sparkSession, model)("text"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document, by a model that never saw one document in five."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(held_in())
    scored = toxicity_scores(documents.select("doc_id", "text"), train_toxicity(documents, labels))
    return scored.select("doc_id", (~held_in()).alias("held_out"), F.col("toxicity_score").alias("score"),
                         (F.col("toxicity_score") >= THRESHOLD).cast("int").alias("predicted"))
