"""Document quality by ordinal cumulative-link regression on graded ratings.

One set of weights over hashed words scores a text, and ordered thresholds cut the score into grades:
P(grade > k) = sigmoid(score - threshold k). That gives an expected grade for ranking and a tail probability for selection.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.llm.text_features import FEATURE_BITS, held_in, text_features, train_in_one_task, training_sample

TRAINING_ROWS = 8_000
MIN_TAIL = 0.5
SIGNS = re.compile(r"[^\w\s]+")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def quality_features(text: str | None) -> np.ndarray:
    """Hashed features of a whole text: its words, runs of signs, and its shape in tenths.

    The shape is the share of distinct words, of distinct lines, of capitals and of signs: junk repeats words that good texts use too.
    """
    text = text or ""
    words, lines = text.split(), text.split("\n")
    size, signs = max(len(text), 1), SIGNS.findall(text)
    shape = {"words": len(set(words)) / max(len(words), 1), "lines": len(set(lines)) / len(lines),
             "capitals": sum(map(len, CAPITALS.findall(text))) / size, "signs": min(4 * sum(map(len, signs)) / size, 1)}
    marks = [f"{name}{int(10 * share)}" for name, share in shape.items()] + [f"sign{s}" for s in set(signs)]
    return np.union1d(text_features(text), text_features(" ".join(m.encode().hex() for m in marks)))


def _scale(features: np.ndarray) -> float:
    """Texts of any length get feature vectors of equal length."""
    return 1 / np.sqrt(max(len(features), 1))


def fit_ordinal(examples: list[np.ndarray], grades: np.ndarray, size: int, passes: int = 6, rate: float = 0.5,
                l2: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) for grades 0 to K, by stochastic gradients with a rate per feature.

    The first threshold and the logarithms of the steps between thresholds are learned, which keeps them ordered.
    """
    most = int(grades.max(initial=0))
    shares = np.clip([(grades > k).mean() if len(grades) else 0.5 for k in range(most)], 0.01, 0.99)
    start = np.maximum.accumulate(-np.log(shares / (1 - shares)) + 1e-3 * np.arange(most))
    cuts = np.r_[start[:1], np.log(np.maximum(np.diff(start), 1e-3))]
    weights, squares, cut_squares = np.zeros(size), np.full(size, 1e-8), np.full(most, 1e-8)

    def thresholds() -> np.ndarray:
        return np.cumsum(np.r_[cuts[:1], np.exp(cuts[1:])])

    order = np.random.default_rng(1)
    for _ in range(passes if most else 0):
        for i in order.permutation(len(examples)):
            at, scale, grade = examples[i], _scale(examples[i]), int(grades[i])
            score, limits = weights[at].sum() * scale, np.r_[-np.inf, thresholds(), np.inf]
            above, below = _sigmoid(score - limits[grade]), _sigmoid(score - limits[grade + 1])
            slopes = np.array([above * (1 - above), below * (1 - below)]) / max(above - below, 1e-9)
            gradient = (slopes[1] - slopes[0]) * scale + l2 * weights[at]
            squares[at] += gradient ** 2
            weights[at] -= rate * gradient / np.sqrt(squares[at])
            by_threshold = np.zeros(most + 2)
            by_threshold[grade], by_threshold[grade + 1] = slopes[0], -slopes[1]
            tail = np.cumsum(by_threshold[1:-1][::-1])[::-1]
            cut_gradient = tail * np.r_[1.0, np.exp(cuts[1:])]
            cut_squares += cut_gradient ** 2
            cuts -= 0.1 * rate * cut_gradient / np.sqrt(cut_squares)
    return weights, thresholds() if most else np.zeros(0)


def train_quality(documents: DataFrame, ratings: DataFrame, rating: str = "quality", rows: int = TRAINING_ROWS) -> pd.DataFrame:
    """(feature, weight): weights by feature, and the thresholds in order under negative features.

    ``ratings`` has doc_id and whole grades from 0. At most ``rows`` rated documents are used.
    """

    def train(texts: list[str | None], grades: np.ndarray) -> pd.DataFrame:
        weights, thresholds = fit_ordinal([quality_features(t) for t in texts], grades, 1 << FEATURE_BITS)
        used = np.flatnonzero(weights)
        return pd.DataFrame({"feature": np.r_[-1 - np.arange(len(thresholds)), used].astype(np.int64),
                             "weight": np.r_[thresholds, weights[used]]})

    return train_in_one_task(training_sample(documents, ratings, rating, rows), train, "feature long, weight double")


def quality_scores(documents: DataFrame, model: pd.DataFrame, grade: int = 1) -> DataFrame:
    """``documents`` with expected_grade and tail_probability, the chance of ``grade`` or better.

    Null and empty texts are scored as texts without features. Without ratings both columns are 0.
    """
    cuts = model[model["feature"] < 0].sort_values("feature", ascending=False)["weight"].to_numpy()
    rest = model[model["feature"] >= 0]
    shared = documents.sparkSession.sparkContext.broadcast((rest["feature"].to_numpy(), rest["weight"].to_numpy()))
    table: list[np.ndarray] = []

    @F.pandas_udf("struct<expected_grade:double,tail_probability:double>")
    def score(texts: pd.Series) -> pd.DataFrame:
        if not table:
            table.append(np.zeros(1 << FEATURE_BITS))
            table[0][shared.value[0]] = shared.value[1]
        found = [quality_features(t) for t in texts]
        sums = np.array([table[0][f].sum() * _scale(f) for f in found], np.float64)
        tails = _sigmoid(sums[:, None] - cuts[None, :])
        tail = tails[:, grade - 1] if 1 <= grade <= len(cuts) else np.full(len(sums), float(grade < 1))
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail_probability": tail})

    return (documents.withColumn("_quality", score("text"))
            .withColumns({c: F.col(f"_quality.{c}") for c in ("expected_grade", "tail_probability")}).drop("_quality"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, chance of a good grade and selection of every document; one rated document in five is held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    ratings = spark.read.parquet(f"{folder}/labels.parquet").where(held_in())
    scored = quality_scores(documents.select("doc_id", "text"), train_quality(documents, ratings))
    return scored.select("doc_id", (~held_in()).alias("held_out"), "expected_grade", "tail_probability",
                         (F.col("tail_probability") >= MIN_TAIL).alias("selected"))
