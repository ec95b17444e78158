import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from attar.llm.quality import fit_ordinal, quality_scores, train_quality
from attar.llm.text_features import text_features
from attar.llm.toxicity import toxicity_scores, train_toxicity

WORDS = [f"w{i}" for i in range(300)]


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts; some hold words that only toxic (or only good) ones hold."""
    rng, rows = random.Random(3), []
    for i in range(900):
        grade, toxic = i % 3, i % 5 == 0
        words = rng.choices(WORDS, k=40) + ["spleen"] * toxic + ["fine", "lucid"][:grade]
        rng.shuffle(words)
        rows.append((i, " ".join(words), grade, int(toxic), 0.5))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int, toxicity_score double").cache()


def odd(spark):
    return spark.createDataFrame([(1, None), (2, ""), (None, "spleen"), (3, "w1 " * 60_000), (3, "w1")], "doc_id long, text string")


def test_features_tell_order_and_distance():
    assert len(text_features("a b a b")) == 2 and len(text_features(None)) == 0
    assert set(text_features("a b", (1,))) != set(text_features("b a", (1,)))
    assert set(text_features("a x b", (1, 2))) > set(text_features("a x b", (1,)))


def test_toxicity_on_held_out_documents(spark, documents):
    known = documents.where("doc_id < 600").select("doc_id", "toxic")
    model = train_toxicity(documents, known, rows=500)
    assert 0 < len(model) < 5_000
    scored = toxicity_scores(documents, model).where("doc_id >= 600").collect()
    assert np.mean([(r.toxicity_score >= 0.5) == r.toxic for r in scored]) > 0.95
    assert all(0 <= r.toxicity_score <= 1 for r in toxicity_scores(odd(spark), model).collect())
    assert toxicity_scores(odd(spark), train_toxicity(documents, known.limit(0))).first().toxicity_score == 0.5


def test_quality_grades_on_held_out_documents(spark, documents):
    known = documents.where("doc_id < 600").select("doc_id", "quality")
    model = train_quality(documents, known)
    scored = quality_scores(documents, model, grade=2).where("doc_id >= 600").collect()
    mean = [np.mean([r.expected_grade for r in scored if r.quality == g]) for g in range(3)]
    assert mean[0] < 0.5 < mean[1] < 1.5 < mean[2]
    assert np.mean([(r.tail_probability >= 0.5) == (r.quality == 2) for r in scored]) > 0.85
    assert quality_scores(odd(spark), model).count() == 5
    assert quality_scores(odd(spark), train_quality(documents, known.where(F.lit(False)))).first().expected_grade == 0


def test_thresholds_stay_ordered():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 5, 300)
    _, thresholds = fit_ordinal([np.array([g]) for g in grades], grades, 5)
    assert len(thresholds) == 4 and (np.diff(thresholds) > 0).all()
