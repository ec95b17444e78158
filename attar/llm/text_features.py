"""Hashed text features and bounded training samples for the linear text models."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 20
WORD = re.compile(r"\w+")
_MOST_WORDS = 100_000


class _WordHashes(dict):
    """Hash of a word; those of the words seen first are kept."""

    def __missing__(self, word: str) -> int:
        value = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        if len(self) < _MOST_WORDS:
            self[word] = value
        return value


_word_hashes = _WordHashes()


def text_features(text: str | None, gaps: tuple[int, ...] = (), bits: int = FEATURE_BITS) -> np.ndarray:
    """Distinct hashed features of a whole text: words, and pairs of words ``gap`` places apart for each gap.

    A gap of 1 gives bigrams, larger ones skip-grams. Letter case is ignored. Null and empty texts have none.
    """
    words = WORD.findall((text or "").lower())
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    groups = [hashes]
    for gap in gaps:
        # An odd factor per gap keeps pairs of the same words at other distances, or in other order, apart.
        groups.append((hashes[:-gap] * np.uint64(0x9E3779B97F4A7C15 + 2 * gap) + hashes[gap:]) * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = np.concatenate(groups)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((mixed >> np.uint64(64 - bits)).astype(np.int64))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents, the same ones on every run.

    Rows with a null doc_id or label are left out; a doc_id labelled twice counts with its larger label, and one with several texts with the first of
    them in alphabetical order.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` pairs of numbers.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def train_in_one_task(sample: DataFrame, train: Callable[[list[str | None], np.ndarray], pd.DataFrame], schema: str) -> pd.DataFrame:
    """Run ``train(texts, labels)`` over a bounded sample in one executor task; only its result reaches the driver."""

    def fit(batches):
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches]).sort_values("doc_id")
        yield train(rows["text"].tolist(), rows["label"].to_numpy(np.float64))

    return sample.select("doc_id", "text", "label").coalesce(1).mapInPandas(fit, schema).toPandas()


def held_in(doc_id: str = "doc_id", folds: int = 5):
    """Condition for the rows a model may learn from; the others, one in ``folds`` and those without an id, are held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds != 0, F.lit(False))
