"""The documents that match each search text best, by dense matrix products over tiles.

A document's score is the sum, over the terms it shares with the search text, of a term weight (rare terms weigh more) times an
impact (frequent terms in short documents count more). Search texts use few distinct terms, so their vocabulary is numbered
compactly, and a tile of documents becomes a small dense matrix of impacts. One matrix product then scores all of the tile's documents
for all search texts of a block.

Weights and impacts are whole numbers, and each product covers only so many terms that its sums stay below 2^53. So the products are
exact in floating point, equal scores are really equal, and ties can be broken by document id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attar.sources.storage import new_run_folder

BEST = 50
# Search texts are scored in blocks of so many texts, which also end after so many terms. Both bound what every task receives.
BLOCK_ITEMS = 512
BLOCK_TERMS = 20_000
TILE_DOCUMENTS = 512
TILE_TERMS = 8192
# No impact reaches this: 10^9 * tf div (1000 * tf + 20 * m) with tf, m >= 1.
_IMPACT_BOUND = 10 ** 6
_NO_ID = (1 << 63) - 1
_IN_TERMS = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_LOWER = bytes(c if c in _IN_TERMS else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any signs beyond ASCII, as UTF-8; only A-Z are lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


def item_blocks(items: DataFrame, most_items: int, most_terms: int) -> Iterator[list[tuple[object, set[bytes]]]]:
    """(item_id, terms) of all search texts, in blocks of bounded size; texts under one id are one search."""
    texts = items.groupBy("item_id").agg(F.collect_set("text").alias("texts")).orderBy("item_id")
    block, count = [], 0
    for item in texts.toLocalIterator():
        own = {term for text in item["texts"] for term in terms(text)}
        if block and (len(block) == most_items or count + len(own) > most_terms):
            yield block
            block, count = [], 0
        block.append((item["item_id"], own))
        count += len(own)
    if block:
        yield block


def _term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of every document with a term; only the vocabulary's terms are listed."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = terms(text)
                if words:
                    found = Counter(words)
                    known = [(vocabulary[word], found[word]) for word in found.keys() & vocabulary.keys()]
                    rows.append((doc, len(words), [term for term, _ in known], [n for _, n in known]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_terms", "terms", "counts"])

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")
    return documents.select(ids, "text").mapInPandas(count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def _best_of(rows: pd.DataFrame, best: int) -> pd.DataFrame:
    """The ``best`` rows of each item by score, then doc_id."""
    rows = rows.iloc[np.lexsort((rows["doc_id"], -rows["score"], rows["item"]))]
    return rows[rows.groupby("item").cumcount() < best]


def _score_block(counted: DataFrame, block: list[tuple[object, set[bytes]]], vocabulary: dict[bytes, int], best: int) -> DataFrame:
    """(item, doc_id, score): the best documents that each task saw for each item of the block."""
    n_documents, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.float64)
    of_item = np.array([(i, vocabulary[term]) for i, (_, own) in enumerate(block) for term in own], np.int64).reshape(-1, 2)
    tile_terms = int(min(TILE_TERMS, (1 << 53) // (_IMPACT_BOUND * max(weights.max(initial=1), 1))))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.zeros((len(block), len(weights)))
        wanted[of_item[:, 0], of_item[:, 1]] = weights[of_item[:, 1]]
        kept = pd.DataFrame({"item": np.empty(0, np.int64), "doc_id": np.empty(0, np.int64), "score": np.empty(0, np.int64)})
        least = np.ones(len(block), np.int64)
        for batch in batches:
            for at in range(0, len(batch), TILE_DOCUMENTS):
                tile = batch.iloc[at:at + TILE_DOCUMENTS]
                sizes = tile["terms"].map(len).to_numpy()
                if not sizes.sum():
                    continue
                column, row = np.repeat(np.arange(len(tile)), sizes), np.concatenate(tile["terms"].to_numpy())
                found = np.concatenate(tile["counts"].to_numpy())
                length = 50 + 50 * tile["n_terms"].to_numpy() * n_documents // n_terms
                impacts = np.zeros((len(weights), len(tile)))
                impacts[row, column] = 1_000_000_000 * found // (1000 * found + 20 * length[column])
                scores = np.zeros((len(block), len(tile)), np.int64)
                for first in range(0, len(weights), tile_terms):
                    part = slice(first, first + tile_terms)
                    scores += (wanted[:, part] @ impacts[part]).astype(np.int64)
                # Documents as good as the last of the best so far stay, as a smaller id may win.
                item, doc = np.nonzero(scores >= least[:, None])
                new = pd.DataFrame({"item": item, "doc_id": tile["doc_id"].to_numpy()[doc], "score": scores[item, doc]})
                kept = _best_of(pd.concat([kept, new]), best)
                last = kept.groupby("item")["score"].agg(["size", "min"])
                last = last[last["size"] == best]
                least[last.index] = last["min"]
        yield kept

    return counted.mapInPandas(score, "item int, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of every search text by score, equal scores by ascending doc_id.

    Only scores above zero count. Null and empty texts have no terms, so they match nothing and don't enter the statistics. Repeated
    documents are ranked each. Documents without an id come after others of equal score. Several texts under one item_id
    search together, also those under a null one. Other columns are ignored.
    """
    spark, found = documents.sparkSession, []
    for block in item_blocks(items, BLOCK_ITEMS, BLOCK_TERMS):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(own for _, own in block))))}
        folder = new_run_folder(spark, "terms")
        _term_counts(documents, vocabulary).write.parquet(folder)
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        scored = _score_block(spark.read.parquet(folder), block, vocabulary, best)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        # At most BLOCK_ITEMS rows.
        found.append(ranked.join(F.broadcast(ids), "item").select(
            "item_id", "rank", F.when(F.col("doc_id") < _NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark text."""
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
