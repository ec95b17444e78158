"""Turns raw documents into packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again for the next one. The
stages that filter or mask keep the columns of ``documents``; the last returns where each piece of a document is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.llm.benchmark_overlap import find_overlaps
from attar.llm.packing import default_tokenizer, pack_pieces, tokenized_pieces
from attar.llm.personal_data import masked_documents, train_tagger
from attar.llm.simhash import one_of_each_group
from attar.llm.toxicity import THRESHOLD, toxicity_of, train_toxicity
from attar.sources.storage import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity_of(spark, model)("text") < THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest doc_id."""
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    found = (find_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
             .select(F.col("doc_id").alias("hit_doc"), F.col("text_hash").alias("hit_text")))
    same = docs["doc_id"].eqNullSafe(found["hit_doc"]) & (F.xxhash64(docs["text"]) == found["hit_text"])
    return docs.join(found, same, "left_anti")


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return masked_documents(docs, train_tagger(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece, with the training sequence it belongs to and its place there."""
    return pack_pieces(tokenized_pieces(docs, default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result stays in a new folder under the checkpoint folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
