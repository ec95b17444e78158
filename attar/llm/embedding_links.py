"""Near-duplicate embeddings by randomly rotated binary codes.

Vectors are unit-scaled, turned by one random rotation and coded by the signs of their components, one bit each. With the
stored cosine between a vector and its own code (the correction factor), the code gives an unbiased estimate of the inner product
with any other vector, and a bound on its error. Pairs whose estimate cannot reach the threshold are dropped; only the
others are computed exactly, in double precision. The bound is certain, so no link is lost.

Vectors are compared within a label, in pairs of equally small blocks, so a label with a third of all vectors is many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.llm.components import connected_components
from attar.sources.storage import ensure_checkpoint_dir

MIN_COSINE = 0.93
BLOCK_ROWS = 2048
_ROWS_AT_ONCE = 256


def random_rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(units: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, factors) of unit vectors: packed sign bits, and the cosine between each rotated vector and its code."""
    turned = units @ rotation
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(units.shape[1])


def may_reach(codes: np.ndarray, factors: np.ndarray, turned: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which of the coded vectors (rows) may have ``min_cosine`` or more with which rotated vectors (columns).

    A code is factor times its vector plus a part at right angles to it, of length sqrt(1 - factor^2). With a vector of cosine c the
    latter's product is at most sqrt(1 - c^2) times as long, which bounds the code's product from below.
    """
    size = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    products = signs @ turned.T.astype(np.float32) / np.float32(np.sqrt(size))
    lowest = factors * min_cosine - np.sqrt(np.maximum(1 - factors ** 2, 0) * (1 - min_cosine ** 2))
    return products >= (lowest - 1e-4)[:, None]


def _link_rows(block: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """(vector, n_links, root) for the vectors of a pair of blocks; root: the smallest vector linked through the block."""
    sides = block["side"].to_numpy()
    vectors = np.stack(block["embedding"].to_numpy()).astype(np.float64)
    ids, copies = block["vector"].to_numpy(), block["copies"].to_numpy()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = bool(block["low"].iat[0] == block["high"].iat[0])
    left = np.arange(len(ids)) if same else np.flatnonzero(sides == 0)
    right = left if same else np.flatnonzero(sides == 1)
    rotation = random_rotation(units.shape[1])
    codes, factors = encode(units[left], rotation)
    turned = units[right] @ rotation
    links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    order = np.argsort(ids, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(ids))
    pairs = []
    for at in range(0, len(left), _ROWS_AT_ONCE):
        rows = left[at:at + _ROWS_AT_ONCE]
        near = may_reach(codes[at:at + _ROWS_AT_ONCE], factors[at:at + _ROWS_AT_ONCE], turned, min_cosine)
        some_rows, some_columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        a, b = rows[some_rows], right[some_columns]
        linked = near[np.ix_(some_rows, some_columns)] & (units[a] @ units[b].T >= min_cosine) & (a[:, None] != b[None, :])
        links[a] += linked @ copies[b]
        if not same:
            links[b] += copies[a] @ linked
        i, j = np.nonzero(linked)
        pairs.append(np.stack([a[i], b[j]]))
    a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), int)
    roots = rank.copy()
    while len(a):  # the smallest rank spreads over the links, and roots take their own roots
        before = roots.copy()
        np.minimum.at(roots, a, before[b])
        np.minimum.at(roots, b, before[a])
        roots = np.minimum(roots, roots[order[roots]])
        if (roots == before).all():
            break
    found = links > 0
    return pd.DataFrame({"vector": ids[found], "n_links": links[found], "root": ids[order[roots[found]]]})


def embedding_links(embeddings: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding, label).

    Rows with equal labels and a cosine of ``min_cosine`` or more are linked. n_links counts the other rows linked directly,
    component_id is the smallest vec_id reachable, and kept marks the row that stands for its component. Rows with a null
    label or vec_id, and vectors that are null, empty, zero or hold null or non-finite components link with nothing; so do
    vectors of unequal length. Repeated rows count as rows of their own, and so do different vectors under one vec_id.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    vector = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    rows = embeddings.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    usable_rows = rows.where("usable").withColumn("size", F.size("embedding"))
    # Equal vectors are compared once, and count as many links as they have rows. Their numbers are fixed by the checkpoint.
    distinct = (usable_rows.groupBy("label", "size", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                .withColumn("vector", F.monotonically_increasing_id()).checkpoint())
    blocks = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("vector"), F.col("blocks")).cast("int")
    paired = (distinct.join(blocks, ["label", "size"]).withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("label", "size", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
                      (F.col("mine") > F.col("other")).cast("int").alias("side"), "vector", "copies", "embedding"))
    found = (paired.groupBy("label", "size", "low", "high")
             .applyInPandas(lambda block: _link_rows(block, min_cosine), "vector long, n_links long, root long").checkpoint())
    components = connected_components(found.select("vector", "root")).withColumnRenamed("node", "vector")
    names = (distinct.join(components, "vector").groupBy("component").agg(F.min("first_id").alias("component_id")))
    per_vector = (distinct.join(found.groupBy("vector").agg(F.sum("n_links").alias("n_links")), "vector", "left")
                  .join(components.join(names, "component"), "vector", "left")
                  .select("label", "embedding", F.lit(True).alias("usable"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component_id", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(per_vector, ["label", "embedding", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and representative of every embedding."""
    return embedding_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
