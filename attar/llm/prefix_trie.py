"""Conversations merged into a trie of shared beginnings, to see what a prefix cache would save.

Every distinct beginning of a conversation is a node. The trie is built by van Emde Boas recursion: all conversations are cut at half
the greatest depth. What lies above the cut forms one trie, what lies below forms one trie for each distinct upper part,
and all of these have half the depth and are cut again together. At depth one the nodes are single turns. On the way back, the totals of
the lower tries are grafted onto the nodes above them. So a conversation of n turns takes log n rounds, and no task needs to hold one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attar.sources.storage import new_run_folder

TOTALS = ["n_leaves", "saved_tokens"]


def count_words(text: Column) -> Column:
    """Runs of signs other than spaces and ASCII line and tab characters."""
    return F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")).cast("long")


def _half(depth: str, size: int) -> tuple[Column, Column]:
    """(number of the trie of ``size`` levels that a depth lies in, whether it lies in its upper half)."""
    place = F.col(depth) - 1
    return F.floor(place / size).alias("block"), place % size < size // 2


def _name_tries(turns: DataFrame, size: int, written) -> DataFrame:
    """Add ``trie`` to every turn: equal for turns at the same depth if all turns before them are equal."""
    named = turns.withColumn("trie", F.lit(0).cast("long"))
    while size > 1:
        block, upper = _half("depth", size)
        # The turns hashed with their depths, combined in any order, name the upper part.
        cut = (named.where(upper).groupBy("conv_id", block).agg(F.bit_xor(F.xxhash64("depth", "turn")).alias("cut")))
        # Conversations that end above the cut take no part in the join.
        lower = (named.where(~upper).withColumn("block", block).join(cut, ["conv_id", "block"])
                 .withColumn("trie", F.xxhash64("trie", "cut")).select(named.columns))
        named, size = written(f"cut{size}", named.where(upper).unionByName(lower)), size // 2
    return named


def _graft_totals(nodes: DataFrame, paths: DataFrame, size: int, written) -> DataFrame:
    """Sum TOTALS over the subtree of every node; ``paths`` tells the node of each conversation at each depth."""
    span = 2
    while span <= size:
        block, upper = _half("depth", span)
        # The tops of the lower tries, summed by the node they hang on, which is the deepest of the upper trie.
        tops = (nodes.where((F.col("depth") - 1) % span == span // 2).groupBy("parent")
                .agg(F.min("conv_id").alias("conv_id"), F.first(block).alias("block"), *(F.sum(c).alias(c) for c in TOTALS)))
        above = paths.where(upper).select("conv_id", block, "node").join(tops, ["conv_id", "block"])
        grafts = above.groupBy("node").agg(*(F.sum(c).alias(f"more_{c}") for c in TOTALS))
        sums = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in TOTALS}
        nodes = written(f"graft{span}", nodes.join(grafts, "node", "left").withColumns(sums).select(nodes.columns))
        span *= 2
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and (conv_id, node) telling where every conversation ends.

    ``turns`` has conv_id, depth (1, 2, ... without gaps), role and text; ``conversations`` has the conv_id of all of them, also of those
    without turns. A node has: node, its name; conv_id, the smallest conversation through it; depth, 0 for the root; parent_conv_id;
    n_convs, conversations through it; n_children; and over its subtree n_leaves and saved_tokens. The latter is the words that a cache
    saves: those of each node's last turn for every conversation but one.

    Null roles and texts are empty ones. Repeated conversation ids count once, null ones not at all, and other columns are ignored.
    Without conversations there are no nodes. Turns and beginnings are compared by 64-bit hashes.
    """
    spark, folder = turns.sparkSession, new_run_folder(turns.sparkSession, "trie")

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = written("turns", turns.where("conv_id is not null").select("conv_id", F.col("depth").cast("long").alias("depth"),
                                                                      F.xxhash64(role, text).alias("turn"), count_words(text).alias("words")))
    deepest = turns.agg(F.max("depth")).first()[0] or 0
    size = 1 << max(math.ceil(math.log2(max(deepest, 1))), 0)
    paths = _name_tries(turns, size, written).withColumn("node", F.xxhash64("depth", "trie", "turn"))
    # Turns that follow equal beginnings share a trie, which therefore stands for their parent.
    nodes = paths.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"))
    up = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = written("nodes", nodes.join(up, ["conv_id", "depth"], "left"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children.where("node is not null"), "node", "left").select(
        "node", "parent", "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    nodes = _graft_totals(written("children", nodes), paths, size, written)

    everyone = conversations.where("conv_id is not null").select("conv_id").distinct()
    tops = nodes.where("depth = 1").agg(F.count("*").alias("n_children"), *(F.sum(c).alias(c) for c in TOTALS))
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").join(F.broadcast(tops)).select(
        F.lit(0).cast("long").alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))
    first = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    smallest = root.select(F.col("conv_id").alias("root_conv_id"))
    below = (nodes.join(first, "parent", "left").join(F.broadcast(smallest))
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "root_conv_id")).select(root.columns))
    last = turns.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = (everyone.join(last.join(paths, ["conv_id", "depth"]).select("conv_id", "node"), "conv_id", "left")
            .select("conv_id", F.coalesce("node", F.lit(0)).alias("node")))
    return root.unionByName(below), ends
