"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attar.sources.storage import ensure_checkpoint_dir


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour (or the node itself)."""
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    smallest = both.groupBy("node").agg(F.min("parent").alias("smallest"))
    return (both.join(smallest, "node").where(F.col("parent") > F.col("node"))
            .select(F.col("parent").alias("node"), F.least("node", "smallest").alias("parent")).distinct())


def _merge_parents(links: DataFrame) -> DataFrame:
    """Leave every node its smallest parent, and hang its other parents on that one."""
    smallest = links.groupBy("node").agg(F.min("parent").alias("smallest"))
    moved = (links.join(smallest, "node").where(F.col("parent") != F.col("smallest"))
             .select(F.col("parent").alias("node"), F.col("smallest").alias("parent")))
    return moved.unionByName(smallest.withColumnRenamed("smallest", "parent")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose first two columns are linked nodes.

    ``component`` is the smallest node reachable. Links from a node to itself and links with a
    null end are ignored, so nodes that have no other link are absent. The number of rounds grows with the
    logarithm of a component's diameter. Every round is a few aggregations and joins over the
    links and ends in a reliable checkpoint, so that neither the driver nor one task holds a component.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    links = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint())
    before = None
    while (now := _signature(links)) != before and now[0]:
        before = now
        links = _merge_parents(_hang_on_smallest(links)).checkpoint()
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(roots)
