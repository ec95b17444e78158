"""Shared pieces of the change jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attar.sources.shop import Shop


@dataclass
class ChangeResult:
    """New tables after a batch of posts, one outcome row per distinct post, and side tables."""

    shop: Shop
    outcomes: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)


def posts(shop: Shop, *commands: str) -> DataFrame:
    """The distinct posts (redeliveries share a seq) of the given commands, or all without any."""
    cmd = shop.shop_command
    chosen = cmd.where(F.col("command").isin(*commands)) if commands else cmd
    return chosen if shop.distinct_posts else chosen.dropDuplicates(["seq"])


def first_failure(*rules: tuple[Column, str]) -> Column:
    """Reason of the first failing rule (conditions are 'fails' predicates), or null."""
    expr = None
    for cond, reason in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def max_or_zero(df: DataFrame, c: str) -> DataFrame:
    """One-row frame `m` = largest non-null value of column c, 0 when none."""
    return df.agg(F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias("m"))


def with_offset(df: DataFrame, base: DataFrame, rank_col: str, out: str) -> DataFrame:
    """out = base.m + rank_col, where base is a one-row frame (broadcast by construction)."""
    return df.crossJoin(F.broadcast(base)).withColumn(out, (F.col("m") + F.col(rank_col)).cast("bigint")).drop("m")
