"""Running sums and maxima in a fixed order, split into bounded chunks.

A window ``partitionBy(key).orderBy(seq)`` puts every row of a key in one
task, so one hot key stalls the stage. Here rows are first numbered densely
in (key, order), cut into chunks of at most ``chunk`` rows, and each running
value is the chunk-local running value combined with the total of the key's
earlier chunks. Only the first key of a chunk can have earlier ones, so these
totals are at most one row per chunk and every task gets them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attar.functions.numbering import consecutive_rank

DEFAULT_CHUNK = 1 << 16


def running(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column] | None = None,
            maxes: dict[str, Column] | None = None, inclusive: bool = True,
            chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add running sums / maxima per key in ``order`` (inclusive or exclusive of the row).

    ``order`` must make rows unique within a key. Exclusive maxima of the first
    row are null; exclusive sums of the first row are 0.
    """
    sums = sums or {}
    maxes = maxes or {}
    frame_end = Window.currentRow if inclusive else -1
    vals = {f"_s_{n}": e for n, e in sums.items()} | {f"_m_{n}": e for n, e in maxes.items()}
    base = df.select("*", *[e.alias(n) for n, e in vals.items()])
    ranked = consecutive_rank(base, [F.col(c) for c in keys + order], "_r")
    ranked = ranked.withColumn("_chunk", F.floor((F.col("_r") - 1) / F.lit(chunk)))
    part = keys + ["_chunk"]
    totals = ranked.groupBy(*part).agg(
        *[F.sum(f"_s_{n}").alias(f"_ts_{n}") for n in sums],
        *[F.max(f"_m_{n}").alias(f"_tm_{n}") for n in maxes])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, F.count("*").over(earlier).alias("_earlier"),
        *[F.coalesce(F.sum(f"_ts_{n}").over(earlier), F.lit(0)).alias(f"_os_{n}") for n in sums],
        *[F.max(f"_tm_{n}").over(earlier).alias(f"_om_{n}") for n in maxes]).where("_earlier > 0")
    local = Window.partitionBy(*part).orderBy("_r").rowsBetween(Window.unboundedPreceding, frame_end)
    with_local = ranked.select(
        *df.columns, *part if not keys else ["_chunk"],
        *[F.coalesce(F.sum(f"_s_{n}").over(local), F.lit(0)).alias(f"_ls_{n}") for n in sums],
        *[F.max(f"_m_{n}").over(local).alias(f"_lm_{n}") for n in maxes])
    off = offsets.select(*[F.col(c).alias(f"_k_{c}") for c in part],
                         *[c for c in offsets.columns if c.startswith("_o")])
    cond = None
    for c in part:
        e = with_local[c].eqNullSafe(off[f"_k_{c}"])
        cond = e if cond is None else cond & e
    joined = with_local.join(F.broadcast(off), cond, "left")
    out_cols = [with_local[c] for c in df.columns]
    for n in sums:
        out_cols.append((F.col(f"_ls_{n}") + F.coalesce(F.col(f"_os_{n}"), F.lit(0))).alias(n))
    for n in maxes:
        out_cols.append(F.greatest(F.col(f"_lm_{n}"), F.col(f"_om_{n}")).alias(n))
    return joined.select(*out_cols)
