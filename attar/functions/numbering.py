"""Consecutive numbering of a whole table in a given order, without a single-task window.

A global ``row_number()`` sorts every row in one task. Instead the table is
range-partitioned on the order, each partition is numbered locally, and the
partition sizes (one number per partition) are turned into offsets. The sorted
layout is checkpointed once, so the sizes and the local numbers come from the
same physical partitions even if a task is retried. How many partitions there
are follows the size of the table. The order columns must make rows unique for
the result to be deterministic.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def consecutive_rank(df: DataFrame, order: list[Column], name: str = "rank",
                     start: int | Column = 1, tasks: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` across the whole table, in ``tasks`` tasks if given."""
    from attar.sources.storage import checkpoint_root

    start_col = start if isinstance(start, Column) else F.lit(start)
    checkpoint_root(df.sparkSession)
    layout = df.repartitionByRange(*([tasks] if tasks else []), *order).sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    sizes = dict(layout.groupBy(pid.alias("_pid")).count().collect())
    before = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0))
    # Local position: monotonically_increasing_id packs the partition id in the
    # upper bits and the in-partition position (in sorted order) in the lower 33.
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    offset = F.get(F.lit(before).cast("array<bigint>"), pid)
    return layout.withColumn(name, (start_col + offset + local).cast("bigint"))
