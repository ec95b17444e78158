"""Spreading a large table's keys over enough tasks.

Shop tables compress to a few bytes a row, so a file split or shuffle partition of a moderate size can hold tens of
millions of rows. Grouping them by an almost unique key then takes gigabytes in one task. Here the number of tasks
follows the number of rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1 << 20


def key_tasks(table: DataFrame) -> int:
    """So many tasks that each gets about a million rows of the table, but no core stays idle."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


def spread_by_key(table: DataFrame, *keys: str) -> DataFrame:
    """The table with equal keys in one task each. Grouping by these keys (or more columns) needs no further shuffle."""
    return table.repartition(key_tasks(table), *keys)
