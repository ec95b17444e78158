"""Ordered folds per key, streamed through sorted partitions.

``applyInPandas`` materialises every group as one pandas frame and pays a
fixed cost per group. Here rows are hash-partitioned on the key and sorted by
(key, order) inside each partition; ``mapInPandas`` then walks the Arrow
batches once, keeping state only for the key being read. A key's rows may
span batches, and memory stays bounded by the fold's own state whatever the
key's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class KeyFold:
    """One key's fold: ``step`` per row in order, ``finish`` after the key's last row."""

    def step(self, row) -> Iterable[tuple]:
        raise NotImplementedError

    def finish(self) -> Iterable[tuple]:
        return ()


def _value(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def ordered_fold(df: DataFrame, keys: list[str], order: list[str], schema: T.StructType,
                 make: Callable[[tuple], KeyFold]) -> DataFrame:
    """Run ``make(key)`` over each key's rows in ``order``; returns the folds' output rows."""
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for pdf in batches:
            out: list[tuple] = []
            idx = [pdf.columns.get_loc(c) for c in keys]
            for r in pdf.itertuples(index=False):
                k = tuple(_value(r[i]) for i in idx)
                if state is None or k != key:
                    if state is not None:
                        out.extend(state.finish())
                    key, state = k, make(k)
                out.extend(state.step(r))
            if out:
                yield pd.DataFrame(out, columns=names)
        if state is not None:
            tail = list(state.finish())
            if tail:
                yield pd.DataFrame(tail, columns=names)

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(run, schema)
