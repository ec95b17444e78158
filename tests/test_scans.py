"""Distributed numbering and running aggregates against plain Python."""

import random

from pyspark.sql import functions as F

from attar.functions.fold import KeyFold, ordered_fold
from attar.functions.numbering import consecutive_rank
from attar.functions.scan import running


def test_consecutive_rank_is_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1, 2, 3]), i) for i in rng.sample(range(10_000), 3000)]
    df = spark.createDataFrame(rows, "k int, seq long")
    ranked = consecutive_rank(df, [F.col("k"), F.col("seq")])
    got = {(r.k, r.seq): r.rank for r in ranked.collect()}
    order = sorted(rows, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
    assert [got[t] for t in order] == list(range(1, len(rows) + 1))


def test_small_tables_are_not_spread_over_all_shuffle_partitions(spark):
    df, before = spark.range(100), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert consecutive_rank(df, [F.col("id")]).rdd.getNumPartitions() < 8
        assert ordered_fold(df, ["id"], ["id"], df.schema, lambda key: KeyFold()).rdd.getNumPartitions() < 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_running_sums_and_maxima_per_key_across_chunks(spark):
    rng = random.Random(3)
    # One hot key holds most rows, so it spans many chunks.
    rows = [(1 if rng.random() < 0.7 else rng.choice([2, None]), i, rng.randint(-9, 9)) for i in range(1500)]
    df = spark.createDataFrame(rows, "k int, seq long, v int")
    out = running(df, ["k"], ["seq"], sums={"s": F.col("v")}, maxes={"m": F.col("v")}, chunk=40)
    got = {(r.k, r.seq): (r.s, r.m) for r in out.collect()}
    acc, want = {}, {}
    for k, s, v in rows:
        cs, cm = acc.get(k, (0, None))
        cs, cm = cs + v, v if cm is None else max(cm, v)
        acc[k] = (cs, cm)
        want[(k, s)] = (cs, cm)
    assert got == want


def test_exclusive_running_values(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, -1, 7, 7, 2])], "seq long, v int")
    out = running(df, [], ["seq"], sums={"s": F.col("v")}, maxes={"m": F.col("v")}, inclusive=False, chunk=2)
    got = [(r.s, r.m) for r in out.orderBy("seq").collect()]
    assert got == [(0, None), (5, 5), (4, 5), (11, 7), (18, 7)]


def test_running_small_groups_take_the_window_path(spark):
    df = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (2, 1, 10)], "k int, seq long, v int")
    out = running(df, ["k"], ["seq"], sums={"s": F.col("v")})
    assert sorted((r.k, r.seq, r.s) for r in out.collect()) == [(1, 1, 2), (1, 2, 5), (2, 1, 10)]
