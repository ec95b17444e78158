"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints within a few
differing bits are linked, and linked documents form a group.

Comparing all fingerprints with each other would be quadratic. They are cut into segments instead:
if two of them differ in at most ``distance`` bits, at least one pair of segments differs in very few.
Every fingerprint therefore visits the buckets of all segment values in a small Hamming ball around its own
segments, and the fingerprints that meet in a bucket are compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.llm.components import connected_components
from attar.sources.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Three segments of 21 to 22 bits keep buckets small up to some hundred million distinct fingerprints; use two beyond.
SEGMENTS = 3
# A bucket with more fingerprints is compared in parts, each pair of parts by itself.
BUCKET_ROWS = 50_000
# Buckets up to this size are compared pair by pair; in larger ones a spanning forest of the links is enough.
SMALL_BUCKET = 32
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit number; zero if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = hashes[at:at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row_key, fingerprint) for every row of ``documents``: hash of doc_id and text, and SimHash as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), of("text").alias("fingerprint"))


def segment_balls(distance: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """(shift, width, XOR masks) of every segment to look up, so that no pair within ``distance`` bits is missed."""
    radius, rest = divmod(distance, segments)
    balls, shift = [], 0
    for s in range(segments):
        width = 64 // segments + (s < 64 % segments)
        own = radius if s <= rest else radius - 1
        masks = [sum(1 << b for b in bits) for r in range(own + 1) for bits in combinations(range(width), r)]
        if masks:
            balls.append((shift, width, masks))
        shift += width
    return balls


def _bucket_rows(distinct: DataFrame, balls: list[tuple[int, int, list[int]]]) -> DataFrame:
    """A row (bucket, fingerprint, own) per bucket that a fingerprint visits; own: the bucket of its own segment."""

    def visits(number: int, shift: int, width: int, masks: list[int]) -> Column:
        own = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1))
        return F.transform(F.lit(masks).cast("array<long>"), lambda mask: F.struct(
            (own.bitwiseXOR(mask) * len(balls) + number).alias("bucket"), (mask == 0).alias("own")))

    rows = F.concat(*(visits(i, *ball) for i, ball in enumerate(balls)))
    return distinct.select("fingerprint", F.explode(rows).alias("v")).select("v.bucket", "fingerprint", "v.own")


def _differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _forest(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all values which chains of links connect; at most one for each value."""
    left = np.unique(values)
    while len(left):
        queue, left = [left[:1]], left[1:]
        while queue and len(left):
            for value in queue.pop():
                near = _differing_bits(left, value) <= distance
                if near.any():
                    found, left = left[near], left[~near]
                    yield np.full(len(found), value), found
                    queue.append(found)


def _links_in_buckets(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links among the rows of each bucket part; the rows arrive sorted by it."""
    names = ["bucket", "low", "high"]

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys, prints, own = rows[names].to_numpy(), rows["fingerprint"].to_numpy(), rows["own"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(rows)])
        group = np.repeat(np.arange(len(starts)), sizes)
        mine = np.flatnonzero(own & (sizes[group] > 1) & (sizes[group] <= SMALL_BUCKET))
        count = sizes[group[mine]]
        left = np.repeat(mine, count)
        right = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts[group[mine]], count)
        a, b = prints[left], prints[right]
        near = (a != b) & (_differing_bits(a, b) <= distance)
        yield pd.DataFrame({"a": a[near], "b": b[near]})
        for g in np.flatnonzero(sizes > SMALL_BUCKET):
            part = slice(starts[g], starts[g] + sizes[g])
            if own[part].any():
                for a, b in _forest(prints[part], distance):
                    yield pd.DataFrame({"a": a, "b": b})

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch[names].iloc[-1]
        if waiting and (waiting[-1][names].iloc[-1] == last).all() and (batch[names].iloc[0] == last).all():
            waiting.append(batch)
            continue
        tail = (batch[names] == last).all(axis=1).to_numpy()
        yield from links(pd.concat([*waiting, batch[~tail]]))
        waiting = [batch[tail]]
    if waiting:
        yield from links(pd.concat(waiting))


def near_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE, segments: int = SEGMENTS,
                      bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that join every two distinct fingerprints within ``distance`` bits, directly or through others."""
    rows = _bucket_rows(distinct, segment_balls(distance, segments))
    large = (rows.groupBy("bucket").count().where(F.col("count") > bucket_rows)
             .select("bucket", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    mine = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    rows = (rows.join(large, "bucket", "left").withColumn("mine", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .select("bucket", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
                    "fingerprint", "own"))
    # A pair of parts compares fingerprints that only visit the bucket as well, so each part keeps the flag.
    rows = rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return rows.mapInPandas(lambda batches: _links_in_buckets(batches, distance), "a long, b long")


def _grouped_rows(documents: DataFrame, shingle_words: int, distance: int, segments: int) -> DataFrame:
    """(doc_id, row_key, fingerprint, component, component_id) for every row; row_key is a hash of doc_id and text."""
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    components = connected_components(near_fingerprints(distinct.select("fingerprint"), distance, segments))
    grouped = (distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    names = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return prints.join(grouped.select("fingerprint", "component"), "fingerprint").join(names, "component")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                          segments: int = SEGMENTS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    component_id is the smallest doc_id in the group. Null and empty texts have fingerprint zero and are
    linked like any other. Repeated rows stay, rows with a null doc_id are grouped but never name a group,
    and other columns are ignored.
    """
    return _grouped_rows(documents, shingle_words, distance, segments).select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                      segments: int = SEGMENTS) -> DataFrame:
    """One row of every near-duplicate group of ``documents``, with all its columns.

    The row with the smallest doc_id stays; of several with that doc_id, or of a group without any, one that does not depend
    on the order of the rows. Different texts under one doc_id are documents of their own.
    """
    rows = _grouped_rows(documents, shingle_words, distance, segments)
    kept = (rows.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component", "component_id")
            .agg(F.min("row_key").alias("row_key")).select("row_key", F.hash("component_id").alias("doc_key")))
    keyed = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row_key"), F.hash("doc_id").alias("doc_key"))
    # Joined and freed of repeated rows by the same keys, so the texts are shuffled once.
    keys = ["row_key", "doc_key"]
    return keyed.join(kept.hint("shuffle_hash"), keys).dropDuplicates(keys).select("document.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint in hex and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
