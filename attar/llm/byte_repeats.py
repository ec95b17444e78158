"""Long byte strings that documents repeat, removed wherever they are not the first: suffix ranks by prefix doubling.

A string of ``length`` bytes that starts at two places is found by ranking positions by what follows them. Positions start with
the rank of a short string and get the rank of one twice as long from the pair (own rank, rank one offset ahead). Positions
whose rank is unique can't repeat and drop out, so every round sorts fewer rows.

Ranking every byte would shuffle many times the size of the texts. The doubling therefore runs over anchors first: positions chosen
by content alone, at least one in any string of ``length`` bytes, so that equal strings hold the same anchors. That settles
the inside of long repeats. Near their ends every byte position is then ranked by its pair of half strings, which is exact to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attar.sources.storage import new_run_folder, remove_folder

LENGTH = 100
# Long texts are worked through in slices of so many bytes.
SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
# A document is known by its id and a hash of its text, so that different texts under one id stay apart.
DOC = ["doc", "version"]


class _Grams:
    """Hashes of all strings of ``size`` bytes in a slice, and the least hash of every ``size`` neighbours."""

    def __init__(self, length: int):
        self.length, self.size = length, (length + 1) // 2
        most = SLICE + 4 * length
        self.up = np.cumprod(np.r_[np.uint64(1), np.full(most, _BASE, np.uint64)])
        self.down = np.cumprod(np.r_[np.uint64(1), np.full(most, pow(_BASE, -1, 1 << 64), np.uint64)])

    def hashes(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.up[:len(data)], out=sums[1:])
        return (sums[self.size:] - sums[:-self.size]) * self.down[:len(data) - self.size + 1]

    def spread(self, values: np.ndarray, pick: np.ufunc) -> np.ndarray:
        """``pick`` over every ``size`` neighbours."""
        done = 1
        while done < self.size:
            step = min(done, self.size - done)
            values = pick(values[:-step], values[step:])
            done += step
        return values

    def slices(self, text: bytes) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """(start, first, last, bytes): slices whose positions first to last, counted from start, cover the text once."""
        data, margin = np.frombuffer(text, np.uint8), self.length
        for at in range(0, len(data), SLICE):
            start = max(0, at - margin)
            yield start, at - start, min(at + SLICE, len(data)) - start, data[start:at + SLICE + 2 * margin]

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose hash is the least of some ``size`` neighbours, and their hashes."""
        places, names = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for start, first, last, data in self.slices(text) if len(text) >= self.length else ():
            if len(data) < 2 * self.size - 1:
                continue
            hashes = self.hashes(data)
            edge = np.zeros(self.size - 1, np.uint64)
            least = self.spread(np.r_[edge, self.spread(hashes, np.minimum), edge], np.maximum)
            found = np.flatnonzero(least == hashes)
            found = found[(found >= first) & (found < last)]
            places.append(found + start)
            names.append(hashes[found])
        return np.concatenate(places), np.concatenate(names)

    def strings(self, text: bytes, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the strings of ``length`` bytes whose least hash is wanted, with a name of 64 and a check of 31 bits."""
        out = []
        for start, first, last, data in self.slices(text):
            if len(data) < self.length:
                continue
            hashes, n = self.hashes(data), len(data) - self.length + 1
            found = np.flatnonzero(np.isin(self.spread(hashes, np.minimum)[:n], wanted))
            found = found[(found >= first) & (found < last)]
            left, right = hashes[found], hashes[found + self.length - self.size]
            name = (left ^ (left >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + right
            out.append((found + start, name, (left + right * np.uint64(0x94D049BB133111EB)) >> np.uint64(33)))
        return tuple(np.concatenate(c) for c in zip(*out))


def _keyed(documents: DataFrame) -> DataFrame:
    """(doc, version, data): texts as bytes; a null doc_id comes before all others."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc"), F.hash("text").alias("version"),
                            F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))


def _positions(work, names: list[str], rows: int = 200_000):
    """Frames of at least ``rows`` positions from what ``work`` finds: (doc, version, arrays of equal length) per document."""

    def frame(held: list[tuple]) -> pd.DataFrame:
        docs, versions, *columns = zip(*held)
        sizes = [len(c) for c in columns[0]]
        return pd.DataFrame({"doc": np.repeat(np.array(docs, np.int64), sizes), "version": np.repeat(np.array(versions, np.int32), sizes)}
                            | {name: np.concatenate(c) for name, c in zip(names, columns)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for found in work(batches):
            held.append(found)
            count += len(found[2])
            if count >= rows:
                yield frame(held)
                held, count = [], 0
        if held:
            yield frame(held)

    return run


def anchor_positions(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, version, number, at, name) of every anchor; number counts the anchors of a document."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        grams = _Grams(length)
        for batch in batches:
            for doc, version, data in zip(batch["doc"], batch["version"], batch["data"]):
                at, name = grams.anchors(data)
                yield doc, version, np.arange(len(at), dtype=np.int32), at, name.view(np.int64)

    return texts.mapInPandas(_positions(find, ["number", "at", "name"]), "doc long, version int, number int, at int, name long")


@contextmanager
def _shuffles_freed(spark: SparkSession):
    """Let Spark delete the shuffle files of each step once its table is written."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _double(ranked: DataFrame, offsets: tuple[int, ...]) -> DataFrame:
    """Rank anchors by their own rank, that of the anchor an offset ahead and its distance, and leave out unique ones.

    With several offsets, the ranks of one are paired again at the next before Spark sorts them by value.
    ``span`` is how many bytes a rank stands for, ``later`` whether the same bytes also start earlier.
    """
    for offset in offsets:
        ahead = Window.partitionBy(DOC).orderBy("number").rangeBetween(offset, offset)
        following = F.first(F.struct("rank", "at", "span")).over(ahead)
        ranked = (ranked.select(*DOC, "number", "at", "rank", following.alias("next")).where("next is not null")
                  .select(*DOC, "number", "at", (F.col("next.at") + F.col("next.span") - F.col("at")).alias("span"),
                          F.xxhash64("rank", "next.rank", F.col("next.at") - F.col("at")).alias("rank")))
    same = Window.partitionBy("rank").orderBy(*DOC, "at")
    later = F.rank().over(same) > 1
    return ranked.select("*", later.alias("later"), F.lead("at").over(same).alias("other")).where("later or other is not null").drop("other")


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, version, start, end) of strings of at least ``length`` bytes that also start earlier; they may overlap.

    Earlier means a smaller doc_id or an earlier place in the same document. Together the spans cover every such byte.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "repeats")

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    size, texts = (length + 1) // 2, _keyed(documents)
    with _shuffles_freed(spark):
        # Of equal texts only the first is searched; the others repeat it whole.
        equal = texts.groupBy(F.md5("data")).agg(F.min(F.struct(DOC)).alias("first"))
        firsts = written("firsts", equal.select("first.*"))
        copies = written("copies", texts.where(F.length("data") >= length).select(*DOC, F.lit(0).alias("start"), F.length("data").alias("end"))
                         .join(firsts, DOC, "left_anti"))
        anchors = written("anchors", anchor_positions(texts.join(firsts, DOC, "left_semi"), length))
        repeated = anchors.groupBy("name").count().where("count > 1").select("name")
        anchors = written("repeated", anchors.join(repeated.hint("shuffle_hash"), "name"))
        remove_folder(spark, f"{folder}/anchors")
        ranked = anchors.select(*DOC, "number", "at", F.col("name").alias("rank"), F.lit(size).alias("span"))
        # Neighbouring anchors are at most half a string apart and about a quarter on average, so four of them span about a string.
        four = written("four", _double(ranked, (1, 2)))
        eight = written("eight", _double(four, (4,)))
        inside = four.unionByName(eight).where(F.col("later") & (F.col("span") >= length)).groupBy(*DOC, F.col("at").alias("start")).agg(
            F.max(F.col("at") + F.col("span")).alias("end"))
        inside = written("inside", inside)

        # An anchor is settled if one string seen earlier covers every string that may belong to it.
        before = Window.partitionBy(DOC).orderBy("at").rangeBetween(Window.unboundedPreceding, 1 - size)
        both = anchors.select(*DOC, "at", "name", F.lit(0).alias("end")).unionByName(
            inside.select(*DOC, F.col("start").alias("at"), F.lit(None).cast("long").alias("name"), "end"))
        settled = F.coalesce(F.max("end").over(before), F.lit(0)) >= F.col("at") + length
        open_ends = written("open", both.select(*DOC, "name", settled.alias("settled")).where("name is not null and not settled"))
        for done in ("repeated", "four", "eight"):
            remove_folder(spark, f"{folder}/{done}")
        shared = open_ends.groupBy("name").count().where("count > 1").select("name")
        wanted = open_ends.join(shared, "name").groupBy(DOC).agg(F.collect_set("name").alias("names"))
        known = inside.groupBy(DOC).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("known"))

        def strings(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
            grams = _Grams(length)
            for batch in batches:
                for doc, version, data, names, starts, ends in zip(*(batch[c] for c in batch.columns)):
                    at, name, check = grams.strings(data, np.asarray(names, np.int64).view(np.uint64))
                    if starts is not None:
                        # The furthest end of the known spans that start no later than the string.
                        furthest = np.r_[0, np.maximum.accumulate(ends)][np.searchsorted(starts, at, "right")]
                        new = furthest < at + length
                        at, name, check = at[new], name[new], check[new]
                    yield doc, version, at, name.view(np.int64), check.astype(np.int32)

        ends = (texts.join(wanted.join(known, DOC, "left"), DOC)
                .select(*DOC, "data", "names", F.col("known.start").alias("starts"), F.col("known.end").alias("ends"))
                .mapInPandas(_positions(strings, ["at", "name", "check"]), "doc long, version int, at int, name long, check int"))
        place = F.rank().over(Window.partitionBy("name", "check").orderBy(*DOC, "at"))
        late = written("late", ends.select(*DOC, "at", place.alias("place")).where("place > 1").select(*DOC, "at"))
    return copies.unionByName(inside).unionByName(late.select(*DOC, F.col("at").alias("start"), (F.col("at") + length).alias("end")))


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the spans."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
    return starts[new], ends[np.r_[new[1:] - 1, len(ends) - 1]]


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, kept, removed) for every row: the bytes left, and the maximal removed runs as (start, end).

    Null and empty texts keep nothing and lose nothing. Repeated rows count as one document and each give its result. Different texts
    under one doc_id are documents of their own, in a fixed order. A null doc_id comes before all others. Other columns are ignored.
    """
    runs = "array<struct<start: long, end: long>>"
    spans = repeated_spans(documents, length).groupBy(DOC).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for data, starts, ends in zip(batch["data"], batch["starts"], batch["ends"]):
                if starts is None:
                    out.append((data, []))
                    continue
                starts, ends = _merged(np.asarray(starts), np.asarray(ends))
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
                out.append((kept, [{"start": a, "end": b} for a, b in zip(starts, ends)]))
            kept, removed = zip(*out) if out else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc"], "n_bytes": batch["data"].map(len), "kept": kept, "removed": removed})

    result = _keyed(documents).join(spans, DOC, "left").mapInPandas(cut, f"doc_id long, n_bytes long, kept binary, removed {runs}")
    return result.withColumn("doc_id", F.when(F.col("doc_id") > -1 << 63, F.col("doc_id")))


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what is left."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
