"""Documents that repeat passages of a benchmark, found by winnowing.

A benchmark passage is any run of ``span`` consecutive words of an item (or the whole of a shorter item). All
hashes of word k-grams would be too many to compare, so each sliding window of hashes keeps only its smallest: two texts that share
a run of ``span`` words share at least one kept hash. Kept hashes of documents and items are joined first, and around each hit the
runs themselves are compared word by word, so the result is exact.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN_WORDS = 10
GRAM_WORDS = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; no words for null."""
    # lower() also changes letters beyond A-Z, which ASCII texts don't have.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def _positions(size: Column, width: int) -> Column:
    """Zero-based starts of all runs of ``width`` in an array of this size."""
    return F.when(size >= width, F.sequence(F.lit(0), size - width)).otherwise(F.array().cast("array<int>"))


def _run(array: str, start: Column, width: int) -> list[Column]:
    """The elements of a run, one by one: slice() would copy the whole array for each run."""
    return [F.get(array, start + i) for i in range(width)]


def _gram_hashes(words: str, width: int) -> Column:
    return F.transform(_positions(F.size(words), width), lambda i: F.xxhash64(*_run(words, i, width)))


def _kept_hashes(grams: str, window: int) -> Column:
    """The smallest hash of every window, once each."""
    if window == 1:
        return F.array_distinct(grams)
    return F.array_distinct(F.transform(
        _positions(F.size(grams), window), lambda i: F.least(*_run(grams, i, window))))


def _spans(span: int, gram: int, short: list[int]) -> list[tuple[int, int]]:
    """(words in a run, words in a gram) of each kind of run; runs of short items are their own grams."""
    return [(span, gram), *((n, n) for n in short)]


def _with_grams(words: DataFrame, spans: list[tuple[int, int]]) -> DataFrame:
    return words.withColumns({f"grams{n}": _gram_hashes("words", gram) for n, gram in spans})


def _all_kept(spans: list[tuple[int, int]]) -> Column:
    return F.concat(*(_kept_hashes(f"grams{n}", n - gram + 1) for n, gram in spans))


def _item_runs(items: DataFrame, span: int) -> DataFrame:
    """(run, item_ids): every distinct run of words of the benchmark, and the items that hold it."""
    width = F.least(F.size("words"), F.lit(span))
    starts = F.sequence(F.lit(0), F.size("words") - width)
    runs = F.transform(starts, lambda i: F.array_join(F.slice("words", i + 1, width), " "))
    return (items.select("item_id", F.explode(F.array_distinct(runs)).alias("run"))
            .groupBy("run").agg(F.collect_set("item_id").alias("item_ids")))


def find_overlaps(documents: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """(doc_id, text_hash, starts, item_ids) of each distinct document that repeats a run of a benchmark item.

    ``starts`` lists (start, words) of every repeated run, in words from zero; ``item_ids`` the items that hold one.
    Null or empty texts and items have no words and match nothing. Equal rows give one result row, which joins back
    to them by doc_id (null-safe) and text_hash.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    # At most span - 1 numbers: the lengths of items shorter than a run.
    short = sorted(r[0] for r in items.where(F.size("words") < span).select(F.size("words")).distinct().collect())
    spans = _spans(span, gram, short)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    kept = _with_grams(items, spans).select(F.explode(_all_kept(spans)).alias("hash")).distinct()
    hits = (_with_grams(texts.select("doc_id", "text_hash", words_of(F.col("text")).alias("words")), spans)
            .select("doc_id", "text_hash", F.explode(_all_kept(spans)).alias("hash"))
            .join(kept, "hash").groupBy("doc_id", "text_hash").agg(F.collect_set("hash").alias("hashes")))

    # Only documents with a hit are read word by word, and only near the hits.
    hits = hits.select(F.col("doc_id").alias("hit_doc"), F.col("text_hash").alias("hit_text"), "hashes")
    suspects = (texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_hash") == F.col("hit_text")))
                .dropDuplicates(["doc_id", "text_hash"])
                .select("doc_id", "text_hash", "hashes", words_of(F.col("text")).alias("words")))

    def runs_near_hits(n: int, width: int) -> Column:
        grams = F.col(f"grams{n}")
        at = F.filter(_positions(F.size(grams), 1), lambda i: F.array_contains("hashes", F.get(grams, i)))
        last = F.size("words") - n
        starts = F.flatten(F.transform(at, lambda i: F.sequence(
            F.greatest(i - (n - width), F.lit(0)), F.greatest(F.least(i, last), F.lit(0)))))
        return F.transform(F.array_distinct(starts), lambda i: F.struct(
            F.struct(i.alias("start"), F.lit(n).alias("words")).alias("at"), F.concat_ws(" ", *_run("words", i, n)).alias("run")))

    near = (_with_grams(suspects, spans)
            .select("doc_id", "text_hash", F.size("words").alias("n_words"),
                    F.explode(F.concat(*(runs_near_hits(*s) for s in spans))).alias("near"))
            .where(F.col("near.at.start") + F.col("near.at.words") <= F.col("n_words"))
            .select("doc_id", "text_hash", "near.at", "near.run"))
    return (near.join(_item_runs(items, span), "run").groupBy("doc_id", "text_hash")
            .agg(F.array_sort(F.collect_set("at")).alias("starts"),
                 F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")))


def covered_words(starts: Column) -> Column:
    """Number of words inside any of the sorted (start, words) runs."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))

    def add(done: Column, run: Column) -> Column:
        end = F.greatest(done["end"], run["start"] + run["words"])
        return F.struct(end.alias("end"), (done["covered"] + end - F.greatest(done["end"], run["start"])).alias("covered"))

    return F.aggregate(starts, zero, add, lambda done: done["covered"])


def contamination(documents: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated) for every row of ``documents``.

    n_hit counts the words inside a repeated benchmark run. Repeated rows stay; other columns are ignored.
    """
    found = find_overlaps(documents, benchmark, span, gram).select(
        F.col("doc_id").alias("hit_doc"), F.col("text_hash").alias("hit_text"), "item_ids",
        covered_words(F.col("starts")).cast("long").alias("n_hit"))
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                            F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_hash") == F.col("hit_text")), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array()).alias("item_ids"),
                    (n_hit > 0).alias("contaminated")))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far every document repeats the benchmark, with a digest of the items it repeats."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")
