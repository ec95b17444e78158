"""Secrets in every version of every file, scanning no text twice.

Versions are content-addressed: equal texts are one blob. A ledger records which blobs were scanned under which version of the
rules, with the findings. A run scans only pairs the ledger lacks, and joins findings back to every path that holds the blob.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets if ``group`` of the match has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


# Raise the version with every change of the rules: blobs are then scanned anew.
RULES_VERSION = 1
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # Runs of fewer digits fail anyway; not matching them spares a match per word.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", 24),
)
RULES = (*BASE_RULES, Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"))

SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _rule_spans(text: Column, rank: int, rule: Rule) -> Column:
    """Spans of one rule, in code points: the lengths of the matches and of the texts between them, summed up."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    rows = F.arrays_zip(F.split(text, rule.pattern).alias("before"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, row: Column) -> Column:
        begin = done["at"] + F.length(row["before"])
        end = begin + F.coalesce(F.length(row["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(row["value"]) >= rule.least, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.concat(done["spans"], kept).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(rows, start, add, lambda done: done["spans"])
                  ).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of (start, rank, kind, end) by start, then by the rules' order; ends are exclusive."""
    return F.array_sort(F.concat(*(_rule_spans(text, i, r) for i, r in enumerate(rules))))


def address_versions(versions: DataFrame, path: str, text: str) -> DataFrame:
    """(path, blob, text): every version with its content address. Null texts count as empty."""
    filled = F.coalesce(F.col(text), F.lit(""))
    return versions.select(F.col(path).alias("path"), F.sha2(filled, 256).alias("blob"), filled.alias("text"))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                rules_version: int = RULES_VERSION) -> DataFrame:
    """Ledger rows (blob, rules_version, spans) for the blobs in ``versions`` (path, blob, text) that ``ledger`` lacks.

    One version of each blob is scanned, however many paths hold it.
    """
    one = versions.groupBy("blob").agg(F.min(F.struct(F.xxhash64("path").alias("hash"), "path")).alias("one"))
    if ledger is not None:
        one = one.join(ledger.where(F.col("rules_version") == rules_version).select("blob"), "blob", "left_anti")
    one = one.select(F.col("blob").alias("one_blob"), F.col("one.path").alias("one_path"))
    # The few columns of the chosen paths are the side to hash, so the texts need no sorting.
    chosen = versions.join(one.hint("shuffle_hash"), F.col("path").eqNullSafe(F.col("one_path")) & (F.col("blob") == F.col("one_blob")))
    return (chosen.select("blob", F.lit(rules_version).alias("rules_version"), find_secrets(F.col("text"), rules).alias("spans"))
            .dropDuplicates(["blob"]))


def secrets_by_path(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                    rules_version: int = RULES_VERSION) -> DataFrame:
    """(path, blob, spans) for every version, from the ledger and a scan of what it lacks.

    Append the rows of ``scan_unseen`` to the ledger's table to spare the next run the same work.
    """
    known = scan_unseen(versions, ledger, rules, rules_version)
    if ledger is not None:
        known = known.unionByName(ledger.where(F.col("rules_version") == rules_version).select("blob", "rules_version", "spans"))
    found = known.where(F.size("spans") > 0).select("blob", "spans")
    return (versions.select("path", "blob").join(found, "blob", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))).select("path", "blob", "spans"))


def span_list(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed with their places."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = secrets_by_path(address_versions(documents, "doc_id", "text"))
    base = [r.kind for r in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("path").alias("doc_id"), *map(count, base),
                        F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
