"""Word-piece counts of documents without building the pieces.

A trie of the vocabulary with failure links runs over every word once. Each link knows how many pieces are complete when it is
taken, so greedy longest-match counts take time linear in the text, whatever the vocabulary.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LAST = 256  # added to the last byte of a word, so that only pieces that end words match there
_SYMBOLS = 512
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class LongestMatch:
    """Counts the greedy longest-match pieces of words. A word that no sequence of pieces spells counts as one."""

    def __init__(self, pieces: Iterable[tuple[bytes, bool]]):
        """``pieces``: (bytes, whether the piece ends a word)."""
        self.step: dict[int, int] = {}
        whole, edges = [False], [(0, 0)]
        for piece, ends in pieces:
            node = 0
            for symbol in [*piece[:-1], piece[-1] + _LAST * ends]:
                key = node * _SYMBOLS + symbol
                if key not in self.step:
                    self.step[key] = len(whole)
                    edges.append((node, symbol))
                    whole.append(False)
                node = self.step[key]
            whole[node] = True
        depth = [0] * len(whole)
        for node in range(1, len(whole)):  # parents come before their children
            depth[node] = depth[edges[node][0]] + 1
        self.link, self.popped = [-1] * len(whole), [0] * len(whole)
        for node in sorted(range(1, len(whole)), key=depth.__getitem__):
            if whole[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            parent, symbol = edges[node]
            at, popped = self.link[parent], self.popped[parent]
            while at >= 0 and at * _SYMBOLS + symbol not in self.step:
                popped += self.popped[at]
                at = self.link[at]
            if at >= 0:
                self.link[node], self.popped[node] = self.step[at * _SYMBOLS + symbol], popped

    def count(self, word: bytes) -> int:
        node = pieces = 0
        for symbol in [*word[:-1], word[-1] + _LAST]:
            while (to := self.step.get(node * _SYMBOLS + symbol)) is None:
                pieces += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = to
        while node:
            pieces += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 1
        return pieces


def vocabulary_pieces(vocabulary: Iterable[str]) -> list[tuple[bytes, bool]]:
    """Pieces of a byte-level vocabulary whose word-final pieces end in ``</w>``."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = []
    for piece in vocabulary:
        core = piece.removesuffix("</w>") or piece
        if all(c in byte_of for c in core) and not core.startswith("<|"):
            pieces.append((bytes(byte_of[c] for c in core), core != piece))
    return pieces


class _TextCounts(dict):
    """Pieces of the words seen first, keyed by the word with its punctuation."""

    MOST = 600_000

    def __init__(self, automaton: LongestMatch):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, chunk: str) -> int:
        n = sum(self.automaton.count(w.encode("utf-8", "surrogatepass")) for w in WORDS.findall(chunk.lower()))
        if len(self) < self.MOST:
            self[chunk] = n
        return n


def token_counts(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``documents`` with n_tokens, the greedy longest-match pieces of the whole text; 0 for null and empty texts.

    ``vocabulary_file`` is a tokenizer definition in JSON with its vocabulary under ``model.vocab``.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(list(json.load(f)["model"]["vocab"]))
    counts: list[_TextCounts] = []

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not counts:
            counts.append(_TextCounts(LongestMatch(vocabulary_pieces(vocabulary.value))))
        return pd.Series([sum(map(counts[0].__getitem__, (t or "").split())) for t in texts], dtype="int64")

    return documents.withColumn("n_tokens", count("text"))


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word pieces in every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return token_counts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")
