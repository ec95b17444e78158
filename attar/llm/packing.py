"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized once. Pieces (whole documents, or parts of one that is longer than a
sequence) are then placed by bounded-space online best fit: a piece goes to the open sequence it fills best, and
when too many sequences are open the fullest is closed. Pieces arrive longest first, which lets the short ones fill the gaps.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from attar.sources.storage import ensure_checkpoint_dir

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 4096
# Pieces that one task packs. Each task leaves about one sequence part-filled.
PIECES_PER_TASK = 20_000
# Texts whose tokens a task holds at once. Spark hands over thousands at a time, and Python objects take several times their size.
TEXTS_AT_ONCE = 256
END_OF_DOCUMENT = 1

PIECE = T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("ids", T.BinaryType())])


class _KnownWords(dict):
    """Ids by word; unknown words go to ``encode``."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        return self.encode(word)


class WordTokenizer:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes, equal to the tokenizer's own.

    For tokenizers that lower-case, drop white space and split words before their merges. Words repeat, so the
    ids of the words seen first are kept, up to a fixed number, and only the others go through the merges.
    """

    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    # Words of other letters are left to the tokenizer, whose Unicode tables may differ from Python's.
    LATIN = regex.compile("[!-~\u00c0-\u017e]+")
    SEPARATORS = regex.compile("[\x1c-\x1f]")  # str.split() takes them for white space, the tokenizer does not
    MOST_WORDS = 400_000

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = self.tokenizer.model.tokenize
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.byte_letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.words = _KnownWords(self._word)
        self.parts: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            letters = part.encode().decode("latin-1").translate(self.byte_letters)
            ids = np.array([t.id for t in self.merges(letters)], "<u4").tobytes()
            if len(self.parts) < self.MOST_WORDS:
                self.parts[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if self.LATIN.fullmatch(word):
            ids = b"".join(map(self._part, self.SPLIT.findall(word.lower())))
        else:
            ids = self._encode(word)
        if len(self.words) < self.MOST_WORDS:
            self.words[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if self.SEPARATORS.search(text) or any(s in text for s in self.special):
            return self._encode(text)
        return b"".join(map(self.words.__getitem__, text.split()))


_tokenizers: dict[int, WordTokenizer] = {}


def shared_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, made once in each Python process."""
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def cut_texts(batches: Iterator[pa.RecordBatch], tokens: Callable[[str], bytes], sequence_tokens: int,
              with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Pieces of the texts in batches of (doc_id, text), a few texts at a time."""
    end, step = np.array([END_OF_DOCUMENT], "<u4").tobytes(), 4 * sequence_tokens
    for batch in batches:
        for first in range(0, len(batch), TEXTS_AT_ONCE):
            some, rows, out = batch.slice(first, TEXTS_AT_ONCE), [], []
            for row, text in enumerate(some["text"].to_pylist()):
                ids = tokens(text or "") + end
                parts = [ids[at:at + step] for at in range(0, len(ids), step)]
                rows += [row] * len(parts)
                out += [(i, i * sequence_tokens, len(p) // 4, zlib.crc32(p), p if with_ids else None)
                        for i, p in enumerate(parts)]
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([some["doc_id"].take(pa.array(rows)), *columns], names=["doc_id", *PIECE.names])


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                     with_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids): every document's tokens with an end mark, cut only if too long.

    ``ids`` holds little-endian unsigned 32-bit token ids, or null without ``with_ids``. Null texts count as
    empty, which leaves the end mark. Repeated rows are repeated documents.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_texts(batches, shared_tokenizer(definition.value), sequence_tokens, with_ids)

    return documents.select("doc_id", "text").mapInArrow(cut, T.StructType([documents.schema["doc_id"], *PIECE.fields]))


class OpenSequences:
    """A fixed number of open sequences, found through a bitset keyed by their free space."""

    def __init__(self, sequence_tokens: int, most: int):
        self.size, self.most = sequence_tokens, most
        self.free: list[list[int]] = [[] for _ in range(sequence_tokens + 1)]
        self.bits = self.open = self.made = 0

    def _take(self, free: int) -> int:
        number = self.free[free].pop()
        self.bits ^= (not self.free[free]) << free
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset of a piece of this length."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.size, self.made
            self.made += 1
        rest = free - length
        if rest:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            self.free[rest].append(number)
            self.bits |= 1 << rest
            self.open += 1
        return number, self.size - free


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
                pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with sequence_id and offset: the sequence that holds the piece, and its place there.

    Needs a ``length`` of 1 to ``sequence_tokens``. Offsets leave no gap. Sequence ids are distinct but not
    consecutive. Pieces are spread over tasks by hash, so every task gets its share of long and short ones.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    keys = ["doc_id", "piece"]
    spread = pieces.repartition(tasks, *keys).sortWithinPartitions(F.desc("length"), *keys)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(sequence_tokens, open_sequences)
        for batch in batches:
            at = [sequences.place(n) for n in batch["length"].to_pylist()]
            # The token ids stay in the Arrow buffers that they came in.
            yield (batch.append_column("sequence_id", pa.array([a for a, _ in at], pa.int64()))
                   .append_column("offset", pa.array([b for _, b in at], pa.int64())))

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return (spread.mapInArrow(place, schema)
            .withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("sequence_id")))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of every packed sequence, from pieces that carry ``ids``."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p"))
    joined = F.aggregate("p", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    return parts.select("sequence_id", joined.alias("ids"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens go when the corpus is packed into sequences of 4,096 tokens."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_pieces(tokenized_pieces(documents, default_tokenizer(), with_ids=False)).drop("ids")
