import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from attar.llm.packing import (TEXTS_AT_ONCE, OpenSequences, WordTokenizer, cut_texts, default_tokenizer, pack_pieces,
                               packed_sequences, tokenized_pieces)

ODD_TEXTS = ["", "Hello, World's 12 o'clock!", "café ÉTÉ ΣΟΣ", "a\x1cb \x85 c d e 　f​g",
             "<|endoftext|> x<|startoftext|>y", "İstanbul \U0001f600️ 中文１", "don't we'll I'M 'tis '", "�\x00\x7f ẞﬁ",
             "x" * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_ids_equal_the_tokenizer(tokenizer, small):
    import pyarrow.parquet as pq

    texts = pq.read_table(os.path.join(small, "documents.parquet"))["text"].to_pylist()
    with open(default_tokenizer(), encoding="utf-8") as f:
        own = WordTokenizer(f.read())
    every = "".join(chr(c) + " x" + chr(c) for c in range(0x3100) if not 0xd800 <= c < 0xe000)
    for text in [*ODD_TEXTS, every, *(t or "" for t in texts)]:
        assert np.frombuffer(own(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_open_sequences_take_the_best_fit_and_close_the_fullest():
    s = OpenSequences(10, 2)
    assert [s.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    s = OpenSequences(10, 2)
    assert [s.place(n) for n in (6, 7, 8, 3, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]


def test_packing_keeps_every_token(spark, tokenizer):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choice(["pepper", "cumin", "salt,", "42"]) for _ in range(rng.choice([0, 3, 40, 300]))) for i in range(150)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(900, None, "x"), (None, "salt", "x")],
                                 "doc_id long, text string, length string")
    packed = pack_pieces(tokenized_pieces(docs, default_tokenizer(), sequence_tokens=128), 128, pieces_per_task=100)
    rows = packed.collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packed_sequences(packed).collect()}
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows)
    assert max(map(len, sequences.values())) <= 128
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id or -1, r.piece)):
        part = sequences[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += part.tolist()
    for doc_id, text in (texts | {900: "", None: "salt"}).items():
        assert ids[doc_id] == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 128 + 2
    assert tokenized_pieces(docs.limit(0), default_tokenizer()).count() == 0
    assert pack_pieces(tokenized_pieces(docs.limit(0), default_tokenizer())).count() == 0


def test_a_task_holds_the_tokens_of_few_texts():
    seen = []

    def tokens(text):
        seen.append(text)
        return b"\x07\0\0\0" * len(text)

    n = 3 * TEXTS_AT_ONCE + 5
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(n)), "text": ["abc"] * (n - 1) + [None]})
    pieces = cut_texts(iter([batch]), tokens, 2, True)
    first = next(pieces)
    assert len(seen) == TEXTS_AT_ONCE
    rows = [row for part in (first, *pieces) for row in part.to_pylist()]
    assert [(r["doc_id"], r["piece"], r["start"], r["length"]) for r in rows[-3:]] == [(n - 2, 0, 0, 2), (n - 2, 1, 2, 2), (n - 1, 0, 0, 1)]
    assert len(seen) == n and len(rows) == 2 * n - 1
