import random

from attar.llm.packing import default_tokenizer
from attar.llm.token_counts import LongestMatch, token_counts, vocabulary_pieces


def plain(word, inner, final):
    n = 0
    while word:
        for size in range(len(word), 0, -1):
            if word[:size] in (final if size == len(word) else inner):
                break
        else:
            return 1
        word, n = word[size:], n + 1
    return n


def test_equals_trying_every_length():
    rng = random.Random(6)
    for _ in range(60):
        some = lambda n: {bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 7))) for _ in range(n)}
        inner, final = some(12) | set(rng.sample([b"a", b"b", b"c"], 2)), some(9) | {b"a", b"b"}
        automaton = LongestMatch([*((p, False) for p in inner), *((p, True) for p in final)])
        for _ in range(200):
            word = bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 14)))
            assert automaton.count(word) == plain(word, inner, final)


def test_byte_vocabulary_and_odd_rows(spark):
    pieces = vocabulary_pieces(["a", "b</w>", "Ġ", "é", "</w>", "<|end|>"])
    assert pieces[:3] == [(b"a", False), (b"b", True), (b" ", False)]
    rows = [(1, "hello World's", 5), (2, None, 5), (3, "", 5), (None, "hello", 5), (1, "hello World's", 5), (4, "é" * 9999, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = [r.n_tokens for r in token_counts(df, default_tokenizer()).collect()]
    assert got[:5] == [3, 0, 0, 1, 3] and 0 < got[5] <= 2 * 9999
    assert token_counts(df.limit(0), default_tokenizer()).count() == 0
