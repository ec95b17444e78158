import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from attar.llm.personal_data import (all_spans, find_personal_data, mask_personal_data, pattern_spans, tagged_spans, train_tagger,
                                     training_windows)
from attar.llm.sequence_tagger import CharacterTagger

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def made_up_text(rng, words=40):
    """Invented prose with invented contact data."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    data = [lambda: f"{rng.choice(['ana', 'bo.li'])}{number(2)}@mail{number(1)}.example.com", lambda: f"+1 ({number(3)}) 555-{number(4)}",
            lambda: ".".join(str(rng.randrange(256)) for _ in range(4))]
    return " ".join(rng.choice(data)() if rng.random() < 0.08 else rng.choice(["the", "clove", "and", "Étion", "sumac."]) for _ in range(words))


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(1)
    texts = [made_up_text(rng) for _ in range(300)]
    return CharacterTagger.new(5).fit(*training_windows(texts, [pattern_spans(t) for t in texts]), steps=150)


def test_patterns_equal_plain_matching():
    rng = random.Random(9)
    parts = ["a@b.co", "@", ".", "x.y", "1.2.3.4", "255.256.1.1", "4465758382889437", "+1 (743) 555-3824", " ", "-", "7", "0000", "é", "+", "com", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        want = sorted((m.start(), i, m.end()) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if holds(k, m[0]))
        assert [(a, list(PLAIN).index(k), b) for a, b, k in pattern_spans(text)] == want


def test_gradients_equal_small_steps():
    rng = np.random.default_rng(0)
    model = CharacterTagger.new(3, 4)
    model.weights = {n: w.astype(np.float64) for n, w in model.weights.items()}
    windows, tags = rng.integers(32, 40, (3, 7)).astype(np.uint8), rng.integers(0, 3, (3, 7))
    gradients = model.gradients(windows, tags)[1]
    for name, found in gradients.items():
        at = np.unravel_index(np.abs(found).argmax(), found.shape)
        losses = []
        for step in (1e-3, -2e-3):
            model.weights[name][at] += step
            losses.append(model.gradients(windows, tags)[0])
        model.weights[name][at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - found[at]) < 1e-3 * max(1, abs(found[at]))


def test_tagger_finds_held_out_spans(tagger):
    rng = random.Random(2)
    texts = [made_up_text(rng, 300) for _ in range(40)]
    want = {(i, *s) for i, t in enumerate(texts) for s in pattern_spans(t)}
    got = {(i, *s) for i, spans in enumerate(tagged_spans(texts, tagger)) for s in spans}
    assert len(want & got) > 0.9 * max(len(want), len(got))


def test_tagger_adds_forms_that_the_patterns_miss(spark):
    """All words, names and numbers are made up."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    documents = [(i, f"{prose(30)} {made_up_text(rng)} {prose(30)}") for i in range(300)]
    tagger = train_tagger(spark.createDataFrame(documents, "doc_id long, text string"))
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    forms = {"phone": lambda: f"({number(3)}) 555-{number(4)}", "email": lambda: f"{word()}.{word()}@m\u00fc{word()}.de"}
    for kind, form in forms.items():
        found = 0
        for _ in range(50):
            before, data = prose(20) + " ", form()
            found += (len(before), len(before) + len(data), kind, False) in all_spans([f"{before}{data} {prose(20)}"], tagger)[0]
        assert found >= 45
    wider = all_spans(["bana to j\u00f6rat.lena@kotira.com menalo"], tagger)[0]
    assert (8, 29, "email", False) in wider
    assert all_spans(["bana 4111111111111112 menalo"], tagger) == [[]]  # a wrong check digit


def test_spans_reach_beyond_the_windows_with_digits_and_at_signs():
    class Words:
        """Tags every character of every word."""

        def decode(self, windows):
            return (windows > 32).astype(np.int8)

    address = "n" * 133 + "@" + "m" * 133  # made up
    for before in range(0, 200, 7):
        text = "w " * before + address + " w" * 90
        assert tagged_spans([text, "none", address], Words()) == [[(2 * before, 2 * before + 267, "email")], [], [(0, 267, "email")]]


def test_odd_rows_and_masking(spark, tagger):
    email = "ana@mail1.example.com"
    rows = [(1, None, "x"), (2, "", "x"), (None, f"to {email}, now", "x"), (3, "word " * 50_000 + email, "x"), (3, "é\U0001f600 " + email, "x"),
            (4, "from 10.0.0.18 4111 1111 1111 1111 on", "x")]  # made up: the card found here starts inside the address
    df = spark.createDataFrame(rows, "doc_id long, text string, base string")
    found = find_personal_data(df, tagger).withColumn("masked", mask_personal_data(F.col("text"), F.col("personal_data"))).collect()
    assert [r.masked for r in found] == [None, "", "to <email>, now", "word " * 50_000 + "<email>", "é\U0001f600 <email>",
                                          "from <ip> on"]
    assert all_spans(["no digits here"], tagger) == [[]]
    empty = df.where(F.lit(False))
    assert find_personal_data(empty, train_tagger(empty)).count() == 0
