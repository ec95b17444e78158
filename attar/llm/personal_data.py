"""Personal data in documents: exact patterns, and a character tagger that adds what they miss.

The tagger (a bidirectional LSTM with CRF transitions) learns from labelled spans. It reads overlapping windows, and each character
takes its tag from the window in whose middle it lies, so spans run across window edges.

All kinds of data looked for hold a digit or an at sign. Windows without either are decoded only where a span reaches into them.
"""

from __future__ import annotations

import pickle
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.llm.sequence_tagger import CharacterTagger, symbols

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
STRIDE = 48
TRAINING_ROWS = 1_500
TRAINING_WINDOWS = 4_000
_WINDOWS_AT_ONCE = 1024
# Shorter spans of the tagger are not added: no address or phone number it looks for is that short.
_LEAST_ADDED = 7
# Made-up examples beside the documents, and steps of learning from both.
EXAMPLES = 1_500
STEPS = 500

SPANS = "array<struct<start:int,end:int,kind:string,base:boolean>>"
Span = tuple[int, int, str]
_TRIGGER = re.compile(r"[0-9@]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# An address begins where its digits begin: later starts in a run of digits would fail the same way.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Each # stands for a digit.
_PHONES = ("(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "0### ### ####", "0###/#######", "0## ########", "00## ### #######")
_OTHER_NUMBERS = ("20##-0#-1#", "1#.0#.20##", "0#/1#/20##", "1#:##", "#,###.##", "19##-20##", "####-##", "#.#.#", "#.#", "####", "##########", "################")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, an at sign and a domain; found from the at sign, so texts without one cost nothing."""
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        at += 1
        if domain:
            yield start, domain.end()
            free = at = domain.end()


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of everything the exact patterns find, by start, then kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def window_starts(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an at sign, on a fixed grid over the whole text."""
    cells = {m.start() // STRIDE for m in _TRIGGER.finditer(text)}
    return sorted({c * STRIDE for cell in cells for c in (cell - 1, cell)})


def _window(codes: np.ndarray, start: int) -> np.ndarray:
    """A window of the text; places outside the text are symbol 0. The first starts before the text."""
    out = np.zeros(WINDOW, codes.dtype)
    part = codes[max(start, 0):start + WINDOW]
    at = max(-start, 0)
    out[at:at + len(part)] = part
    return out


def training_windows(texts: list[str], spans: list[list[Span]], most: int = TRAINING_WINDOWS) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, tags) of at most ``most`` windows, from texts and their labelled spans."""
    windows, tags = [], []
    for text, labelled in zip(texts, spans):
        codes, marks = symbols(text), np.zeros(len(text), np.int8)
        for start, end, kind in labelled:
            marks[start:end] = 1 + KINDS.index(kind)
        for start in window_starts(text):
            if len(windows) < most:
                windows.append(_window(codes, start))
                tags.append(_window(marks, start))
    return (np.array(windows, np.uint8).reshape(-1, WINDOW), np.array(tags, np.int8).reshape(-1, WINDOW))


def made_up_examples(texts: list[str], count: int = EXAMPLES, seed: int = 1) -> tuple[list[str], list[list[Span]]]:
    """Texts with labelled spans in forms that the patterns miss: phone numbers without a plus sign, addresses with letters beyond ASCII.

    They stand among words of ``texts``. A third hold dates, amounts and other numbers instead, which are no personal data.
    """
    rng = random.Random(seed)
    words = [w for text in texts for w in text.split() if not _TRIGGER.search(w)] or ["to"]
    names = [w.lower() for w in words if w.isalpha() and len(w) < 20] or ["ana"]

    def address() -> str:
        parts = [rng.choice(names) for _ in range(rng.choice((2, 2, 3, 4)))]
        changed = rng.randrange(len(parts))
        at = rng.randrange(len(parts[changed]) + 1)
        parts[changed] = parts[changed][:at] + rng.choice("äöüßéèñçåøł") + parts[changed][at:]
        return f"{rng.choice('._-').join(parts[:-1])}@{parts[-1]}.{rng.choice(('com', 'de', 'org', 'fr', 'example'))}"

    examples, spans = [], []
    for n in range(count):
        before, after = (" ".join(rng.choices(words, k=12)) for _ in range(2))
        kind = ("email", "phone", None)[n % 3]
        form = address() if kind == "email" else re.sub("#", lambda _: rng.choice("0123456789"), rng.choice(_PHONES if kind else _OTHER_NUMBERS))
        examples.append(f"{before} {form}{rng.choice(('', '', '.', ',', '!!'))} {after}")
        start = len(before) + 1
        spans.append([(start, start + len(form), kind)] if kind else pattern_spans(examples[-1]))
    return examples, spans


def learned_tagger(texts: list[str]) -> CharacterTagger:
    """A tagger that learned from the pattern matches in ``texts`` and from made-up examples of what the patterns miss."""
    known, more = training_windows(texts, [pattern_spans(t) for t in texts]), training_windows(*made_up_examples(texts), most=4 * EXAMPLES)
    return CharacterTagger.new(len(KINDS) + 1).fit(*map(np.concatenate, zip(known, more)), steps=STEPS)


def tagged_spans(texts: list[str], tagger: CharacterTagger) -> list[list[Span]]:
    """Spans the tagger finds in whole texts. Where one reaches the edge of what is decoded, the window beyond is decoded too."""
    where = [(i, start) for i, text in enumerate(texts) for start in window_starts(text)]
    seen, middles = set(where), {}
    quarter = STRIDE // 2
    while where:
        codes: dict[int, np.ndarray] = {}
        beyond = set()
        for at in range(0, len(where), _WINDOWS_AT_ONCE):
            part = where[at:at + _WINDOWS_AT_ONCE]
            codes = {i: codes.get(i) if i in codes else symbols(texts[i]) for i, _ in part}
            decoded = tagger.decode(np.stack([_window(codes[i], start) for i, start in part]))
            for (i, start), row in zip(part, decoded):
                middle = row[quarter:quarter + STRIDE]
                if middle.any():
                    middles[i, start] = middle.copy()
                if middle[0] and start >= 0:
                    beyond.add((i, start - STRIDE))
                if middle[-1] and start + quarter + STRIDE < len(texts[i]):
                    beyond.add((i, start + STRIDE))
        where = sorted(beyond - seen)
        seen.update(where)

    runs: list[list[list[int]]] = [[] for _ in texts]  # start, end, tag
    for (i, start), middle in sorted(middles.items(), key=lambda m: m[0]):
        edges = np.flatnonzero(np.r_[True, middle[1:] != middle[:-1]])
        for a, b in zip(edges, np.r_[edges[1:], STRIDE]):
            if middle[a]:
                begin, end = start + quarter + int(a), min(start + quarter + int(b), len(texts[i]))
                if runs[i] and runs[i][-1][1] == begin and runs[i][-1][2] == middle[a]:
                    runs[i][-1][1] = end
                elif begin < end:
                    runs[i].append([begin, end, int(middle[a])])
    return [[(a, b, KINDS[tag - 1]) for a, b, tag in found if _TRIGGER.search(texts[i], a, b)] for i, found in enumerate(runs)]


def _may_be(kind: str, found: str) -> bool:
    """Whether the digits of a tagged span allow its kind: the tagger can't add up check digits."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind != "phone" or 7 <= len(digits) <= 15


def _tells_more(text: str, start: int, end: int, base: list[Span]) -> bool:
    """Whether a span touches no pattern match, or holds all it touches and one of them breaks off inside a word."""
    touched = [(a, b) for a, b, _ in base if start < b and a < end]
    return not touched or (all(start <= a and b <= end for a, b in touched)
                           and any(start < a and text[a - 1].isalpha() or b < end and text[b].isalpha() for a, b in touched))


def all_spans(texts: list[str], tagger: CharacterTagger) -> list[list[tuple[int, int, str, bool]]]:
    """Spans of the patterns, and those of the tagger that tell more, by start, then kind."""
    out = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        base = pattern_spans(text)
        added = [(a, b, k) for a, b, k in tagged if b - a >= _LEAST_ADDED and _may_be(k, text[a:b]) and _tells_more(text, a, b, base)]
        both = [(*s, True) for s in base] + [(*s, False) for s in added]
        out.append(sorted(both, key=lambda s: (s[0], KINDS.index(s[2]))))
    return out


def train_tagger(documents: DataFrame, rows: int = TRAINING_ROWS) -> CharacterTagger:
    """A tagger that learned from at most ``rows`` documents with digits or at signs, and from made-up examples among their words.

    The sample is the same on every run. Without such documents the tagger finds nothing. The sample is labelled and learned in one executor task; the driver gets the weights.
    """
    chosen = (documents.where(F.col("doc_id").isNotNull() & F.regexp_like("text", F.lit("[0-9@]"))).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = pd.concat([pd.DataFrame({"doc_id": [], "text": []}), *batches]).sort_values("doc_id")["text"].tolist()
        yield pd.DataFrame({"weights": [pickle.dumps(learned_tagger(texts).weights)]})

    learned = sample.coalesce(1).mapInPandas(fit, "weights binary").first()
    return CharacterTagger(pickle.loads(learned[0])) if learned else CharacterTagger.silent(len(KINDS) + 1)


def find_personal_data(documents: DataFrame, tagger: CharacterTagger) -> DataFrame:
    """``documents`` with personal_data, an array of (start, end, kind, base) in characters with exclusive ends.

    ``base`` tells spans of the exact patterns from those the tagger adds. Null and empty texts have none.
    """
    weights = documents.sparkSession.sparkContext.broadcast(tagger.weights)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(all_spans([t or "" for t in texts], CharacterTagger(weights.value)))

    return documents.withColumn("personal_data", find("text"))


def masked_documents(documents: DataFrame, tagger: CharacterTagger) -> DataFrame:
    """``documents`` with personal data in text replaced by its kind, and n_chars, if there is one, counted anew. Other columns stay as they are."""
    found = find_personal_data(documents.select(F.struct("*").alias("document"), "text"), tagger)
    masked = found.select("document", mask_personal_data(F.col("text"), F.col("personal_data")).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*(new.get(c, F.col("document")[c]).alias(c) for c in documents.columns))


def mask_personal_data(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans are masked whole, as the kind of the first."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def mask(done: Column, span: Column) -> Column:
        masked = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("<"), span["kind"], F.lit(">"))
        covered = F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= done["at"], F.struct(masked.alias("text"), span["end"].alias("at"))).otherwise(covered)

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, mask, rest)).otherwise(text)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, counted by kind and listed with its places."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents, train_tagger(documents)).select("doc_id", "personal_data")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.filter("personal_data", lambda s: s["base"])), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))
