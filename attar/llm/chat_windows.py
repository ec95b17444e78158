"""Conversations as training windows within a token budget.

Every turn is marked by a template. A conversation longer than the budget becomes several windows of whole turns: each repeats the
system turn and a few turns of history for context, and the loss mask covers only assistant turns that no earlier window trained on.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.llm.packing import shared_tokenizer

BUDGET_TOKENS = 1024
HISTORY_TURNS = 2
WINDOW = ("conv_id long, window int, text string, n_repeated int, n_tokens long, over_budget boolean, "
          "loss array<struct<start:int,end:int>>")
# A backslash inside a control string makes it plain text; strings that already have some get one more.
_OPENING = re.compile(r"(<)(\\*)(\||/?s>|/?SYS>|<SYS>>|</SYS>>)|(\[)(\\*)(/?INST\])")
_CLOSING = re.compile(r"(\|)(\\*)(>)")
_TURN = re.compile(r"<\|turn:(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
_TOKEN = re.compile(r"\w+|[^\w\s]")


def escape(text: str) -> str:
    """``text`` without control strings, from which ``unescape`` restores it."""
    text = _OPENING.sub(lambda m: f"{m[1] or m[4]}\\{m[2] or m[5] or ''}{m[3] or m[6]}", text)
    return _CLOSING.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    text = _CLOSING.sub(lambda m: m[1] + m[2][1:] + m[3], text)
    return _OPENING.sub(lambda m: f"{m[1] or m[4]}{(m[2] or m[5] or '')[1:]}{m[3] or m[6]}", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted window."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def count_tokens(text: str) -> int:
    """Words and signs; pass a tokenizer's count (``token_counter``) for exact budgets."""
    return sum(1 for _ in _TOKEN.finditer(text))


def token_counter(spark: SparkSession, tokenizer_file: str) -> Callable[[str], int]:
    """Counts a text's tokens as the tokenizer in the file makes them. Turns end in white space, so their counts add up to the window's."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    return lambda text: len(shared_tokenizer(definition.value)(text)) // 4


def conversation_windows(turns: Iterator[tuple[str, str]], budget: int, history: int,
                         count: Callable[[str], int]) -> Iterator[tuple]:
    """(window, text, n_repeated, n_tokens, over_budget, loss) of one conversation.

    Only the open window is held. With total tokens up to each turn, a window may take turns while the difference between its ends
    is within the budget; older history goes first if the next turn needs room. A turn that alone is too long gets a window over budget.
    """
    number, kept, total = 0, [], 0  # kept: (formatted, loss span or None, tokens up to and including the turn)
    system: tuple | None = None
    repeated = 0

    def tokens() -> int:
        own = kept[-1][2] - kept[0][2] + kept[0][3] if kept else 0
        return own + (system[3] if system else 0)

    def window() -> tuple:
        parts, loss, at = [], [], 0
        for i, (text, span, _, _) in enumerate([*([system] if system else []), *kept]):
            fresh = i >= repeated + bool(system)
            if span and fresh:
                loss.append((at + span[0], at + span[1]))
            parts.append(text)
            at += len(text)
        again = repeated + (1 if system and number else 0)
        return number, "".join(parts), again, tokens(), tokens() > budget, loss

    for i, (role, said) in enumerate(turns):
        head = f"<|turn:{escape(role)}|>\n"
        body = escape(said)
        text = f"{head}{body}<|end|>\n"
        size = count(text)
        total += size
        turn = (text, (len(head), len(head) + len(body)) if role == "assistant" else None, total, size)
        if i == 0 and role == "system":
            system = turn
            continue
        if len(kept) > repeated and tokens() + size > budget:
            yield window()
            number += 1
            kept = kept[-history:] if history else []
            repeated = len(kept)
        while repeated and tokens() + size > budget:
            kept, repeated = kept[1:], repeated - 1
        kept.append(turn)
    if system or kept:
        yield window()


def format_conversations(conversations: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TURNS,
                         count: Callable[[str], int] = count_tokens) -> DataFrame:
    """Training windows of all conversations (rows conv_id, turn, role, text; other columns are ignored).

    Turns are taken by turn number, then role and text, so the order of equal numbers is fixed; a null turn comes first. Null roles
    and texts count as empty, and rows with a null conv_id form a conversation. n_repeated tells how many leading turns of the
    window an earlier one holds as well. ``loss`` lists the (start, end) of the texts to learn, in characters.

    A conversation streams through one task, which holds one window at a time.
    """
    rows = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "window", "text", "n_repeated", "n_tokens", "over_budget", "loss"]
        stream = ((None if pd.isna(c) else int(c), r, t) for b in batches for c, r, t in zip(b["conv_id"], b["role"], b["text"]))
        row = next(stream, None)
        out = []
        while row is not None:
            conversation = row[0]

            def turns() -> Iterator[tuple[str, str]]:
                nonlocal row
                while row is not None and row[0] == conversation:
                    yield row[1:]
                    row = next(stream, None)

            for window in conversation_windows(turns(), budget, history, count):
                out.append((conversation, *window))
                if len(out) == 1000:
                    yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})
                    out = []
        yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})

    return rows.mapInPandas(windows, WINDOW)
