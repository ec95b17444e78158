import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from attar.llm.prefix_trie import prefix_trie


def plain(conversations):
    """Rows of prefix_trie and the end of every conversation, from all beginnings."""
    through, ends = defaultdict(set), {}
    for conv, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(turns) + 1):
            through[turns[:d]].add(conv)
        ends[conv] = turns
    rows = {}
    for node, convs in through.items():
        below = [n for n in through if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in through if m)]
        saved = sum((len(through[n]) - 1) * len([w for w in re.split(r"[\x20\x09-\x0D]+", n[-1][1]) if w]) for n in below if n)
        rows[node] = (min(convs), len(node), min(through[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved)
    return rows, ends


def check(spark, conversations, extra=()):
    """Compare with plain(); ``extra`` holds rows that must not count."""
    rows = [(c, d, role, text, 1) for c, turns in conversations.items() for d, (role, text) in enumerate(turns, 1)]
    turns = spark.createDataFrame(rows + list(extra), "conv_id long, depth int, role string, text string, node int").repartition(3)
    ids = spark.createDataFrame([(c, 1) for c in conversations], "conv_id long, depth int")
    nodes, ends = prefix_trie(turns, ids.unionByName(ids))
    want, want_ends = plain(conversations)
    got = nodes.collect()
    assert sorted((tuple(r)[1:] for r in got), key=str) == sorted(
        ((r[0], r[1], r[2], *r[3:]) for r in want.values()), key=str)
    names = {(r.conv_id, r.depth): r.node for r in got}
    assert {r.conv_id: r.node for r in ends.collect()} == {c: names[want[e][:2]] for c, e in want_ends.items()}


def test_equals_listing_all_beginnings(spark):
    # The turns are made up for the test.
    rng = random.Random(4)
    said = [("user", "a b"), ("user", "a\tb  c "), ("assistant", ""), ("assistant", None), (None, "x")]
    conversations = {i: [rng.choice(said[:3 if rng.random() < .8 else 5]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for i in range(70)}
    conversations[200], conversations[201] = [said[0]] * 33, [said[0]] * 20 + [said[1]]
    check(spark, conversations, [(None, 1, "user", "no conversation", 1)])


def test_few_conversations(spark):
    check(spark, {7: [], 9: []})
    check(spark, {3: [("user", "one")]})
    turns = spark.createDataFrame([], "conv_id long, depth int, role string, text string")
    nodes, ends = prefix_trie(turns, turns.where(F.lit(False)))
    assert nodes.count() == ends.count() == 0
