import random

import xxhash
from pyspark.sql import functions as F

from attar.llm.components import connected_components
from attar.llm.simhash import near_duplicate_groups, near_fingerprints, segment_balls, simhash

MASK = (1 << 64) - 1


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(prints, distance):
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in prints:
        for b in prints:
            if bin((a ^ b) & MASK).count("1") <= distance:
                group[max(root(a), root(b))] = min(root(a), root(b))
    return {p: root(p) for p in prints}


def test_fingerprint_by_hand_rules():
    texts = ["", None, "One", "a b c d e F\tg\nH", "Été  x \x1c y z", "w " * 500, " ".join(map(str, range(3000)))]
    assert [simhash(t) & MASK for t in texts] == [plain_fingerprint(t) for t in texts]


def test_balls_meet_for_every_pair_in_reach():
    rng = random.Random(5)
    for distance, segments in ((4, 3), (4, 2), (3, 4), (2, 3)):
        balls = segment_balls(distance, segments)
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), distance):
                b ^= 1 << bit
            assert any((a ^ b) >> shift & (1 << width) - 1 in masks for shift, width, masks in balls)


def test_groups_equal_comparing_all_pairs(spark):
    rng, prints = random.Random(1), set()
    for _ in range(12):  # chains of fingerprints, each a few bits from the one before
        p = rng.getrandbits(64)
        for _ in range(rng.choice([1, 5, 80])):
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 6])):
                p ^= 1 << bit
            prints.add(p - (1 << 64) if p >> 63 else p)
    df = spark.createDataFrame([(p,) for p in sorted(prints)], "fingerprint long")
    want = plain_groups(sorted(prints), 4)
    for bucket_rows in (50_000, 7):  # whole buckets, and buckets cut into parts
        found = {r.node: r.component for r in connected_components(near_fingerprints(df, bucket_rows=bucket_rows)).collect()}
        assert {p: found.get(p, p) for p in prints} == want


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, 1), (3, long + " extra", 2), (7, "quite another text with its own words", 3), (None, long, 4),
            (9, None, 5), (8, "  ", 6), (7, "quite another text with its own words", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(-1, 3), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert near_duplicate_groups(docs.where(F.lit(False))).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select("id", F.col("id") + 1)
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert connected_components(links).count() == 301
