import random
import re

from pyspark.sql import functions as F

from attar.llm.benchmark_overlap import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(doc, items):
    """(n_words, n_hit, item ids) by comparing every position with every run."""
    doc, hit, found = words(doc), set(), set()
    for item_id, text in items:
        item = words(text)
        n = min(10, len(item))
        runs = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i:i + n]) in runs:
                hit.update(range(i, i + n))
                found.add(item_id)
    return len(doc), len(hit), found


def test_equals_comparing_every_run(spark):
    rng = random.Random(11)
    text = lambda n, k=60: " ".join(rng.choice("AaBÉé") + str(rng.randrange(k)) for _ in range(n))
    items = [(i, text(rng.choice([10, 14, 30, 60]))) for i in range(1, 13)]
    items += [(20, "two words"), (21, text(7)), (22, items[0][1]), (23, None), (24, "..."), (None, text(12)), (25, "x " * 15)]
    docs = []
    for i in range(120):
        parts = [text(rng.choice([0, 3, 40, 300]))]
        for _ in range(rng.choice([0, 1, 3])):
            passage = (rng.choice(items)[1] or "").split(" ")
            n = rng.choice([5, 9, 10, 11, 40])
            at = rng.randrange(max(1, len(passage) - n + 1))
            parts += [" ".join(passage[at:at + n]).upper(), text(rng.choice([0, 5]))]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(parts), None))
    docs += [(200, None, "a"), (201, "", "b"), (None, items[1][1], "c"), (202, "x " * 40, "d"), docs[0], docs[0],
             (203, "these are TWO-words.", "e"), (204, text(30_000) + " " + items[2][1], "f")]
    spark_docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id or -1, r.n_words, r.n_hit, sorted(r.item_ids), r.contaminated)
                 for r in contamination(spark_docs, benchmark).collect())
    want = []
    for doc_id, t, _ in docs:
        n, hit, found = plain(t, items)
        want.append((doc_id or -1, n, hit, sorted(i for i in found if i is not None), hit > 0))
    assert got == sorted(want)
    assert contamination(spark_docs.where(F.lit(False)), benchmark).count() == 0
    assert contamination(spark_docs, benchmark.where(F.lit(False))).where("contaminated").count() == 0
