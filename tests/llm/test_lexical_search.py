import math
import re
from collections import Counter

from pyspark.sql import functions as F

from attar.llm import lexical_search
from attar.llm.lexical_search import best_documents, search_report

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, best):
    """Rows of best_documents, scored one document at a time."""
    counted = [(doc, Counter(plain_terms(text))) for doc, text in docs]
    counted = [(doc, c, sum(c.values())) for doc, c in counted if c]
    total, n_docs, df = sum(n for _, _, n in counted), len(counted), Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        rows = []
        for doc, found, n in counted:
            m = 50 + 50 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * found[t] // (1000 * found[t] + 20 * m))
                        for t in set(plain_terms(text)) if t in found)
            if score > 0:
                rows.append((-score, math.inf if doc is None else doc))
        out += [(item, i + 1, None if doc == math.inf else doc, -score) for i, (score, doc) in enumerate(sorted(rows)[:best])]
    return sorted(out, key=str)


def test_equals_plain_scoring_with_ties_and_small_tiles(spark, monkeypatch):
    for name, value in (("BLOCK_ITEMS", 2), ("TILE_DOCUMENTS", 3), ("TILE_TERMS", 2)):
        monkeypatch.setattr(lexical_search, name, value)
    docs = [(i, "Zimt und Anis" + " salz" * (i % 3)) for i in range(20)] + [(30, None), (31, "... !"), (None, "zimt"), (32, "ZIMT É é"), (33, "anis " * 9000),
            (5, "Zimt und Anis" + " salz" * 2), (34, "x" * 100_000 + " é")]
    items = [(1, "Zimt, zimt anis"), (2, "É"), (3, None), (4, "nothing here"), (5, "salz é"), (6, "x_salz")]
    d = spark.createDataFrame([(a, b, 1) for a, b in docs], "doc_id long, text string, item long").repartition(3)
    i = spark.createDataFrame(items, "item_id long, text string")
    for best in (4, 50):
        assert sorted(map(tuple, best_documents(d, i, best).collect()), key=str) == plain(docs, items, best)
    assert best_documents(d.where(F.lit(False)), i).count() == best_documents(d, i.where(F.lit(False))).count() == 0


def test_report_on_documents(spark, small):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{small}/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = search_report(spark, small)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, items, 50)
