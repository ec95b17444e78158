import random
import re

from pyspark.sql import functions as F

from attar.llm.secret_ledger import BASE_RULES, address_versions, scan_unseen, secrets_by_path

PLAIN = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
         "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
# All credentials below are made up for the test.
PARTS = ["password=", "Secret: ", "API_KEY = '", "token:", "hunter22", "abc", "AKIA", "ABCDEFGHIJ0123456789", "deadbeef" * 3,
         "0123456789abcdef01234567", "é\U0001f600", " ", "\n", "the ", "'", "f", "-----BEGIN RSA PRIVATE KEY-----"]


def plain(text):
    spans = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, group, least)) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(spans)


def versions(spark, rows):
    return address_versions(spark.createDataFrame(rows, "doc_id long, text string, blob string"), "doc_id", "text")


def test_spans_equal_plain_matching(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(PARTS) for _ in range(rng.randrange(14))), "x") for i in range(400)]
    rows += [(900, None, "x"), (901, "", "x"), (None, "token=abcdef", "x"), rows[5], rows[5], (902, "a " * 50_000 + "token=abcdef", "x")]
    got = secrets_by_path(versions(spark, rows), rules=BASE_RULES).collect()
    assert sorted((r.path or -1, [tuple(s) for s in r.spans]) for r in got) == sorted((i or -1, plain(t)) for i, t, _ in rows)
    assert secrets_by_path(versions(spark, rows).where(F.lit(False))).count() == 0


def test_only_unseen_blobs_are_scanned(spark):
    first = versions(spark, [(1, "token=abcdef", ""), (2, "nothing", ""), (3, "token=abcdef", "")])
    ledger = scan_unseen(first).cache()
    assert ledger.count() == 2
    second = versions(spark, [(1, "token=abcdef", ""), (4, "secret: uvwxyz", "")])
    assert scan_unseen(second, ledger).count() == 1
    assert scan_unseen(second, ledger, rules_version=99).count() == 2
    found = {r.path: [s.kind for s in r.spans] for r in secrets_by_path(second, ledger).collect()}
    assert found == {1: ["assign"], 4: ["assign"]}
