"""Forecasts and recommendations: laws, and accuracy on months that they did not learn from."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from attar.operators.baskets import _best_places, _shares_by_product, recommend_products
from attar.sources.shop import load_tables
from shop_fixtures import T0, build_shop

MONTH = dt.date(2026, 12, 1)


def product(product_id, status="available"):
    return {"product_id": product_id, "product_status": status, "product_unit": "KG"}


def invoice(invoice_id, customer_id, date):
    return {"invoice_id": invoice_id, "customer_id": customer_id, "branch_id": 1, "invoice_date": date, "payment_method": "VISA"}


def test_recommendations_follow_similar_customers(spark):
    """Buyers of tea (t) also buy cups (c); salt (s) is more popular, but not among them."""
    day = dt.datetime(2026, 11, 30, 23)
    bought = {1: "tc", 2: "tc", 3: "s", 4: "s", 5: "s", 6: "t", 7: ""}
    shop = build_shop(spark, product=[product(p) for p in "tcs"] + [product("gone", "OutOfStock")],
                      sales_invoice=[invoice(str(c), c, day) for c in bought] + [invoice("x", None, day), invoice("y", 8, T0)],
                      invoice_product=[(str(c), p, 1) for c, ps in bought.items() for p in ps + ps])
    found = {}
    for r in recommend_products(shop, "2026-11-30", 2).orderBy("customer_id", "rank").collect():
        found.setdefault(r.customer_id, []).append(r.product_id)
    assert found == {1: ["s"], 2: ["s"], 3: ["t", "c"], 4: ["t", "c"], 5: ["t", "c"], 6: ["c", "s"], 7: ["s", "t"]}


def test_recommendations_count_all_pairs(spark):
    """Tea is bought with 120 fillers by two customers each, and with cups by one. Salt is as popular as cups, but never bought with tea."""
    day, fillers = dt.datetime(2026, 11, 30), [f"f{i:03}" for i in range(120)]
    bought = {1: ["tea", *fillers], 2: ["tea", *fillers], 3: ["tea", "z-cup"], 4: ["a-salt"], 5: ["tea"]}
    shop = build_shop(spark, product=[product(p) for p in ("tea", "z-cup", "a-salt", *fillers)],
                      sales_invoice=[invoice(str(c), c, day) for c in bought],
                      invoice_product=[(str(c), p, 1) for c, ps in bought.items() for p in ps])
    for at_once in (4_000_000, 5_000):
        rows = recommend_products(shop, "2026-11-30", 122, at_once).where("customer_id = 5").orderBy("rank").collect()
        assert [r.product_id for r in rows] == [*fillers, "z-cup", "a-salt"]


def test_scores_of_common_products_are_added_as_whole_rows():
    """The first product was bought with 2 of 8 others, the second with one."""
    (common, row), (rare, share) = _shares_by_product(np.array([0, 2, 3]), np.array([1, 5, 6]), np.array([0.5, 0.25, 1.0]), 8)
    assert common == slice(None) and row.tolist() == [0, 0.5, 0, 0, 0, 0.25, 0, 0]
    assert rare.tolist() == [6] and share.tolist() == [1.0]


def test_equal_scores_keep_their_order():
    score = np.array([1.0, 3.0, 2.0, 3.0, 2.0, 2.0])
    assert [_best_places(score, k).tolist() for k in (0, 1, 3, 9)] == [[], [1], [1, 3, 2], [1, 3, 2, 4, 5, 0]]


def test_recommendations_reach_the_share_of_best_sellers(spark, data_root):
    shop = load_tables(spark, f"{data_root}/sf0.01")
    start, end = F.lit("2026-12-01").cast("timestamp_ntz"), F.lit("2027-01-01").cast("timestamp_ntz")
    sold = (shop.invoice_product.join(shop.sales_invoice, "invoice_id").where("customer_id is not null")
            .select("customer_id", "product_id", "invoice_date", "invoice_id"))
    known = sold.where(F.col("invoice_date") < start)
    owned = {(r.customer_id, r.product_id) for r in known.collect()}
    new = {(r.customer_id, r.product_id) for r in sold.where((F.col("invoice_date") >= start) & (F.col("invoice_date") < end)).collect()} - owned
    lists = {}
    for r in recommend_products(shop, "2026-11-30").collect():
        lists.setdefault(r.customer_id, set()).add(r.product_id)
    buyers = {c for c, _ in new if c in lists}
    allowed = {r.product_id for r in shop.product.where("product_status = 'available'").collect()}
    popular = [r.product_id for r in known.groupBy("product_id").agg(F.count_distinct("invoice_id").alias("n"))
               .orderBy(F.desc("n"), "product_id").collect() if r.product_id in allowed]
    best_sellers = {c: set([p for p in popular if (c, p) not in owned][:10]) for c in buyers}

    def share(of):
        return sum(any((c, p) in new for p in of[c]) for c in buyers) / len(buyers)

    assert all(len(products) == 10 for products in lists.values())
    assert share(lists) >= 0.8 * share(best_sellers)
