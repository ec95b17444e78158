"""What is bought together: product pairs over all invoices, and recommendations drawn from similar customers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attar.functions.periods import before_day
from attar.sources.storage import ensure_checkpoint_dir
from attar.sources.shop import Shop

# Pairs of products that a task scores with at once. A larger catalog is scored in several blocks.
PAIRS_AT_ONCE = 4_000_000


def _pair_counts(sets: DataFrame) -> DataFrame:
    """(product_a, product_b, n): how many of the ``products`` arrays hold both, for a <= b.

    A product paired with itself tells how many hold it, and the row without products tells how many arrays there are.
    """
    none = F.lit(None).cast("string")
    # The null in front pairs only with itself, which makes the row without products.
    firsts = (sets.select(F.array_sort("products").alias("products"))
              .select("products", F.posexplode(F.concat(F.array(none), "products")).alias("i", "product_a")))
    later = F.slice("products", F.greatest("i", F.lit(1)), F.size("products"))
    return (firsts.select("product_a", F.explode(F.when(F.col("i") == 0, F.array(none)).otherwise(later)).alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.count("*").alias("n")))


def bought_together(shop: Shop) -> DataFrame:
    """Every pair of products that an invoice holds together, and how much more often than chance (lift).

    An invoice's products are one array, no longer than the catalog, so the pairs are made without joining the lines.
    """
    ensure_checkpoint_dir(shop.spark)
    sets = shop.invoice_product.groupBy("invoice_id").agg(F.collect_set("product_id").alias("products"))
    # No larger than the catalog squared, whatever the number of invoices.
    counts = _pair_counts(sets).checkpoint()
    single = counts.where(F.col("product_a") == F.col("product_b"))
    total = counts.where(F.col("product_a").isNull()).select(F.col("n").alias("total"))
    lift = F.col("invoices_both").cast("double") * F.col("total") / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return (counts.where(F.col("product_a") < F.col("product_b")).withColumnRenamed("n", "invoices_both")
            .join(single.select("product_a", F.col("n").alias("invoices_a")), "product_a")
            .join(single.select("product_b", F.col("n").alias("invoices_b")), "product_b")
            .join(F.broadcast(total))
            .select("product_a", "product_b", "invoices_both", "invoices_a", "invoices_b", lift.alias("lift")))


BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT invoice_id, product_id FROM invoice_product),
s AS (SELECT product_id, COUNT(*) AS n FROM l GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS invoices_both
      FROM l a JOIN l b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, invoices_both, a.n AS invoices_a, b.n AS invoices_b,
       invoices_both * (SELECT COUNT(DISTINCT invoice_id) FROM l) / (a.n * b.n) AS lift
FROM p JOIN s a ON a.product_id = product_a JOIN s b ON b.product_id = product_b
"""


def _shares_by_product(starts: np.ndarray, others: np.ndarray, shares: np.ndarray, size: int) -> list[tuple[slice | np.ndarray, np.ndarray]]:
    """For each product, the places of the others bought with it and their shares.

    A product bought with at least a quarter of all others has a share for every place: adding whole rows is many times faster.
    """
    near = []
    for start, end in zip(starts, starts[1:]):
        at, share = others[start:end], shares[start:end]
        if 4 * len(at) >= size:
            row = np.zeros(size)
            row[at] = share
            at, share = slice(None), row
        near.append((at, share))
    return near


def _best_places(score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, highest first, equal ones in order of place."""
    among = np.arange(len(score))
    if 0 < k < len(score):
        among = np.flatnonzero(score >= np.partition(score, -k)[-k])
    return among[np.argsort(-score[among], kind="stable")[:k]]


def recommend_products(shop: Shop, as_of: dt.date | str, k: int = 10, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """The k available products that each customer has not bought up to ``as_of`` and is most likely to buy next.

    A product scores by the share of customers who bought it among those who also bought each of the customer's own
    products, plus its share among all customers. The latter also ranks products for customers without known purchases.
    """
    ensure_checkpoint_dir(shop.spark)
    invoices = (shop.sales_invoice.where(F.col("customer_id").isNotNull() & before_day(F.col("invoice_date"), as_of, 1))
                .select("invoice_id", "customer_id"))
    customers = (invoices.join(shop.invoice_product.select("invoice_id", "product_id"), "invoice_id", "left")
                 .groupBy("customer_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")).checkpoint())
    counts = _pair_counts(customers).checkpoint()
    buyers = {r.product_a: r.n for r in counts.where("product_a = product_b or product_a is null").collect()}
    everyone = buyers.pop(None, 1)

    available = shop.product.where(F.col("product_status") == "available").select(F.col("product_id").alias("other"))
    # Catalog order: most buyers first, so that equal scores go to the more popular product.
    catalog = sorted((r.other for r in available.distinct().collect()), key=lambda p: (-buyers.get(p, 0), p))
    names = catalog + sorted(buyers.keys() - set(catalog))
    place = {p: i for i, p in enumerate(names)}
    bought = np.array([buyers.get(p, 0) for p in names], np.float64)
    places = shop.spark.createDataFrame(list(place.items()), "product string, place int")
    pairs = (counts.where(F.col("product_a") < F.col("product_b"))
             .join(places.select(F.col("product").alias("product_a"), F.col("place").alias("a")), "product_a")
             .join(places.select(F.col("product").alias("product_b"), F.col("place").alias("b")), "product_b"))
    both_ways = (pairs.select(F.col("a").alias("own"), F.col("b").alias("other"), "n")
                 .unionByName(pairs.select(F.col("b").alias("own"), F.col("a").alias("other"), "n"))
                 .where(F.col("other") < len(catalog)).checkpoint())
    blocks = max(1, -(-both_ways.count() // pairs_at_once))

    def best_of_block(block: int) -> DataFrame:
        """The k best of every ``blocks``-th product for each customer."""
        near = both_ways.where(F.col("other") % blocks == block).toArrow().to_pandas().sort_values(["own", "other"])
        own = near["own"].to_numpy()
        model = shop.spark.sparkContext.broadcast((
            catalog[block::blocks], place, bought[:len(catalog)][block::blocks] / everyone, np.searchsorted(own, np.arange(len(names) + 1)),
            (near["other"] // blocks).to_numpy(np.int32), near["n"].to_numpy() / bought[own]))

        def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            offered, places, popular, starts, others, shares = model.value
            near, offered = _shares_by_product(starts, others, shares, len(offered)), np.array(offered, object)
            for batch in batches:
                tops, scores = [], []
                for products in batch["products"]:
                    score, known = popular.copy(), [places[p] for p in products if p in places]
                    for p in known:
                        at, share = near[p]
                        score[at] += share
                    score[[p // blocks for p in known if p % blocks == block and p // blocks < len(offered)]] = -1
                    top = _best_places(score, k)
                    top = top[score[top] >= 0]
                    tops.append(top)
                    scores.append(score[top])
                if tops:
                    top = np.concatenate(tops)
                    yield pd.DataFrame({"customer_id": np.repeat(batch["customer_id"].to_numpy(), [len(t) for t in tops]),
                                        "score": np.concatenate(scores), "place": top * blocks + block, "product_id": offered[top]})

        return customers.mapInPandas(best, "customer_id long, score double, place int, product_id string")

    found = reduce(DataFrame.unionByName, map(best_of_block, range(blocks)))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("customer_id", "rank", "product_id")
