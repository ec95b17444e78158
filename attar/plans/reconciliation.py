"""Stock reconciliation of a sale run: units must move between shelf, carts and invoices, never vanish.

For every (branch, product), shelf stock plus units in carts plus units on the
run's new invoice lines is the same before and after the run, except where the
branch has no stock element for the product (returned units then have nowhere
to go).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attar.changes.sales import apply_sales
from attar.functions.stock import branch_stock, cart_line_rows
from attar.sources.shop import Shop


def _units(branch: DataFrame, cart: DataFrame, new_lines: DataFrame | None = None) -> DataFrame:
    shelf = branch_stock(branch).select("branch_id", "product_id",
                                        F.coalesce("available_quantity", F.lit(0)).cast("long").alias("u"),
                                        F.lit(True).alias("elem"))
    carts = cart_line_rows(cart).select("branch_id", "product_id", F.col("quantity").cast("long").alias("u"),
                                        F.lit(False).alias("elem"))
    parts = shelf.unionByName(carts)
    if new_lines is not None:
        parts = parts.unionByName(new_lines.select("branch_id", "product_id", F.col("quantity").cast("long").alias("u"),
                                                   F.lit(False).alias("elem")))
    return parts.groupBy("branch_id", "product_id").agg(F.sum("u").alias("units"), F.max("elem").alias("elem"))


def stock_reconciliation(shop: Shop) -> DataFrame:
    """(branch_id, product_id, has_element, units_before, units_after, difference) after the sale posts."""
    res = apply_sales(shop, ("add_to_cart", "remove_from_cart", "checkout"))
    lines = res.extra["new_lines"].join(res.extra["new_invoices"].select("invoice_id", "branch_id"), "invoice_id")
    before = _units(shop.branch, shop.cart).withColumnRenamed("units", "units_before").withColumnRenamed("elem", "e0")
    after = _units(res.shop.branch, res.shop.cart, lines).withColumnRenamed("units", "units_after") \
        .withColumnRenamed("elem", "e1")
    j = before.join(after, ["branch_id", "product_id"], "full_outer")
    b, a = F.coalesce("units_before", F.lit(0)), F.coalesce("units_after", F.lit(0))
    return j.select("branch_id", "product_id",
                    F.coalesce(F.col("e0"), F.lit(False)).alias("has_element"),
                    b.alias("units_before"), a.alias("units_after"), (a - b).alias("difference"))
