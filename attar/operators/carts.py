"""Cart and receipt reports at current product prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attar.functions.stock import cart_line_rows
from attar.sources.shop import Shop


def cart_lines(shop: Shop) -> DataFrame:
    """Every cart line of a known product with current price and line total."""
    p = shop.product.select("product_id", "product_name", "price")
    return (cart_line_rows(shop.cart).join(p, "product_id")
            .select("cart_id", "customer_id", "branch_id", "product_id", "product_name", "price",
                    "quantity", (F.col("price") * F.col("quantity")).alias("total")))


CART_LINES_SQL = """
SELECT c.cart_id, c.customer_id, c.branch_id, l.product_id, p.product_name, p.price, l.quantity,
       CAST(p.price * l.quantity AS DECIMAL(16,2)) AS total
FROM cart c, unnest(c.lines) AS u(l) JOIN product p ON p.product_id = l.product_id
"""


def cart_totals(shop: Shop) -> DataFrame:
    """Value of every cart at current prices, and of all carts of its customer together."""
    per_cart = (cart_lines(shop).groupBy("cart_id").agg(F.sum("total").alias("t")))
    carts = (shop.cart.select("cart_id", "customer_id", "branch_id").join(per_cart, "cart_id", "left")
             .select("cart_id", "customer_id", "branch_id",
                     F.coalesce("t", F.lit(0)).cast("decimal(26,2)").alias("total")))
    per_customer = (carts.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.sum("total").alias("ct")))
    return (carts.join(per_customer, "customer_id", "left")
            .select("cart_id", "customer_id", "branch_id", "total",
                    F.coalesce("ct", F.col("total")).cast("decimal(36,2)").alias("customer_total")))


CART_TOTALS_SQL = """
WITH t AS (
  SELECT c.cart_id, c.customer_id, c.branch_id,
         CAST(COALESCE((SELECT SUM(p.price * l.quantity) FROM unnest(c.lines) AS u(l) JOIN product p ON p.product_id = l.product_id), 0) AS DECIMAL(26,2)) AS total
  FROM cart c)
SELECT cart_id, customer_id, branch_id, total,
       CAST(CASE WHEN customer_id IS NULL THEN total ELSE SUM(total) OVER (PARTITION BY customer_id) END AS DECIMAL(36,2)) AS customer_total
FROM t
"""


def invoice_lines(shop: Shop) -> DataFrame:
    """Every invoice line of a known product at the current price."""
    p = shop.product.select("product_id", "product_name", "price")
    return (shop.invoice_product.join(p, "product_id")
            .select("invoice_id", "product_id", "product_name", "price", "quantity",
                    (F.col("price") * F.col("quantity")).alias("total")))


INVOICE_LINES_SQL = """
SELECT l.invoice_id, l.product_id, p.product_name, p.price, l.quantity, CAST(p.price * l.quantity AS DECIMAL(16,2)) AS total
FROM invoice_product l JOIN product p ON p.product_id = l.product_id
"""


def invoice_receipts(shop: Shop) -> DataFrame:
    """Receipt header of every invoice at a known branch, total recomputed at current prices."""
    totals = invoice_lines(shop).groupBy("invoice_id").agg(F.sum("total").alias("t"))
    b = shop.branch.select("branch_id", "branch_name", "branch_location")
    return (shop.sales_invoice.select("invoice_id", "branch_id", "payment_method").join(b, "branch_id")
            .join(totals, "invoice_id", "left")
            .select("invoice_id", "payment_method", "branch_name", "branch_location",
                    F.coalesce("t", F.lit(0)).cast("decimal(26,2)").alias("total_price")))


INVOICE_RECEIPTS_SQL = """
WITH t AS (SELECT l.invoice_id, SUM(p.price * l.quantity) t FROM invoice_product l JOIN product p ON p.product_id = l.product_id GROUP BY l.invoice_id)
SELECT i.invoice_id, i.payment_method, b.branch_name, b.branch_location, CAST(COALESCE(t.t, 0) AS DECIMAL(26,2)) AS total_price
FROM sales_invoice i JOIN branch b ON b.branch_id = i.branch_id LEFT JOIN t ON t.invoice_id = i.invoice_id
"""
