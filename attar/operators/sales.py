"""Sales reports over invoices and their lines.

Facts are aggregated to the branch (or branch x product) grain before they
meet a dimension, so the large tables shuffle only partial aggregates and the
48-row branch table is joined to a result of the same order of size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attar.functions.ids import fixed_display_id
from attar.functions.periods import in_sales_period
from attar.functions.text import loose
from attar.sources.shop import Shop

MONEY = "decimal(20,2)"


def _zero_money(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def branch_invoice_totals(shop: Shop) -> DataFrame:
    """Per invoice branch_id: distinct buyers, invoice count and stored revenue."""
    return (shop.sales_invoice
            .groupBy("branch_id")
            .agg(F.count_distinct("customer_id").alias("total_customers"),
                 F.count("*").alias("total_invoices"),
                 F.sum("total_amount").alias("total_revenue")))


def sales_per_branch(shop: Shop) -> DataFrame:
    """All-time sales of every branch from stored invoice totals; 0.00 without sales."""
    sums = shop.sales_invoice.groupBy("branch_id").agg(F.sum("total_amount").alias("s"))
    return (shop.branch.select("branch_id", "branch_name", "branch_location")
            .join(sums, "branch_id", "left")
            .select("branch_id", "branch_name", "branch_location",
                    _zero_money(F.col("s")).alias("total_sales")))


SALES_PER_BRANCH_SQL = """
SELECT b.branch_id, b.branch_name, b.branch_location,
       CAST(COALESCE(s.s, 0) AS DECIMAL(20,2)) AS total_sales
FROM branch b
LEFT JOIN (SELECT branch_id, SUM(total_amount) s FROM sales_invoice GROUP BY branch_id) s
  ON s.branch_id = b.branch_id
"""


def city_branch_sales(shop: Shop, city: str) -> DataFrame:
    """Sales and invoice counts of the branches of one town, matched ignoring case, accents, outer spaces."""
    branches = (shop.branch.where(loose("branch_location") == loose(F.lit(city)))
                .select("branch_id", "branch_name", "branch_location"))
    sums = (shop.sales_invoice.join(branches.select("branch_id"), "branch_id", "left_semi")
            .groupBy("branch_id")
            .agg(F.sum("total_amount").alias("s"), F.count("*").alias("n")))
    return (branches.join(sums, "branch_id", "left")
            .select("branch_id", "branch_name", "branch_location",
                    _zero_money(F.col("s")).alias("total_sales"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_invoices")))


def city_branch_sales_sql(city: str) -> str:
    lit = city.replace("'", "''")
    return f"""
SELECT b.branch_id, b.branch_name, b.branch_location,
       CAST(COALESCE(SUM(i.total_amount), 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(COUNT(i.invoice_id) AS BIGINT) AS total_invoices
FROM branch b LEFT JOIN sales_invoice i ON i.branch_id = b.branch_id
WHERE strip_accents(lower(trim(b.branch_location, ' \t\n\r'))) = strip_accents(lower(trim('{lit}', ' \t\n\r')))
GROUP BY b.branch_id, b.branch_name, b.branch_location
"""


def period_sales(shop: Shop, as_of, period: str = "monthly") -> DataFrame:
    """Sales of each branch in the day, month or year of as_of, plus a chain row (branch_id null)."""
    counted = shop.sales_invoice.where(in_sales_period(F.col("invoice_date"), as_of, period))
    sums = counted.groupBy("branch_id").agg(F.sum("total_amount").alias("s"))
    branches = (shop.branch.select("branch_id").join(sums, "branch_id", "left")
                .select("branch_id", _zero_money(F.col("s")).alias("period_sales")))
    # A global aggregate has a row even for a period without invoices. It also counts unknown and null branches.
    chain = sums.agg(F.sum("s").alias("s")).select(F.lit(None).cast("int").alias("branch_id"),
                                                   _zero_money(F.col("s")).alias("period_sales"))
    return branches.unionByName(chain)


def _period_predicate_sql(col: str, as_of, period: str) -> str:
    from attar.functions.periods import sales_range
    rng = sales_range(as_of, period)
    if rng is None:
        return "TRUE"
    return f"{col} >= TIMESTAMP '{rng[0]} 00:00:00' AND {col} < TIMESTAMP '{rng[1]} 00:00:00'"


def period_sales_sql(as_of, period: str = "monthly") -> str:
    p = _period_predicate_sql("invoice_date", as_of, period)
    return f"""
WITH c AS (SELECT * FROM sales_invoice WHERE {p})
SELECT b.branch_id, CAST(COALESCE((SELECT SUM(total_amount) FROM c WHERE c.branch_id = b.branch_id), 0) AS DECIMAL(20,2)) AS period_sales
FROM branch b
UNION ALL
SELECT CAST(NULL AS INTEGER), CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) FROM c
"""


def branch_sales_stats(shop: Shop) -> DataFrame:
    """Distinct buyers, invoices and revenue of every branch; zeros without sales."""
    return (shop.branch.select("branch_id")
            .join(branch_invoice_totals(shop), "branch_id", "left")
            .select("branch_id",
                    F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
                    F.coalesce("total_invoices", F.lit(0)).cast("bigint").alias("total_invoices"),
                    _zero_money(F.col("total_revenue")).alias("total_revenue")))


BRANCH_SALES_STATS_SQL = """
SELECT b.branch_id,
       CAST(COUNT(DISTINCT i.customer_id) AS BIGINT) AS total_customers,
       CAST(COUNT(i.invoice_id) AS BIGINT) AS total_invoices,
       CAST(COALESCE(SUM(i.total_amount), 0) AS DECIMAL(20,2)) AS total_revenue
FROM branch b LEFT JOIN sales_invoice i ON i.branch_id = b.branch_id
GROUP BY b.branch_id
"""


def payment_method_mix(shop: Shop) -> DataFrame:
    """Invoices and revenue per payment method used at each branch."""
    return (shop.sales_invoice.groupBy("branch_id", "payment_method")
            .agg(F.count("*").alias("invoice_count"), F.sum("total_amount").alias("t"))
            .select("branch_id", "payment_method", "invoice_count", _zero_money(F.col("t")).alias("total")))


PAYMENT_METHOD_MIX_SQL = """
SELECT branch_id, payment_method, CAST(COUNT(*) AS BIGINT) AS invoice_count,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total
FROM sales_invoice GROUP BY branch_id, payment_method
"""


def branch_leaderboard(shop: Shop) -> DataFrame:
    """Every branch ranked by distinct customers, then sales, then branch_id."""
    stats = (shop.branch.select("branch_id", "branch_name", "branch_location")
             .join(branch_invoice_totals(shop), "branch_id", "left")
             .select("branch_id", "branch_name", "branch_location",
                     F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
                     _zero_money(F.col("total_revenue")).alias("total_purchases")))
    # One row per branch: a global window over the fixed-size branch dimension.
    w = Window.orderBy(F.desc("total_customers"), F.desc("total_purchases"), F.asc("branch_id"))
    return stats.withColumn("rank", F.row_number().over(w))


def top_branch(shop: Shop, k: int = 1) -> DataFrame:
    """Leaderboard of branches by distinct customers, then sales; the first k rows."""
    return (branch_leaderboard(shop).where(F.col("rank") <= k)
            .select("rank", "branch_id", "branch_name", "branch_location",
                    "total_customers", "total_purchases"))


def top_branch_sql(k: int = 1) -> str:
    return f"""
WITH s AS (
  SELECT b.branch_id, b.branch_name, b.branch_location,
         CAST(COUNT(DISTINCT i.customer_id) AS BIGINT) AS total_customers,
         CAST(COALESCE(SUM(i.total_amount), 0) AS DECIMAL(20,2)) AS total_purchases
  FROM branch b LEFT JOIN sales_invoice i ON i.branch_id = b.branch_id
  GROUP BY b.branch_id, b.branch_name, b.branch_location),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_customers DESC, total_purchases DESC, branch_id) AS INTEGER) AS rank, * FROM s)
SELECT rank, branch_id, branch_name, branch_location, total_customers, total_purchases FROM r WHERE rank <= {int(k)}
"""


def product_units_in_period(shop: Shop, as_of, period: str) -> DataFrame:
    """Units per (branch_id, product_id) and per product over the chain (_g = 1), from one aggregation."""
    invoices = (shop.sales_invoice.where(in_sales_period(F.col("invoice_date"), as_of, period))
                .select("invoice_id", "branch_id"))
    lines = (shop.invoice_product.join(shop.product.select("product_id"), "product_id", "left_semi")
             .select("invoice_id", "product_id", "quantity"))
    return (lines.join(invoices, "invoice_id")
            .rollup("product_id", "branch_id")
            .agg(F.sum("quantity").cast("bigint").alias("units"), F.grouping_id().alias("_g"))
            .where(F.col("_g") <= 1))


def product_picks(shop: Shop, as_of, period: str) -> DataFrame:
    """(_g, branch_id, best, worst) for every invoice branch (_g = 0) and the chain (_g = 1): structs with the product (p) and its units (u)."""
    def first(key: F.Column) -> F.Column:
        # The smallest (ordering key, product_id) is the winner, ties broken by the smaller id, without a sort.
        return F.min(F.struct(key.alias("k"), F.col("product_id").alias("p"), F.col("units").alias("u")))

    return (product_units_in_period(shop, as_of, period).groupBy("_g", "branch_id")
            .agg(first(-F.col("units")).alias("best"), first(F.col("units")).alias("worst")))


def _pick_products(shop: Shop, as_of, period: str, which: str) -> DataFrame:
    picked = product_picks(shop, as_of, period).select("_g", "branch_id", F.col(which).alias("m"))
    known = shop.branch.select(F.col("branch_id").alias("known"))
    names = shop.product.select("product_id", "product_name")
    return (picked.join(known, F.col("branch_id") == F.col("known"), "left")
            .where((F.col("_g") == 1) | F.col("known").isNotNull())
            .select("branch_id", F.col("m.p").alias("product_id"), F.col("m.u").alias("total_sold"))
            .join(names, "product_id")
            .select("branch_id", "product_id", "product_name", "total_sold"))


def best_product(shop: Shop, as_of, period: str = "monthly") -> DataFrame:
    """Product with the most units sold in the period, per branch and for the chain."""
    return _pick_products(shop, as_of, period, "best")


def worst_product(shop: Shop, as_of, period: str = "monthly") -> DataFrame:
    """Product with the fewest units among those that sold in the period, per branch and chain."""
    return _pick_products(shop, as_of, period, "worst")


def _product_pick_sql(as_of, period: str, best: bool) -> str:
    p = _period_predicate_sql("i.invoice_date", as_of, period)
    order = "units DESC" if best else "units ASC"
    return f"""
WITH u AS (
  SELECT i.branch_id, l.product_id, CAST(SUM(l.quantity) AS BIGINT) AS units
  FROM invoice_product l JOIN sales_invoice i ON i.invoice_id = l.invoice_id
  WHERE {p} AND l.product_id IN (SELECT product_id FROM product)
  GROUP BY i.branch_id, l.product_id),
pb AS (SELECT branch_id, product_id, units, row_number() OVER (PARTITION BY branch_id ORDER BY {order}, product_id) rn
       FROM u WHERE branch_id IN (SELECT branch_id FROM branch)),
c AS (SELECT product_id, CAST(SUM(units) AS BIGINT) units FROM u GROUP BY product_id),
pc AS (SELECT CAST(NULL AS INTEGER) branch_id, product_id, units, row_number() OVER (ORDER BY {order}, product_id) rn FROM c)
SELECT x.branch_id, x.product_id, p.product_name, x.units AS total_sold
FROM (SELECT * FROM pb WHERE rn = 1 UNION ALL SELECT * FROM pc WHERE rn = 1) x
JOIN product p ON p.product_id = x.product_id
"""


def best_product_sql(as_of, period: str = "monthly") -> str:
    return _product_pick_sql(as_of, period, True)


def worst_product_sql(as_of, period: str = "monthly") -> str:
    return _product_pick_sql(as_of, period, False)


def customer_invoice_history(shop: Shop) -> DataFrame:
    """Every customer's invoices with branch name and location, newest first per customer."""
    return (shop.sales_invoice
            .join(shop.branch.select("branch_id", "branch_name", "branch_location"), "branch_id")
            .select("customer_id", "invoice_id", "invoice_date", "total_amount", "payment_method",
                    "branch_name", "branch_location")
            .orderBy("customer_id", F.desc("invoice_date"), "invoice_id"))


CUSTOMER_INVOICE_HISTORY_SQL = """
SELECT i.customer_id, i.invoice_id, i.invoice_date, i.total_amount, i.payment_method,
       b.branch_name, b.branch_location
FROM sales_invoice i JOIN branch b ON b.branch_id = i.branch_id
ORDER BY i.customer_id, i.invoice_date DESC, i.invoice_id
"""


def _customers(shop: Shop) -> DataFrame:
    return (shop.person.where(F.col("customer_id").isNotNull())
            .select("customer_id", "person_name", "phone_num", "address"))


def customer_branch_totals(shop: Shop) -> DataFrame:
    """Per (branch_id, customer_id) of invoices whose customer is a person: count and sum."""
    return (shop.sales_invoice.groupBy("branch_id", "customer_id")
            .agg(F.count("*").alias("total_invoices"), F.sum("total_amount").alias("s"))
            .join(_customers(shop), "customer_id")
            .select("branch_id", "customer_id",
                    fixed_display_id("C", F.col("customer_id")).alias("display_id"),
                    "person_name", "phone_num", "address", "total_invoices",
                    _zero_money(F.col("s")).alias("total_sales")))


def customer_statements(shop: Shop) -> DataFrame:
    """Per (branch, customer): counts, total and the invoices newest first, in one aggregation."""
    inv = F.struct("invoice_date", "invoice_id", "total_amount", "payment_method")
    grouped = (shop.sales_invoice
               .join(_customers(shop).select("customer_id"), "customer_id", "left_semi")
               .groupBy("branch_id", "customer_id")
               .agg(F.count("*").alias("total_invoices"), F.sum("total_amount").alias("s"),
                    F.sort_array(F.collect_list(inv), asc=False).alias("inv")))
    invoices = F.transform("inv", lambda x: F.struct(
        x["invoice_id"].alias("invoice_id"), x["invoice_date"].alias("invoice_date"),
        x["total_amount"].alias("total_amount"), x["payment_method"].alias("payment_method")))
    return (grouped.join(_customers(shop), "customer_id")
            .select("branch_id", "customer_id",
                    fixed_display_id("C", F.col("customer_id")).alias("display_id"),
                    "person_name", "phone_num", "address", "total_invoices",
                    _zero_money(F.col("s")).alias("total_sales"), invoices.alias("invoices")))


def top_customers(shop: Shop, k: int = 5) -> DataFrame:
    """The k customers with the highest all-time spend at each branch."""
    w = Window.partitionBy("branch_id").orderBy(F.desc("total_sales"), "customer_id")
    return (customer_branch_totals(shop)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("branch_id", "rank", "customer_id", "display_id", "person_name",
                    F.col("total_invoices").alias("invoice_count"),
                    F.col("total_sales").alias("total_spent")))


def top_customers_sql(k: int = 5) -> str:
    return f"""
WITH t AS (
  SELECT i.branch_id, i.customer_id, CAST(COUNT(*) AS BIGINT) n,
         CAST(COALESCE(SUM(i.total_amount), 0) AS DECIMAL(20,2)) s
  FROM sales_invoice i GROUP BY i.branch_id, i.customer_id),
j AS (SELECT t.*, p.person_name FROM t JOIN person p ON p.customer_id = t.customer_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY branch_id ORDER BY s DESC, customer_id) AS INTEGER) rank FROM j)
SELECT branch_id, rank, customer_id, 'C' || CAST(customer_id AS VARCHAR) AS display_id, person_name,
       n AS invoice_count, s AS total_spent FROM r WHERE rank <= {int(k)}
"""


def branch_customers(shop: Shop) -> DataFrame:
    """Distinct customers who bought at each branch, with contact data, by name (loose) per branch."""
    pairs = shop.sales_invoice.select("branch_id", "customer_id").distinct()
    return (pairs.join(_customers(shop), "customer_id")
            .select("branch_id", "customer_id", "person_name", "phone_num", "address")
            .orderBy("branch_id", F.collate("person_name", "UNICODE_CI_AI"), "customer_id"))


BRANCH_CUSTOMERS_SQL = """
SELECT DISTINCT i.branch_id, i.customer_id, p.person_name, p.phone_num, p.address
FROM sales_invoice i JOIN person p ON p.customer_id = i.customer_id
"""


CUSTOMER_STATEMENTS_SQL = """
WITH i AS (SELECT * FROM sales_invoice WHERE customer_id IN (SELECT customer_id FROM person WHERE customer_id IS NOT NULL))
SELECT i.branch_id, i.customer_id, 'C' || CAST(i.customer_id AS VARCHAR) AS display_id, p.person_name, p.phone_num,
       p.address, CAST(COUNT(*) AS BIGINT) AS total_invoices,
       CAST(COALESCE(SUM(i.total_amount), 0) AS DECIMAL(20,2)) AS total_sales,
       list({'invoice_id': i.invoice_id, 'invoice_date': i.invoice_date, 'total_amount': i.total_amount,
             'payment_method': i.payment_method} ORDER BY i.invoice_date DESC, i.invoice_id DESC) AS invoices
FROM i JOIN person p ON p.customer_id = i.customer_id
GROUP BY i.branch_id, i.customer_id, p.person_name, p.phone_num, p.address
"""


def product_revenue(shop: Shop) -> DataFrame:
    """What each product earned per month and branch: every invoice's stored total, split over its lines by their current value.

    Totals of invoices without lines, or whose lines are worth nothing, go to product_id null. So revenue adds up to the invoices' totals.
    """
    prices = shop.product.select("product_id", "price")
    worth = F.coalesce(F.col("price") * F.col("quantity"), F.lit(0))
    of_invoice = Window.partitionBy("line_invoice")
    lines = (shop.invoice_product.dropDuplicates(["invoice_id", "product_id"]).join(prices, "product_id", "left")
             .select(F.col("invoice_id").alias("line_invoice"), "product_id", "quantity", worth.alias("worth"))
             .withColumn("all_worth", F.sum("worth").over(of_invoice))
             .withColumn("is_first", F.col("product_id") == F.min("product_id").over(of_invoice)))
    total = F.coalesce("total_amount", F.lit(0)).cast("double")
    split = F.coalesce(F.col("all_worth") != 0, F.lit(False))
    share = F.when(split, total * F.col("worth").cast("double") / F.col("all_worth").cast("double")).otherwise(0.0)
    line = F.struct("product_id", F.col("quantity").cast("long").alias("units"), share.alias("revenue"))
    rest = F.struct(F.lit(None).cast("string").alias("product_id"), F.lit(0).cast("long").alias("units"), total.alias("revenue"))
    parts = F.array_compact(F.array(F.when(F.col("line_invoice").isNotNull(), line), F.when(~split & F.coalesce("is_first", F.lit(True)), rest)))
    return (shop.sales_invoice.join(lines, F.col("invoice_id") == F.col("line_invoice"), "left")
            .select(F.trunc("invoice_date", "month").alias("month"), "branch_id", F.inline(parts))
            .groupBy("month", "branch_id", "product_id").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))


PRODUCT_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT invoice_id, product_id, quantity FROM invoice_product),
v AS (SELECT l.*, COALESCE(p.price * l.quantity, 0) AS worth FROM l LEFT JOIN product p ON p.product_id = l.product_id),
i AS (SELECT invoice_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, branch_id, CAST(COALESCE(total_amount, 0) AS DOUBLE) AS total,
             COALESCE((SELECT SUM(worth) FROM v WHERE v.invoice_id = s.invoice_id), 0) AS all_worth FROM sales_invoice s),
parts AS (
  SELECT month, branch_id, product_id, quantity AS units, CASE WHEN all_worth = 0 THEN 0 ELSE total * worth / all_worth END AS revenue
  FROM i JOIN v ON v.invoice_id = i.invoice_id
  UNION ALL
  SELECT month, branch_id, NULL, 0, total FROM i WHERE all_worth = 0)
SELECT month, branch_id, product_id, CAST(SUM(units) AS BIGINT) AS units, SUM(revenue) AS revenue FROM parts GROUP BY ALL
"""
