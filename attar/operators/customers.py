"""How customers of the chain behave over time: retention of each month's new customers, and scores per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attar.functions.periods import as_date, before_day
from attar.functions.scan import running
from attar.operators.sales import MONEY
from attar.sources.shop import Shop


def customer_retention(shop: Shop) -> DataFrame:
    """Of the customers won in each month: how many bought again in each later month, and for how much.

    Invoices without a customer or a date are left out. Months in which nobody of the cohort bought have no row.
    """
    months = (shop.sales_invoice.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
              .groupBy("customer_id", F.trunc("invoice_date", "month").alias("month"))
              .agg(F.sum("total_amount").alias("sales")))
    # The windows hold one row per month: of one customer, then of one cohort.
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    after = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    active = (cohorts.groupBy("cohort_month", after.alias("months_after"))
              .agg(F.count("*").alias("active_customers"), F.sum("sales").alias("sales")))
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_after", size.alias("cohort_size"), "active_customers",
                         F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"))


CUSTOMER_RETENTION_SQL = """
WITH i AS (SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, total_amount
           FROM sales_invoice WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM i GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, i.month) AS INTEGER) AS months_after, s.cohort_size,
       COUNT(DISTINCT i.customer_id) AS active_customers, CAST(COALESCE(SUM(i.total_amount), 0) AS DECIMAL(20,2)) AS sales
FROM i JOIN c ON c.customer_id = i.customer_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY ALL
"""


def customer_segments(shop: Shop, as_of: dt.date | str) -> DataFrame:
    """Every customer's recency, frequency and spend up to ``as_of``, each with a score from 1 to 5 (best).

    A score tells how many fifths of all customers do strictly worse, so equal values score alike.
    """
    as_of = as_date(as_of)
    customers = (shop.sales_invoice.where(F.col("customer_id").isNotNull() & before_day(F.col("invoice_date"), as_of, 1))
                 .groupBy("customer_id")
                 .agg(F.datediff(F.lit(as_of), F.max("invoice_date").cast("date")).alias("days_since"),
                      F.count("*").alias("invoices"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("spend"))
                 .checkpoint())
    total = customers.count()
    scored = customers
    for name, value in (("recency", -F.col("days_since")), ("frequency", F.col("invoices")), ("spend", F.col("spend"))):
        # Customers are counted per value first; the running sum over the values tells how many are below each.
        counts = customers.groupBy(value.alias("value")).count()
        below = running(counts, [], ["value"], sums={"worse": F.col("count")}, inclusive=False)
        score = (1 + F.floor(5 * F.col("worse") / total)).cast("int")
        below = below.select(F.col("value").alias(f"{name}_value"), score.alias(f"{name}_score"))
        scored = scored.join(below, value == F.col(f"{name}_value"))
    return scored.select("customer_id", "days_since", "invoices", "spend", "recency_score", "frequency_score", "spend_score")


def customer_segments_sql(as_of: dt.date | str) -> str:
    return f"""
WITH c AS (
  SELECT customer_id, CAST(DATE '{as_date(as_of)}' - CAST(MAX(invoice_date) AS DATE) AS INTEGER) AS days_since,
         COUNT(*) AS invoices, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS spend
  FROM sales_invoice WHERE customer_id IS NOT NULL AND CAST(invoice_date AS DATE) <= DATE '{as_date(as_of)}' GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score
FROM c
"""
