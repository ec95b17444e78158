"""Daily and all-time sales and customer counts of every branch, kept up to date as invoices stream in.

Every batch adds to two things: the daily figures, one small row per branch and
day, and the visits, one narrow row per branch, customer and day. Only visits of
the customers in the batch are looked at again, so a customer who turns out to
have come earlier moves from one day's new customers to the other's. Invoices of
earlier batches are never read again.

A batch counts once it is published under its id. What an interrupted attempt
wrote before that is never read, and the replayed batch starts from the last
published one, so no invoice is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attar.sources.schemas import SCHEMAS
from attar.sources.storage import ensure_checkpoint_dir, new_run_folder, path_exists
from attar.streaming.command_stream import complete_batches, publish_batch

FIGURES = {"invoices": "bigint", "sales": "decimal(20,2)", "customers": "bigint", "new_customers": "bigint"}
DAILY = "branch_id int, day date, " + ", ".join(f"{name} {kind}" for name, kind in FIGURES.items())
SO_FAR = {"invoices_so_far": "invoices", "sales_so_far": "sales", "customers_so_far": "new_customers"}
VISITS = "branch_id int, customer_id bigint, day date"
# All visits are written anew, into few files, once so many batches have added some.
WHOLE_AFTER = 20

BRANCH_HISTORY_SQL = """
WITH dated AS (SELECT branch_id, customer_id, CAST(invoice_date AS DATE) AS day, coalesce(total_amount, 0) AS amount
               FROM sales_invoice WHERE invoice_date IS NOT NULL),
firsts AS (SELECT branch_id, customer_id, min(day) AS day FROM dated WHERE customer_id IS NOT NULL GROUP BY ALL),
daily AS (SELECT branch_id, day, count(*) AS invoices, sum(amount) AS sales, count(DISTINCT customer_id) AS customers FROM dated GROUP BY ALL),
won AS (SELECT branch_id, day, count(*) AS new_customers FROM firsts GROUP BY ALL),
both_counts AS (SELECT d.*, coalesce(w.new_customers, 0) AS new_customers
                FROM daily d LEFT JOIN won w ON d.day = w.day AND d.branch_id IS NOT DISTINCT FROM w.branch_id)
SELECT branch_id, day, invoices, CAST(sales AS DECIMAL(20, 2)) AS sales, customers, new_customers,
       CAST(sum(invoices) OVER so_far AS BIGINT) AS invoices_so_far, CAST(sum(sales) OVER so_far AS DECIMAL(20, 2)) AS sales_so_far,
       CAST(sum(new_customers) OVER so_far AS BIGINT) AS customers_so_far
FROM both_counts WINDOW so_far AS (PARTITION BY branch_id ORDER BY day)
"""


def _figures(rows: DataFrame, **known) -> DataFrame:
    """Rows of DAILY with the given figures, the others 0."""
    return rows.select("branch_id", "day", *(known.get(name, F.lit(0)).cast(kind).alias(name) for name, kind in FIGURES.items()))


def _counted_visits(visits: DataFrame, earlier: DataFrame) -> DataFrame:
    """Visits of the customers in ``visits``, each once, with ``known`` for those in ``earlier``."""
    came = visits.select(F.col("branch_id").alias("b"), F.col("customer_id").alias("c")).distinct()
    again = earlier.join(came, F.col("branch_id").eqNullSafe(F.col("b")) & (F.col("customer_id") == F.col("c")), "left_semi")
    return (visits.withColumn("known", F.lit(False)).unionByName(again.withColumn("known", F.lit(True)))
            .groupBy("branch_id", "customer_id", "day").agg(F.max("known").alias("known")))


def _customer_changes(counted: DataFrame) -> DataFrame:
    """What new visits add to the customers of their day, and how they move customers to an earlier first day."""
    first = (counted.groupBy("branch_id", "customer_id")
             .agg(F.min("day").alias("now"), F.min(F.when(F.col("known"), F.col("day"))).alias("before"))
             .where(~F.col("now").eqNullSafe(F.col("before"))))
    moved = (first.select("branch_id", F.inline(F.array(F.struct(F.col("now").alias("day"), F.lit(1).alias("by")),
                                                        F.struct(F.col("before").alias("day"), F.lit(-1).alias("by")))))
             .where(F.col("day").isNotNull()))
    return _figures(counted.where(~F.col("known")), customers=F.lit(1)).unionByName(_figures(moved, new_customers=F.col("by")))


def with_totals_so_far(daily: DataFrame) -> DataFrame:
    """Daily figures with those of all days up to each. A branch has at most one row per calendar day, so its days fit one task."""
    so_far = Window.partitionBy("branch_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("branch_id", "day", *FIGURES, *(F.sum(c).over(so_far).cast(FIGURES[c]).alias(name) for name, c in SO_FAR.items()))


def _visits(spark: SparkSession, batches: list[str]) -> DataFrame:
    """All visits of these batches: the last full list, and what later batches added."""
    folders: list[str] = []
    for batch in batches:
        if path_exists(spark, f"{batch}/all_visits"):
            folders = [f"{batch}/all_visits"]
        else:
            folders.append(f"{batch}/visits")
    return spark.read.schema(VISITS).parquet(*folders) if folders else spark.createDataFrame([], VISITS)


def add_invoices(spark: SparkSession, invoices: DataFrame, batch_id: int, run: str) -> None:
    """Bring the history in ``run`` up to date with one batch of invoices. A batch that was added before changes nothing."""
    done = complete_batches(spark, run)
    if batch_id in done:
        return
    batches = list(done.values())
    name = f"{batch_id}-{uuid.uuid4().hex[:12]}"
    folder = f"{run}/batches/{name}"
    dated = invoices.where(F.col("invoice_date").isNotNull()).withColumn("day", F.to_date("invoice_date"))
    earlier = _visits(spark, batches)
    visits = dated.where(F.col("customer_id").isNotNull()).select("branch_id", "customer_id", "day").distinct()
    ensure_checkpoint_dir(spark)
    counted = _counted_visits(visits, earlier).checkpoint()
    new_visits = counted.where(~F.col("known")).drop("known")
    if len(batches) % WHOLE_AFTER == WHOLE_AFTER - 1:
        earlier.unionByName(new_visits).write.parquet(f"{folder}/all_visits")
    else:
        new_visits.write.parquet(f"{folder}/visits")

    sold = dated.groupBy("branch_id", "day").agg(F.count("*").alias("n"), F.sum(F.coalesce("total_amount", F.lit(0))).alias("amount"))
    changes = _figures(sold, invoices=F.col("n"), sales=F.col("amount")).unionByName(_customer_changes(counted))
    if batches:
        changes = changes.unionByName(spark.read.parquet(f"{batches[-1]}/history").select("branch_id", "day", *FIGURES))
    daily = changes.groupBy("branch_id", "day").agg(*(F.sum(c).cast(kind).alias(c) for c, kind in FIGURES.items()))
    with_totals_so_far(daily).write.parquet(f"{folder}/history")
    publish_batch(spark, run, name)


def run_branch_history(spark: SparkSession, invoices_path: str, run: str, files_at_once: int = 1000) -> DataFrame:
    """Add every invoice file that ``run`` has not seen yet, then stop; returns the history, one row per branch and day with invoices.

    Calling it again with the same run folder continues where the last call stopped. Without any invoice the history is empty.
    """
    (spark.readStream.schema(SCHEMAS["sales_invoice"]).option("maxFilesPerTrigger", files_at_once).parquet(invoices_path)
     .writeStream.foreachBatch(lambda invoices, batch_id: add_invoices(spark, invoices, batch_id, run))
     .option("checkpointLocation", f"{run}/stream_checkpoint").trigger(availableNow=True).start().awaitTermination())
    done = list(complete_batches(spark, run).values())
    if not done:
        return with_totals_so_far(spark.createDataFrame([], DAILY))
    return spark.read.parquet(f"{done[-1]}/history")


def branch_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all branches, from the shop's invoices read as a stream."""
    return run_branch_history(spark, f"{folder}/sales_invoice*.parquet", new_run_folder(spark, "branch_history"))
