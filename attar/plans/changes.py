"""Runnable change jobs: apply one command's posts from the shop's post table and persist the result.

Each job writes the tables it changed and its outcomes under ``target``, or a
new folder of the cluster's checkpoint root, then returns the outcomes read
back from there, so the returned frame does not recompute the change. With
``after``, the folders of earlier jobs in order, a job starts from their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.changes import maintenance, people, replenishment, sales
from attar.changes.common import ChangeResult
from attar.sources.schemas import SNAPSHOT_TABLES
from attar.sources.shop import Shop, load_tables
from attar.sources.snapshot import read_snapshot, write_snapshot
from attar.sources.storage import new_run_folder, path_exists


def shop_after(spark: SparkSession, folder: str, jobs: tuple[str, ...] = ()) -> Shop:
    """The tables in ``folder`` after the change jobs that wrote the given folders, in that order."""
    shop = load_tables(spark, folder)
    for job in jobs:
        whole = tuple(t for t in SNAPSHOT_TABLES if path_exists(spark, f"{job}/tables/{t}"))
        shop = shop.replace(**read_snapshot(spark, f"{job}/tables", whole))
        added = tuple(t for t in ("sales_invoice", "invoice_product") if path_exists(spark, f"{job}/appended/{t}"))
        new = read_snapshot(spark, f"{job}/appended", added)
        shop = shop.replace(**{t: getattr(shop, t).unionByName(rows) for t, rows in new.items()})
    return shop


def persist(spark: SparkSession, name: str, result: ChangeResult, tables: tuple[str, ...],
            columns: list[str], appended: dict[str, DataFrame] | None = None, target: str | None = None) -> DataFrame:
    """Write the changed state tables, the appended fact rows and the outcomes.

    State tables (stock, carts, staff, requests...) are written whole under
    ``tables``; append-only facts (invoices, their lines) are written as the
    new rows only under ``appended``, partitioned by month like the snapshot,
    so a batch of posts never rewrites the fact history. Returns the outcomes
    as written.
    """
    folder = target or new_run_folder(spark, name)
    if tables:
        write_snapshot({t: getattr(result.shop, t) for t in tables}, f"{folder}/tables", verify=False)
    if appended:
        write_appended(appended, f"{folder}/appended")
    result.outcomes.select(*columns).write.parquet(f"{folder}/outcomes")
    return spark.read.parquet(f"{folder}/outcomes")


def write_appended(rows: dict[str, DataFrame], target: str) -> None:
    """New invoice rows by invoice month, new lines by the month of their (new) invoice."""
    inv = rows.get("sales_invoice")
    if inv is not None:
        inv.withColumn("month", F.date_format("invoice_date", "yyyy-MM")).write.partitionBy("month") \
            .parquet(f"{target}/sales_invoice")
    lines = rows.get("invoice_product")
    if lines is not None:
        months = inv.select("invoice_id", F.date_format("invoice_date", "yyyy-MM").alias("month")) \
            if inv is not None else None
        out = lines.join(months, "invoice_id", "left") if months is not None else lines.withColumn("month", F.lit(None))
        out.write.partitionBy("month").parquet(f"{target}/invoice_product")


def _sales(spark, folder, target, after, name, command, tables, columns, append_facts=False):
    res = sales.apply_sales(shop_after(spark, folder, after), (command,))
    appended = ({"sales_invoice": res.extra["new_invoices"], "invoice_product": res.extra["new_lines"]}
                if append_facts else None)
    return persist(spark, name, res, tables, columns, appended, target)


def add_to_cart(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return _sales(spark, folder, target, after, "add_to_cart", "add_to_cart", ("branch", "cart"),
                  ["seq", "accepted", "reason", "cart_id"])


def remove_from_cart(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return _sales(spark, folder, target, after, "remove_from_cart", "remove_from_cart", ("branch", "cart"),
                  ["seq", "accepted", "reason", "returned_quantity"])


def checkout(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return _sales(spark, folder, target, after, "checkout", "checkout", ("cart",),
                  ["seq", "accepted", "reason", "invoice_id", "total_amount"], append_facts=True)


def edit_unreserved_cart(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return _sales(spark, folder, target, after, "edit_unreserved_cart", "edit_cart", ("cart",), ["seq", "accepted", "reason"])


def checkout_unreserved(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return _sales(spark, folder, target, after, "checkout_unreserved", "checkout_unreserved",
                  ("product", "cart"), ["seq", "accepted", "reason", "invoice_id"], append_facts=True)


def sale_flow(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    """Adds, removes and checkouts interleaved; one receipt row per invoice created."""
    res = sales.apply_sales(shop_after(spark, folder, after), ("add_to_cart", "remove_from_cart", "checkout"))
    run = target or new_run_folder(spark, "sale_flow")
    write_snapshot({t: getattr(res.shop, t) for t in ("branch", "cart")}, f"{run}/tables", verify=False)
    write_appended({"sales_invoice": res.extra["new_invoices"], "invoice_product": res.extra["new_lines"]},
                   f"{run}/appended")
    res.outcomes.write.parquet(f"{run}/outcomes")
    inv = spark.read.parquet(f"{run}/appended/sales_invoice").drop("month")
    lines = (spark.read.parquet(f"{run}/appended/invoice_product").groupBy("invoice_id")
             .agg(F.count("*").alias("line_count"), F.sum("quantity").cast("bigint").alias("units")))
    receipts = (inv.join(lines, "invoice_id", "left")
                .select("invoice_id", "customer_id", "branch_id", "invoice_date", "payment_method", "total_amount",
                        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                        F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))
    receipts.write.parquet(f"{run}/receipts")
    return spark.read.parquet(f"{run}/receipts")


def register_customers(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return persist(spark, "register_customers", people.register_customers(shop_after(spark, folder, after)), ("person",),
                   ["seq", "accepted", "reason", "person_id", "customer_id"], target=target)


def hire_employees(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return persist(spark, "hire_employees", people.hire_employees(shop_after(spark, folder, after)), ("person", "staff"),
                   ["seq", "accepted", "reason", "staff_id"], target=target)


def update_salaries(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return persist(spark, "update_salaries", people.update_salaries(shop_after(spark, folder, after)), ("staff",),
                   ["seq", "accepted", "reason", "salary"], target=target)


def remove_branch_employees(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return persist(spark, "remove_branch_employees", people.remove_branch_employees(shop_after(spark, folder, after)),
                   ("staff", "person", "notification", "order_request"),
                   ["seq", "accepted", "reason", "person_deleted"], target=target)


def remove_warehouse_employees(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return persist(spark, "remove_warehouse_employees", people.remove_warehouse_employees(shop_after(spark, folder, after)),
                   ("staff", "person", "notification", "order_request"),
                   ["seq", "accepted", "reason", "person_deleted"], target=target)


def mark_notifications_read(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return persist(spark, "mark_notifications_read", maintenance.mark_notifications_read(shop_after(spark, folder, after)),
                   ("notification",), ["seq", "accepted", "reason", "was_unread"], target=target)


def _repl(spark, folder, target, after, name, command, tables, columns):
    res = replenishment.apply_replenishment(shop_after(spark, folder, after), (command,))
    return persist(spark, name, res, tables, columns, target=target)


def submit_reorders(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return _repl(spark, folder, target, after, "submit_reorders", "request_reorder", ("order_request", "notification"),
                 ["seq", "accepted", "reason", "request_id"])


def route_requests(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return _repl(spark, folder, target, after, "route_requests", "branch_decision", ("order_request", "notification"),
                 ["seq", "accepted", "reason", "new_status"])


def transfer_stock(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return _repl(spark, folder, target, after, "transfer_stock", "transfer_decision",
                 ("order_request", "warehouse", "branch", "notification"), ["seq", "accepted", "reason", "new_status"])


def purchase_stock(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return _repl(spark, folder, target, after, "purchase_stock", "purchase_decision",
                 ("order_request", "warehouse", "branch", "notification"), ["seq", "accepted", "reason", "order_id"])


def reject_with_note(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    return _repl(spark, folder, target, after, "reject_with_note", "reject_request", ("order_request", "notification"),
                 ["seq", "accepted", "reason"])


def replenishment_flow(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    """All replenishment posts interleaved; final state of every request they created or changed."""
    res = replenishment.apply_replenishment(shop_after(spark, folder, after))
    run = target or new_run_folder(spark, "replenishment_flow")
    write_snapshot({t: getattr(res.shop, t) for t in ("order_request", "warehouse", "branch", "notification")},
                   f"{run}/tables", verify=False)
    res.outcomes.write.parquet(f"{run}/outcomes")
    req = spark.read.parquet(f"{run}/tables/order_request")
    final = (req.join(res.extra["touched_requests"], "request_id", "left_semi")
             .select("request_id", "req_status", "branch_manager_response_date", "warehouse_response_date", "notes",
                     F.col("purchase_order.order_id").alias("order_id")))
    final.write.parquet(f"{run}/requests")
    return spark.read.parquet(f"{run}/requests")


def workflow_notifications(spark: SparkSession, folder: str, target: str | None = None, after: tuple[str, ...] = ()) -> DataFrame:
    """Notifications the replenishment posts produce, numbered after the existing ones."""
    shop = shop_after(spark, folder, after)
    res = replenishment.apply_replenishment(shop)
    run = target or new_run_folder(spark, "workflow_notifications")
    res.shop.notification.join(shop.notification.select("notification_id"), "notification_id", "left_anti") \
        .write.parquet(f"{run}/new_notifications")
    return spark.read.parquet(f"{run}/new_notifications")
