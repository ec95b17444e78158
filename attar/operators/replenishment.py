"""Replenishment request queues, notifications and request history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attar.functions.ids import fixed_display_id
from attar.functions.stock import warehouse_stock
from attar.functions.text import title_words
from attar.sources.shop import Shop


def warehouse_quantities(shop: Shop) -> DataFrame:
    """(warehouse_id, product_id, qty): a product's stock in a warehouse's list (largest if listed twice)."""
    return (warehouse_stock(shop.warehouse).groupBy("warehouse_id", "product_id")
            .agg(F.max("available_quantity").alias("qty")))


def _with_warehouse_qty(df: DataFrame, shop: Shop) -> DataFrame:
    return (df.join(warehouse_quantities(shop), ["warehouse_id", "product_id"], "left")
            .withColumn("warehouse_qty", F.coalesce("qty", F.lit(0)).cast("int")).drop("qty"))


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("request_date").desc_nulls_last(), "request_id")


def pending_branch_approvals(shop: Shop) -> DataFrame:
    """Requests waiting for the branch manager, with product, requester and warehouse stock."""
    req = shop.order_request.where(F.col("req_status") == "PENDING_BRANCH_MANAGER")
    requester = (shop.staff.select(F.col("staff_id").alias("employee_id"), "person_id")
                 .join(shop.person.select("person_id", F.col("person_name").alias("employee_name")), "person_id"))
    j = (req.join(shop.product.select("product_id", "product_name"), "product_id")
         .join(requester, "employee_id"))
    return _newest_first(_with_warehouse_qty(j, shop).select(
        "request_id", "branch_id", "warehouse_id", "product_id", "product_name", "request_quantity",
        "request_date", "notes", "employee_id",
        fixed_display_id("BE", F.col("employee_id")).alias("employee_display_id"),
        "employee_name", "warehouse_qty"))


_WQ_SQL = """wq AS (SELECT w.warehouse_id, e.product_id, MAX(e.available_quantity) qty FROM warehouse w, unnest(w.stock) AS u(e) GROUP BY ALL)"""

PENDING_BRANCH_APPROVALS_SQL = f"""
WITH {_WQ_SQL}
SELECT r.request_id, r.branch_id, r.warehouse_id, r.product_id, p.product_name, r.request_quantity, r.request_date,
       r.notes, r.employee_id, 'BE' || CAST(r.employee_id AS VARCHAR) AS employee_display_id,
       pe.person_name AS employee_name, CAST(COALESCE(wq.qty, 0) AS INTEGER) AS warehouse_qty
FROM order_request r JOIN product p ON p.product_id = r.product_id
JOIN staff s ON s.staff_id = r.employee_id JOIN person pe ON pe.person_id = s.person_id
LEFT JOIN wq ON wq.warehouse_id = r.warehouse_id AND wq.product_id = r.product_id
WHERE r.req_status = 'PENDING_BRANCH_MANAGER'
"""


def _queue(shop: Shop, status: str) -> DataFrame:
    return (shop.order_request.where(F.col("req_status") == status)
            .join(shop.product.select("product_id", "product_name"), "product_id")
            .join(shop.branch.select("branch_id", "branch_name"), "branch_id"))


def pending_transfers(shop: Shop) -> DataFrame:
    """Requests waiting for a warehouse employee to transfer stock."""
    return _newest_first(_queue(shop, "PENDING_WAREHOUSE_EMPLOYEE").select(
        "request_id", "warehouse_id", "branch_id", "branch_name", "product_id", "product_name",
        "request_quantity", "request_date", "notes"))


PENDING_TRANSFERS_SQL = """
SELECT r.request_id, r.warehouse_id, r.branch_id, b.branch_name, r.product_id, p.product_name, r.request_quantity,
       r.request_date, r.notes
FROM order_request r JOIN product p ON p.product_id = r.product_id JOIN branch b ON b.branch_id = r.branch_id
WHERE r.req_status = 'PENDING_WAREHOUSE_EMPLOYEE'
"""


def pending_purchases(shop: Shop) -> DataFrame:
    """Requests waiting for the warehouse manager to buy, with warehouse stock and shortage."""
    j = _with_warehouse_qty(_queue(shop, "PENDING_WAREHOUSE_MANAGER"), shop)
    return _newest_first(j.select(
        "request_id", "warehouse_id", "branch_id", "branch_name", "product_id", "product_name",
        "request_quantity", "request_date", "notes", "warehouse_qty",
        (F.col("request_quantity") - F.col("warehouse_qty")).alias("shortage")))


PENDING_PURCHASES_SQL = f"""
WITH {_WQ_SQL}
SELECT r.request_id, r.warehouse_id, r.branch_id, b.branch_name, r.product_id, p.product_name, r.request_quantity,
       r.request_date, r.notes, CAST(COALESCE(wq.qty, 0) AS INTEGER) AS warehouse_qty,
       CAST(r.request_quantity - COALESCE(wq.qty, 0) AS INTEGER) AS shortage
FROM order_request r JOIN product p ON p.product_id = r.product_id JOIN branch b ON b.branch_id = r.branch_id
LEFT JOIN wq ON wq.warehouse_id = r.warehouse_id AND wq.product_id = r.product_id
WHERE r.req_status = 'PENDING_WAREHOUSE_MANAGER'
"""


def unread_notifications(shop: Shop, k: int = 10) -> DataFrame:
    """The newest k unread notifications of every employee and every manager, with a title."""
    unread = shop.notification.where(F.col("is_read") == F.lit(False))
    cols = ["notification_id", "notification_type", "message", "created_date"]
    both = (unread.where(F.col("employee_id").isNotNull())
            .select(F.lit("employee").alias("role"), F.col("employee_id").alias("recipient_id"), *cols)
            .unionByName(unread.where(F.col("manager_id").isNotNull())
                         .select(F.lit("manager").alias("role"), F.col("manager_id").alias("recipient_id"), *cols)))
    w = Window.partitionBy("role", "recipient_id").orderBy(F.col("created_date").desc_nulls_last(), "notification_id")
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("role", "recipient_id", "rank", "notification_id", "notification_type",
                    title_words(F.col("notification_type")).alias("title"), "message", "created_date"))


def unread_notifications_sql(k: int = 10) -> str:
    return f"""
WITH u AS (SELECT 'employee' AS role, employee_id AS recipient_id, * FROM notification WHERE is_read = FALSE AND employee_id IS NOT NULL
           UNION ALL SELECT 'manager', manager_id, * FROM notification WHERE is_read = FALSE AND manager_id IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY role, recipient_id ORDER BY created_date DESC NULLS LAST, notification_id) AS INTEGER) rank FROM u)
SELECT role, recipient_id, rank, notification_id, notification_type,
       array_to_string(list_transform(string_split(replace(notification_type, '_', ' '), ' '), lambda x: upper(x[1]) || lower(x[2:])), ' ') AS title,
       message, created_date
FROM r WHERE rank <= {int(k)}
"""


def recent_requests(shop: Shop, k: int = 20) -> DataFrame:
    """The newest k requests of every branch, of any status, with a display label."""
    label = (F.when(F.col("req_status") == "APPROVED", F.lit("Approved"))
             .when(F.col("req_status") == "REJECTED", F.lit("Rejected"))
             .otherwise(F.regexp_replace("req_status", "_", " ")))
    w = Window.partitionBy("branch_id").orderBy(F.col("request_date").desc_nulls_last(), "request_id")
    return (shop.order_request.join(shop.product.select("product_id", "product_name"), "product_id")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("branch_id", "rank", "request_id", "product_name", "request_quantity", "request_date",
                    "branch_manager_response_date", "warehouse_response_date", "notes", "req_status",
                    label.alias("status_label")))


def recent_requests_sql(k: int = 20) -> str:
    return f"""
WITH j AS (SELECT r.*, p.product_name FROM order_request r JOIN product p ON p.product_id = r.product_id),
x AS (SELECT *, CAST(row_number() OVER (PARTITION BY branch_id ORDER BY request_date DESC NULLS LAST, request_id) AS INTEGER) rank FROM j)
SELECT branch_id, rank, request_id, product_name, request_quantity, request_date, branch_manager_response_date,
       warehouse_response_date, notes, req_status,
       CASE WHEN req_status = 'APPROVED' THEN 'Approved' WHEN req_status = 'REJECTED' THEN 'Rejected'
            ELSE replace(req_status, '_', ' ') END AS status_label
FROM x WHERE rank <= {int(k)}
"""
