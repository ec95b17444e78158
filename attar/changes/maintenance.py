"""Notification reads and appends, invoice deletion and id assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attar.changes.common import ChangeResult, max_or_zero, posts, with_offset
from attar.functions.numbering import consecutive_rank
from attar.sources.schemas import SCHEMAS
from attar.sources.shop import Shop


def mark_notifications_read(shop: Shop) -> ChangeResult:
    """Mark-as-read posts: set is_read on existing notifications; idempotent."""
    p = posts(shop, "mark_read").select("seq", "notification_id")
    known = shop.notification.groupBy("notification_id").agg(
        F.max(F.coalesce(F.col("is_read"), F.lit(False))).alias("_was"))
    first = p.groupBy("notification_id").agg(F.min("seq").alias("_first"))
    j = p.join(known, "notification_id", "left").join(first, "notification_id", "left")
    exists = F.col("_was").isNotNull()
    outcomes = j.select(
        "seq", exists.alias("accepted"),
        F.when(~exists, F.lit("Unknown notification")).alias("reason"),
        (exists & (F.col("seq") == F.col("_first")) & ~F.col("_was")).alias("was_unread"))
    read_ids = (p.select("notification_id").where(F.col("notification_id").isNotNull()).distinct()
                .withColumn("_r", F.lit(True)))
    notification = (shop.notification.join(read_ids, "notification_id", "left")
                    .select(*[F.when(F.col("_r"), F.lit(True)).otherwise(F.col("is_read")).alias("is_read")
                              if c == "is_read" else F.col(c) for c in shop.notification.columns]))
    return ChangeResult(shop.replace(notification=notification), outcomes)


# Source defaults of omitted (or null) columns when rows are appended, per table.
APPEND_DEFAULTS = {
    "notification": {"is_read": "false", "created_date": "now"},
    "order_request": {"request_date": "now", "req_status": "'PENDING_BRANCH_MANAGER'"},
}
# Tables whose key is assigned on append (one above the current maximum, in seq order).
APPEND_KEYS = {"notification": "notification_id", "order_request": "request_id", "cart": "cart_id",
               "person": "person_id", "staff": "staff_id"}


def append_rows(table: str, existing: DataFrame, new_rows: DataFrame, now) -> DataFrame:
    """Existing rows followed by new rows with the table's columns and source defaults.

    ``new_rows`` has a unique ``seq`` and any subset of the table's columns. An
    auto-numbered key is assigned as m + rank by seq; omitted columns take the
    source default (false, the time ``now``, the initial request status) or null.
    Nothing is deduplicated.
    """
    schema = SCHEMAS[table]
    key = APPEND_KEYS.get(table)
    defaults = APPEND_DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name == key:
            continue
        given = F.col(f.name) if f.name in new_rows.columns else F.lit(None)
        d = defaults.get(f.name)
        fallback = (F.lit(now).cast(f.dataType) if d == "now" else F.expr(d).cast(f.dataType)) if d else None
        value = F.coalesce(given.cast(f.dataType), fallback) if fallback is not None else given.cast(f.dataType)
        cols.append(value.alias(f.name))
    filled = new_rows.select("seq", *cols)
    if key is not None:
        filled = with_offset(consecutive_rank(filled, [F.col("seq")], "_r"), max_or_zero(existing, key), "_r", key)
    return existing.unionByName(filled.select(*schema.fieldNames()))


def append_notifications(notification: DataFrame, new_rows: DataFrame, now) -> DataFrame:
    """Existing notifications followed by new rows numbered m + rank by seq, with defaults.

    ``new_rows`` has a unique ``seq`` and any subset of the notification columns
    except the id; null or omitted is_read becomes false, created_date becomes now.
    """
    return append_rows("notification", notification, new_rows, now)


def delete_invoices(shop: Shop, invoice_ids: DataFrame) -> ChangeResult:
    """Delete the given invoices and all their lines (cascading delete).

    ``invoice_ids`` has a column ``invoice_id``; repeats count once. Outcomes:
    (invoice_id, deleted, lines_deleted) per distinct requested id.
    """
    ids = invoice_ids.select("invoice_id").where(F.col("invoice_id").isNotNull()).distinct()
    hit = shop.sales_invoice.select("invoice_id").distinct().withColumn("_d", F.lit(True))
    lines = (shop.invoice_product.join(ids, "invoice_id", "left_semi")
             .groupBy("invoice_id").agg(F.count("*").alias("lines_deleted")))
    outcomes = (ids.join(hit, "invoice_id", "left").join(lines, "invoice_id", "left")
                .select("invoice_id", F.coalesce("_d", F.lit(False)).alias("deleted"),
                        F.coalesce("lines_deleted", F.lit(0)).cast("bigint").alias("lines_deleted")))
    new = shop.replace(sales_invoice=shop.sales_invoice.join(ids, "invoice_id", "left_anti"),
                       invoice_product=shop.invoice_product.join(ids, "invoice_id", "left_anti"))
    return ChangeResult(new, outcomes)


ID_TARGETS = {
    "person.person_id": ("person", "person_id"),
    "person.customer_id": ("person", "customer_id"),
    "staff.staff_id": ("staff", "staff_id"),
    "cart.cart_id": ("cart", "cart_id"),
    "order_request.request_id": ("order_request", "request_id"),
    "notification.notification_id": ("notification", "notification_id"),
}


def assign_ids(shop: Shop, target: str, new_rows: DataFrame) -> DataFrame:
    """(seq, new_id): consecutive ids after the largest existing value of the target column."""
    table, column = ID_TARGETS[target]
    base = max_or_zero(getattr(shop, table), column)
    numbered = consecutive_rank(new_rows.select("seq"), [F.col("seq")], "_r")
    return with_offset(numbered, base, "_r", "new_id").select("seq", "new_id")
