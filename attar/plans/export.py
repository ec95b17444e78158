"""The shop tables as the flat relational tables of the live application's database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.functions.spread import spread_by_key
from attar.sources.schemas import EMPLOYEE_CATEGORIES, MANAGER_CATEGORIES
from attar.sources.shop import Shop, load_tables
from attar.sources.storage import new_run_folder, path_exists

# Columns that the application's database spells differently.
COLUMN_NAMES = {
    "branch": {"branch_phone_num": "branch_phoneNum"},
    "warehouse": {"warehouse_phone_num": "warehouse_PhoneNum"},
    "product": {"reorder_level": "reOrder_level", "product_description": "product_discretion"},
}

ROWS_WRITTEN_SQL = """
SELECT 'person' AS table_name, COUNT(*) AS rows_written FROM person
UNION ALL SELECT 'supplier', COUNT(*) FROM shop_supplier
UNION ALL SELECT 'branch', COUNT(*) FROM branch
UNION ALL SELECT 'product', COUNT(*) FROM product
UNION ALL SELECT 'warehouse', COUNT(*) FROM warehouse
UNION ALL SELECT 'cart', COUNT(*) FROM cart
UNION ALL SELECT 'sales_invoice', COUNT(*) FROM sales_invoice
UNION ALL SELECT 'order_request', COUNT(*) FROM order_request
UNION ALL SELECT 'notification', COUNT(*) FROM notification
UNION ALL SELECT 'invoice_product', COUNT(*) FROM (SELECT DISTINCT invoice_id, product_id FROM invoice_product)
UNION ALL SELECT 'customer', COUNT(customer_id) FROM person
UNION ALL SELECT 'employee', COUNT(*) FROM staff WHERE category IN ('branchEmployee', 'warehouseEmployee')
UNION ALL SELECT 'manager', COUNT(*) FROM staff WHERE category IN ('branchManager', 'warehouseManager')
UNION ALL SELECT 'branch_product', COUNT(*) FROM (SELECT unnest(stock) AS e FROM branch) WHERE e IS NOT NULL
UNION ALL SELECT 'warehouse_product', COUNT(*) FROM (SELECT unnest(stock) AS e FROM warehouse) WHERE e IS NOT NULL
UNION ALL SELECT 'supplier_product', COUNT(*) FROM (SELECT unnest(product_ids) AS e FROM shop_supplier) WHERE e IS NOT NULL
UNION ALL SELECT 'cart_product', COUNT(*) FROM (SELECT unnest(lines) AS e FROM cart) WHERE e IS NOT NULL
UNION ALL SELECT 'purchase_order', COUNT(*) FROM order_request WHERE purchase_order IS NOT NULL
UNION ALL SELECT 'supplier_warehouse', COUNT(*) FROM (
    SELECT DISTINCT purchase_order.supplier_id AS s, warehouse_id AS w FROM order_request) WHERE s IS NOT NULL AND w IS NOT NULL
"""


def _elements(owner: DataFrame, key: str, items: str) -> DataFrame:
    """One row per element of a list column, with its owner's id; null elements give none."""
    return owner.select(key, F.explode(items).alias("e")).where("e is not null").select(key, "e.*")


def relational_tables(shop: Shop) -> dict[str, DataFrame]:
    """The nineteen flat tables. Staff of unknown categories are in neither employee nor manager; there are no passwords."""
    orders = shop.order_request.where("purchase_order is not null").select("purchase_order.*", "warehouse_id", "product_id")
    tables = {
        "person": shop.person.drop("customer_id"),
        "customer": shop.person.where("customer_id is not null").select("customer_id", "person_id"),
        "employee": shop.staff.where(F.col("category").isin(*EMPLOYEE_CATEGORIES)).withColumnRenamed("staff_id", "employee_id"),
        "manager": shop.staff.where(F.col("category").isin(*MANAGER_CATEGORIES)).withColumnRenamed("staff_id", "manager_id"),
        "supplier": shop.shop_supplier.drop("product_ids"),
        "branch": shop.branch.drop("stock"),
        "product": shop.product,
        "warehouse": shop.warehouse.drop("stock"),
        "cart": shop.cart.drop("lines"),
        "sales_invoice": shop.sales_invoice,
        "invoice_product": spread_by_key(shop.invoice_product, "invoice_id", "product_id").dropDuplicates(["invoice_id", "product_id"]),
        "order_request": shop.order_request.drop("purchase_order"),
        "purchase_order": orders,
        "notification": shop.notification,
        "branch_product": _elements(shop.branch, "branch_id", "stock"),
        "warehouse_product": _elements(shop.warehouse, "warehouse_id", "stock"),
        "supplier_product": (shop.shop_supplier.select("supplier_id", F.explode("product_ids").alias("product_id"))
                             .where("product_id is not null")),
        "cart_product": _elements(shop.cart, "cart_id", "lines"),
        "supplier_warehouse": orders.select("supplier_id", "warehouse_id").dropna().distinct(),
    }
    return {name: table.withColumnsRenamed(COLUMN_NAMES.get(name, {})) for name, table in tables.items()}


def export_tables(shop: Shop, target: str) -> DataFrame:
    """Write every relational table to ``{target}/{table}`` and return (table_name, rows_written), counted from the files.

    A target that exists is refused.
    """
    if path_exists(shop.spark, target):
        raise FileExistsError(f"export target exists: {target}")
    written = []
    for name, table in relational_tables(shop).items():
        table.write.parquet(f"{target}/{name}")
        written.append(shop.spark.read.schema(table.schema).parquet(f"{target}/{name}")
                       .agg(F.count("*").alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written"))
    return reduce(DataFrame.unionByName, written)


def export_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the shop tables in folder as relational tables under a new run folder."""
    return export_tables(load_tables(spark, folder), new_run_folder(spark, "export"))
