"""Catalog, shelf and warehouse stock reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attar.functions.stock import branch_stock, warehouse_stock
from attar.sources.shop import Shop


def branch_directory(shop: Shop, branch_ids: list[int] | None = None) -> DataFrame:
    """Listing of branches with their descriptive columns, whole or for given ids."""
    df = shop.branch.drop("stock")
    return df.where(F.col("branch_id").isin(branch_ids)) if branch_ids is not None else df


BRANCH_DIRECTORY_SQL = """
SELECT branch_id, branch_name, branch_location, branch_status, branch_capacity, branch_phone_num FROM branch
"""


def warehouse_directory(shop: Shop, warehouse_ids: list[str] | None = None) -> DataFrame:
    """Listing of warehouses with their descriptive columns, whole or for given ids."""
    df = shop.warehouse.drop("stock")
    return df.where(F.col("warehouse_id").isin(warehouse_ids)) if warehouse_ids is not None else df


WAREHOUSE_DIRECTORY_SQL = """
SELECT warehouse_id, branch_id, warehouse_location, warehouse_capacity, warehouse_status, warehouse_phone_num
FROM warehouse
"""


def supplier_directory(shop: Shop, supplier_ids: list[str] | None = None) -> DataFrame:
    """Listing of suppliers with contact data, whole or for given ids."""
    df = shop.shop_supplier.drop("product_ids")
    return df.where(F.col("supplier_id").isin(supplier_ids)) if supplier_ids is not None else df


SUPPLIER_DIRECTORY_SQL = "SELECT supplier_id, supplier_name, phone_num, address, email FROM shop_supplier"


def open_branches(shop: Shop) -> DataFrame:
    """Branches whose status is exactly ACTIVE or OPEN."""
    return (shop.branch.where(F.col("branch_status").isin("ACTIVE", "OPEN"))
            .select("branch_id", "branch_name", "branch_location"))


OPEN_BRANCHES_SQL = """
SELECT branch_id, branch_name, branch_location FROM branch WHERE branch_status IN ('ACTIVE', 'OPEN')
"""


def available_products(shop: Shop) -> DataFrame:
    """Products with status exactly 'available', whatever their stock."""
    return (shop.product.where(F.col("product_status") == "available")
            .select("product_id", "product_name", "price"))


AVAILABLE_PRODUCTS_SQL = "SELECT product_id, product_name, price FROM product WHERE product_status = 'available'"


def in_stock_products(shop: Shop) -> DataFrame:
    """Products whose catalog-wide quantity is positive, whatever their status."""
    return shop.product.where(F.col("available_quantity") > 0).select("product_id", "product_name")


IN_STOCK_PRODUCTS_SQL = "SELECT product_id, product_name FROM product WHERE available_quantity > 0"


def branch_inventory(shop: Shop) -> DataFrame:
    """Shelf stock of every branch with product details and a low-stock label."""
    p = shop.product.select("product_id", "product_name", "price", "product_unit", "reorder_level")
    low = F.col("available_quantity") <= F.col("reorder_level")
    return (branch_stock(shop.branch).join(p, "product_id")
            .select("branch_id", "product_id", "product_name", "available_quantity", "price",
                    "product_unit", "reorder_level",
                    F.when(low, F.lit("Low Stock")).otherwise(F.lit("Good")).alias("stock_status")))


BRANCH_INVENTORY_SQL = """
SELECT b.branch_id, s.product_id, p.product_name, s.available_quantity, p.price, p.product_unit,
       p.reorder_level,
       CASE WHEN s.available_quantity <= p.reorder_level THEN 'Low Stock' ELSE 'Good' END AS stock_status
FROM branch b, unnest(b.stock) AS u(s) JOIN product p ON p.product_id = s.product_id
"""


def branch_low_stock(shop: Shop) -> DataFrame:
    """Branch stock at or below the product's reorder level, with twice that level suggested."""
    return (branch_inventory(shop).where(F.col("stock_status") == "Low Stock")
            .select("branch_id", "product_id", "product_name", "available_quantity", "price",
                    "product_unit", "reorder_level",
                    (F.col("reorder_level") * 2).alias("suggested_quantity")))


BRANCH_LOW_STOCK_SQL = """
SELECT b.branch_id, s.product_id, p.product_name, s.available_quantity, p.price, p.product_unit,
       p.reorder_level, p.reorder_level * 2 AS suggested_quantity
FROM branch b, unnest(b.stock) AS u(s) JOIN product p ON p.product_id = s.product_id
WHERE s.available_quantity <= p.reorder_level
"""


def warehouse_inventory(shop: Shop) -> DataFrame:
    """Stock of every warehouse with product names and reorder levels."""
    p = shop.product.select("product_id", "product_name", "reorder_level")
    return (warehouse_stock(shop.warehouse).join(p, "product_id")
            .select("warehouse_id", "product_id", "product_name", "available_quantity", "reorder_level"))


WAREHOUSE_INVENTORY_SQL = """
SELECT w.warehouse_id, s.product_id, p.product_name, s.available_quantity, p.reorder_level
FROM warehouse w, unnest(w.stock) AS u(s) JOIN product p ON p.product_id = s.product_id
"""


def warehouse_low_stock(shop: Shop) -> DataFrame:
    """Warehouse stock at or below the product's reorder level; nulls are never low."""
    return warehouse_inventory(shop).where(F.col("available_quantity") <= F.col("reorder_level"))


WAREHOUSE_LOW_STOCK_SQL = WAREHOUSE_INVENTORY_SQL + " WHERE s.available_quantity <= p.reorder_level"


def warehouse_catalog(shop: Shop) -> DataFrame:
    """Products each warehouse carries, with the catalog-wide quantity rather than its own."""
    p = shop.product.select("product_id", "product_name", "product_category", "price", "available_quantity")
    return (warehouse_stock(shop.warehouse).select("warehouse_id", "product_id").join(p, "product_id")
            .select("warehouse_id", "product_id", "product_name", "product_category", "price",
                    "available_quantity"))


WAREHOUSE_CATALOG_SQL = """
SELECT w.warehouse_id, s.product_id, p.product_name, p.product_category, p.price, p.available_quantity
FROM warehouse w, unnest(w.stock) AS u(s) JOIN product p ON p.product_id = s.product_id
"""


def branch_catalog(shop: Shop) -> DataFrame:
    """What customers can buy at each branch: available products with positive shelf stock."""
    p = (shop.product.where(F.col("product_status") == "available")
         .select("product_id", "product_name", "product_category", "price", "product_unit",
                 "product_description"))
    return (branch_stock(shop.branch).where(F.col("available_quantity") > 0)
            .select("branch_id", "product_id", "available_quantity").join(p, "product_id")
            .select("branch_id", "product_id", "product_name", "product_category", "price",
                    "available_quantity", "product_unit", "product_description"))


BRANCH_CATALOG_SQL = """
SELECT b.branch_id, s.product_id, p.product_name, p.product_category, p.price, s.available_quantity,
       p.product_unit, p.product_description
FROM branch b, unnest(b.stock) AS u(s) JOIN product p ON p.product_id = s.product_id
WHERE s.available_quantity > 0 AND p.product_status = 'available'
"""


def catalog_by_category(shop: Shop) -> DataFrame:
    """Each branch's sellable catalog nested by exact product category, products by id."""
    item = F.struct("product_id", "product_name", "price", "available_quantity")
    return (branch_catalog(shop).groupBy("branch_id", "product_category")
            .agg(F.sort_array(F.collect_list(item)).alias("products")))


CATALOG_BY_CATEGORY_SQL = """
SELECT b.branch_id, p.product_category,
       list({'product_id': s.product_id, 'product_name': p.product_name, 'price': p.price,
             'available_quantity': s.available_quantity}
            ORDER BY s.product_id, p.product_name, p.price, s.available_quantity) AS products
FROM branch b, unnest(b.stock) AS u(s) JOIN product p ON p.product_id = s.product_id
WHERE s.available_quantity > 0 AND p.product_status = 'available'
GROUP BY b.branch_id, p.product_category
"""


def warehouse_utilization(shop: Shop) -> DataFrame:
    """Fill level of every warehouse against its capacity: FULL, NEAR FULL or AVAILABLE."""
    filling = F.coalesce(
        F.aggregate("stock", F.lit(0).cast("bigint"),
                    lambda acc, e: acc + F.coalesce(e["available_quantity"].cast("bigint"), F.lit(0))),
        F.lit(0).cast("bigint"))
    cap = F.col("warehouse_capacity").cast("bigint")
    fill = F.col("current_filling")
    status = (F.when(cap.isNull(), F.lit(None).cast("string"))
              .when(fill >= cap, "FULL")
              .when(fill * 10 >= cap * 9, "NEAR FULL")
              .otherwise("AVAILABLE"))
    return (shop.warehouse.select("warehouse_id", "warehouse_capacity", filling.alias("current_filling"))
            .withColumn("status", status))


WAREHOUSE_UTILIZATION_SQL = """
SELECT w.warehouse_id, w.warehouse_capacity,
       CAST(COALESCE((SELECT SUM(s.available_quantity) FROM unnest(w.stock) AS u(s)), 0) AS BIGINT) AS current_filling,
       CASE WHEN w.warehouse_capacity IS NULL THEN NULL
            WHEN COALESCE((SELECT SUM(s.available_quantity) FROM unnest(w.stock) AS u(s)), 0) >= w.warehouse_capacity THEN 'FULL'
            WHEN 10 * COALESCE((SELECT SUM(s.available_quantity) FROM unnest(w.stock) AS u(s)), 0) >= 9 * CAST(w.warehouse_capacity AS BIGINT) THEN 'NEAR FULL'
            ELSE 'AVAILABLE' END AS status
FROM warehouse w
"""
