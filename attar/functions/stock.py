"""Flattening the nested stock and cart-line lists to one row per element."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def branch_stock(branch: DataFrame) -> DataFrame:
    """(branch_id, product_id, quantity, reorder_level_branch, available_quantity) per element."""
    return branch.select("branch_id", F.inline("stock"))


def warehouse_stock(warehouse: DataFrame) -> DataFrame:
    """(warehouse_id, branch_id, product_id, available_quantity) per element."""
    return warehouse.select("warehouse_id", "branch_id", F.inline("stock"))


def cart_line_rows(cart: DataFrame) -> DataFrame:
    """(cart_id, customer_id, branch_id, product_id, quantity) per cart line."""
    return cart.select("cart_id", "customer_id", "branch_id", F.inline("lines"))


def supplier_products(supplier: DataFrame) -> DataFrame:
    """(supplier_id, supplier_name, product_id) per listed product id."""
    return supplier.select("supplier_id", "supplier_name", F.explode("product_ids").alias("product_id"))


def to_int32(value: Column) -> Column:
    """A unit count as the tables' 32-bit integer. Counts beyond its range become the nearest value, so no post fails a batch."""
    return F.least(F.greatest(value, F.lit(-2**31)), F.lit(2**31 - 1)).cast("int")
