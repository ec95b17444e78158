"""Declared schemas, enum value sets and length limits of the shop tables."""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


BRANCH_STOCK_ELEMENT = T.StructType([
    _f("product_id", _STR),
    _f("quantity", _INT),
    _f("reorder_level_branch", _INT),
    _f("available_quantity", _INT),
])

WAREHOUSE_STOCK_ELEMENT = T.StructType([
    _f("product_id", _STR),
    _f("available_quantity", _INT),
])

CART_LINE = T.StructType([
    _f("product_id", _STR),
    _f("quantity", _INT),
])

PURCHASE_ORDER = T.StructType([
    _f("order_id", _STR),
    _f("supplier_id", _STR),
    _f("order_date", _DATE),
    _f("order_status", _STR),
    _f("order_cost", T.DecimalType(10, 2)),
    _f("product_quantity", _INT),
])

SCHEMAS: dict[str, T.StructType] = {
    "branch": T.StructType([
        _f("branch_id", _INT), _f("branch_name", _STR), _f("branch_location", _STR),
        _f("branch_status", _STR), _f("branch_capacity", _INT), _f("branch_phone_num", _STR),
        _f("stock", T.ArrayType(BRANCH_STOCK_ELEMENT)),
    ]),
    "warehouse": T.StructType([
        _f("warehouse_id", _STR), _f("branch_id", _INT), _f("warehouse_location", _STR),
        _f("warehouse_capacity", _INT), _f("warehouse_status", _STR),
        _f("warehouse_phone_num", _STR), _f("stock", T.ArrayType(WAREHOUSE_STOCK_ELEMENT)),
    ]),
    "product": T.StructType([
        _f("product_id", _STR), _f("product_name", _STR), _f("product_status", _STR),
        _f("imported_quantity", _INT), _f("available_quantity", _INT), _f("reorder_level", _INT),
        _f("price", T.DecimalType(5, 2)), _f("production_date", _DATE), _f("expired_date", _DATE),
        _f("product_category", _STR), _f("product_description", _STR), _f("product_unit", _STR),
    ]),
    "shop_supplier": T.StructType([
        _f("supplier_id", _STR), _f("supplier_name", _STR), _f("phone_num", T.DecimalType(10, 0)),
        _f("address", _STR), _f("email", _STR), _f("product_ids", T.ArrayType(_STR)),
    ]),
    "person": T.StructType([
        _f("person_id", _LONG), _f("person_name", _STR), _f("phone_num", T.DecimalType(10, 0)),
        _f("address", _STR), _f("customer_id", _LONG),
    ]),
    "staff": T.StructType([
        _f("staff_id", _LONG), _f("person_id", _LONG), _f("category", _STR), _f("salary", _INT),
        _f("branch_id", _INT), _f("warehouse_id", _STR),
    ]),
    "cart": T.StructType([
        _f("cart_id", _LONG), _f("customer_id", _LONG), _f("branch_id", _INT),
        _f("creation_time", _TS), _f("lines", T.ArrayType(CART_LINE)),
    ]),
    "sales_invoice": T.StructType([
        _f("invoice_id", _STR), _f("customer_id", _LONG), _f("branch_id", _INT),
        _f("invoice_date", _TS), _f("total_amount", T.DecimalType(10, 2)),
        _f("payment_method", _STR),
    ]),
    "invoice_product": T.StructType([
        _f("invoice_id", _STR), _f("product_id", _STR), _f("quantity", _INT),
    ]),
    "order_request": T.StructType([
        _f("request_id", _LONG), _f("product_id", _STR), _f("branch_id", _INT),
        _f("warehouse_id", _STR), _f("employee_id", _LONG), _f("branch_manager_id", _LONG),
        _f("warehouse_manager_id", _LONG), _f("request_quantity", _INT),
        _f("request_date", _TS), _f("branch_manager_response_date", _TS),
        _f("warehouse_response_date", _TS), _f("req_status", _STR),
        _f("rejection_reason", _STR), _f("notes", _STR), _f("purchase_order", PURCHASE_ORDER),
    ]),
    "notification": T.StructType([
        _f("notification_id", _LONG), _f("employee_id", _LONG), _f("manager_id", _LONG),
        _f("notification_type", _STR), _f("message", _STR), _f("related_id", _STR),
        _f("is_read", T.BooleanType()), _f("created_date", _TS),
    ]),
    "shop_command": T.StructType([
        _f("seq", _LONG), _f("ts", _TS), _f("command", _STR), _f("customer_id", _LONG),
        _f("branch_id", _INT), _f("product_id", _STR), _f("quantity", _STR),
        _f("payment_method", _STR), _f("request_id", _LONG), _f("action", _STR),
        _f("notes", _STR), _f("supplier_id", _STR), _f("order_status", _STR),
        _f("employee_id", _LONG), _f("manager_id", _LONG), _f("notification_id", _LONG),
        _f("person_id", _LONG), _f("person_name", _STR), _f("phone_num", _STR),
        _f("address", _STR), _f("category", _STR), _f("warehouse_id", _STR), _f("salary", _STR),
    ]),
}

# The eleven tables that make up a shop snapshot (shop_command is the post feed).
SNAPSHOT_TABLES: tuple[str, ...] = (
    "branch", "warehouse", "product", "shop_supplier", "person", "staff", "cart",
    "sales_invoice", "invoice_product", "order_request", "notification",
)
ALL_TABLES: tuple[str, ...] = SNAPSHOT_TABLES + ("shop_command",)

# Enum value sets declared by the source schema, compared exactly.
SITE_STATUSES = ("ACTIVE", "OPEN", "CLOSED", "UNDER-REPAIR")
PRODUCT_STATUSES = ("available", "OutOfStock")
PRODUCT_UNITS = ("Liter", "GRAM", "KG", "PIECE", "BOX")
EMPLOYEE_CATEGORIES = ("branchEmployee", "warehouseEmployee")
MANAGER_CATEGORIES = ("branchManager", "warehouseManager")
STAFF_CATEGORIES = EMPLOYEE_CATEGORIES + MANAGER_CATEGORIES
PAYMENT_METHODS = ("CASH/ONARRIVAL", "PAYPAL", "VISA", "DEBITCARD")
ORDER_STATUSES = ("DONE", "ON-WAY")
REQUEST_STATUSES = (
    "PENDING_BRANCH_MANAGER", "PENDING_WAREHOUSE_EMPLOYEE", "PENDING_WAREHOUSE_MANAGER",
    "APPROVED", "REJECTED",
)
NOTIFICATION_TYPES = (
    "reorder_alert", "request_created", "request_approved", "request_rejected",
    "request_pending_action", "purchase_order_created",
)

# (table, column path, allowed values); nested paths use "parent.child".
ENUM_RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("branch", "branch_status", SITE_STATUSES),
    ("warehouse", "warehouse_status", SITE_STATUSES),
    ("product", "product_status", PRODUCT_STATUSES),
    ("product", "product_unit", PRODUCT_UNITS),
    ("staff", "category", STAFF_CATEGORIES),
    ("sales_invoice", "payment_method", PAYMENT_METHODS),
    ("order_request", "req_status", REQUEST_STATUSES),
    ("order_request", "purchase_order.order_status", ORDER_STATUSES),
    ("notification", "notification_type", NOTIFICATION_TYPES),
)

# Columns the source declares NOT NULL; "stock.x" and "lines.x" are list elements.
NOT_NULL_RULES: tuple[tuple[str, str], ...] = (
    ("branch", "branch_location"), ("branch", "branch_status"), ("branch", "branch_capacity"),
    ("branch", "stock.quantity"), ("branch", "stock.reorder_level_branch"),
    ("warehouse", "warehouse_status"),
    ("product", "product_status"), ("product", "product_unit"),
    ("shop_supplier", "email"),
    ("staff", "category"),
    ("cart", "lines.quantity"),
    ("sales_invoice", "payment_method"),
    ("invoice_product", "quantity"),
    ("order_request", "request_quantity"),
    ("notification", "notification_type"), ("notification", "message"),
)

# Maximum lengths in Unicode characters, from the source's varchar declarations.
LENGTH_RULES: tuple[tuple[str, str, int], ...] = (
    ("branch", "branch_name", 32), ("branch", "branch_location", 60),
    ("branch", "branch_phone_num", 15), ("branch", "stock.product_id", 16),
    ("warehouse", "warehouse_id", 16), ("warehouse", "warehouse_location", 32),
    ("warehouse", "warehouse_phone_num", 15), ("warehouse", "stock.product_id", 16),
    ("product", "product_id", 16), ("product", "product_name", 16),
    ("product", "product_category", 32), ("product", "product_description", 300),
    ("shop_supplier", "supplier_id", 16), ("shop_supplier", "supplier_name", 32),
    ("shop_supplier", "address", 32), ("shop_supplier", "email", 16),
    ("shop_supplier", "product_ids", 16),
    ("person", "person_name", 16), ("person", "address", 32),
    ("staff", "warehouse_id", 16),
    ("cart", "lines.product_id", 16),
    ("sales_invoice", "invoice_id", 16),
    ("invoice_product", "invoice_id", 16), ("invoice_product", "product_id", 16),
    ("order_request", "product_id", 16), ("order_request", "warehouse_id", 16),
    ("order_request", "notes", 300), ("order_request", "rejection_reason", 300),
    ("order_request", "purchase_order.order_id", 16),
    ("order_request", "purchase_order.supplier_id", 16),
    ("notification", "message", 500), ("notification", "related_id", 16),
)

# Primary key column(s) of each snapshot table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "branch": ("branch_id",), "warehouse": ("warehouse_id",), "product": ("product_id",),
    "shop_supplier": ("supplier_id",), "person": ("person_id",), "staff": ("staff_id",),
    "cart": ("cart_id",), "sales_invoice": ("invoice_id",),
    "invoice_product": ("invoice_id", "product_id"), "order_request": ("request_id",),
    "notification": ("notification_id",),
}
