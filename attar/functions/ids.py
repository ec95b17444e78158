"""Display ids of staff and customers, and parsing them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Display prefixes by role, as the staff and customer pages show them.
ROLE_PREFIX = {
    "branchEmployee": "BE",
    "warehouseEmployee": "WE",
    "branchManager": "BM",
    "warehouseManager": "WM",
    "customer": "C",
}
# Prefixes accepted when parsing, by role family.
EMPLOYEE_PREFIXES = ("BE", "WE")
MANAGER_PREFIXES = ("BM", "WM")


def prefix_for(role: Column) -> Column:
    expr = F.lit(None).cast("string")
    chain = None
    for r, p in ROLE_PREFIX.items():
        chain = (F.when(role == r, F.lit(p)) if chain is None
                 else chain.when(role == r, F.lit(p)))
    return chain.otherwise(expr) if chain is not None else expr


def display_id(role: Column, ident: Column) -> Column:
    """Prefix of the role followed by the id digits; bare digits for any other role."""
    return F.concat(F.coalesce(prefix_for(role), F.lit("")), ident.cast("string"))


def fixed_display_id(prefix: str, ident: Column) -> Column:
    return F.concat(F.lit(prefix), ident.cast("string"))


def parse_display_id(role: Column, text: Column) -> Column:
    """Strip the case-sensitive prefix of the role family and read the rest as an integer."""
    emp = (role == "branchEmployee") | (role == "warehouseEmployee")
    mgr = (role == "branchManager") | (role == "warehouseManager")
    cust = role == "customer"
    rest = (F.when(emp & (text.startswith("BE") | text.startswith("WE")), F.substring(text, 3, 1 << 20))
            .when(mgr & (text.startswith("BM") | text.startswith("WM")), F.substring(text, 3, 1 << 20))
            .when(cust & text.startswith("C"), F.substring(text, 2, 1 << 20))
            .otherwise(text))
    return F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("bigint"))


def normalize_id_column(df: DataFrame, column: str, role: str, category: Column | None = None) -> DataFrame:
    """Conform an id column written as display ids or bare digits.

    Adds ``id`` (the number after a case-sensitive prefix of the role family:
    'BE'/'WE' for 'employee', 'BM'/'WM' for 'manager', 'C' for 'customer';
    bare digits are accepted too), ``is_valid`` and ``display_id``. The display
    prefix comes from ``category`` when given (bare digits for an unknown
    category), else 'C' for customers and bare digits otherwise. The input
    prefix is not checked against the category.
    """
    text = F.col(column).cast("string")
    prefixes = {"employee": EMPLOYEE_PREFIXES, "manager": MANAGER_PREFIXES, "customer": ("C",)}[role]
    chain = None
    for p in prefixes:
        cond, value = text.startswith(p), F.substring(text, len(p) + 1, 1 << 20)
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    rest = chain.otherwise(text)
    ident = F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("bigint"))
    if category is not None:
        shown = display_id(category, ident)
    elif role == "customer":
        shown = fixed_display_id("C", ident)
    else:
        shown = ident.cast("string")
    return df.withColumns({"id": ident, "is_valid": ident.isNotNull(),
                           "display_id": F.when(ident.isNotNull(), shown)})
