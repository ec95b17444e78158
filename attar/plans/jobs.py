"""Runnable jobs: each takes a SparkSession and the folder holding the shop tables.

These are the entry points a scheduler calls; each loads the tables lazily and
returns the job's result DataFrame with the documented default parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from attar.operators import (baskets, carts, customers, inventory, people, planning, procurement, quality, replenishment,
                             sales)
from attar.plans import dashboards
from attar.sources.shop import load_tables

# Reports anchored on a day use the last day before the snapshot instant
# (snapshots are taken at midnight of the first day of a new year).
DEFAULT_AS_OF = dt.date(2026, 12, 31)
DEFAULT_CITY = "Ain Safra"


def _shop(spark: SparkSession, folder: str):
    return load_tables(spark, folder)


# sales
def sales_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_per_branch(_shop(spark, folder))


def city_branch_sales(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return sales.city_branch_sales(_shop(spark, folder), city)


def period_sales(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF, period: str = "monthly") -> DataFrame:
    return sales.period_sales(_shop(spark, folder), as_of, period)


def branch_sales_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sales.branch_sales_stats(_shop(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_method_mix(_shop(spark, folder))


def top_branch(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    return sales.top_branch(_shop(spark, folder), k)


def branch_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_branch(_shop(spark, folder), 25)


def best_product(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF, period: str = "monthly") -> DataFrame:
    return sales.best_product(_shop(spark, folder), as_of, period)


def worst_product(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF, period: str = "monthly") -> DataFrame:
    return sales.worst_product(_shop(spark, folder), as_of, period)


def customer_invoice_history(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_invoice_history(_shop(spark, folder))


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_statements(_shop(spark, folder))


def top_customers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return sales.top_customers(_shop(spark, folder), k)


def branch_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sales.branch_customers(_shop(spark, folder))


# inventory and directories
def branch_directory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.branch_directory(_shop(spark, folder))


def warehouse_directory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.warehouse_directory(_shop(spark, folder))


def supplier_directory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.supplier_directory(_shop(spark, folder))


def open_branches(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.open_branches(_shop(spark, folder))


def available_products(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.available_products(_shop(spark, folder))


def in_stock_products(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.in_stock_products(_shop(spark, folder))


def branch_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.branch_inventory(_shop(spark, folder))


def branch_low_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.branch_low_stock(_shop(spark, folder))


def warehouse_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.warehouse_inventory(_shop(spark, folder))


def warehouse_low_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.warehouse_low_stock(_shop(spark, folder))


def warehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.warehouse_catalog(_shop(spark, folder))


def branch_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.branch_catalog(_shop(spark, folder))


def catalog_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.catalog_by_category(_shop(spark, folder))


def warehouse_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.warehouse_utilization(_shop(spark, folder))


# people
def branch_roster(spark: SparkSession, folder: str) -> DataFrame:
    return people.branch_roster(_shop(spark, folder))


def warehouse_roster(spark: SparkSession, folder: str) -> DataFrame:
    return people.warehouse_roster(_shop(spark, folder))


def employees_with_manager(spark: SparkSession, folder: str) -> DataFrame:
    return people.employees_with_manager(_shop(spark, folder))


def salary_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return people.salary_ranking(_shop(spark, folder))


def warehouse_salary_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return people.warehouse_salary_ranking(_shop(spark, folder))


def employee_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return people.employee_profiles(_shop(spark, folder))


def manager_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return people.manager_profiles(_shop(spark, folder))


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return people.customer_profiles(_shop(spark, folder))


def hiring_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return people.hiring_eligibility(_shop(spark, folder))


def branch_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return people.branch_contacts(_shop(spark, folder))


def warehouse_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return people.warehouse_contacts(_shop(spark, folder))


def employees_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    return people.employees_per_branch(_shop(spark, folder))


def employees_per_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return people.employees_per_warehouse(_shop(spark, folder))


def roster_preview(spark: SparkSession, folder: str) -> DataFrame:
    return people.roster_preview(_shop(spark, folder))


def scope_to_staff(spark: SparkSession, folder: str) -> DataFrame:
    return people.scope_to_staff(_shop(spark, folder))


def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    return people.normalize_ids(_shop(spark, folder))




# procurement
def supplier_usage(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.supplier_usage(_shop(spark, folder))


def products_per_category_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.products_per_category_supplier(_shop(spark, folder))


def supplier_product_lists(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.supplier_product_lists(_shop(spark, folder))


def supplier_warehouse_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.supplier_warehouse_quantity(_shop(spark, folder))


def top_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.top_supplier(_shop(spark, folder))




# carts
def cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    return carts.cart_lines(_shop(spark, folder))


def cart_totals(spark: SparkSession, folder: str) -> DataFrame:
    return carts.cart_totals(_shop(spark, folder))


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return carts.invoice_lines(_shop(spark, folder))


def invoice_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return carts.invoice_receipts(_shop(spark, folder))




# replenishment
def pending_branch_approvals(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.pending_branch_approvals(_shop(spark, folder))


def pending_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.pending_transfers(_shop(spark, folder))


def pending_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.pending_purchases(_shop(spark, folder))


def unread_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.unread_notifications(_shop(spark, folder))


def recent_requests(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.recent_requests(_shop(spark, folder))


def purchase_orders_in_period(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF, period: str = "month") -> DataFrame:
    # The month of the reference day: the day period alone is usually empty.
    return procurement.purchase_orders_in_period(_shop(spark, folder), as_of, period)


# dashboards
def branch_report(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF, period: str = "monthly") -> DataFrame:
    return dashboards.branch_report(_shop(spark, folder), as_of, period)


def branch_overview(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.branch_overview(_shop(spark, folder))


def warehouse_overview(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.warehouse_overview(_shop(spark, folder))


def branch_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.branch_customer_report(_shop(spark, folder))


# data quality
def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_keys(_shop(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_shop(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_domains(_shop(spark, folder))


# snapshots
def ingest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    from attar.sources.snapshot import ingest_snapshot as ingest
    from attar.sources.storage import new_run_folder

    return ingest(spark, folder, new_run_folder(spark, "ingest"))


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    from attar.sources.snapshot import write_snapshot as write
    from attar.sources.storage import new_run_folder

    return write(_shop(spark, folder), new_run_folder(spark, "snapshot"))


# reconciliation
def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Units per (branch, product) on shelf, in carts and on new invoices, before and after the sale posts."""
    from attar.plans.reconciliation import stock_reconciliation as reconcile

    return reconcile(_shop(spark, folder))


# customers, baskets and planning
def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_retention(_shop(spark, folder))


def customer_segments(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return customers.customer_segments(_shop(spark, folder), as_of)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.bought_together(_shop(spark, folder))


def recommend_products(spark: SparkSession, folder: str, as_of: dt.date | str = dt.date(2026, 11, 30), k: int = 10) -> DataFrame:
    return baskets.recommend_products(_shop(spark, folder), as_of, k)


def demand_forecast(spark: SparkSession, folder: str, month: dt.date | str = dt.date(2026, 12, 1)) -> DataFrame:
    return planning.demand_forecast(_shop(spark, folder), month)


def replenishment_plan(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    return planning.replenishment_plan(_shop(spark, folder), as_of, days)


def request_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    return planning.request_turnaround(_shop(spark, folder))


def expiring_stock(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    return planning.expiring_stock(_shop(spark, folder), as_of, days)


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_revenue(_shop(spark, folder))
