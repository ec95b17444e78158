"""Reference SQL (DuckDB dialect, tables as views under their names) for the jobs.

Each text states what the job of the same name returns with its default
parameters; tests compare the Spark result with it.
"""

from __future__ import annotations

from attar.operators import (baskets, carts, customers, inventory, people, planning, procurement, quality, replenishment,
                             sales)
from attar.plans import dashboards
from attar.plans.jobs import DEFAULT_AS_OF, DEFAULT_CITY


def reference_sql() -> dict[str, str]:
    return {
        "sales_per_branch": sales.SALES_PER_BRANCH_SQL,
        "city_branch_sales": sales.city_branch_sales_sql(DEFAULT_CITY),
        "period_sales": sales.period_sales_sql(DEFAULT_AS_OF, "monthly"),
        "branch_sales_stats": sales.BRANCH_SALES_STATS_SQL,
        "payment_method_mix": sales.PAYMENT_METHOD_MIX_SQL,
        "top_branch": sales.top_branch_sql(1),
        "best_product": sales.best_product_sql(DEFAULT_AS_OF, "monthly"),
        "worst_product": sales.worst_product_sql(DEFAULT_AS_OF, "monthly"),
        "customer_invoice_history": sales.CUSTOMER_INVOICE_HISTORY_SQL,
        "top_customers": sales.top_customers_sql(5),
        "branch_customers": sales.BRANCH_CUSTOMERS_SQL,
        "branch_directory": inventory.BRANCH_DIRECTORY_SQL,
        "warehouse_directory": inventory.WAREHOUSE_DIRECTORY_SQL,
        "supplier_directory": inventory.SUPPLIER_DIRECTORY_SQL,
        "open_branches": inventory.OPEN_BRANCHES_SQL,
        "available_products": inventory.AVAILABLE_PRODUCTS_SQL,
        "in_stock_products": inventory.IN_STOCK_PRODUCTS_SQL,
        "branch_inventory": inventory.BRANCH_INVENTORY_SQL,
        "branch_low_stock": inventory.BRANCH_LOW_STOCK_SQL,
        "warehouse_inventory": inventory.WAREHOUSE_INVENTORY_SQL,
        "warehouse_low_stock": inventory.WAREHOUSE_LOW_STOCK_SQL,
        "warehouse_catalog": inventory.WAREHOUSE_CATALOG_SQL,
        "branch_catalog": inventory.BRANCH_CATALOG_SQL,
        "catalog_by_category": inventory.CATALOG_BY_CATEGORY_SQL,
        "warehouse_utilization": inventory.WAREHOUSE_UTILIZATION_SQL,
        "branch_roster": people.BRANCH_ROSTER_SQL,
        "warehouse_roster": people.WAREHOUSE_ROSTER_SQL,
        "employees_with_manager": people.EMPLOYEES_WITH_MANAGER_SQL,
        "salary_ranking": people.SALARY_RANKING_SQL,
        "warehouse_salary_ranking": people.WAREHOUSE_SALARY_RANKING_SQL,
        "employee_profiles": people.EMPLOYEE_PROFILES_SQL,
        "manager_profiles": people.MANAGER_PROFILES_SQL,
        "customer_profiles": people.CUSTOMER_PROFILES_SQL,
        "hiring_eligibility": people.HIRING_ELIGIBILITY_SQL,
        "branch_contacts": people.BRANCH_CONTACTS_SQL,
        "warehouse_contacts": people.WAREHOUSE_CONTACTS_SQL,
        "employees_per_branch": people.EMPLOYEES_PER_BRANCH_SQL,
        "employees_per_warehouse": people.EMPLOYEES_PER_WAREHOUSE_SQL,
        "roster_preview": people.roster_preview_sql(2),
        "scope_to_staff": people.SCOPE_TO_STAFF_SQL,
        "normalize_ids": people.NORMALIZE_IDS_SQL,
        "purchase_orders_in_period": procurement.purchase_orders_in_period_sql(DEFAULT_AS_OF, "month"),
        "supplier_usage": procurement.SUPPLIER_USAGE_SQL,
        "products_per_category_supplier": procurement.PRODUCTS_PER_CATEGORY_SUPPLIER_SQL,
        "supplier_product_lists": procurement.SUPPLIER_PRODUCT_LISTS_SQL,
        "supplier_warehouse_quantity": procurement.SUPPLIER_WAREHOUSE_QUANTITY_SQL,
        "top_supplier": procurement.top_supplier_sql(1),
        "cart_lines": carts.CART_LINES_SQL,
        "cart_totals": carts.CART_TOTALS_SQL,
        "invoice_lines": carts.INVOICE_LINES_SQL,
        "invoice_receipts": carts.INVOICE_RECEIPTS_SQL,
        "pending_branch_approvals": replenishment.PENDING_BRANCH_APPROVALS_SQL,
        "pending_transfers": replenishment.PENDING_TRANSFERS_SQL,
        "pending_purchases": replenishment.PENDING_PURCHASES_SQL,
        "unread_notifications": replenishment.unread_notifications_sql(10),
        "recent_requests": replenishment.recent_requests_sql(20),
        "customer_statements": sales.CUSTOMER_STATEMENTS_SQL,
        "customer_retention": customers.CUSTOMER_RETENTION_SQL,
        "customer_segments": customers.customer_segments_sql(DEFAULT_AS_OF),
        "bought_together": baskets.BOUGHT_TOGETHER_SQL,
        "replenishment_plan": planning.replenishment_plan_sql(DEFAULT_AS_OF),
        "expiring_stock": planning.expiring_stock_sql(DEFAULT_AS_OF),
        "product_revenue": sales.PRODUCT_REVENUE_SQL,
        "request_turnaround": planning.REQUEST_TURNAROUND_SQL,
        "check_keys": quality.check_keys_sql(),
        "check_foreign_keys": quality.check_foreign_keys_sql(),
        "check_domains": quality.check_domains_sql(),
        "branch_report": dashboards.branch_report_sql(DEFAULT_AS_OF, "monthly"),
        "branch_overview": dashboards.BRANCH_OVERVIEW_SQL,
        "warehouse_overview": dashboards.WAREHOUSE_OVERVIEW_SQL,
        "branch_customer_report": dashboards.BRANCH_CUSTOMER_REPORT_SQL,
    }
