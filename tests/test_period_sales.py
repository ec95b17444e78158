"""Period sales of built invoices, with the expected rows written by hand."""

import datetime as dt
from decimal import Decimal
from attar.operators.sales import period_sales
from shop_fixtures import T0, build_shop


def site(branch_id):
    return {"branch_id": branch_id, "branch_name": None, "branch_location": "x", "branch_status": "OPEN", "branch_capacity": 5, "stock": []}


def invoice(invoice_id, branch_id, amount):
    return {"invoice_id": invoice_id, "customer_id": 1, "branch_id": branch_id, "invoice_date": T0,
            "total_amount": amount and Decimal(amount), "payment_method": "VISA"}


def sales(shop, day):
    return {r.branch_id: r.period_sales for r in period_sales(shop, day, "daily").collect()}


def test_chain_row_with_and_without_invoices(spark):
    shop = build_shop(spark, branch=[site(1), site(2)],
                      sales_invoice=[invoice("a", 1, "5.00"), invoice("b", None, "2.00"), invoice("c", 9, "1.00"), invoice("d", 2, None)])
    assert sales(shop, T0.date()) == {1: Decimal("5.00"), 2: Decimal("0.00"), None: Decimal("8.00")}
    assert sales(shop, dt.date(2030, 1, 1)) == {1: Decimal("0.00"), 2: Decimal("0.00"), None: Decimal("0.00")}
