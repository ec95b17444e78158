"""Hand-derived sale scenarios: receipts use today's prices, branch sales use stored totals."""

from decimal import Decimal
from attar.operators.carts import invoice_receipts
from attar.operators.sales import sales_per_branch
from shop_fixtures import T0, build_shop


def test_receipt_reprices_while_branch_sales_keep_the_stored_total(spark):
    # Sold at 12.00 and 45.00 (2 x 12 + 45 = 69.00); p11 now costs 13.00.
    shop = build_shop(
        spark,
        branch=[{"branch_id": 1, "branch_name": "b1", "branch_location": "x", "branch_status": "OPEN",
                 "branch_capacity": 500, "stock": []},
                {"branch_id": 2, "branch_name": "b2", "branch_location": "y", "branch_status": "OPEN",
                 "branch_capacity": 500, "stock": []}],
        product=[{"product_id": "p11", "product_status": "available", "product_unit": "KG", "price": Decimal("13.00")},
                 {"product_id": "p13", "product_status": "available", "product_unit": "KG", "price": Decimal("45.00")}],
        sales_invoice=[{"invoice_id": "1-0001", "customer_id": 1, "branch_id": 1, "invoice_date": T0,
                        "total_amount": Decimal("69.00"), "payment_method": "VISA"}],
        invoice_product=[("1-0001", "p11", 2), ("1-0001", "p13", 1)])
    [r] = invoice_receipts(shop).collect()
    assert (r.invoice_id, r.total_price) == ("1-0001", Decimal("71.00"))
    got = {s.branch_id: s.total_sales for s in sales_per_branch(shop).collect()}
    assert got == {1: Decimal("69.00"), 2: Decimal("0.00")}
