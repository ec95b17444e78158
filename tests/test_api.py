"""Generic helpers: appending rows with defaults, conforming id columns, site scoping."""

import datetime as dt

from pyspark.sql import functions as F

from attar.changes.maintenance import append_rows
from attar.functions.ids import normalize_id_column
from attar.operators.people import rows_for_staff
from shop_fixtures import build_shop


def test_append_requests_take_defaults_and_new_ids(spark):
    shop = build_shop(spark, order_request=[{"request_id": 9, "request_quantity": 1, "req_status": "APPROVED"}])
    new = spark.createDataFrame([(2, "p1", 5), (1, "p2", 3)], "seq long, product_id string, request_quantity int")
    out = append_rows("order_request", shop.order_request, new, "2027-01-03 10:00:00")
    rows = {r.request_id: (r.product_id, r.req_status, r.request_date) for r in out.collect()}
    assert rows[10] == ("p2", "PENDING_BRANCH_MANAGER", dt.datetime(2027, 1, 3, 10, 0))
    assert rows[11][0] == "p1" and rows[9][1] == "APPROVED"


def test_normalize_id_column(spark):
    df = spark.createDataFrame([("BE12", "branchEmployee"), ("WE7", "branchEmployee"), ("be5", None),
                                ("31", "warehouseManager"), ("BM3", "branchEmployee"), (None, None)],
                               "raw string, category string")
    out = normalize_id_column(df, "raw", "employee", F.col("category"))
    got = [(r.raw, r.id, r.is_valid, r.display_id) for r in out.collect()]
    assert got == [("BE12", 12, True, "BE12"), ("WE7", 7, True, "BE7"), ("be5", None, False, None),
                   ("31", 31, True, "WM31"), ("BM3", None, False, None), (None, None, False, None)]
    cust = normalize_id_column(spark.createDataFrame([("C44",), ("44",), ("c44",)], "raw string"), "raw", "customer")
    assert [(r.id, r.display_id) for r in cust.collect()] == [(44, "C44"), (44, "C44"), (None, None)]


def test_rows_for_staff_keeps_site_rows_and_repeats(spark):
    shop = build_shop(spark, staff=[{"staff_id": 1, "category": "branchEmployee", "branch_id": 3},
                                    {"staff_id": 2, "category": "warehouseManager", "warehouse_id": "WH01"},
                                    {"staff_id": 3, "category": "branchEmployee", "branch_id": None}])
    df = spark.createDataFrame([(3, "WH09", "a"), (3, "WH09", "a"), (4, "WH01", "b"), (4, "WH02", "c"),
                                (None, None, "d")], "branch_id int, warehouse_id string, tag string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (99,)], "staff_id long")
    assert sorted(r.tag for r in rows_for_staff(df, shop, ids).collect()) == ["a", "a", "b"]
