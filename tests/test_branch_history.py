"""Branch history: equal to its reference SQL in any order of arrival, also after a stop in the middle of a batch."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from attar.sources.schemas import SCHEMAS
from attar.sources.shop import load_tables
from attar.streaming import branch_history as history
from attar.testing import compare


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_history_equals_its_sql(spark, small, odd):
    for folder in (small, odd):
        ok, difference = compare(history.branch_history(spark, folder), folder, history.BRANCH_HISTORY_SQL)
        assert ok, difference


def test_order_of_arrival_and_stops_change_nothing(spark, small, tmp_path, monkeypatch):
    """Invoices arrive in six files, newest first. Publishing the third batch fails once; visits are written whole after two batches."""
    monkeypatch.setattr(history, "WHOLE_AFTER", 2)
    invoices = load_tables(spark, small).sales_invoice.orderBy("invoice_date").collect()
    size = len(invoices) // 6 + 1
    inbox, run, publish, published = f"{tmp_path}/inbox", f"{tmp_path}/run", history.publish_batch, []

    def fail_once(spark, run, name):
        published.append(name)
        if len(published) == 3:
            raise OSError("stopped here by the test")
        publish(spark, run, name)

    monkeypatch.setattr(history, "publish_batch", fail_once)
    for i in reversed(range(6)):
        spark.createDataFrame(invoices[i * size:(i + 1) * size], SCHEMAS["sales_invoice"]).coalesce(1).write.parquet(f"{inbox}/{6 - i}")
        if len(published) == 2:
            with pytest.raises(Exception, match="stopped here by the test"):
                history.run_branch_history(spark, f"{inbox}/*", run)
        found = history.run_branch_history(spark, f"{inbox}/*", run)
    assert len(published) == 7 and len(os.listdir(f"{run}/batches")) == 7
    ok, difference = compare(found, small, history.BRANCH_HISTORY_SQL)
    assert ok, difference


def test_a_late_invoice_corrects_later_days(spark, tmp_path):
    def add(batch, *invoices):
        data = [(str(i), customer, branch, day and dt.datetime(2026, 5, day, 23),
                 None if amount is None else Decimal(amount), "VISA") for i, (customer, branch, day, amount) in enumerate(invoices)]
        history.add_invoices(spark, spark.createDataFrame(data, SCHEMAS["sales_invoice"]), batch, f"{tmp_path}/run")
        return rows(spark.read.parquet(f"{list(history.complete_batches(spark, f'{tmp_path}/run').values())[-1]}/history")
                    .selectExpr("branch_id", "day(day)", "invoices", "int(sales)", "customers", "new_customers",
                                "invoices_so_far", "int(sales_so_far)", "customers_so_far"))

    assert add(0, (7, 1, 9, 5), (7, 1, 9, None), (None, 1, 9, 1), (7, None, 3, 2), (7, 1, None, 50)) == [
        (1, 9, 3, 6, 1, 1, 3, 6, 1), (None, 3, 1, 2, 1, 1, 1, 2, 1)]
    late = [(1, 4, 1, 10, 1, 1, 1, 10, 1), (1, 9, 4, 6, 2, 1, 5, 16, 2), (None, 3, 1, 2, 1, 1, 1, 2, 1)]
    assert add(1, (7, 1, 4, 10), (8, 1, 9, 0)) == late
    assert add(1, (7, 1, 4, 10), (8, 1, 9, 0)) == late


def test_no_invoices(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["sales_invoice"]).write.parquet(f"{tmp_path}/none")
    found = history.run_branch_history(spark, f"{tmp_path}/none", f"{tmp_path}/run")
    assert found.columns[:2] == ["branch_id", "day"] and found.isEmpty()
