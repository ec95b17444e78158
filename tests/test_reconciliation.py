"""The sale law on real tables: units only move between shelf, carts and new invoice lines."""

from pyspark.sql import functions as F

from attar.plans.reconciliation import stock_reconciliation
from attar.sources.shop import load_tables


def test_units_are_conserved_where_the_shelf_has_the_product(spark, small):
    rec = stock_reconciliation(load_tables(spark, small))
    assert rec.where(F.col("has_element") & (F.col("difference") != 0)).count() == 0
    assert rec.count() > 0


def test_units_are_conserved_on_dirty_tables(spark, odd):
    rec = stock_reconciliation(load_tables(spark, odd))
    assert rec.where(F.col("has_element") & (F.col("difference") != 0)).count() == 0
