"""Snapshot write and read-back, ingestion with quarantine, and quality checks on injected faults."""

import os
import tempfile

import pytest
from attar.sources.shop import load_tables
from attar.sources.snapshot import ingest_snapshot, quality_flags, read_snapshot, write_snapshot
from attar.sources.storage import one_per_key
from shop_fixtures import build_shop


def test_written_snapshot_reads_back_equal(spark, small):
    shop = load_tables(spark, small)
    target = os.path.join(tempfile.mkdtemp(prefix="attar-snap-"), "out")
    counts = {r.table_name: r.rows_written for r in write_snapshot(shop, target).collect()}
    back = read_snapshot(spark, target)
    for name, df in shop.tables().items():
        if name == "shop_command":
            continue
        assert counts[name] == df.count()
        assert back[name].exceptAll(df).isEmpty() and df.exceptAll(back[name]).isEmpty()
    assert os.path.isdir(os.path.join(target, "sales_invoice"))
    assert any(d.startswith("month=") for d in os.listdir(os.path.join(target, "sales_invoice")))
    with pytest.raises(FileExistsError):
        write_snapshot(shop, target)


def test_ingest_quarantines_repeated_keys(spark, odd):
    target = os.path.join(tempfile.mkdtemp(prefix="attar-ingest-"), "out")
    rows = {r.table_name: r for r in ingest_snapshot(spark, odd, target).collect()}
    for name, r in rows.items():
        if name != "shop_command":
            assert r.rows_kept + r.rows_quarantined == r.rows_read
    assert rows["invoice_product"].rows_quarantined > 0
    assert rows["shop_command"].rows_kept < rows["shop_command"].rows_read


def test_key_checks_leave_the_rows_in_place(spark):
    # Made-up lines: one key comes twice, one is null.
    lines = [{"invoice_id": i, "product_id": "p", "quantity": 1} for i in ("a", "b", "b", "c", None)]
    flagged = quality_flags("invoice_product", build_shop(spark, invoice_product=lines).invoice_product)
    assert "hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()
    rules = sorted((r.invoice_id or "", "primary_key:shared" in r.broken_rules) for r in flagged.collect())
    assert rules == [("", False), ("a", False), ("b", True), ("b", True), ("c", False)]


def test_one_row_per_key_sorts_no_single_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c")], "seq long, command string")
    kept = one_per_key(rows, "seq")
    assert sorted((r.seq or 0, r.command) for r in kept.collect()) == [(0, "c"), (1, "a"), (2, "b")]
