"""Relational tables: row counts equal the reference SQL, and no value of the nested tables is lost."""

import duckdb
import pytest
from pyspark.sql import functions as F

from attar.plans.export import ROWS_WRITTEN_SQL, export_tables
from attar.sources.schemas import SNAPSHOT_TABLES
from attar.sources.shop import load_tables


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_export(spark, tables, request, tmp_path):
    folder, target = request.getfixturevalue(tables), str(tmp_path / "export")
    shop = load_tables(spark, folder)
    db = duckdb.connect()
    for name in SNAPSHOT_TABLES:
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    got = {r.table_name: r.rows_written for r in export_tables(shop, target).collect()}
    assert len(got) == 19 and got == dict(db.execute(ROWS_WRITTEN_SQL).fetchall())
    read = lambda name: spark.read.parquet(f"{target}/{name}")
    assert not any(t.dataType.typeName() in ("array", "struct") for name in got for t in read(name).schema)
    for name, owner, items in (("branch_product", shop.branch, "stock"), ("warehouse_product", shop.warehouse, "stock"), ("cart_product", shop.cart, "lines")):
        rows = owner.select(owner.columns[0], F.inline(items)).where("product_id is not null")
        back = read(name).where("product_id is not null")
        assert rows.exceptAll(back).isEmpty() and back.exceptAll(rows).isEmpty()
    assert read("product").select("reOrder_level", "product_discretion").exceptAll(shop.product.select("reorder_level", "product_description")).isEmpty()
    with pytest.raises(FileExistsError):
        export_tables(shop, target)
