"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

from pyspark.sql import DataFrame, Row

from attar.sources.schemas import ALL_TABLES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("dec", str(decimal.Decimal(repr(round(v, 6))).normalize()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df: DataFrame, folder: str, sql: str) -> tuple[bool, str]:
    """Multiset equality of rows (order-insensitive) and equal column names."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(folder, sql)
    if scols != dcols:
        return False, f"columns differ: spark={scols} duckdb={dcols}"
    a = Counter(tuple(_norm(x) for x in r) for r in srows)
    b = Counter(tuple(_norm(x) for x in r) for r in drows)
    if a == b:
        return True, f"{len(srows)} rows equal"
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return False, (f"rows differ: spark={len(srows)} duckdb={len(drows)}; "
                   f"only spark: {only_s}; only duckdb: {only_d}")
