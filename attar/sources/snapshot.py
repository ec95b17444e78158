"""Writing a shop snapshot to a new folder, reading it back, and ingesting raw tables.

Large facts are partitioned by calendar month so period reports prune whole
folders; the other tables are written unpartitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attar.functions.spread import key_tasks, spread_by_key
from attar.operators.quality import domain_rules
from attar.sources.schemas import PRIMARY_KEYS, SCHEMAS, SNAPSHOT_TABLES
from attar.sources.shop import Shop, read_table
from attar.sources.storage import at_once, one_per_key, path_exists, stored

PARTITION_COLUMN = "month"


def _month(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def _partitioned(shop_tables: dict[str, DataFrame], name: str) -> DataFrame | None:
    """The table with its month partition column, or None when it is written unpartitioned."""
    df = shop_tables[name]
    if name == "sales_invoice":
        return df.withColumn(PARTITION_COLUMN, _month(F.col("invoice_date")))
    if name == "order_request":
        return df.withColumn(PARTITION_COLUMN, _month(F.col("request_date")))
    if name == "notification":
        return df.withColumn(PARTITION_COLUMN, _month(F.col("created_date")))
    if name == "invoice_product":
        # The month of the line's invoice; one month per invoice id so that a
        # repeated invoice row cannot duplicate lines. Unknown invoices -> null month.
        months = (shop_tables["sales_invoice"].groupBy("invoice_id")
                  .agg(F.min(_month(F.col("invoice_date"))).alias(PARTITION_COLUMN)))
        return df.join(months, "invoice_id", "left").select(*df.columns, PARTITION_COLUMN)
    return None


def checksum(df: DataFrame) -> DataFrame:
    """Order-independent fingerprint of a table: row count and the sum of row hashes."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return df.agg(F.count("*").alias("rows"), F.coalesce(F.sum(h), F.lit(0)).alias("hash_sum"))


def read_snapshot(spark: SparkSession, folder: str, tables=SNAPSHOT_TABLES) -> dict[str, DataFrame]:
    """Read a written snapshot back with the declared schemas (partition column dropped)."""
    out = {}
    for name in tables:
        schema = SCHEMAS[name]
        path = f"{folder}/{name}"
        if name in ("sales_invoice", "invoice_product", "order_request", "notification"):
            full = T.StructType(schema.fields + [T.StructField(PARTITION_COLUMN, T.StringType())])
            out[name] = spark.read.schema(full).parquet(path).select(*schema.fieldNames())
        else:
            out[name] = spark.read.schema(schema).parquet(path)
    return out


def write_snapshot(shop: Shop | dict[str, DataFrame], target: str, verify: bool = True) -> DataFrame:
    """Write each table to ``{target}/{table}``; refuse a target that exists.

    Returns (table_name, rows_written), counted from the written files. With
    ``verify`` the read-back count and row-hash sum of every table must equal
    those of its input, else a ValueError is raised.
    """
    tables = shop.tables() if isinstance(shop, Shop) else dict(shop)
    tables.pop("shop_command", None)
    spark = next(iter(tables.values())).sparkSession
    if path_exists(spark, target):
        raise FileExistsError(f"snapshot target exists: {target}")

    def write(name: str) -> None:
        part = _partitioned(tables, name)
        if part is None:
            tables[name].write.mode("errorifexists").parquet(f"{target}/{name}")
        else:
            # Each month's rows go to as many tasks as their size needs, so a month gets few large files. A message to many employees
            # compresses so well that notifications are counted instead.
            part = (part.repartitionByRange(key_tasks(tables[name]), PARTITION_COLUMN, *PRIMARY_KEYS[name]) if name == "notification"
                    else part.hint("rebalance", PARTITION_COLUMN))
            part.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(f"{target}/{name}")

    at_once(spark, write, tables)
    back = read_snapshot(spark, target, tuple(tables))
    if verify:
        for name, df in tables.items():
            a = checksum(df).first()
            b = checksum(back[name]).first()
            if (a["rows"], a["hash_sum"]) != (b["rows"], b["hash_sum"]):
                raise ValueError(f"read-back of {name} differs from its input")
    counts = [back[n].agg(F.count("*").cast("bigint").alias("rows_written"))
              .select(F.lit(n).alias("table_name"), "rows_written") for n in tables]
    return reduce(lambda a, b: a.unionByName(b), counts)


def _field_pred(pred, field):
    def f(e):
        return pred(e[field])
    return f


def _value_pred(pred):
    def f(e):
        return pred(e)
    return f


def _violations(name: str, df: DataFrame) -> Column:
    """Array of broken rules (e.g. 'not_null:branch_status') of each row of a snapshot table."""
    from attar.operators.quality import _nested

    flags = []
    for path, rule, pred in domain_rules().get(name, []):
        nested = _nested(path)
        if nested is not None:
            arr, field = nested
            hit = F.exists(F.coalesce(F.col(arr), F.array()), _field_pred(pred, field))
        elif path == "product_ids":
            hit = F.exists(F.coalesce(F.col(path), F.array()), _value_pred(pred))
        else:
            hit = F.coalesce(pred(F.col(path)), F.lit(False))
        flags.append(F.when(hit, F.lit(f"{rule}:{path}")))
    return F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")


def _promised_not_null(name: str) -> list[str]:
    # Columns the source declares NOT NULL beyond the rule list: keys and list columns.
    extra = {"branch": ["stock"], "warehouse": ["stock"], "shop_supplier": ["product_ids"], "cart": ["lines"]}
    return list(PRIMARY_KEYS[name]) + extra.get(name, [])


def quality_flags(name: str, df: DataFrame) -> DataFrame:
    """The table with `broken_rules`: array of rule names the row breaks (empty when clean)."""
    rules = _violations(name, df)
    nn = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in _promised_not_null(name)]
    rules = F.concat(rules, F.filter(F.array(*nn), lambda x: x.isNotNull()))
    keys = [F.col(c) for c in PRIMARY_KEYS[name]]
    null_key = reduce(lambda a, b: a | b, [k.isNull() for k in keys])
    flagged = df.withColumn("broken_rules", rules)
    # Shared keys: count rows per key among non-null keys (null keys are already bad
    # and are kept out of the grouping so they cannot form one hot group). Few keys are
    # shared, so only the keys are shuffled and the rows are checked where they are read.
    shared = stored(spread_by_key(df.where(~null_key).select(*PRIMARY_KEYS[name]), *PRIMARY_KEYS[name])
                    .groupBy(*PRIMARY_KEYS[name]).agg(F.count("*").alias("_n")).where(F.col("_n") > 1))
    nonnull = (flagged.where(~null_key).join(shared, list(PRIMARY_KEYS[name]), "left")
               .withColumn("broken_rules", F.when(F.col("_n").isNotNull(),
                                                  F.concat("broken_rules", F.array(F.lit("primary_key:shared"))))
                           .otherwise(F.col("broken_rules")))
               .select(*flagged.columns))
    return nonnull.unionByName(flagged.where(null_key))


def ingest_snapshot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the twelve raw tables with declared schemas, split clean from bad rows, write both.

    Writes ``{target}/checked/{table}`` partitioned by ``quality`` ('kept' or
    'quarantined'; bad rows carry `broken_rules`) in one pass per table, and
    ``{target}/checked/shop_command`` with redelivered posts collapsed. Returns
    (table_name, rows_read, rows_kept, rows_quarantined).
    """
    if path_exists(spark, target):
        raise FileExistsError(f"ingest target exists: {target}")
    summaries = []

    def check(name: str) -> None:
        raw = read_table(spark, source, name)
        flagged = quality_flags(name, raw).withColumn(
            "quality", F.when(F.size("broken_rules") > 0, F.lit("quarantined")).otherwise(F.lit("kept")))
        flagged.write.mode("errorifexists").partitionBy("quality").parquet(f"{target}/checked/{name}")

    at_once(spark, check, SNAPSHOT_TABLES)
    cmd = read_table(spark, source, "shop_command")
    one_per_key(cmd, "seq").write.mode("errorifexists").parquet(f"{target}/checked/shop_command")
    for name in SNAPSHOT_TABLES:
        written = spark.read.parquet(f"{target}/checked/{name}")
        summaries.append(
            read_table(spark, source, name).agg(F.count("*").alias("rows_read"))
            .crossJoin(written.agg(F.count_if(F.col("quality") == "kept").alias("rows_kept"),
                                   F.count_if(F.col("quality") == "quarantined").alias("rows_quarantined")))
            .select(F.lit(name).alias("table_name"), "rows_read", "rows_kept", "rows_quarantined"))
    summaries.append(
        read_table(spark, source, "shop_command").agg(F.count("*").alias("rows_read"))
        .crossJoin(spark.read.parquet(f"{target}/checked/shop_command").agg(F.count("*").alias("rows_kept")))
        .select(F.lit("shop_command").alias("table_name"), "rows_read", "rows_kept",
                F.lit(0).cast("bigint").alias("rows_quarantined")))
    return reduce(lambda a, b: a.unionByName(b), summaries)


def read_ingested(spark: SparkSession, target: str) -> Shop:
    """The kept rows of an ingested snapshot as a typed shop bundle."""
    frames = {}
    for name in SNAPSHOT_TABLES:
        frames[name] = (spark.read.parquet(f"{target}/checked/{name}").where(F.col("quality") == "kept")
                        .select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]))
    frames["shop_command"] = spark.read.schema(SCHEMAS["shop_command"]).parquet(f"{target}/checked/shop_command")
    return Shop(**frames, distinct_posts=True)
