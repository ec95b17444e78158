"""The shop bundle: one typed DataFrame per table."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from attar.sources.schemas import ALL_TABLES, SCHEMAS


@dataclass(frozen=True)
class Shop:
    """Immutable bundle of the shop tables. Change jobs return a new bundle."""

    branch: DataFrame
    warehouse: DataFrame
    product: DataFrame
    shop_supplier: DataFrame
    person: DataFrame
    staff: DataFrame
    cart: DataFrame
    sales_invoice: DataFrame
    invoice_product: DataFrame
    order_request: DataFrame
    notification: DataFrame
    shop_command: DataFrame | None = None
    # True if shop_command holds every post once.
    distinct_posts: bool = False

    def replace(self, **tables: DataFrame) -> "Shop":
        """A bundle with other tables. New posts may hold repeats, unless ``distinct_posts`` is given with them."""
        if "shop_command" in tables:
            tables = {"distinct_posts": False, **tables}
        return dataclasses.replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in ALL_TABLES if getattr(self, name) is not None}

    @property
    def spark(self) -> SparkSession:
        return self.branch.sparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference, no full-file listing of types)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, folder: str) -> Shop:
    """Typed scan of the twelve shop tables stored as ``{folder}/{table}.parquet``.

    Scans are lazy: Catalyst prunes columns and pushes filters into each
    Parquet read, so reports read only what they use.
    """
    return Shop(**{name: read_table(spark, folder, name) for name in ALL_TABLES})


def shop_from_frames(frames: dict[str, DataFrame]) -> Shop:
    """Build a bundle from already-loaded DataFrames (e.g. a written snapshot)."""
    return Shop(**{name: frames.get(name) for name in ALL_TABLES
                   if name in frames or name == "shop_command"})
