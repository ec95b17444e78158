"""Typed reading and writing of the shop tables."""

from attar.sources.shop import Shop, load_tables, read_table

__all__ = ["Shop", "load_tables", "read_table"]
