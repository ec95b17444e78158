"""attar: retail sales, inventory and replenishment analytics on Spark.

Every report is a function from the shop tables (a :class:`attar.sources.Shop`)
to a lazy DataFrame; every change job turns a table of form posts into new
tables plus one outcome row per post.
"""

from attar.sources.shop import Shop, load_tables

__all__ = ["Shop", "load_tables"]
