"""Small shop bundles built row by row in tests."""

import datetime as dt

from attar.sources.schemas import ALL_TABLES, SCHEMAS
from attar.sources.shop import Shop

T0 = dt.datetime(2027, 1, 1, 9, 0, 0)


def command(seq, command, **fields):
    row = {f.name: None for f in SCHEMAS["shop_command"].fields}
    row.update(seq=seq, ts=T0 + dt.timedelta(minutes=seq), command=command, **fields)
    return row


def build_shop(spark, **rows) -> Shop:
    """A shop whose tables hold the given rows (dicts or tuples); other tables are empty."""
    frames = {}
    for name in ALL_TABLES:
        schema = SCHEMAS[name]
        data = rows.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) if isinstance(r, dict) else r for r in data]
        frames[name] = spark.createDataFrame(data, schema)
    return Shop(**frames)
