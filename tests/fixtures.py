"""Small input tables built in the tests, one DataFrame per input.

Rows are given as dicts; columns left out are NULL.  Every row here is made
up for the tests.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from digisales.schemas import TABLE_SCHEMAS
from digisales.sources.tables import Inputs


def frame(spark, name: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def inputs(spark, **tables: list[dict]) -> Inputs:
    frames = {name: frame(spark, name, tables.get(name, [])) for name in TABLE_SCHEMAS}
    return Inputs(spark, None, **frames)


def ts(y: int, m: int, d: int, h: int = 10) -> _dt.datetime:
    return _dt.datetime(y, m, d, h)


def money(x: str) -> Decimal:
    return Decimal(x)


def rate(x: str) -> Decimal:
    return Decimal(x).quantize(Decimal("0.000001"))


def margins(**values: str) -> dict:
    """Seven margins, all 0.010000 unless given."""
    names = [f.name for f in TABLE_SCHEMAS["plan_map"].fields][2:]
    out = {n: rate("0.01") for n in names}
    out.update({k: (rate(v) if v is not None else None) for k, v in values.items()})
    return out
