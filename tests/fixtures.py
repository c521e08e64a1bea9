"""Small invented tables for unit tests: every table exists, empty unless rows are given."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from opticart.sources.schema import TABLE_NAMES, TABLES
from opticart.sources.tables import TableSet


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def make_db(spark, **rows_by_table) -> TableSet:
    frames = {}
    for name in TABLE_NAMES:
        spec = TABLES[name]
        rows = rows_by_table.get(name, [])
        tuples = [tuple(r.get(c) for c in spec.column_names) for r in rows]
        frames[name] = spark.createDataFrame(tuples, spec.schema)
    return TableSet(spark, None, frames)
