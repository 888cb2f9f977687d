"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalise(rs, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in rs]


def assert_same(spark_rows, duck_rows, ordered=False, digits=6):
    a = normalise(spark_rows, digits)
    b = normalise(duck_rows, digits)
    if not ordered:
        key = lambda r: tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in r)
        a = sorted(a, key=key)
        b = sorted(b, key=key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: spark {x} duckdb {y}"
