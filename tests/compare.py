"""Multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from starloom.sources.feeds import FEED_NAMES


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _norm(v, float_places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_places)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, (dt.datetime, dt.date, str, bool, int)):
        return v
    return v


def normalize(rows, float_places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, float_places) for v in r) for r in rows)


def assert_same(spark_df, con, sql: str, float_places: int = 9) -> None:
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    erows = expected.fetchall()
    assert spark_df.columns == names, (spark_df.columns, names)
    srows = [tuple(r) for r in spark_df.collect()]
    a, b = normalize(srows, float_places), normalize(erows, float_places)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(f"rows differ: {len(srows)} vs {len(erows)}\n"
                             f"only spark: {only_s}\nonly duckdb: {only_d}")
