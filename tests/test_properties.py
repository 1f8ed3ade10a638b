"""Property-based checks of the cleansing operators against plain-Python
models, on small generated tables (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators.cleanse import keep_latest, reconcile_amounts
from starloom.operators.keys import assign_keys

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

dates = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 5)))
texts = st.one_of(st.none(), st.sampled_from(["a", "b", " a", "B", ""]))
records = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), dates, texts, texts),
                   min_size=0, max_size=30)


def _model_latest(rows):
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        key = tuple((0, None) if v is None else (1, v) for v in (r[1], r[2], r[3]))
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return sorted((v[1] for v in best.values()), key=lambda r: r[0])


@SETTINGS
@given(records)
def test_keep_latest_matches_model(spark, rows):
    df = spark.createDataFrame(rows, "id int, d date, a string, b string")
    got = sorted((tuple(r) for r in keep_latest(df, ["id"], ["d", "a", "b"]).collect()),
                 key=lambda r: r[0])
    assert got == _model_latest(rows)


amounts = st.one_of(st.none(), st.integers(-100, 100))
prices = st.one_of(st.none(), st.decimals(Decimal("-50"), Decimal("50"), places=2))


@SETTINGS
@given(st.lists(st.tuples(amounts, st.one_of(st.none(), st.integers(-3, 5)), prices),
                max_size=25))
def test_reconcile_matches_model(spark, rows):
    df = spark.createDataFrame(rows, "a int, q int, p decimal(10,2)")
    got = [tuple(r) for r in reconcile_amounts(df, "a", "q", "p").collect()]
    expected = []
    for a, q, p in rows:
        if q is not None and p is not None:
            new_a = int(q * abs(p))
        else:
            new_a = a if (a is not None and a > 0) else None
        if p is not None and p > 0:
            new_p = p
        elif a is None or q is None or q == 0:
            new_p = None
        else:
            new_p = Decimal(int(a / q)).quantize(Decimal("0.01"))
        expected.append((new_a, q, None if new_p is None else Decimal(new_p).quantize(
            Decimal("0.01"))))
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), texts), max_size=40),
       st.sampled_from([3, 10, 10**9]))
def test_keys_are_dense_under_any_bucketing(spark, rows, per_bucket):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, x int, s string")
    keyed = assign_keys(df, "k", ["x", "s", "i"], rows_per_bucket=per_bucket)
    got = [(r["x"], r["s"], r["i"], r["k"]) for r in keyed.collect()]
    model = sorted(((r[1], r[2], r[0]) for r in [(i, *r) for i, r in enumerate(rows)]),
                   key=lambda t: tuple((0, 0) if v is None else (1, v) for v in t))
    assert sorted(g[3] for g in got) == list(range(1, len(rows) + 1))
    by_key = {g[3]: g[:3] for g in got}
    assert [by_key[k] for k in range(1, len(rows) + 1)] == model
