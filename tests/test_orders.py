"""Backlog, margins and customer snapshots against plain Python over a whole sample."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from starloom import jobs
from starloom.plans import orders as OR

AS_OF = dt.date(2026, 1, 1)
SALES = "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int"


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def sales(spark, folder):
    return [r for r in jobs.clean_sales(spark, folder).collect() if r["sls_order_dt"]]


def lowest_null(*values):
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


def test_backlog(spark, folder, sales):
    got = {r["day"]: tuple(r)[1:] for r in jobs.daily_order_backlog(spark, folder).collect()}
    first = min(r["sls_order_dt"] for r in sales)
    days = [first + dt.timedelta(i) for i in range((AS_OF - first).days)]
    assert sorted(got) == days
    for day in days[::17] + days[-1:]:
        waiting = [r for r in sales if r["sls_order_dt"] <= day and (r["sls_ship_dt"] is None or r["sls_ship_dt"] > day)]
        assert got[day] == (len(waiting), sum(r["sls_sales"] or 0 for r in waiting),
                            sum(r["sls_due_dt"] is not None and r["sls_due_dt"] <= day for r in waiting),
                            sum(r["sls_ship_dt"] is None for r in waiting)), day


def test_backlog_of_single_lines(spark):
    day = dt.date(2025, 12, 28)
    later = lambda n: day + dt.timedelta(n)
    lines = [(day, day, day, 5), (later(1), later(3), later(2), None), (later(1), None, None, 7), (AS_OF, None, None, 1), (None, None, None, 1)]
    got = sorted(tuple(r) for r in OR.daily_order_backlog(spark.createDataFrame(lines, SALES), AS_OF).collect())
    assert got == [(day, 0, 0, 0, 0), (later(1), 2, 7, 0, 1), (later(2), 2, 7, 1, 1), (later(3), 1, 7, 0, 1)]
    assert OR.daily_order_backlog(spark.createDataFrame([], SALES), AS_OF).count() == 0


def test_gross_margin(spark, folder, sales):
    versions, names = defaultdict(list), {}
    for r in jobs.clean_products(spark, folder).collect():
        versions[r["prd_key"]].append(r)
    for r in jobs.clean_categories(spark, folder).collect():
        if r["cat"] is not None and r["id"] is not None:
            names[r["id"]] = min(r["cat"], names.get(r["id"], r["cat"]))
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in sales:
        day, amount, quantity = r["sls_order_dt"], r["sls_sales"], r["sls_quantity"]
        valid = [v for v in versions[r["sls_prd_key"]] if r["sls_prd_key"] is not None and v["prd_start_dt"]
                 and v["prd_start_dt"] <= day and (v["prd_end_dt"] is None or v["prd_end_dt"] >= day)]
        version = max(valid, key=lambda v: lowest_null(v["prd_start_dt"], v["prd_id"], v["prd_cost"], v["cat_id"]), default=None)
        total = want[names.get(version["cat_id"]) if version else None, day.year]
        total[0] += amount or 0
        if version and None not in (amount, quantity, version["prd_cost"]):
            total[1] += amount
            total[2] += amount - quantity * version["prd_cost"]
    got = jobs.gross_margin_by_category(spark, folder).collect()
    assert len(got) == len(want)
    for category, year, sold, costed, margin, percent in got:
        assert [sold, costed, margin] == want[category, year]
        assert percent == (pytest.approx(float(100 * margin / costed)) if costed else None)


def test_customer_snapshot(spark, folder):
    rows = defaultdict(list)
    for r in jobs.fact_sales(spark, folder).collect():
        if r["customer_key"] is not None and r["order_date"] and r["order_date"] < AS_OF:
            rows[r["customer_key"]].append(r)
    place = lambda date: date.year * 12 + date.month - 1
    want = set()
    for key, own in rows.items():
        first = min(place(r["order_date"]) for r in own)
        for month in range(first, place(AS_OF)):
            past = [r for r in own if place(r["order_date"]) <= month]
            amounts = [r["sales_amount"] for r in past if r["sales_amount"] is not None]
            latest, total = max(place(r["order_date"]) for r in past), sum(amounts) if amounts else None
            segment = "New" if latest - first < 12 or total is None else "VIP" if total > 5000 else "Regular"
            want.add((key, dt.date(month // 12, month % 12 + 1, 1), len({r["order_number"] for r in past} - {None}), total, month - latest, segment))
    got = [tuple(r) for r in jobs.customer_month_snapshot(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
