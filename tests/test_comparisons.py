"""Comparisons and customer histories against plain Python over whole sample tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from starloom import jobs
from starloom.plans import comparisons as CO
from starloom.plans import screening as SC
from starloom.sources.feeds import DELIVERIES, DELIVERY_SCHEMA, FEED_SCHEMAS, feed_path, read_feed

AS_OF = dt.date(2026, 1, 1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def fact(spark, folder):
    return jobs.fact_sales(spark, folder).collect()


@pytest.fixture(scope="module")
def categories(spark, folder):
    return {r["product_key"]: r["category"] for r in jobs.dim_products(spark, folder).collect()}


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def month(date: dt.date) -> dt.date:
    return date.replace(day=1)


def place(date: dt.date) -> int:
    return date.year * 12 + date.month


def test_restatements(spark, folder):
    """Each month's state is rebuilt from the records loaded by then."""
    records = SC.accepted_deliveries(read_feed(spark, feed_path(folder, DELIVERIES), DELIVERY_SCHEMA)).collect()

    def state(before: dt.datetime | None) -> dict[dt.date, list]:
        latest = {}
        for r in sorted(records, key=lambda r: r["dlv_seq"]):
            if before is None or r["dlv_loaded_at"] < before:
                latest[r["sls_ord_num"], r["sls_line_num"]] = r
        out = defaultdict(list)
        for r in latest.values():
            if not r["dlv_deleted"] and r["sls_order_dt"]:
                out[month(r["sls_order_dt"])].append(r["sls_sales"] or 0)
        return out

    current, expected = state(None), []
    for m in sorted({month(r["sls_order_dt"]) for r in records if r["sls_order_dt"]}):
        following = (m + dt.timedelta(days=32)).replace(day=6)
        reported = state(dt.datetime.combine(following, dt.time()))[m]
        if reported or current[m]:
            expected.append((m, len(reported), sum(reported), len(current[m]), sum(current[m]), sum(current[m]) - sum(reported)))
    assert rows(jobs.sales_restatements(spark, folder)) == expected
    assert any(r[5] for r in expected)


def test_restatement_of_a_line_that_moves_to_another_month(spark):
    """Hand-derived from made-up records: first in March, from April on in February, then cancelled."""
    loads = [(1, dt.datetime(2025, 3, 9), None, dt.date(2025, 3, 8), 10), (2, dt.datetime(2025, 4, 6), None, dt.date(2025, 2, 8), 12),
             (3, dt.datetime(2025, 7, 1), True, None, None)]
    table = lambda n: spark.createDataFrame(
        [("SO1", 1, *load) for load in loads[:n]],
        "sls_ord_num string, sls_line_num long, dlv_seq long, dlv_loaded_at timestamp_ntz, dlv_deleted boolean, "
        "sls_order_dt date, sls_sales int")
    march, february = dt.date(2025, 3, 1), dt.date(2025, 2, 1)
    assert rows(CO.sales_restatements(table(1))) == [(march, 1, 10, 1, 10, 0)]
    assert rows(CO.sales_restatements(table(2))) == [(february, 0, 0, 1, 12, 12), (march, 1, 10, 0, 0, -10)]
    assert rows(CO.sales_restatements(table(3))) == [(march, 1, 10, 0, 0, -10)]


def test_change_drivers(spark, folder, fact, categories):
    totals = defaultdict(lambda: [0, 0])
    for r in fact:
        if r["order_date"] and r["product_key"] is not None:
            totals[r["product_key"], r["order_date"].year][0] += r["sales_amount"] or 0
            totals[r["product_key"], r["order_date"].year][1] += r["quantity"] or 0
    years = {(categories[p], y) for p, y in totals}
    expected = {}
    for c, y in years:
        if (c, y - 1) not in years:
            continue
        change, price, volume, new, lost = 0, Fraction(0), Fraction(0), 0, 0
        for p in (p for p, category in categories.items() if category == c):
            (s, q), (s0, q0) = totals.get((p, y), (0, 0)), totals.get((p, y - 1), (0, 0))
            change += s - s0
            if q > 0 and q0 > 0:
                price += s - Fraction(q * s0, q0)
                volume += Fraction((q - q0) * s0, q0)
            else:
                new, lost = new + s, lost + s0
        rounded = [float((Decimal(v.numerator) / Decimal(v.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for v in (price, volume)]
        expected[c, y] = (change, *rounded, new, lost)
    assert {r[:2]: r[2:] for r in rows(jobs.sales_change_drivers(spark, folder))} == expected


def test_reconciled_layers(spark, folder, fact):
    raw = jobs.clean_sales(spark, folder)
    lines = Counter(r["sls_order_dt"] and r["sls_order_dt"].year for r in raw.collect())
    star = Counter(r["order_date"] and r["order_date"].year for r in fact)
    found = jobs.reconcile_layers(spark, folder).collect()
    assert {r["order_year"]: r["lines"] for r in found} == lines
    assert {r["order_year"]: r["fact_rows"] for r in found} == star
    delivered = read_feed(spark, feed_path(folder, "crm_sales_details"), FEED_SCHEMAS["crm_sales_details"]).collect()
    assert sum(r["raw_sales"] for r in found) == sum(r["sls_sales"] or 0 for r in delivered)
    assert sum(r["cleansed_sales"] for r in found) == sum(r["sls_sales"] or 0 for r in raw.collect())
    assert sum(r["fact_sales"] for r in found) == sum(r["sales_amount"] or 0 for r in fact)
    assert all(r["repeated_rows"] == r["fact_rows"] - r["lines"] >= 0 for r in found)


def test_basket_share(spark, folder, fact, categories):
    baskets = defaultdict(set)
    for r in fact:
        if categories.get(r["product_key"]) is not None:
            baskets[r["order_number"]].add(categories[r["product_key"]])
    names = set().union(*baskets.values())
    expected = []
    for a in sorted(names):
        orders = sum(a in b for b in baskets.values())
        for b in sorted(names - {a}):
            shared = sum({a, b} <= held for held in baskets.values())
            expected.append((a, b, orders, shared, shared / orders))
    assert rows(jobs.category_basket_share(spark, folder)) == expected


def test_categories_that_never_meet(spark):
    """Made-up orders; each pair is listed all the same."""
    fact = spark.createDataFrame([("SO1", 1), ("SO1", 1), ("SO2", 2), ("SO3", None)], "order_number string, product_key long")
    products = spark.createDataFrame([(1, "Bikes"), (2, "Bags"), (3, "Hats")], "product_key long, category string")
    assert rows(CO.category_basket_share(fact, products)) == [("Bags", "Bikes", 1, 0, 0.0), ("Bikes", "Bags", 1, 0, 0.0)]


def test_current_versions_are_the_cleansed_customers(spark, folder):
    current = jobs.customer_history(spark, folder).where("is_current").select("cst_id", "cst_key", "cst_firstname", "cst_gndr")
    clean = jobs.clean_customers(spark, folder).select("cst_id", "cst_key", "cst_firstname", "cst_gndr")
    assert Counter(rows(current)) == Counter(rows(clean))


def test_retention_value(spark, folder, fact):
    orders, months, sales = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in fact:
        if r["customer_key"] is not None and r["order_date"] and r["order_date"] < AS_OF:
            orders[r["customer_key"]].add(r["order_number"])
            months[r["customer_key"]].add(place(r["order_date"]))
            sales[r["customer_key"]].append(r["sales_amount"])
    age = {c: place(AS_OF) - 1 - min(m) for c, m in months.items()}
    oldest = max(age.values())
    curve = [sum(min(m) + k in m for m in months.values()) / sum(a >= k for a in age.values()) for k in range(oldest + 1)]
    found = {r[0]: r[1:] for r in rows(jobs.customer_retention_value(spark, folder))}
    assert found.keys() == age.keys()
    for c, values in found.items():
        total = [s for s in sales[c] if s is not None]
        value = sum(total) / len(orders[c]) if total else None
        frequency = len(orders[c]) / len(months[c])
        ahead = sum(curve[min(k, oldest)] for k in range(age[c] + 1, age[c] + 37))
        assert values == pytest.approx((value, frequency, ahead, value and value * frequency * ahead))
