"""Hand-derived results on the invented feeds in ``tests/golden.py``."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starloom.plans import analytics as A
from starloom.plans.context import Warehouse
from tests.golden import AS_OF, write_csv_feeds


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    write_csv_feeds(str(folder))
    return Warehouse.from_dir(spark, str(folder), fmt="csv", as_of=AS_OF)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_clean_customers_keeps_latest_and_decodes(wh):
    got = {r["cst_id"]: r for r in wh.customers.collect()}
    assert sorted(got) == [11, 12, 13, 14]
    assert (got[11]["cst_firstname"], got[11]["cst_lastname"]) == ("Ann", "Lee")
    assert (got[11]["cst_marital_status"], got[11]["cst_gndr"]) == ("Married", "Female")
    assert got[12]["cst_gndr"] == "Unknown"
    assert got[13]["cst_marital_status"] == "Unknown"


def test_dim_customers(wh):
    got = rows(wh.dim_customers.orderBy("customer_key"), "customer_key", "customer_id",
               "country", "marital_status", "gender", "birthdate")
    assert got == [
        (1, 11, "Germany", "Married", "Female", dt.date(1994, 12, 31)),
        (2, 12, "United States", "Single", "Female", None),
        (3, 13, "n/a", "Unknown", "Male", dt.date(2005, 1, 1)),
        (4, 14, None, "Married", "Female", None),
    ]


def test_dim_products(wh):
    got = rows(wh.dim_products.orderBy("product_key"), "product_key", "product_id",
               "product_name", "cost", "product_line", "category")
    assert got == [
        (1, 22, "Helmet", Decimal("0.00"), "Other Sales", "Accessories"),
        (2, 21, "Racer", Decimal("500.00"), "Road", "Bikes"),
        (3, 23, "Jersey", Decimal("100.00"), "n/a", "Clothing"),
    ]
    ended = [r for r in wh.products.collect() if r["prd_id"] == 20][0]
    assert ended["prd_end_dt"] == dt.date(2021, 12, 31)


def test_fact_sales(wh):
    got = rows(wh.fact_sales.orderBy("order_number"), "order_number", "product_key",
               "customer_key", "sales_amount", "price")
    assert got == [
        ("SO1", 2, 1, 3000, Decimal("3000.00")),
        ("SO2", 2, 1, 9000, Decimal("3000.00")),
        ("SO3", 1, 2, 101, Decimal("33.00")),
        ("SO4", 1, 2, 40, Decimal("-25.00")),
        ("SO5", 1, 3, 29, Decimal("9.99")),
        ("SO6", 1, 3, 0, Decimal("10.00")),
        ("SO7", None, None, 10, None),
    ]


def test_trend_queries(wh):
    assert rows(A.sales_by_year(wh.fact_sales), "order_year", "total_sales",
                "total_customers", "total_quantity") == [(2022, 3101, 2, 4), (2023, 9050, 3, 7)]
    cum = A.cumulative_sales(wh.fact_sales).collect()
    assert [r["running_total_sales"] for r in cum] == [3000, 3101, 12101, 12151]
    assert [r["moving_avg_sales"] for r in cum] == [
        Decimal("3000"), Decimal("1516.5"), Decimal("2011"), Decimal("1506.375")]


def test_year_over_year_helmet(wh):
    df = A.product_year_over_year(wh.fact_sales, wh.dim_products)
    helmet = [r for r in df.collect() if r["product_name"] == "Helmet"]
    assert [(r["total_sales"], r["avg_sales"], r["py_change"]) for r in helmet] == [
        (101, 70, "No change"), (40, 70, "Decrease")]
    assert helmet[1]["py_diff"] == -61


def test_share_and_bands(wh):
    rev = dict(rows(A.revenue_by_category(wh.fact_sales, wh.dim_products), "category",
                    "total_revenue"))
    assert rev == {"Bikes": 12000, "Accessories": 170, "Clothing": None}
    share = {r["category"]: (r["overall_sales"], r["percentage_of_total"])
             for r in A.category_share(wh.fact_sales, wh.dim_products).collect()}
    assert share == {"Bikes": (12180, "98.52%"), "Accessories": (12180, "1.4%"),
                     None: (12180, "0.08%")}
    bands = dict(rows(A.product_cost_bands(wh.dim_products), "cost_range", "total_products"))
    assert bands == {"Below 100": 2, "100-500": 1}
    seg = dict(rows(A.customer_segments(wh.fact_sales), "cust_segment", "total_customers"))
    assert seg == {"VIP": 1, "Regular": 1, "New": 1}
