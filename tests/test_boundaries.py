"""Edge cases on small made-up tables: thresholds, ties, NULLs, gaps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.plans import analytics as A
from starloom.plans import silver as S
from starloom.plans import star
from starloom.sources.feeds import FEED_SCHEMAS

FACT = ("order_number string, product_key long, customer_key long, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, "
        "price decimal(10,2)")
D = dt.date


def fact(spark, rows):
    full = [(o, p, c, d, None, None, s, q, None) for o, p, c, d, s, q in rows]
    return spark.createDataFrame(full, FACT)


def customers_dim(spark, rows):
    return spark.createDataFrame(
        [(k, k, f"CU{k}", f"F{k}", f"L{k}", None, "Single", "Male", None, b) for k, b in rows],
        "customer_key long, customer_id long, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "create_date date, birthdate date")


def products_dim(spark, rows):
    return spark.createDataFrame(
        [(k, k, f"P{k}", name, "C_X", cat, None, None, Decimal("1.00"), "n/a", None)
         for k, name, cat in rows],
        "product_key long, product_id long, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost decimal(10,2), product_line string, start_date date")


def test_year_over_year_gap_and_integer_mean(spark):
    f = fact(spark, [("O1", 1, 1, D(2020, 3, 1), 10, 1), ("O2", 1, 1, D(2022, 3, 1), 11, 1)])
    p = products_dim(spark, [(1, "Kit", "Gear")])
    got = [(r["order_year"], r["avg_sales"], r["avg_change"], r["py_sales"], r["py_change"])
           for r in A.product_year_over_year(f, p).collect()]
    assert got == [(2020, 10, "Avg", None, "No change"), (2022, 10, "Above avg", 10, "Increase")]


def test_share_of_single_category_and_zero_total(spark):
    p = products_dim(spark, [(1, "Kit", "Gear")])
    one = A.category_share(fact(spark, [("O1", 1, 1, D(2020, 1, 1), 7, 1)]), p).collect()
    assert [(r["category"], r["percentage_of_total"]) for r in one] == [("Gear", "100%")]
    zero = A.category_share(fact(spark, [("O1", 1, 1, D(2020, 1, 1), 0, 1)]), p).collect()
    assert [r["percentage_of_total"] for r in zero] == [None]


def test_customer_dimension_key_matching(spark):
    # Made-up feeds: ERP ids that differ only in case or trailing spaces, and
    # one customer delivered twice by the location feed.
    cust = spark.createDataFrame(
        [(1, "CU1", "A", "B", "S", "", D(2020, 1, 1)), (2, "CU2 ", "C", "D", "M", "F", None)],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date")
    demo = spark.createDataFrame([("nascu1  ", D(1990, 1, 1), "male")],
                                 "cid string, bdate date, gen string")
    loc = spark.createDataFrame([("CU-1", "DE"), ("cu-1", "US"), ("CU2", None)],
                                "cid string, cntry string")
    dim = star.build_dim_customers(
        S.clean_customers(cust), S.clean_demographics(demo, D(2026, 1, 1)),
        S.clean_locations(loc))
    got = sorted((r["customer_key"], r["customer_id"], r["country"], r["gender"], r["birthdate"])
                 for r in dim.collect())
    assert got == [(1, 1, "Germany", "Male", D(1990, 1, 1)),
                   (2, 1, "United States", "Male", D(1990, 1, 1)),
                   (3, 2, "n/a", "Female", None)]


def test_versions_with_tied_and_null_starts(spark):
    prd = spark.createDataFrame(
        [(1, "AB-CD-X1", "x", None, "M", None, None),
         (2, "AB-CD-X1", "x", Decimal("5"), "m", D(2021, 1, 1), None),
         (3, "AB-CD-X1", "x", Decimal("6"), "M", D(2021, 1, 1), None),
         (4, "EF-GH-X1", "y", Decimal("7"), "R", D(2020, 1, 1), None)],
        "prd_id long, prd_key string, prd_name string, prd_cost decimal(10,2), "
        "prd_line string, prd_start_dt date, prd_end_dt date")
    clean = {r["prd_id"]: r for r in S.clean_products(prd).collect()}
    assert clean[1]["prd_end_dt"] == D(2020, 12, 31)
    assert clean[2]["prd_end_dt"] == D(2020, 12, 31)
    assert clean[3]["prd_end_dt"] is None and clean[4]["prd_end_dt"] is None
    assert clean[1]["prd_cost"] == Decimal("0.00") and clean[1]["cat_id"] == "AB_CD"
    cats = spark.createDataFrame([("AB_CD", "Bikes", "Road", "Yes")],
                                 "id string, cat string, subcat string, maintenance string")
    dim = star.build_dim_products(S.clean_products(prd), cats)
    # One product number under two category prefixes: two current rows.
    assert sorted(r["product_id"] for r in dim.collect()) == [3, 4]
    sales = spark.createDataFrame([("SO1", "x1 ", 9, "20230101", None, None, 5, 1, None)],
                                  FEED_SCHEMAS["crm_sales_details"])
    custs = customers_dim(spark, [(9, None)])
    f = star.build_fact_sales(S.clean_sales(sales), dim, custs)
    assert f.count() == 2
    assert f.where(F.col("customer_key") == 9).count() == 2


def test_cleansing_keeps_row_counts_and_unique_ids(spark, data_dir):
    from starloom.sources.feeds import read_feeds
    feeds = read_feeds(spark, f"{data_dir}/odd")
    clean = S.clean_all(feeds, D(2026, 1, 1))
    for name in ("crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                 "erp_px_cat_g1v2"):
        assert clean[name].count() == feeds[name].count(), name
    ids = clean["crm_cust_info"].agg(F.count("*"), F.countDistinct("cst_id"),
                                     F.count("cst_id")).first()
    assert ids[0] == ids[1] == ids[2]
    assert ids[0] == feeds["crm_cust_info"].where("cst_id IS NOT NULL").select(
        "cst_id").distinct().count()
