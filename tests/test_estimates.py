"""Approximate, sampled and learned outputs checked against exact
brute-force answers or held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.plans import approx as AP
from starloom.plans import forecast as FC
from starloom.plans.analytics import monthly_totals
from starloom.plans.context import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse.from_dir(spark, f"{data_dir}/odd")


def test_approx_customers_within_five_percent(wh):
    got = AP.approx_customers_by_month(wh.sales)
    d = wh.sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    exact = d.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.countDistinct("sls_cust_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = got.join(exact, "month", "full").collect()
    assert j and all(r["lines"] == r["n"] for r in j)
    assert all(abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"] for r in j)


def test_quantiles_rank_within_one_percent(wh):
    got = {r["category"]: r for r in
           AP.approx_line_amount_quantiles(wh.fact_sales, wh.dim_products).collect()}
    lines = (wh.fact_sales.where(F.col("sales_amount").isNotNull())
             .join(wh.dim_products.select("product_key", "category"), "product_key", "left")
             .select("category", "sales_amount").collect())
    groups: dict = {}
    for r in lines:
        groups.setdefault(r["category"], []).append(r["sales_amount"])
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["lines"] == n
        for q, col in ((0.5, "median_amount"), (0.9, "p90_amount")):
            v = got[key][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_reproducible_stratified_submultiset(wh):
    fact = wh.fact_sales
    a = AP.sample_fact_by_year(fact, 0.01, seed=7)
    b = AP.sample_fact_by_year(fact, 0.01, seed=7)
    c = AP.sample_fact_by_year(fact, 0.01, seed=8)
    ra, rb, rc = (sorted(map(tuple, x.collect()), key=repr) for x in (a, b, c))
    assert ra == rb and ra != rc
    dated = fact.where(F.col("order_date").isNotNull()).withColumn(
        "order_year", F.year("order_date"))
    per_year = {r["order_year"]: r["count"] for r in dated.groupBy("order_year").count().collect()}
    got_year = {r["order_year"]: r["count"] for r in a.groupBy("order_year").count().collect()}
    for y, n in per_year.items():
        k = got_year.get(y, 0)
        assert abs(k - n * 0.01) <= 3 * math.sqrt(n * 0.01 * 0.99) + 1
    extra = a.select(*dated.columns).exceptAll(dated)
    assert extra.count() == 0


def test_sample_splits_many_copies(spark):
    # Made-up fact rows: one line delivered 5000 times next to singletons.
    rows = [("SO1", 1, 1, "2024-01-05", None, None, 10, 1, "10.00")] * 5000 + [
        (f"SO{i}", 2, 2, "2023-02-01", None, None, 5, 1, "5.00") for i in range(2, 500)]
    fact = spark.createDataFrame(rows, "order_number string, product_key long, customer_key long,"
                                 " order_date string, shipping_date date, due_date date,"
                                 " sales_amount int, quantity int, price string").withColumn(
        "order_date", F.to_date("order_date"))
    got = AP.sample_fact_by_year(fact, 0.1, seed=1, copies_per_task=64)
    n = got.where(F.col("order_number") == "SO1").count()
    assert abs(n - 500) <= 3 * math.sqrt(5000 * 0.1 * 0.9) + 1
    again = AP.sample_fact_by_year(fact, 0.1, seed=1, copies_per_task=7)
    assert again.where(F.col("order_number") == "SO1").count() == n


def test_forecast_beats_flat_mean_on_held_out_year(wh):
    monthly = monthly_totals(wh.fact_sales)
    train = monthly.where(F.col("month") < "2025-01-01")
    test = {r["month"]: r["total_sales"] for r in
            monthly.where(F.col("month") >= "2025-01-01").collect()}
    fc = {r["month"]: r["forecast_sales"] for r in FC.forecast_months(train, 12).collect()}
    assert sorted(fc) == sorted(test)
    mean = train.where(F.col("month") >= "2024-01-01").agg(F.avg("total_sales")).first()[0]
    err_model = sum(abs(fc[m] - test[m]) for m in test)
    err_flat = sum(abs(mean - test[m]) for m in test)
    assert err_model < err_flat
