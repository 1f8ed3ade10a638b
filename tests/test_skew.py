"""The shuffle path of the fact joins (dimensions too large to broadcast)
salts hot keys and returns exactly the broadcast result."""

from __future__ import annotations

from starloom.operators import joins as J
from starloom.plans import star
from starloom.plans.context import Warehouse
from tests.compare import normalize, plan_text


def _both_ways(wh, sales):
    """The fact by broadcast, and by a shuffle that spreads keys of over 50 lines."""
    small = star.build_fact_sales(sales, wh.dim_products, wh.dim_customers)
    spread = star.build_fact_sales(sales, wh.dim_products, wh.dim_customers,
                                   broadcast_bytes=0, rows_per_task=50)
    assert "_salt_l" in plan_text(spread) and "_salt_l" not in plan_text(small)
    return normalize(small.collect()), normalize(spread.collect())


def test_salted_fact_equals_broadcast_fact(spark, data_dir):
    wh = Warehouse.from_dir(spark, f"{data_dir}/odd")
    small, spread = _both_ways(wh, wh.sales)
    assert small == spread


def test_hot_keys_are_counted_with_null(spark):
    df = spark.range(10_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 = 1 THEN NULL ELSE id END AS k")
    hot = {r["hot"]: r["salts"] for r in J.hot_keys(df, "k", rows_per_task=50).collect()}
    assert hot == {7: 67, None: 2}


def test_hot_product_and_missing_customers(spark, data_dir):
    from pyspark.sql import functions as F
    from starloom.plans import silver as S
    wh = Warehouse.from_dir(spark, f"{data_dir}/sf0.001")
    hot_number = wh.dim_products.select("product_number").first()[0]
    # Made-up skew: copy the sales so that one product carries a third of the
    # lines, none of which names a customer.
    sales = wh.feeds["crm_sales_details"]
    extra = (sales.limit(sales.count() // 2).withColumn("sls_prd_key", F.lit(hot_number))
             .withColumn("sls_cust_id", F.lit(None).cast("int"))
             .withColumn("sls_ord_num", F.concat(F.lit("HOT"), F.col("sls_ord_num"))))
    small, spread = _both_ways(wh, S.clean_sales(sales.unionByName(extra)))
    assert small == spread


def test_one_task_takes_at_most_half_a_million_rows_of_a_key(spark):
    hot = J.hot_keys(spark.range(1_200_000).selectExpr("1000007 AS customer"), "customer")
    assert [tuple(r) for r in hot.collect()] == [(1000007, 3)]


def test_orphan_sales_spread_hot_customers(spark):
    from starloom.plans.quality import orphan_sales
    # Made-up lines: customer 7 holds half of them, some have no customer, some an unknown product or customer.
    sales = spark.range(400).selectExpr(
        "concat('SO', id) AS sls_ord_num", "IF(id % 10 = 3, 'XX-9', 'ab-1 ') AS sls_prd_key",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 = 0 THEN NULL ELSE id % 4 END AS sls_cust_id",
        "DATE '2024-01-01' AS sls_order_dt")
    products = spark.createDataFrame([("AB-1",), ("AB-1",)], "product_number string")
    customers = spark.createDataFrame([(7,), (7,), (1,), (None,)], "customer_id long")
    found = orphan_sales(sales, products, customers, broadcast_bytes=0, rows_per_task=20)
    assert "_salt_l" in plan_text(found)
    expected = []
    for n in range(400):
        customer = 7 if n % 2 == 0 else None if n % 5 == 0 else n % 4
        if n % 10 == 3 or customer not in (7, 1):
            expected.append((f"SO{n}", n % 10 == 3, customer not in (7, 1)))
    assert sorted(tuple(r) for r in found.select(
        "order_number", "missing_product", "missing_customer").collect()) == sorted(expected)
