"""Jobs that work on totals in many steps read the fact itself only once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators import joins as J
from starloom.plans.forecast import monthly_sales_forecast

ROWS = 600


def _counting(spark, rows, df):
    """``df`` with an accumulator of the rows read from it."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    assert df.count() == rows
    return df.mapInPandas(count, df.schema), read


@pytest.mark.parametrize("job", [monthly_sales_forecast])
def test_fact_is_read_once(spark, job):
    # Made-up sales of 60 customers over five years.
    sales = spark.range(ROWS).select(
        (F.col("id") % 60).alias("customer_key"), F.concat(F.lit("SO"), "id").alias("order_number"),
        F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") * 3).cast("int")).alias("order_date"),
        (F.col("id") * 7 % 101).cast("int").alias("sales_amount"))
    fact, read = _counting(spark, ROWS, sales)
    assert job(fact).collect()
    assert read.value == ROWS


def test_join_counts_hot_keys_once(spark):
    left, read = _counting(spark, ROWS, spark.range(ROWS).selectExpr("id % 2 AS k", "id AS v"))
    right = spark.range(3).selectExpr("id AS r")
    assert J.salted_join(left, right, "k", "r", rows_per_task=50).count() == ROWS
    assert read.value == 2 * ROWS
