"""Distributed dense numbering equals a single ordered window, whatever
the bucket count, direction or NULL placement."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.keys import asc, desc, global_ntile, global_row_number


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        # Small domains force many ties and NULLs in every key position.
        a = rng.choice([None, 1, 2, 3, 4, 5])
        b = rng.choice([None, "x", "y", "z", "", " y"])
        c = rng.choice([None, 10.5, -2.0, 7.25])
        rows.append((i, a, b, c))
    return spark.createDataFrame(rows, "id long, a int, b string, c double")


ORDERS = [
    [asc("a"), asc("b"), asc("id")],
    [desc("a"), asc("b", nulls_first=False), desc("c", nulls_first=True), asc("id")],
    [asc("b"), desc("c"), asc("a", nulls_first=False), desc("id")],
]


@pytest.mark.parametrize("order", ORDERS)
@pytest.mark.parametrize("rows_per_bucket", [10**9, 100, 37])
def test_matches_single_window(table, order, rows_per_bucket):
    numbered, n = global_row_number(table, order, "rn", rows_per_bucket=rows_per_bucket)
    assert n == 3000
    expected = table.withColumn("rn_ref", F.row_number().over(
        Window.orderBy(*[k.column() for k in order])))
    joined = numbered.join(expected, "id")
    assert joined.where(F.col("rn") != F.col("rn_ref")).count() == 0
    assert numbered.select(F.min("rn"), F.max("rn"), F.countDistinct("rn")).first() == (
        1, 3000, 3000)


@pytest.mark.parametrize("rows_per_bucket", [10**9, 50])
def test_running_sum(table, rows_per_bucket):
    order = [desc("c", nulls_first=False), asc("id")]
    numbered, _ = global_row_number(table, order, "rn", running_sum=("c", "cum"),
                                    rows_per_bucket=rows_per_bucket)
    w = Window.orderBy(*[k.column() for k in order]).rowsBetween(Window.unboundedPreceding, 0)
    ref = table.withColumn("cum_ref", F.sum("c").over(w))
    bad = numbered.join(ref, "id").where(~F.col("cum").eqNullSafe(F.col("cum_ref")))
    assert bad.count() == 0


@pytest.mark.parametrize("n_rows,tiles", [(3000, 10), (7, 10), (23, 5), (1, 3)])
def test_ntile_matches_builtin(spark, n_rows, tiles):
    df = spark.range(n_rows).withColumn("v", (F.col("id") * 7919) % 13)
    order = [desc("v"), asc("id")]
    got = global_ntile(df, order, tiles, "t", rows_per_bucket=100)
    ref = df.withColumn("t_ref", F.ntile(tiles).over(Window.orderBy(F.desc("v"), "id")))
    assert got.join(ref, "id").where(F.col("t") != F.col("t_ref")).count() == 0


def test_string_descending(table):
    numbered, _ = global_row_number(table, [desc("b"), asc("id")], "rn", rows_per_bucket=100)
    ref = table.withColumn("rn_ref", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("b"), "id")))
    assert numbered.join(ref, "id").where(F.col("rn") != F.col("rn_ref")).count() == 0


def test_equal_rows_are_spread_and_numbered_once(spark):
    same = spark.range(1000).select(F.lit(1).alias("v"))
    numbered, _ = global_row_number(same, ["v"], "rn", rows_per_bucket=100)
    assert sorted(r["rn"] for r in numbered.collect()) == list(range(1, 1001))
    assert numbered.select(F.spark_partition_id().alias("p")).distinct().count() > 5
