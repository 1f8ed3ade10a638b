"""Surrogate keys of customers and products that stay the same across loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import SortKey, asc, assign_keys
from starloom.sources.tables import has_table, read_table, write_version

TABLE = ("gold", "dimension_keys")
COLUMNS = "dimension string, natural_key string, surrogate_key bigint, first_load date"


def keep_dimension_keys(customers: DataFrame, products: DataFrame, root: str, load_date: dt.date) -> DataFrame:
    """Give new customers and products of a load the next free keys; return all keys given so far.

    ``customers`` and ``products`` are the raw feeds.  Keys lie in a stored table
    under ``root``.  Nothing is ever taken out of it, so a key is never given
    twice and loading the same rows again changes nothing.  Rows without a
    customer id or product key get none.  One load at a time may run.
    """
    spark = customers.sparkSession
    known = read_table(spark, root, *TABLE) if has_table(spark, root, *TABLE) else spark.createDataFrame([], COLUMNS)
    highest = {r["dimension"]: r["top"] for r in known.groupBy("dimension").agg(F.max("surrogate_key").alias("top")).collect()}

    def numbered(delivered: DataFrame, dimension: str, order: list[SortKey]) -> DataFrame:
        new = delivered.join(known.where(F.col("dimension") == dimension), "natural_key", "left_anti")
        return assign_keys(new, "place", order).select(
            F.lit(dimension).alias("dimension"), "natural_key", (F.col("place") + highest.get(dimension, 0)).cast("long").alias("surrogate_key"),
            F.lit(load_date).alias("first_load"))

    people = customers.where("cst_id IS NOT NULL").select("cst_id", F.col("cst_id").cast("string").alias("natural_key")).distinct()
    goods = products.where("prd_key IS NOT NULL").groupBy(F.col("prd_key").alias("natural_key")).agg(
        F.max("prd_start_dt").alias("start")).withColumn("number", F.expr("substring(natural_key, 7)"))
    new = numbered(people, "customer", [asc("cst_id")]).union(
        numbered(goods, "product", [asc("start"), asc("number"), asc("natural_key")]))
    write_version(known.union(new), root, *TABLE)
    return read_table(spark, root, *TABLE)
