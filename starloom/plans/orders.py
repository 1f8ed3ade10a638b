"""Orders day by day and month by month: backlog, margins and customer snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import columns as C
from starloom.plans.analytics import segment_rule


def daily_order_backlog(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Lines ordered but not yet shipped at the end of each day before ``as_of``.

    Lines are first counted by their three dates.  Each count then adds to the
    day on which it opens or falls due and is taken off on the day it ships,
    so running sums over the days give the backlog from one scan.
    """
    order, ship, due = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    lines = sales.where(order.isNotNull()).groupBy("sls_order_dt", "sls_ship_dt", "sls_due_dt").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("amount"))
    zero, n, amount = F.lit(0).cast("long"), F.col("n"), F.col("amount")
    late = F.greatest(order, due)

    def change(day: Column, open_lines: Column = zero, open_sales: Column = zero, overdue: Column = zero, undated: Column = zero) -> Column:
        return F.struct(day.alias("day"), open_lines.alias("open_lines"), open_sales.alias("open_sales"),
                        overdue.alias("overdue_lines"), undated.alias("undated_lines"))

    opened = F.array(change(order, n, amount, undated=F.when(ship.isNull(), n).otherwise(zero)), change(ship, -n, -amount))
    overdue = F.array(change(late, overdue=n), change(ship, overdue=-n))
    waits = ship.isNull() | (ship > order)
    changes = F.when(~waits, F.array(change(order))).when(
        due.isNotNull() & (ship.isNull() | (ship > late)), F.concat(opened, overdue)).otherwise(opened)
    values = ("open_lines", "open_sales", "overdue_lines", "undated_lines")
    by_day = lines.select(F.inline(changes)).where(F.col("day") < F.lit(as_of)).groupBy("day").agg(*(F.sum(v).alias(v) for v in values))
    days = Window.orderBy("day")
    until = F.date_sub(F.coalesce(F.lead("day").over(days), F.lit(as_of)), 1)
    running = by_day.select("day", until.alias("until"), *(F.sum(v).over(days).alias(v) for v in values))
    return running.select(F.explode(F.sequence("day", "until")).alias("day"), *values)


def gross_margin_by_category(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Yearly margin of each category at the cost valid on the order date.

    Sales are added up by product and day before they meet the versions, so a
    product that sells very often costs no more than its number of days.  Of
    several versions valid on a day the latest counts.
    """
    amount, quantity = F.col("sls_sales"), F.col("sls_quantity")
    both = amount.isNotNull() & quantity.isNotNull()
    daily = sales.where("sls_order_dt IS NOT NULL").groupBy("sls_prd_key", "sls_order_dt").agg(
        F.sum(amount).alias("sales"), F.sum(F.when(both, amount)).alias("paired"), F.sum(F.when(both, quantity)).alias("quantity"))
    day = F.col("sls_order_dt")
    valid = ((F.col("sls_prd_key") == F.col("prd_key")) & (F.col("prd_start_dt") <= day)
             & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= day)))
    versions = products.select("prd_key", "prd_start_dt", "prd_end_dt", "prd_id", "prd_cost", "cat_id")
    costed = daily.join(versions, valid, "left").groupBy("sls_prd_key", "sls_order_dt", "sales", "paired", "quantity").agg(
        F.max(F.struct("prd_start_dt", "prd_id", "prd_cost", "cat_id")).alias("version"))
    names = categories.where("cat IS NOT NULL").groupBy(F.col("id").alias("cat_id")).agg(F.min("cat").alias("category"))
    cost = F.col("version.prd_cost")
    margin = F.col("paired").cast(T.DecimalType(20, 0)) - F.col("quantity").cast(T.DecimalType(20, 0)) * cost
    totals = costed.select(
        F.col("version.cat_id").alias("cat_id"), F.year(day).alias("order_year"), "sales",
        F.when(cost.isNotNull(), F.col("paired")).alias("costed"), margin.alias("margin")).groupBy("cat_id", "order_year").agg(
        *(F.sum(c).alias(c) for c in ("sales", "costed", "margin")))
    named = totals.join(names, "cat_id", "left").groupBy("category", "order_year").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("sales"),
        F.coalesce(F.sum("costed"), F.lit(0)).cast("long").alias("costed_sales"),
        F.coalesce(F.sum("margin"), F.lit(0)).cast(T.DecimalType(38, 2)).alias("gross_margin"))
    percent = F.when(F.col("costed_sales") != 0, 100 * F.col("gross_margin").cast("double") / F.col("costed_sales"))
    return named.withColumn("margin_percent", percent)


def customer_month_snapshot(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Every customer's orders, sales, recency and segment to date at each month's end.

    Months run from the first order to the month before ``as_of``.  An order
    spread over months counts from its first one.  Running totals are taken over
    the months with orders; each then stands until the next of them.
    """
    end = F.lit(as_of.replace(day=1))
    by_order = fact.where(F.col("customer_key").isNotNull() & (F.col("order_date") < end)).groupBy(
        "customer_key", "order_number", C.month_start("order_date").alias("month")).agg(F.sum("sales_amount").alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_key", "order_number"))
    monthly = by_order.withColumn("new", (F.col("month") == first) & F.col("order_number").isNotNull()).groupBy(
        "customer_key", "month").agg(F.count_if("new").alias("orders"), F.sum("sales").alias("sales"))
    months = Window.partitionBy("customer_key").orderBy("month")
    until = F.add_months(F.coalesce(F.lead("month").over(months), end), -1)
    running = monthly.select(
        "customer_key", F.col("month").alias("latest"), until.alias("until"), F.min("month").over(months).alias("first"),
        F.sum("orders").over(months).alias("orders_to_date"), F.sum("sales").over(months).cast("long").alias("sales_to_date"))
    return running.withColumn("month", F.explode(F.expr("sequence(latest, until, interval 1 month)"))).select(
        "customer_key", "month", "orders_to_date", "sales_to_date", C.months_diff("latest", "month").alias("months_since_order"),
        segment_rule(C.months_diff("first", "latest"), F.col("sales_to_date")).alias("cust_segment"))
