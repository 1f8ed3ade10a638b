"""Analytic queries over the star schema.

Queries aggregate the fact by surrogate key before touching a dimension
(each key is unique in its dimension, so this changes no result) and keep
windows for rows that are already aggregated (months, years, categories).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import columns as C
from starloom.operators.keys import asc, desc, global_ntile, global_row_number
from starloom.session import checkpoint_dir

COST_BANDS = [(100, "Below 100"), (500, "100-500"), (1000, "500-1000")]
COST_BAND_TOP = "Above 1000"
AGE_BANDS = [(20, "Under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49")]
AGE_BAND_TOP = "50 and above"


def dated(fact: DataFrame) -> DataFrame:
    """Fact rows with an order date; undated rows are left out."""
    return fact.where(F.col("order_date").isNotNull())


def _sum_long(c: str) -> Column:
    return F.sum(F.col(c)).cast("long")


# ---------------------------------------------------------------- trends

def sales_by_year(fact: DataFrame) -> DataFrame:
    """Yearly totals: sales, distinct customers, quantity."""
    return (dated(fact).groupBy(F.year("order_date").alias("order_year"))
            .agg(_sum_long("sales_amount").alias("total_sales"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 _sum_long("quantity").alias("total_quantity"))
            .orderBy("order_year"))


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Monthly totals; the first-of-month date keeps the name order_year."""
    return (dated(fact).groupBy(C.month_start("order_date").alias("order_year"))
            .agg(_sum_long("sales_amount").alias("total_sales"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 _sum_long("quantity").alias("total_quantity"))
            .orderBy("order_year"))


def monthly_totals(fact: DataFrame) -> DataFrame:
    """One row per calendar month with dated rows: month, total_sales."""
    return (dated(fact).groupBy(C.month_start("order_date").alias("month"))
            .agg(_sum_long("sales_amount").alias("total_sales")))


def cumulative_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales, running total, and the running unweighted mean of the
    monthly mean prices (named moving_avg_sales)."""
    monthly = (dated(fact).groupBy(C.month_start("order_date").alias("order_date"))
               .agg(_sum_long("sales_amount").alias("total_sales"),
                    F.avg("price").alias("_avg_price")))
    # One row per month: a single ordered window is tiny.
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly
            .withColumn("running_total_sales", F.sum("total_sales").over(w).cast("long"))
            .withColumn("moving_avg_sales",
                        C.exact_mean(F.sum("_avg_price").over(w),
                                     F.count("_avg_price").over(w), 6))
            .select("order_date", "total_sales", "running_total_sales", "moving_avg_sales")
            .orderBy("order_date"))


def rolling_three_month_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales with the total of this and the two previous calendar
    months (missing months count as 0) and its mean over three."""
    m = monthly_totals(fact).withColumn("_idx", F.year("month") * 12 + F.month("month"))
    w = Window.orderBy("_idx").rangeBetween(-2, 0)
    return (m.withColumn("rolling_3m_sales", F.sum("total_sales").over(w).cast("long"))
            .withColumn("rolling_3m_avg", F.col("rolling_3m_sales").cast("double") / 3.0)
            .select("month", "total_sales", "rolling_3m_sales", "rolling_3m_avg")
            .orderBy("month"))


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Monthly sales against the immediately preceding calendar month."""
    m = monthly_totals(fact).withColumn("_idx", F.year("month") * 12 + F.month("month"))
    w = Window.orderBy("_idx").rangeBetween(-1, -1)
    prev = F.sum("total_sales").over(w).cast("long")
    out = m.withColumn("prev_month_sales", prev)
    growth = C.ratio(F.col("total_sales") - F.col("prev_month_sales"),
                     F.col("prev_month_sales")) * 100.0
    return (out.withColumn("growth_pct", growth)
            .select("month", "total_sales", "prev_month_sales", "growth_pct").orderBy("month"))


def avg_order_value_by_month(fact: DataFrame) -> DataFrame:
    """Monthly distinct orders, sales and sales per order."""
    m = (dated(fact).groupBy(C.month_start("order_date").alias("month"))
         .agg(F.countDistinct("order_number").alias("total_orders"),
              _sum_long("sales_amount").alias("total_sales")))
    return (m.withColumn("avg_order_value", C.ratio("total_sales", "total_orders"))
            .orderBy("month"))


def _by_product_key(fact: DataFrame, *aggs: Column) -> DataFrame:
    return fact.groupBy("product_key").agg(*aggs)


def _with_products(agg_by_key: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    """Attach dimension attributes to per-product_key aggregates; the NULL
    key (orphan sales) keeps NULL attributes."""
    dim = products.select("product_key", *cols)
    return agg_by_key.join(dim, "product_key", "left")


def _with_customers(agg_by_key: DataFrame, customers: DataFrame, cols: list[str]) -> DataFrame:
    dim = customers.select("customer_key", *cols)
    return agg_by_key.join(dim, "customer_key", "left")


def product_year_over_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product name and year: sales against the name's integer mean
    yearly sales and against its previous year with sales."""
    per_key = (dated(fact).groupBy(F.year("order_date").alias("order_year"), "product_key")
               .agg(F.sum("sales_amount").alias("_s")))
    named = _with_products(per_key, products, ["product_name"])
    yearly = (named.groupBy("order_year", "product_name")
              .agg(F.sum("_s").cast("long").alias("total_sales")))
    by_name = Window.partitionBy("product_name")
    ordered = by_name.orderBy("order_year")
    avg_sales = C.int_div(F.sum("total_sales").over(by_name),
                          F.count("total_sales").over(by_name)).cast("long")
    out = (yearly.withColumn("avg_sales", avg_sales)
           .withColumn("py_sales", F.lag("total_sales").over(ordered))
           .withColumn("avg_diff", F.col("total_sales") - F.col("avg_sales"))
           .withColumn("py_diff", F.col("total_sales") - F.col("py_sales")))
    return (out.withColumn("avg_change",
                           F.when(F.col("avg_diff") > 0, "Above avg")
                           .when(F.col("avg_diff") < 0, "Below avg").otherwise("Avg"))
            .withColumn("py_change",
                        F.when(F.col("py_diff") > 0, "Increase")
                        .when(F.col("py_diff") < 0, "Decrease").otherwise("No change"))
            .select("order_year", "product_name", "total_sales", "avg_sales", "avg_diff",
                    "avg_change", "py_sales", "py_diff", "py_change")
            .orderBy(F.col("product_name").asc_nulls_first(), "order_year"))


def category_year_over_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and year: sales against the same category's previous
    calendar year."""
    per_key = (dated(fact).groupBy(F.year("order_date").alias("order_year"), "product_key")
               .agg(F.sum("sales_amount").alias("_s")))
    named = _with_products(per_key, products, ["category"])
    yearly = (named.groupBy("category", "order_year")
              .agg(F.sum("_s").cast("long").alias("total_sales")))
    w = Window.partitionBy("category").orderBy("order_year").rangeBetween(-1, -1)
    out = yearly.withColumn("py_sales", F.sum("total_sales").over(w).cast("long"))
    return (out.withColumn("yoy_pct", C.ratio(F.col("total_sales") - F.col("py_sales"),
                                              F.col("py_sales")) * 100.0)
            .orderBy(F.col("category").asc_nulls_first(), "order_year"))


def sales_by_category_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales, quantity and distinct orders per category."""
    # Distinct orders need the order number, so lines are first combined
    # per (product, month, order) on the map side, then labelled.
    per_order = (dated(fact).groupBy("product_key", C.month_start("order_date").alias("month"),
                                     "order_number")
                 .agg(F.sum("sales_amount").alias("_s"), F.sum("quantity").alias("_q")))
    lines = per_order.join(products.select("product_key", "category"), "product_key", "left")
    return (lines.groupBy("category", "month")
            .agg(F.sum("_s").cast("long").alias("total_sales"),
                 F.sum("_q").cast("long").alias("total_quantity"),
                 F.countDistinct("order_number").alias("total_orders"))
            .orderBy(F.col("category").asc_nulls_first(), "month"))


def sales_by_country_year(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Yearly sales, distinct customers and orders per customer country."""
    per_order = (dated(fact).groupBy("customer_key", F.year("order_date").alias("order_year"),
                                     "order_number")
                 .agg(F.sum("sales_amount").alias("_s")))
    lines = per_order.join(customers.select("customer_key", "country"), "customer_key", "left")
    return (lines.groupBy("country", "order_year")
            .agg(F.sum("_s").cast("long").alias("total_sales"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 F.countDistinct("order_number").alias("total_orders"))
            .orderBy(F.col("country").asc_nulls_first(), "order_year"))


PIVOT_YEARS = list(range(2016, 2026))


def category_year_pivot(fact: DataFrame, products: DataFrame,
                        years: list[int] = PIVOT_YEARS) -> DataFrame:
    """Category x year matrix of sales, one column per listed year; other
    years count only in total_sales.  One conditional aggregation, no
    self-join."""
    per_key = (dated(fact).groupBy(F.year("order_date").alias("order_year"), "product_key")
               .agg(F.sum("sales_amount").alias("_s")))
    named = _with_products(per_key, products, ["category"])
    cells = [F.sum(F.when(F.col("order_year") == y, F.col("_s"))).cast("long")
             .alias(f"sales_{y}") for y in years]
    return (named.groupBy("category")
            .agg(*cells, F.sum("_s").cast("long").alias("total_sales"))
            .orderBy(F.asc_nulls_first("category")))


# ------------------------------------------------------------ magnitude

def customers_by_country(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("country").agg(F.count(F.lit(1)).alias("totalcustomers"))
            .orderBy(F.desc("totalcustomers")))


def customers_by_gender(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("gender").agg(F.count(F.lit(1)).alias("totalcustomers"))
            .orderBy(F.desc("totalcustomers")))


def age_band(birthdate: Column, as_of: dt.date) -> Column:
    age = F.lit(as_of.year) - F.year(birthdate)
    return C.band(age, AGE_BANDS, AGE_BAND_TOP, inclusive=False)


def customers_by_age_group(customers: DataFrame, as_of: dt.date) -> DataFrame:
    return (customers.groupBy(age_band(F.col("birthdate"), as_of).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("total_customers"))
            .orderBy(F.desc("total_customers")))


def products_by_category(products: DataFrame) -> DataFrame:
    """Current products per category; the count keeps the name
    totalcustomers."""
    return (products.groupBy("category").agg(F.count(F.lit(1)).alias("totalcustomers"))
            .orderBy(F.desc("totalcustomers")))


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    """Mean cost per category, as decimal(14,6) rounded half up."""
    return (products.groupBy("category")
            .agg(F.avg("cost").cast(T.DecimalType(14, 6)).alias("avg_cost"))
            .orderBy(F.desc("avg_cost")))


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every current product joined to its sales; unsold categories show
    NULL revenue and orphan sales are left out."""
    per_key = (fact.where(F.col("product_key").isNotNull())
               .groupBy("product_key").agg(F.sum("sales_amount").alias("_s")))
    joined = products.select("product_key", "category").join(per_key, "product_key", "left")
    return (joined.groupBy("category").agg(F.sum("_s").cast("long").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue")))


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer with names; orphan sales form one row."""
    per_key = fact.groupBy("customer_key").agg(_sum_long("sales_amount").alias("total_revenue"))
    return (_with_customers(per_key, customers, ["first_name", "last_name"])
            .select("customer_key", "first_name", "last_name", "total_revenue")
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_key")))


def revenue_by_product_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, quantity and revenue share per decoded product line."""
    per_key = _by_product_key(fact, F.sum("sales_amount").alias("_s"),
                              F.sum("quantity").alias("_q"))
    lines = _with_products(per_key, products, ["product_line"])
    agg = lines.groupBy("product_line").agg(F.sum("_s").cast("long").alias("total_revenue"),
                                            F.sum("_q").cast("long").alias("total_quantity"))
    # A handful of product lines: a whole-table window is tiny.
    overall = F.sum("total_revenue").over(Window.partitionBy())
    return (agg.withColumn("share_pct", C.ratio(F.col("total_revenue") * 100.0, overall))
            .orderBy(F.desc_nulls_last("total_revenue")))


# -------------------------------------------------------------- ranking

def revenue_by_product_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_key = _by_product_key(fact, F.sum("sales_amount").alias("_s"))
    named = _with_products(per_key, products, ["product_name"])
    return named.groupBy("product_name").agg(F.sum("_s").cast("long").alias("total_revenue"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n product names with the highest revenue (NULL revenue lowest;
    ties by name, NULL first)."""
    return (revenue_by_product_name(fact, products)
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("product_name"))
            .limit(n))


def ranked_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """As top_products, with ranking 1..n (ties get different ranks)."""
    w = Window.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("product_name"))
    # The window runs on the n rows left by the top-n limit.
    return (top_products(fact, products, n)
            .withColumn("ranking", F.row_number().over(w))
            .select("product_name", "total_revenue", "ranking"))


def bottom_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n product names with the lowest revenue (NULL revenue lowest of
    all; ties by name, NULL first)."""
    return (revenue_by_product_name(fact, products)
            .orderBy(F.asc_nulls_first("total_revenue"), F.asc_nulls_first("product_name"))
            .limit(n))


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue; the orphan row competes."""
    return (revenue_by_customer(fact, customers)
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_key"))
            .limit(n))


def least_active_customers(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The n customers with the fewest distinct orders; customers without
    sales never appear."""
    per_key = fact.groupBy("customer_key").agg(
        F.countDistinct("order_number").alias("total_orders"))
    return (_with_customers(per_key, customers, ["first_name", "last_name"])
            .select("customer_key", "first_name", "last_name", "total_orders")
            .orderBy(F.asc("total_orders"), F.asc_nulls_first("customer_key"))
            .limit(n))


def top_products_per_category(fact: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The n highest-revenue products of each category."""
    per_key = (fact.where(F.col("product_key").isNotNull())
               .groupBy("product_key").agg(_sum_long("sales_amount").alias("total_revenue")))
    joined = per_key.join(products.select("product_key", "category", "product_name"),
                          "product_key", "inner")
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("total_revenue"),
                                               F.asc("product_key"))
    return (joined.withColumn("ranking", F.row_number().over(w)).where(F.col("ranking") <= n)
            .select("category", "ranking", "product_key", "product_name", "total_revenue"))


def top_customers_per_country(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The n highest-revenue customers of each country."""
    per_key = (fact.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key").agg(_sum_long("sales_amount").alias("total_revenue")))
    joined = per_key.join(customers.select("customer_key", "country", "customer_number"),
                          "customer_key", "inner")
    w = Window.partitionBy("country").orderBy(F.desc_nulls_last("total_revenue"),
                                              F.asc("customer_key"))
    return (joined.withColumn("ranking", F.row_number().over(w)).where(F.col("ranking") <= n)
            .select("country", "ranking", "customer_key", "customer_number", "total_revenue"))


def customer_revenue_deciles(fact: DataFrame, deciles: int = 10) -> DataFrame:
    """Each customer's revenue decile, 1 being the top tenth.  The global
    order is computed without a single-partition window."""
    per_key = (fact.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key").agg(_sum_long("sales_amount").alias("total_revenue")))
    return global_ntile(per_key, [desc("total_revenue", nulls_first=False),
                                  asc("customer_key")], deciles, "decile") \
        .select("customer_key", "total_revenue", "decile")


def pareto_products(fact: DataFrame, share: float = 0.8) -> DataFrame:
    """Products by revenue with cumulative share; in_top_80 marks products
    whose preceding cumulative share is still below ``share``."""
    per_key = (fact.where(F.col("product_key").isNotNull())
               .groupBy("product_key").agg(_sum_long("sales_amount").alias("total_revenue"))
               .where(F.col("total_revenue").isNotNull()))
    checkpoint_dir(fact.sparkSession)
    per_key = per_key.checkpoint()  # numbered and summed up from one pass over the fact
    ranked, _ = global_row_number(per_key, [desc("total_revenue"), asc("product_key")],
                                  "revenue_rank", running_sum=("total_revenue", "_cum"),
                                  rows=per_key.count())
    # The grand total is one number: a scalar subquery, evaluated once.
    out = ranked.withColumn("_total", per_key.agg(F.sum("total_revenue")).scalar())
    cum_share = C.ratio("_cum", "_total")
    prev_share = C.ratio(F.col("_cum") - F.col("total_revenue"), F.col("_total"))
    return out.select("product_key", "total_revenue",
                      F.col("revenue_rank").cast("int").alias("revenue_rank"),
                      cum_share.alias("cumulative_share"),
                      (F.coalesce(prev_share, F.lit(0.0)) < share).alias("in_top_80"))


# ---------------------------------------------------------------- share

def category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales and share of all sales as percent text."""
    per_key = _by_product_key(fact, F.sum("sales_amount").alias("_s"))
    named = _with_products(per_key, products, ["category"])
    agg = named.groupBy("category").agg(F.sum("_s").cast("long").alias("total_sales"))
    # One row per category: a whole-table window over them is tiny.
    out = agg.withColumn("overall_sales",
                         F.sum("total_sales").over(Window.partitionBy()).cast("long"))
    return (out.withColumn("percentage_of_total",
                           C.percent_text("total_sales", "overall_sales", 2))
            .orderBy(F.desc_nulls_last("total_sales")))


def cost_band(cost: Column) -> Column:
    return C.band(cost, COST_BANDS, COST_BAND_TOP)


def product_cost_bands(products: DataFrame) -> DataFrame:
    return (products.groupBy(cost_band(F.col("cost")).alias("cost_range"))
            .agg(F.count(F.lit(1)).alias("total_products"))
            .orderBy(F.desc("total_products")))


def segment_rule(lifespan: Column, spending: Column, vip_threshold: int = 5000,
                 min_lifespan: int = 12) -> Column:
    """VIP / Regular / New from relationship length and spending."""
    return (F.when((lifespan >= min_lifespan) & (spending > vip_threshold), "VIP")
            .when((lifespan >= min_lifespan) & (spending <= vip_threshold), "Regular")
            .otherwise("New"))


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers per segment over all sales; the orphan group is not
    counted but its segment still appears."""
    per_key = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spending"),
        C.months_diff(F.min("order_date"), F.max("order_date")).alias("lifespan"))
    seg = per_key.withColumn("cust_segment", segment_rule(F.col("lifespan"), F.col("spending")))
    return (seg.groupBy("cust_segment").agg(F.count("customer_key").alias("total_customers"))
            .select("cust_segment", "total_customers")
            .orderBy(F.desc("total_customers")))


def sales_rollup_country_category(fact: DataFrame, customers: DataFrame,
                                  products: DataFrame) -> DataFrame:
    """Sales and distinct orders by (country, category) with country
    subtotals and a grand total; ``level`` tells subtotals from NULL
    groups."""
    per_order = (fact.groupBy("customer_key", "product_key", "order_number")
                 .agg(F.sum("sales_amount").alias("_s")))
    lines = (per_order
             .join(customers.select("customer_key", "country"), "customer_key", "left")
             .join(products.select("product_key", "category"), "product_key", "left"))
    agg = (lines.rollup("country", "category")
           .agg(F.sum("_s").cast("long").alias("total_sales"),
                F.countDistinct("order_number").alias("total_orders"),
                F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "country")
             .otherwise("total"))
    return agg.select(level.alias("level"), "country", "category", "total_sales",
                      "total_orders")


def shipping_delays(sales: DataFrame) -> DataFrame:
    """Monthly shipping performance of cleansed lines with an order date:
    lines, shipped lines, mean days to ship (negative gaps included),
    lines shipped after their due date and lines shipped before ordering."""
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    shipped = s.isNotNull()
    return (sales.where(o.isNotNull())
            .groupBy(C.month_start(o).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(shipped).alias("shipped_lines"),
                 F.avg(F.when(shipped, F.datediff(s, o))).cast("double").alias("avg_ship_days"),
                 F.count_if(shipped & d.isNotNull() & (s > d)).alias("late_lines"),
                 F.count_if(shipped & (s < o)).alias("early_anomalies"))
            .orderBy("month"))
