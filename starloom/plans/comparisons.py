"""Comparisons of sales over time, between moments of reporting and between layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import columns as C

#: Day of the following month on which a month's sales are reported.
REPORTING_DAY = 6


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("long")


def sales_restatements(deliveries: DataFrame) -> DataFrame:
    """Monthly sales as first reported and as known now.

    ``deliveries`` are the cleansed records of the change feed.  A record counts
    from its load until a later record of its line is loaded.  Each month is
    read at its own reporting time, so a line that has moved to another month
    since counts in both, in one as reported and in the other as current.
    """
    later = (Window.partitionBy("sls_ord_num", "sls_line_num").orderBy(F.desc("dlv_seq"))
             .rowsBetween(Window.unboundedPreceding, -1))
    month = C.month_start("sls_order_dt")
    reported_at = F.date_add(F.add_months(month, 1), REPORTING_DAY - 1).cast("timestamp_ntz")
    records = deliveries.withColumn("replaced_at", F.min("dlv_loaded_at").over(later)).select(
        month.alias("month"), F.col("sls_sales").alias("sales"), F.col("replaced_at").isNull().alias("current"),
        ((F.col("dlv_loaded_at") < reported_at)
         & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= reported_at))).alias("reported"),
        F.coalesce("dlv_deleted", F.lit(False)).alias("deleted"))
    counted = records.where(~F.col("deleted") & F.col("month").isNotNull() & (F.col("current") | F.col("reported")))
    totals = counted.groupBy("month").agg(
        F.count_if("reported").alias("reported_lines"), _or_zero(F.sum(F.when(F.col("reported"), F.col("sales")))).alias("reported_sales"),
        F.count_if("current").alias("current_lines"), _or_zero(F.sum(F.when(F.col("current"), F.col("sales")))).alias("current_sales"))
    return totals.withColumn("restated_sales", F.col("current_sales") - F.col("reported_sales")).orderBy("month")


def sales_change_drivers(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Split each category's change in sales from year to year.

    Of products with a positive quantity in both years, the price effect is what
    this year's quantity brought more than at last year's mean price, and the
    volume effect what the change in quantity was worth at that price.  All
    other products count as new or lost.  A product's missing year has no sales
    and no quantity.
    """
    yearly = fact.where("order_date IS NOT NULL AND product_key IS NOT NULL").groupBy(
        "product_key", F.year("order_date").alias("order_year")).agg(
        _or_zero(F.sum("sales_amount")).alias("s"), _or_zero(F.sum("quantity")).alias("q"))
    zero = F.lit(0).cast("long")
    this = yearly.select("product_key", "order_year", "s", "q", zero.alias("s0"), zero.alias("q0"), F.lit(True).alias("sold"))
    before = yearly.select("product_key", (F.col("order_year") + 1).alias("order_year"), zero.alias("s"), zero.alias("q"),
                           F.col("s").alias("s0"), F.col("q").alias("q0"), F.lit(False).alias("sold"))
    both = this.union(before).groupBy("product_key", "order_year").agg(
        *[F.sum(c).alias(c) for c in ("s", "q", "s0", "q0")], F.bool_or("sold").alias("sold"),
        F.bool_or(~F.col("sold")).alias("sold_before"))
    comparable = (F.col("q") > 0) & (F.col("q0") > 0)
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    at_old_price = lambda quantity: quantity * whole("s0") / whole("q0")
    effect = lambda value: F.coalesce(F.round(F.sum(F.when(comparable, value)), 2), F.lit(0)).cast("double")
    return (both.join(products.select("product_key", "category"), "product_key")
            .groupBy("category", "order_year").agg(
                F.sum(F.col("s") - F.col("s0")).alias("sales_change"),
                effect(whole("s") - at_old_price(whole("q"))).alias("price_effect"),
                effect(at_old_price(whole("q") - whole("q0"))).alias("volume_effect"),
                _or_zero(F.sum(F.when(~comparable, F.col("s")))).alias("new_sales"),
                _or_zero(F.sum(F.when(~comparable, F.col("s0")))).alias("lost_sales"),
                F.bool_or("sold").alias("sold"), F.bool_or("sold_before").alias("sold_before"))
            .where("sold AND sold_before").drop("sold", "sold_before").orderBy("category", "order_year"))


def reconcile_layers(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and sales per order year in the raw, cleansed and star layers.

    ``lines`` holds each cleansed line with its raw amount as ``raw_sales``.
    ``repeated_rows`` are fact rows added by repeated dimension rows.
    """
    cleansed = lines.groupBy(F.year("sls_order_dt").alias("year")).agg(
        F.count("*").alias("lines"), _or_zero(F.sum("raw_sales")).alias("raw_sales"),
        _or_zero(F.sum("sls_sales")).alias("cleansed_sales"))
    star = fact.groupBy(F.year("order_date").alias("fact_year")).agg(
        F.count("*").alias("fact_rows"), _or_zero(F.sum("sales_amount")).alias("fact_sales"))
    return cleansed.join(star, F.col("year").eqNullSafe(F.col("fact_year")), "left").select(
        F.col("year").alias("order_year"), "lines", "raw_sales", "cleansed_sales", "fact_rows", "fact_sales",
        (F.col("fact_rows") - F.col("lines")).alias("repeated_rows")).orderBy("order_year")


def category_basket_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """How often orders with one category also hold another, for every pair of categories.

    Each order is reduced to its set of categories first, so an order costs no
    more than there are categories, however many lines it has.
    """
    sold = fact.groupBy("order_number", "product_key").agg(F.lit(1).alias("one"))
    baskets = (sold.join(products.where("category IS NOT NULL").select("product_key", "category"), "product_key")
               .groupBy("order_number").agg(F.collect_set("category").alias("held")))
    pairs = (baskets.select(F.explode("held").alias("category"), "held")
             .select("category", F.explode("held").alias("other_category"))
             .groupBy("category", "other_category").count())
    # A category meets itself in each of its orders; the list of categories is short.
    pairs = pairs.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("other_category", "count"))).alias("shared"))
    rows = pairs.agg(F.collect_list(F.struct("category", "shared")).alias("rows"))
    return (rows.select(F.explode("rows").alias("row"), F.col("rows.category").alias("every"))
            .select("row.*", F.explode("every").alias("other_category"))
            .where("category <> other_category")
            .select("category", "other_category", F.col("shared")[F.col("category")].alias("orders"),
                    F.coalesce(F.col("shared")[F.col("other_category")], F.lit(0)).alias("shared_orders"))
            .withColumn("share", F.col("shared_orders") / F.col("orders")).orderBy("category", "other_category"))
