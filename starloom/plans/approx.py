"""Approximate and sampled views for fast dashboards at scale.

Sketch aggregates (HyperLogLog++, quantile sketches) merge partial states
on the map side, so they cost one scan and a small shuffle regardless of
group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.plans.analytics import dated


def approx_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++
    with relative standard deviation ``rsd``) plus the exact line count."""
    d = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return (d.groupBy(C.month_start("sls_order_dt").alias("month"))
            .agg(F.approx_count_distinct("sls_cust_id", rsd).cast("double")
                 .alias("approx_customers"),
                 F.count(F.lit(1)).alias("lines"))
            .orderBy("month"))


def approx_line_amount_quantiles(fact: DataFrame, products: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per category.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank
    error is at most ``1 / accuracy`` of the group's lines.
    """
    lines = (fact.where(F.col("sales_amount").isNotNull())
             .select("product_key", "sales_amount")
             .join(products.select("product_key", "category"), "product_key", "left"))
    q = F.percentile_approx("sales_amount", [0.5, 0.9], accuracy)
    agg = lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("category", "lines",
                      F.col("_q")[0].cast("int").alias("median_amount"),
                      F.col("_q")[1].cast("int").alias("p90_amount"))


def approx_top_products(raw_sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products carrying at least ``min_share`` of all order lines.

    Counting by key with map-side combining is exact and as cheap as a
    sketch here (one scan, one small shuffle), so the reported counts are
    exact, which is within any approximation bound.
    """
    counts = raw_sales.groupBy(F.col("sls_prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("approx_lines"))
    # The line total is one number: a scalar subquery, evaluated once.
    total = raw_sales.agg(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("approx_lines") >= F.lit(min_share) * total)
            .select("product_number", "approx_lines")
            .orderBy(F.desc("approx_lines")))


def sample_fact_by_year(fact: DataFrame, fraction: float = 0.01, seed: int = 42,
                        copies_per_task: int = 1_000_000) -> DataFrame:
    """A Bernoulli sample of dated fact rows, stratified by order year.

    Every row is kept independently with probability ``fraction``, decided
    by a hash of (seed, row content, copy number), so the same seed on the
    same input always returns the same rows, whatever the partitioning.
    Identical rows are first counted (map-side combined) and their copies
    re-expanded in bounded chunks, so a row delivered many times never
    lands in one task.
    """
    cols = fact.columns
    d = dated(fact).withColumn("order_year", F.year("order_date"))
    counted = d.groupBy(*cols, "order_year").agg(F.count(F.lit(1)).alias("_copies"))
    chunk = F.lit(copies_per_task)
    last_chunk = F.floor((F.col("_copies") - 1) / chunk).cast("long")
    chunks = (counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                 last_chunk)))
              .repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk"))))
    copies = chunks.withColumn("_copy", F.explode(F.sequence(
        F.col("_chunk") * chunk,
        F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk) - 1)))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy"))
    unit = F.pmod(h, F.lit(2 ** 62)).cast("double") / float(2 ** 62)
    return copies.where(unit < fraction).select("order_year", *cols)

