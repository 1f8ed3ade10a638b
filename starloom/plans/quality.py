"""Data-quality jobs: feed contracts, profiles, silver checks and the
reports used to discover and monitor the cleansing rules.

All of them are single-pass aggregations (several counts per scan) or
two-level aggregations for exact distinct counts, so hot values are
combined on the map side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import columns as C
from starloom.operators import cleanse as X
from starloom.operators import joins as J
from starloom.sources.feeds import FEED_SCHEMAS, feed_contract


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(row: DataFrame, labels: list[tuple[str, ...]],
                    names: list[str], value: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per label tuple."""
    entries = [F.struct(*[F.lit(v).alias(n) for v, n in zip(lab, names)],
                        F.col(f"`{'|'.join(lab)}`").cast("long").alias(value))
               for lab in labels]
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def validate_feed(name: str, df: DataFrame) -> DataFrame:
    """Rule violations of one feed: (feed, column_name, rule, violations).

    'required' counts NULLs in a NOT NULL column; 'max_length' counts
    values longer (in characters) than declared.  One scan per feed.
    """
    contract = feed_contract(name, df.schema)
    exprs = X.contract_violations(df, contract.required, contract.max_lengths)
    labels = ([(c, "required") for c in contract.required]
              + [(c, "max_length") for c in contract.max_lengths])
    counts = df.agg(*exprs)
    out = _unpivot_counts(counts, labels, ["column_name", "rule"], "violations")
    return out.select(F.lit(name).alias("feed"), "column_name", "rule", "violations")


def validate_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return _union([validate_feed(n, feeds[n]) for n in FEED_SCHEMAS if n in feeds])


def profile_feed(name: str, df: DataFrame) -> DataFrame:
    """Column profile of one feed: rows, NULLs, exact distinct values and,
    for strings, lengths and padded values.

    The feed is unpivoted to (column, value) pairs and aggregated twice:
    first per distinct value (partial aggregation collapses hot values),
    then per column.
    """
    fields = df.schema.fields
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(isinstance(f.dataType, T.StringType)).alias("is_string"),
                 F.col(f.name).cast("string").alias("value"))
        for f in fields])).alias("_p")
    long = df.select(pairs).select("_p.*")
    per_value = long.groupBy("column_name", "is_string", "value").agg(
        F.count(F.lit(1)).alias("n"))
    s = F.col("is_string")
    v = F.col("value")
    padded = v.startswith(" ") | v.endswith(" ")
    per_col = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count(v).alias("distinct_count"),
        F.min(F.when(s, F.char_length(v))).alias("min_length"),
        F.max(F.when(s, F.char_length(v))).alias("max_length"),
        F.sum(F.when(s & v.isNotNull(), F.when(padded, F.col("n")).otherwise(0)))
        .alias("padded_count"))
    # The feed's row count is one number: a scalar subquery, evaluated once.
    total = df.agg(F.count(F.lit(1)))
    cols = df.sparkSession.createDataFrame(
        [(f.name, isinstance(f.dataType, T.StringType), i) for i, f in enumerate(fields)],
        "column_name string, is_string boolean, ordinal int")
    out = F.broadcast(cols).join(per_col.drop("is_string"), "column_name", "left")
    return out.select(
        F.lit(name).alias("feed"), "column_name",
        total.scalar().cast("long").alias("row_count"),
        F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        F.when(F.col("is_string"), F.col("min_length")).cast("int").alias("min_length"),
        F.when(F.col("is_string"), F.col("max_length")).cast("int").alias("max_length"),
        F.when(F.col("is_string"), F.coalesce(F.col("padded_count"), F.lit(0)))
        .cast("long").alias("padded_count"))


def profile_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return _union([profile_feed(n, feeds[n]) for n in FEED_SCHEMAS if n in feeds])


def check_silver(customers: DataFrame, products_closed_raw: DataFrame, products: DataFrame,
                 sales: DataFrame, demographics: DataFrame, as_of: dt.date,
                 earliest_birthdate: dt.date = dt.date(1924, 1, 1)) -> DataFrame:
    """Named checks over the cleansed tables with their failure counts.

    ``products_closed_raw`` is the product feed with derived end dates but
    the raw, unsplit key, so the open-version check groups by the key the
    versions were closed on.
    """
    def one(name: str, failures) -> DataFrame:
        return failures.select(F.lit(name).alias("check_name"),
                               F.col("_f").cast("long").alias("failures"))

    dup_ids = (customers.groupBy("cst_id").count().where(F.col("count") > 1)
               .agg(F.count(F.lit(1)).alias("_f")))
    fn, ln = F.col("cst_firstname"), F.col("cst_lastname")
    untrimmed = customers.agg(F.count_if(
        fn.startswith(" ") | fn.endswith(" ") | ln.startswith(" ") | ln.endswith(" "))
        .alias("_f"))
    codes = customers.agg(F.count_if(
        ~F.coalesce(F.col("cst_marital_status").isin("Single", "Married", "Unknown"),
                    F.lit(False))
        | ~F.coalesce(F.col("cst_gndr").isin("Male", "Female", "Unknown"), F.lit(False)))
        .alias("_f"))
    negative = products.agg(F.count_if(F.col("prd_cost") < 0).alias("_f"))
    open_versions = (products_closed_raw.groupBy("prd_key")
                     .agg(F.count_if(F.col("prd_end_dt").isNull()).alias("_open"))
                     .agg(F.count_if(F.col("_open") != 1).alias("_f")))
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    amounts = sales.agg(F.count_if(a.isNotNull() & q.isNotNull() & p.isNotNull()
                                   & (a != q * p)).alias("_f"))
    ship = sales.agg(F.count_if(F.col("sls_order_dt") > F.col("sls_ship_dt")).alias("_f"))
    b = F.col("bdate")
    births = demographics.agg(F.count_if((b < F.lit(earliest_birthdate))
                                         | (b > F.lit(as_of))).alias("_f"))
    checks = _union([
        one("customer_id_unique", dup_ids), one("names_trimmed", untrimmed),
        one("codes_standard", codes), one("cost_nonnegative", negative),
        one("one_open_version", open_versions), one("amount_consistent", amounts),
        one("order_before_ship", ship), one("birthdate_plausible", births)])
    return checks.withColumn("passed", F.col("failures") == 0)


def duplicate_customer_records(raw_customers: DataFrame) -> DataFrame:
    """Customer ids with two or more raw records: counts, distinct rows,
    latest date and whether the latest date is tied."""
    cols = raw_customers.columns
    distinct_rows = (raw_customers.where(F.col("cst_id").isNotNull())
                     .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")))
    per_id = distinct_rows.groupBy("cst_id").agg(
        F.sum("_n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.max("cst_create_date").alias("latest_create_date"))
    latest = distinct_rows.join(per_id.select("cst_id", "latest_create_date"), "cst_id")
    at_latest = (latest.where(F.col("cst_create_date").eqNullSafe(F.col("latest_create_date")))
                 .groupBy("cst_id").agg(F.count(F.lit(1)).alias("_at")))
    return (per_id.where(F.col("records") >= 2)
            .join(at_latest, "cst_id", "left")
            .select("cst_id", "records", "distinct_records", "latest_create_date",
                    (F.coalesce(F.col("_at"), F.lit(0)) >= 2).alias("tied_latest")))


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw order lines delivered more than once, with their copy count."""
    cols = raw_sales.columns
    return (raw_sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


AMOUNT_ISSUES = ("amount_missing", "amount_not_positive", "amount_mismatch",
                 "price_missing", "price_not_positive")


def sales_amount_mismatches(raw_sales: DataFrame) -> DataFrame:
    """One row per raw line and each amount/price issue it has."""
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    flags = [
        F.when(a.isNull(), F.lit("amount_missing")),
        F.when(a <= 0, F.lit("amount_not_positive")),
        F.when(a.isNotNull() & q.isNotNull() & p.isNotNull() & (a != q * p),
               F.lit("amount_mismatch")),
        F.when(p.isNull(), F.lit("price_missing")),
        F.when(p <= 0, F.lit("price_not_positive")),
    ]
    issues = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return raw_sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.explode(issues).alias("issue"),
        F.col("sls_sales").alias("sales"), F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))


def invalid_order_dates(raw_sales: DataFrame) -> DataFrame:
    """Distinct raw order-date texts that parse to no date, with counts."""
    bad = raw_sales.where(C.parse_compact_date("sls_order_dt").isNull())
    return (bad.groupBy(F.col("sls_order_dt").alias("order_dt_text"))
            .agg(F.count(F.lit(1)).alias("lines")))


def order_date_sequence_violations(sales: DataFrame) -> DataFrame:
    """Lines whose order, ship and due dates are out of sequence, per check."""
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    checks = [("order_after_ship", o, s), ("order_after_due", o, d),
              ("ship_after_due", s, d)]
    exprs = []
    for name, a, b in checks:
        both = a.isNotNull() & b.isNotNull()
        exprs += [F.count_if(both).alias(f"{name}|checked"),
                  F.count_if(both & (a > b)).alias(f"{name}|violations")]
    row = sales.agg(*exprs)
    entries = [F.struct(F.lit(n).alias("check_name"),
                        F.col(f"`{n}|checked`").cast("long").alias("checked"),
                        F.col(f"`{n}|violations`").cast("long").alias("violations"))
               for n, _, _ in checks]
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def unmatched_erp_customers(customers: DataFrame, demographics: DataFrame,
                            locations: DataFrame) -> DataFrame:
    """Cleansed ERP customer numbers that match no CRM customer number
    (case and trailing spaces ignored), with the rows carrying each."""
    keys = customers.select(C.norm_key("cst_key").alias("_k")).where(
        F.col("_k").isNotNull()).distinct()
    frames = []
    for feed, df in (("erp_cust_az12", demographics), ("erp_loc_a101", locations)):
        counted = (df.groupBy("cid").agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("_k", C.norm_key("cid")))
        frames.append(counted.join(keys, "_k", "left_anti")
                      .select(F.lit(feed).alias("feed"), "cid", "rows"))
    return _union(frames)


def product_version_checks(raw_products: DataFrame) -> DataFrame:
    """Raw product keys whose version history is inconsistent."""
    start = F.col("prd_start_dt")
    per_start = raw_products.groupBy("prd_key", "prd_start_dt").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("prd_end_dt") < start).alias("_bad"))
    per_key = per_start.groupBy("prd_key").agg(
        F.sum("_n").cast("long").alias("versions"),
        F.sum("_bad").cast("long").alias("bad_delivered_end"),
        F.sum(F.when(start.isNull(), F.col("_n")).otherwise(0)).cast("long")
        .alias("null_starts"),
        F.sum(F.when(start.isNotNull() & (F.col("_n") >= 2), F.col("_n")).otherwise(0))
        .cast("long").alias("tied_starts"))
    return per_key.where((F.col("bad_delivered_end") > 0) | (F.col("null_starts") > 0)
                         | (F.col("tied_starts") > 0))


def orphan_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
                 broadcast_bytes: int = J.BROADCAST_MAX_BYTES, rows_per_task: int = J.ROWS_PER_TASK) -> DataFrame:
    """Cleansed lines that find no current product or no customer."""
    pkeys = (products.select(C.norm_key("product_number").alias("_pk")).distinct()
             .withColumn("_has_p", F.lit(True)))
    ckeys = (customers.select(F.col("customer_id").alias("_cid")).distinct()
             .withColumn("_has_c", F.lit(True)))
    lines = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt"]
    s = sales.select(*lines, C.norm_key("sls_prd_key").alias("_lk"))
    j = J.dimension_join(s, pkeys, "_lk", "_pk", lines, s, broadcast_bytes, rows_per_task)
    j = J.dimension_join(j, ckeys, "sls_cust_id", "_cid", lines, s, broadcast_bytes, rows_per_task)
    missing_p = F.col("_has_p").isNull()
    missing_c = F.col("_has_c").isNull()
    return (j.where(missing_p | missing_c)
            .select(F.col("sls_ord_num").alias("order_number"),
                    F.col("sls_prd_key").alias("product_number"),
                    F.col("sls_cust_id").alias("customer_id"),
                    F.col("sls_order_dt").alias("order_date"),
                    missing_p.alias("missing_product"), missing_c.alias("missing_customer")))
