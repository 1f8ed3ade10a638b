"""Runnable jobs: each takes a session and the folder holding the six raw
feeds (``<source_dir>/<feed>.parquet``) and returns a DataFrame.

Reporting date and load time default to the values the bundled feeds are
analysed with (``DEFAULT_AS_OF``, ``DEFAULT_LOADED_AT``); every job also
accepts them as keyword arguments.  Jobs that write (loads, streams) put
their tables under the session's warehouse root (see
``starloom.session.warehouse_root``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.cleanse import close_versions
from starloom.plans import analytics as A
from starloom.plans import approx as AP
from starloom.plans import comparisons as CO
from starloom.plans import customers as CU
from starloom.plans import forecast as FC
from starloom.plans import key_store as KS
from starloom.plans import orders as OR
from starloom.plans import predictions as PR
from starloom.plans import products as P
from starloom.plans import quality as Q
from starloom.plans import reports as R
from starloom.plans import screening as SC
from starloom.plans import silver as S
from starloom.plans import star
from starloom.plans import warehouse as W
from starloom.plans.context import DEFAULT_AS_OF, DEFAULT_LOADED_AT, Warehouse
from starloom.session import warehouse_root
from starloom.sources.feeds import DELIVERIES, DELIVERY_SCHEMA, feed_path, read_feed, read_feeds
from starloom.sources.tables import full_refresh
from starloom.streaming import changes as CH
from starloom.streaming import feeds as ST

AS_OF = DEFAULT_AS_OF
LOADED_AT = DEFAULT_LOADED_AT


def _wh(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> Warehouse:
    return Warehouse.from_dir(spark, source_dir, as_of=as_of)


# ------------------------------------------------------------------ loads

def load_bronze(spark: SparkSession, source_dir: str,
                loaded_at: dt.datetime = LOADED_AT, fmt: str = "parquet") -> DataFrame:
    """Validate the six feeds and replace the raw layer; (feed, rows)."""
    return W.load_bronze(spark, source_dir, warehouse_root(spark), loaded_at, fmt)


def load_csv_feeds(spark: SparkSession, source_dir: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Replace the raw layer from CSV files, ``<feed>.csv`` each a file or a folder
    of files; control totals per column of what was written."""
    return W.control_totals(W.write_bronze(spark, source_dir, warehouse_root(spark), loaded_at, "csv"))


def load_silver(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                loaded_at: dt.datetime = LOADED_AT, fmt: str = "parquet") -> DataFrame:
    """Load the raw layer from ``source_dir``, then rebuild the cleansed
    layer from it; (table_name, rows) of the cleansed tables."""
    rows = _refresh_layers(spark, source_dir, as_of, loaded_at, fmt)
    return spark.createDataFrame([(n, df.count()) for n, df in rows.items()],
                                 "table_name string, rows bigint")


def _refresh_layers(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                   loaded_at: dt.datetime = LOADED_AT,
                   fmt: str = "parquet") -> dict[str, DataFrame]:
    """Write the raw layer and, from that version, the cleansed one."""
    root = warehouse_root(spark)
    bronze = W.write_bronze(spark, source_dir, root, loaded_at, fmt)
    return W.write_silver(bronze, root, as_of, loaded_at)


def publish_gold(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                 materialize: bool = True, fmt: str = "parquet") -> DataFrame:
    """Load and cleanse the feeds of ``source_dir``, then publish the star
    and reports in SQL; (object_name, rows) of the published objects."""
    silver = _refresh_layers(spark, source_dir, as_of, LOADED_AT, fmt)
    return W.publish_gold(spark, warehouse_root(spark), as_of, materialize, silver)


def refresh_warehouse(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                      loaded_at: dt.datetime = LOADED_AT,
                      materialize: bool = True, fmt: str = "parquet") -> DataFrame:
    """Raw load, cleansing and publishing in one restartable run."""
    return W.refresh_warehouse(spark, source_dir, warehouse_root(spark), as_of, loaded_at,
                               materialize, fmt)


def quarantine_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set order lines that don't fit the sales table aside, one row per reason.

    The other lines of the full feed and of the change feed are cleansed and
    stored; the job ends normally whatever the lines hold.
    """
    root = warehouse_root(spark)
    lines = read_feeds(spark, source_dir)["crm_sales_details"]
    deliveries = read_feed(spark, feed_path(source_dir, DELIVERIES), DELIVERY_SCHEMA)
    full_refresh(SC.accepted_lines(lines), root, "screened", "order_lines")
    full_refresh(SC.accepted_deliveries(deliveries), root, "screened", "order_line_deliveries")
    return full_refresh(SC.rejected_lines(lines, deliveries), root, "quarantine", "order_lines")


def refresh_incremental(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                        loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Load the full feeds and publish live views, then bring the sales table up to
    date from the change feed; monthly rows and sales of the published fact before and after."""
    root = warehouse_root(spark)
    refresh_warehouse(spark, source_dir, as_of, loaded_at, materialize=False)
    before = full_refresh(W.fact_by_month(spark), root, "refreshes", "fact_before")
    apply_sales_changes(spark, source_dir, loaded_at)
    after = full_refresh(W.fact_by_month(spark), root, "refreshes", "fact_after")
    return W.compare_months(before, after)


def apply_sales_changes(spark: SparkSession, source_dir: str, loaded_at: dt.datetime = LOADED_AT) -> None:
    """Merge new records of the change feed and replace the orders they touch in the cleansed sales table."""
    changes = _streamed(spark, source_dir, DELIVERIES, "sales_changes", CH.merge_available)
    W.replace_orders(spark, warehouse_root(spark), changes.select("sls_ord_num").distinct(),
                     CH.current_lines(changes), loaded_at)


def validate_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract violations per feed, column and rule."""
    return Q.validate_feeds(read_feeds(spark, source_dir))


def profile_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of every raw feed."""
    return Q.profile_feeds(read_feeds(spark, source_dir))


# --------------------------------------------------------------- cleansed

def clean_customers(spark: SparkSession, source_dir: str,
                    loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Latest record per customer id with trimmed names and decoded codes."""
    return S.clean_customers(_wh(spark, source_dir).feeds["crm_cust_info"], loaded_at)


def clean_products(spark: SparkSession, source_dir: str,
                   loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Product versions: split keys, derived end dates, filled cost, decoded line."""
    return S.clean_products(_wh(spark, source_dir).feeds["crm_prd_info"], loaded_at)


def clean_sales(spark: SparkSession, source_dir: str,
                loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Order lines with parsed order dates, repaired amounts and back-filled prices."""
    return S.clean_sales(_wh(spark, source_dir).feeds["crm_sales_details"], loaded_at)


def clean_demographics(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                       loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """ERP birth dates and genders with normalised customer numbers."""
    return S.clean_demographics(_wh(spark, source_dir).feeds["erp_cust_az12"], as_of,
                                loaded_at)


def clean_locations(spark: SparkSession, source_dir: str,
                    loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """ERP countries with separator-free customer numbers and named countries."""
    return S.clean_locations(_wh(spark, source_dir).feeds["erp_loc_a101"], loaded_at)


def clean_categories(spark: SparkSession, source_dir: str,
                     loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """ERP categories as delivered, with the load stamp."""
    return S.clean_categories(_wh(spark, source_dir).feeds["erp_px_cat_g1v2"], loaded_at)


# ------------------------------------------------------------------- star

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with dense surrogate keys."""
    return _wh(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-product dimension with dense surrogate keys."""
    return _wh(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact keyed by the product and customer surrogate keys."""
    return _wh(spark, source_dir).fact_sales


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with its validity range and category."""
    wh = _wh(spark, source_dir)
    return star.product_history(wh.products, wh.categories)


def customer_report(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One KPI row per customer with dated sales (plus one for orphans)."""
    wh = _wh(spark, source_dir, as_of)
    return R.customer_report(wh.fact_sales, wh.dim_customers, as_of)


def product_report(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One KPI row per product with dated sales (plus one for orphans)."""
    wh = _wh(spark, source_dir, as_of)
    return R.product_report(wh.fact_sales, wh.dim_products, as_of)


# ----------------------------------------------------------------- trends

def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales, distinct customers and quantity."""
    return A.sales_by_year(_wh(spark, source_dir).fact_sales)


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, distinct customers and quantity."""
    return A.sales_by_month(_wh(spark, source_dir).fact_sales)


def cumulative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with running total and running mean of monthly mean prices."""
    return A.cumulative_sales(_wh(spark, source_dir).fact_sales)


def product_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product name and year: against its mean year and previous year."""
    wh = _wh(spark, source_dir)
    return A.product_year_over_year(wh.fact_sales, wh.dim_products)


def rolling_three_month_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with a three-calendar-month rolling total and mean."""
    return A.rolling_three_month_sales(_wh(spark, source_dir).fact_sales)


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales against the previous calendar month."""
    return A.month_over_month_growth(_wh(spark, source_dir).fact_sales)


def category_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category and year: against the previous calendar year."""
    wh = _wh(spark, source_dir)
    return A.category_year_over_year(wh.fact_sales, wh.dim_products)


def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, quantity and distinct orders per category."""
    wh = _wh(spark, source_dir)
    return A.sales_by_category_month(wh.fact_sales, wh.dim_products)


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales, customers and orders per customer country."""
    wh = _wh(spark, source_dir)
    return A.sales_by_country_year(wh.fact_sales, wh.dim_customers)


def category_year_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category by order-year matrix of sales."""
    wh = _wh(spark, source_dir)
    return A.category_year_pivot(wh.fact_sales, wh.dim_products)


def shipping_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipping times and late or early shipments."""
    return A.shipping_delays(_wh(spark, source_dir).sales)


def avg_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, sales and average order value."""
    return A.avg_order_value_by_month(_wh(spark, source_dir).fact_sales)


def monthly_sales_forecast(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    """Trend-and-season forecast of monthly sales for the next months."""
    return FC.monthly_sales_forecast(_wh(spark, source_dir).fact_sales, horizon)


# -------------------------------------------------------------- magnitude

def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows per country."""
    return A.customers_by_country(_wh(spark, source_dir).dim_customers)


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows per resolved gender."""
    return A.customers_by_gender(_wh(spark, source_dir).dim_customers)


def customers_by_age_group(spark: SparkSession, source_dir: str,
                           as_of: dt.date = AS_OF) -> DataFrame:
    """Customer dimension rows per age band."""
    return A.customers_by_age_group(_wh(spark, source_dir, as_of).dim_customers, as_of)


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per category (count named totalcustomers)."""
    return A.products_by_category(_wh(spark, source_dir).dim_products)


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean cost of current products per category."""
    return A.avg_cost_by_category(_wh(spark, source_dir).dim_products)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category of current products."""
    wh = _wh(spark, source_dir)
    return A.revenue_by_category(wh.fact_sales, wh.dim_products)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer with names."""
    wh = _wh(spark, source_dir)
    return A.revenue_by_customer(wh.fact_sales, wh.dim_customers)


def revenue_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, quantity and share per product line."""
    wh = _wh(spark, source_dir)
    return A.revenue_by_product_line(wh.fact_sales, wh.dim_products)


# ---------------------------------------------------------------- ranking

def top_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The n product names with the highest revenue."""
    wh = _wh(spark, source_dir)
    return A.top_products(wh.fact_sales, wh.dim_products, n)


def ranked_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The n product names with the highest revenue, ranked."""
    wh = _wh(spark, source_dir)
    return A.ranked_products(wh.fact_sales, wh.dim_products, n)


def bottom_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The n product names with the lowest revenue."""
    wh = _wh(spark, source_dir)
    return A.bottom_products(wh.fact_sales, wh.dim_products, n)


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue."""
    wh = _wh(spark, source_dir)
    return A.top_customers(wh.fact_sales, wh.dim_customers, n)


def least_active_customers(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The n customers with the fewest distinct orders."""
    wh = _wh(spark, source_dir)
    return A.least_active_customers(wh.fact_sales, wh.dim_customers, n)


def top_products_per_category(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The n highest-revenue products of each category."""
    wh = _wh(spark, source_dir)
    return A.top_products_per_category(wh.fact_sales, wh.dim_products, n)


def top_customers_per_country(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The n highest-revenue customers of each country."""
    wh = _wh(spark, source_dir)
    return A.top_customers_per_country(wh.fact_sales, wh.dim_customers, n)


def customer_revenue_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's revenue decile (1 = top tenth)."""
    return A.customer_revenue_deciles(_wh(spark, source_dir).fact_sales)


def pareto_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products by revenue with cumulative share and the 80 percent mark."""
    return A.pareto_products(_wh(spark, source_dir).fact_sales)


# ------------------------------------------------------------------ share

def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's sales and its share of all sales as percent text."""
    wh = _wh(spark, source_dir)
    return A.category_share(wh.fact_sales, wh.dim_products)


def product_cost_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per cost band."""
    return A.product_cost_bands(_wh(spark, source_dir).dim_products)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per VIP / Regular / New segment."""
    return A.customer_segments(_wh(spark, source_dir).fact_sales)


def product_segments(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Sold products per performance segment."""
    return R.product_segments(product_report(spark, source_dir, as_of))


def sales_rollup_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by country and category with subtotals and a total."""
    wh = _wh(spark, source_dir)
    return A.sales_rollup_country_category(wh.fact_sales, wh.dim_customers, wh.dim_products)


# -------------------------------------------------------------- customers

def customer_rfm(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary values with quintile scores."""
    return CU.customer_rfm(_wh(spark, source_dir, as_of).fact_sales, as_of)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of first-purchase month cohorts."""
    return CU.customer_cohorts(_wh(spark, source_dir).fact_sales)


def new_vs_returning_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly active customers split into new and returning."""
    return CU.new_vs_returning_by_month(_wh(spark, source_dir).fact_sales)


def inactive_customers(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers without a dated order in the last twelve months."""
    wh = _wh(spark, source_dir, as_of)
    return CU.inactive_customers(wh.fact_sales, wh.dim_customers, as_of)


def customer_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest gap between a customer's order dates."""
    return CU.customer_purchase_gaps(_wh(spark, source_dir).fact_sales)


def customer_clusters(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                      k: int = 4) -> DataFrame:
    """Behavioural customer clusters learned with k-means."""
    return CU.customer_clusters(_wh(spark, source_dir, as_of).fact_sales, as_of, k)


# --------------------------------------------------------------- products

def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost changes between consecutive versions of each product."""
    return P.price_history(_wh(spark, source_dir).products)


def customer_lifetime_value(spark: SparkSession, source_dir: str,
                            as_of: dt.date = AS_OF) -> DataFrame:
    """Historical customer value and a twelve-month run-rate projection."""
    return CU.customer_lifetime_value(_wh(spark, source_dir, as_of).fact_sales, as_of)


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products without any sales line."""
    wh = _wh(spark, source_dir)
    return P.unsold_products(wh.fact_sales, wh.dim_products)


def product_pairs(spark: SparkSession, source_dir: str, min_orders: int = 10) -> DataFrame:
    """Product pairs bought together often, with lift."""
    return P.product_pairs(_wh(spark, source_dir).sales, min_orders)


def sales_with_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with the product version valid on its order date."""
    wh = _wh(spark, source_dir)
    return P.sales_with_product_version(wh.sales, wh.products)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order number with customer, date, lines and totals."""
    return P.order_totals(_wh(spark, source_dir).sales)


# ---------------------------------------------------------------- quality

def check_silver(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Named data-quality checks over the cleansed tables."""
    wh = _wh(spark, source_dir, as_of)
    closed_raw = close_versions(wh.feeds["crm_prd_info"], ["prd_key"], "prd_start_dt",
                                "prd_end_dt", ["prd_id"])
    return Q.check_silver(wh.customers, closed_raw, wh.products, wh.sales, wh.demographics,
                          as_of)


def duplicate_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids with several raw records."""
    return Q.duplicate_customer_records(_wh(spark, source_dir).feeds["crm_cust_info"])


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines delivered more than once."""
    return Q.duplicate_sales_lines(_wh(spark, source_dir).feeds["crm_sales_details"])


def sales_amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines whose amount or price breaks the amount rule."""
    return Q.sales_amount_mismatches(_wh(spark, source_dir).feeds["crm_sales_details"])


def invalid_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order-date texts that give no valid date."""
    return Q.invalid_order_dates(_wh(spark, source_dir).feeds["crm_sales_details"])


def order_date_sequence_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order, ship and due dates out of sequence, per check."""
    return Q.order_date_sequence_violations(_wh(spark, source_dir).sales)


def unmatched_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP customer numbers that match no CRM customer."""
    wh = _wh(spark, source_dir)
    return Q.unmatched_erp_customers(wh.customers, wh.demographics, wh.locations)


def product_version_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product keys with inconsistent version histories."""
    return Q.product_version_checks(_wh(spark, source_dir).feeds["crm_prd_info"])


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed lines without a current product or a customer."""
    wh = _wh(spark, source_dir)
    return Q.orphan_sales(wh.sales, wh.dim_products, wh.dim_customers)


# ----------------------------------------------------------------- approx

def approx_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return AP.approx_customers_by_month(_wh(spark, source_dir).sales)


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts."""
    wh = _wh(spark, source_dir)
    return AP.approx_line_amount_quantiles(wh.fact_sales, wh.dim_products)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products carrying at least one percent of all order lines."""
    return AP.approx_top_products(_wh(spark, source_dir).feeds["crm_sales_details"])


def sample_fact_by_year(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                        seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of dated fact rows."""
    return AP.sample_fact_by_year(_wh(spark, source_dir).fact_sales, fraction, seed)


# -------------------------------------------------------------- streaming

def _streamed(spark: SparkSession, source_dir: str, feed: str, name: str, run) -> DataFrame:
    """Run a stream over a feed, one file or a folder of them, and keep its progress.

    A stream reads each file once, so a file replaced under its old name
    would be missed.  The files read so far are therefore remembered with
    their size and time; if one has changed or gone, the stream starts anew.
    """
    source = f"{source_dir.rstrip('/')}/{feed}.parquet"
    root = f"{warehouse_root(spark)}/streams"
    own = f"{name}_{hashlib.sha1(source.encode()).hexdigest()[:10]}"
    files = ST.files_of(spark, source)
    run_id = ST.unchanged_run(spark, files, root, own) or uuid.uuid4().hex
    ST.remember(files, run_id, root, own)  # first, so that a run that is stopped goes on where it was
    # As a pattern the path may be a file or a folder; a plain one must be a folder.
    return run(spark, f"{source[:-1]}[{source[-1]}]", f"{root}/{own}/{run_id}/sink", f"{root}/{own}/{run_id}/checkpoint")


def stream_clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse the order-line feed as a stream into the cleansed sink."""
    return _streamed(spark, source_dir, "crm_sales_details", "clean_sales", ST.stream_clean_sales)


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running monthly sales maintained from the order-line stream."""
    return _streamed(spark, source_dir, "crm_sales_details", "monthly_sales",
                     ST.stream_monthly_sales)


def stream_customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the current record per customer id from the customer stream."""
    return _streamed(spark, source_dir, "crm_cust_info", "customer_upsert",
                     ST.stream_customer_upsert)


def stream_sales_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order lines, merged from the change feed as a stream."""
    return _streamed(spark, source_dir, DELIVERIES, "sales_changes", CH.stream_sales_changes)


# ------------------------------------------------------------ comparisons

def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales as first reported and as corrected since."""
    deliveries = read_feed(spark, feed_path(source_dir, DELIVERIES), DELIVERY_SCHEMA)
    return CO.sales_restatements(SC.accepted_deliveries(deliveries))


def sales_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly change in sales per category by price, volume, new and lost products."""
    wh = _wh(spark, source_dir)
    return CO.sales_change_drivers(wh.fact_sales, wh.dim_products)


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and sales per year in the raw, cleansed and star layers."""
    wh = _wh(spark, source_dir)
    lines = S.repair_sales_lines(wh.feeds["crm_sales_details"].withColumn("raw_sales", F.col("sls_sales")))
    return CO.reconcile_layers(lines, wh.fact_sales)


def category_basket_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each category's orders that also hold each other category."""
    wh = _wh(spark, source_dir)
    return CO.category_basket_share(wh.fact_sales, wh.dim_products)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of each customer's attributes with validity ranges."""
    return CU.customer_history(_wh(spark, source_dir).feeds["crm_cust_info"])


def customer_retention_value(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF, horizon: int = 36) -> DataFrame:
    """Value still expected of each customer from the pooled retention curve."""
    return CU.customer_retention_value(_wh(spark, source_dir, as_of).fact_sales, as_of, horizon)


def keep_dimension_keys(spark: SparkSession, source_dir: str, load_date: dt.date = AS_OF) -> DataFrame:
    """Give new customers and products lasting keys; all keys given by this and earlier loads."""
    feeds = _wh(spark, source_dir).feeds
    return KS.keep_dimension_keys(feeds["crm_cust_info"], feeds["crm_prd_info"], warehouse_root(spark), load_date)


def daily_order_backlog(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Order lines waiting to be shipped, and overdue ones, at the end of each day."""
    return OR.daily_order_backlog(_wh(spark, source_dir, as_of).sales, as_of)


def gross_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly margin per category at the cost valid when each sale was made."""
    wh = _wh(spark, source_dir)
    return OR.gross_margin_by_category(wh.sales, wh.products, wh.categories)


def customer_month_snapshot(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Orders, sales, recency and segment to date of every customer at each month's end."""
    return OR.customer_month_snapshot(_wh(spark, source_dir, as_of).fact_sales, as_of)


# ------------------------------------------------------------ predictions

#: Leaves half a year of orders after it to judge the predictions by.
PREDICTION_DATE = dt.date(2025, 7, 1)


def customer_reorder_scores(spark: SparkSession, source_dir: str, as_of: dt.date = PREDICTION_DATE) -> DataFrame:
    """Chance of each customer to order again within six months from ``as_of``."""
    return PR.reorder_scores(_wh(spark, source_dir).fact_sales, as_of)


def product_recommendations(spark: SparkSession, source_dir: str, as_of: dt.date = PREDICTION_DATE, n: int = 5) -> DataFrame:
    """Products that each customer hasn't bought before ``as_of`` but is likely to."""
    return PR.recommendations(_wh(spark, source_dir).fact_sales, as_of, n)
