"""The star schema: customer and product dimensions and the sales fact.

Surrogate keys are dense 1..N in a documented sort order and are assigned
after the joins, so they shift when the data changes (as in any full
rebuild).  Keys are numbered with a distributed global ordering rather
than one ordered partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.operators import joins as J
from starloom.operators.keys import asc, global_row_number

MISSING_GENDER = ("Unknown", "n/a")

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name",
                        "last_name", "country", "marital_status", "gender", "create_date",
                        "birthdate"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_number", "product_name",
                       "category_id", "category", "subcategory", "maintenance", "cost",
                       "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]
#: Columns whose hash deals the lines of a hot key to tasks.  The fact keeps
#: them, so no other column is shuffled for their sake.
SALT_SOURCE = ("sls_ord_num", "sls_order_dt", "sls_sales", "sls_quantity", "sls_price")


def prefer_master(master: str, fallback: str, missing=MISSING_GENDER,
                  default: str = "n/a"):
    """The master value unless it is a 'missing' label, then the fallback,
    then ``default``."""
    m = F.col(master)
    return F.when(m.isNotNull() & ~m.isin(*missing), m).otherwise(
        F.coalesce(F.col(fallback), F.lit(default)))


def current_versions(df: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    """Open-ended versions (derived end is NULL), including those that start
    in the future."""
    return df.where(F.col(end).isNull())


def build_dim_customers(customers: DataFrame, demographics: DataFrame,
                        locations: DataFrame, missing=MISSING_GENDER) -> DataFrame:
    """Cleansed CRM customers enriched with ERP birth date, gender, country.

    Both ERP feeds join on the customer number ignoring case and trailing
    spaces; each matching ERP row gives its own output row.  Keys follow
    (customer_id, country, gender, birthdate), NULLs first.
    """
    c = customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname",
                         "cst_marital_status", "cst_gndr", "cst_create_date",
                         C.norm_key("cst_key").alias("_k"))
    d = demographics.select(C.norm_key("cid").alias("_dk"), "bdate", "gen")
    loc = locations.select(C.norm_key("cid").alias("_lk"), "cntry")
    joined = (c.join(d, c["_k"] == d["_dk"], "left")
              .join(loc, c["_k"] == loc["_lk"], "left"))
    shaped = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_master("cst_gndr", "gen", missing).alias("gender"),
        F.col("cst_create_date").alias("create_date"),
        F.col("bdate").alias("birthdate"))
    keyed, _ = global_row_number(
        shaped, [asc("customer_id"), asc("country"), asc("gender"), asc("birthdate"),
                 asc("first_name"), asc("last_name"), asc("marital_status"),
                 asc("create_date"), asc("customer_number")], "customer_key")
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (derived end is NULL, even if they start in
    the future) with their category; keys follow (start_date,
    product_number, product_id, category, subcategory, maintenance)."""
    current = current_versions(products)
    cats = J.maybe_broadcast(categories.select("id", "cat", "subcat", "maintenance"))
    joined = current.join(cats, current["cat_id"] == cats["id"], "left")
    shaped = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_name").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))
    keyed, _ = global_row_number(
        shaped, [asc("start_date"), asc("product_number"), asc("product_id"),
                 asc("category"), asc("subcategory"), asc("maintenance"),
                 asc("product_name"), asc("category_id"), asc("cost"),
                 asc("product_line")], "product_key")
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def build_fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
                     broadcast_bytes: int = J.BROADCAST_MAX_BYTES,
                     rows_per_task: int = J.ROWS_PER_TASK) -> DataFrame:
    """Cleansed order lines with surrogate keys of the current product and
    the customer.

    Left joins keep every sale; a product number with several current rows,
    or a customer with several dimension rows, repeats the sale.  See
    ``joins.dimension_join`` for how each dimension is joined at scale.
    """
    s = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                     "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
                     C.norm_key("sls_prd_key").alias("_pk"))
    pdim = products.select(F.col("product_key"), C.norm_key("product_number").alias("_pn"))
    cdim = customers.select("customer_key", F.col("customer_id").alias("_cid"))
    with_product = J.dimension_join(s, pdim, "_pk", "_pn", SALT_SOURCE, s, broadcast_bytes, rows_per_task)
    joined = J.dimension_join(with_product, cdim, "sls_cust_id", "_cid", SALT_SOURCE, s, broadcast_bytes, rows_per_task)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))


def product_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its validity range and category."""
    cats = J.maybe_broadcast(categories.select("id", "cat", "subcat"))
    joined = products.join(cats, products["cat_id"] == cats["id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_name").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"))
