"""Cleansed (silver) tables, each derived from exactly one raw feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.operators import cleanse as X

# Code lists: raw code (compared after trim and upper-casing) -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CUSTOMER_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "T": "Touring", "S": "Other Sales"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
# Country aliases (open list): other values are kept, trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                    "cst_marital_status", "cst_gndr", "cst_create_date"]
PRODUCT_COLUMNS = ["prd_id", "cat_id", "prd_key", "prd_name", "prd_cost", "prd_line",
                   "prd_start_dt", "prd_end_dt"]
SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                 "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def _stamp(df: DataFrame, loaded_at: dt.datetime | None) -> DataFrame:
    return df if loaded_at is None else X.stamp_load(df, loaded_at)


def decode_customer(df: DataFrame) -> DataFrame:
    """Row-level customer cleansing: trimmed names, decoded codes."""
    df = X.trim_columns(df, ["cst_firstname", "cst_lastname"])
    df = X.map_codes(df, "cst_marital_status", MARITAL_STATUS, "Unknown")
    return X.map_codes(df, "cst_gndr", CUSTOMER_GENDER, "Unknown")


def clean_customers(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Latest record per customer id, names trimmed, codes decoded.

    The newest ``cst_create_date`` wins (a NULL date loses to any date);
    ties go to the greatest raw (key, first name, last name, marital
    status, gender), compared by code point with NULL lowest.
    """
    raw = raw.select(*CUSTOMER_COLUMNS)
    latest = X.keep_latest(raw, ["cst_id"],
                           ["cst_create_date", "cst_key", "cst_firstname", "cst_lastname",
                            "cst_marital_status", "cst_gndr"])
    return _stamp(decode_customer(latest).select(*CUSTOMER_COLUMNS), loaded_at)


def clean_products(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Product versions with derived end dates, split key, filled cost,
    decoded line.  Versions are closed per raw, unsplit key (ordered by
    start date, NULL first, then id) before the key is split."""
    df = X.close_versions(raw, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"])
    df = X.split_key(df, "prd_key", 5, "cat_id", 7)
    df = X.fill_missing(df, {"prd_cost": 0})
    df = X.map_codes(df, "prd_line", PRODUCT_LINE, "n/a")
    return _stamp(df.select(*PRODUCT_COLUMNS), loaded_at)


def repair_sales_lines(raw: DataFrame) -> DataFrame:
    """Row-level sales cleansing: parse the order date, repair amounts; other columns stay.

    Narrow (no shuffle), so the same function serves batch and streaming.
    """
    df = X.parse_compact_dates(raw, ["sls_order_dt"])
    return X.reconcile_amounts(df, "sls_sales", "sls_quantity", "sls_price")


def cleanse_sales_lines(raw: DataFrame) -> DataFrame:
    return repair_sales_lines(raw).select(*SALES_COLUMNS)


def clean_sales(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    return _stamp(cleanse_sales_lines(raw), loaded_at)


def clean_demographics(raw: DataFrame, as_of: dt.date,
                       loaded_at: dt.datetime | None = None) -> DataFrame:
    """ERP demographics: ``NAS`` prefix removed, future birth dates nulled,
    gender decoded (anything unknown is ``n/a``)."""
    df = X.strip_key_prefix(raw, "cid", "NAS")
    df = X.null_future_dates(df, ["bdate"], as_of)
    df = X.map_codes(df, "gen", ERP_GENDER, "n/a")
    return _stamp(df.select("cid", "bdate", "gen"), loaded_at)


def clean_locations(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """ERP locations: separators removed from the id, country aliases named."""
    df = X.strip_key_separators(raw, "cid", "-")
    df = X.normalize_aliases(df, "cntry", COUNTRY_ALIASES, "n/a")
    return _stamp(df.select("cid", "cntry"), loaded_at)


def clean_categories(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """ERP categories: the four delivered columns, unchanged."""
    return _stamp(raw.select("id", "cat", "subcat", "maintenance"), loaded_at)


def clean_all(feeds: dict[str, DataFrame], as_of: dt.date,
              loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six cleansed tables, keyed by table name."""
    return {
        "crm_cust_info": clean_customers(feeds["crm_cust_info"], loaded_at),
        "crm_prd_info": clean_products(feeds["crm_prd_info"], loaded_at),
        "crm_sales_details": clean_sales(feeds["crm_sales_details"], loaded_at),
        "erp_cust_az12": clean_demographics(feeds["erp_cust_az12"], as_of, loaded_at),
        "erp_loc_a101": clean_locations(feeds["erp_loc_a101"], loaded_at),
        "erp_px_cat_g1v2": clean_categories(feeds["erp_px_cat_g1v2"], loaded_at),
    }
