"""A lazily built warehouse over one set of raw feeds.

Each layer is built on first use and reused by later queries in the same
program: silver tables are cheap projections, while the keyed dimensions are
stored once per version of the feeds and read back by every later query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import __version__
from starloom.plans import silver as S
from starloom.plans import star
from starloom.session import warehouse_root
from starloom.sources.feeds import FEED_NAMES, feed_path, read_feeds
from starloom.sources.tables import has_table, read_table, write_version

# Reporting date of the bundled feeds (order dates run to the end of 2025).
DEFAULT_AS_OF = dt.date(2026, 1, 1)
DEFAULT_LOADED_AT = dt.datetime(2026, 1, 1, 0, 0, 0)


class Warehouse:
    """Silver tables, star schema and the parameters queries share."""

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame],
                 as_of: dt.date = DEFAULT_AS_OF,
                 loaded_at: dt.datetime = DEFAULT_LOADED_AT,
                 dimension_files: list[str] | None = None):
        self.dimension_files = dimension_files
        self.spark = spark
        self.feeds = feeds
        self.as_of = as_of
        self.loaded_at = loaded_at

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet",
                 **kwargs) -> "Warehouse":
        """Build everything from raw feeds in ``source_dir``."""
        files = [feed_path(source_dir, name, fmt) for name in FEED_NAMES if name != "crm_sales_details"]
        return cls(spark, read_feeds(spark, source_dir, fmt), dimension_files=files, **kwargs)

    @classmethod
    def from_gold(cls, spark: SparkSession, root: str, **kwargs) -> "Warehouse":
        """Query a star already materialised under ``root`` (see
        ``publish_gold``) instead of rebuilding it: the dimensions and the
        fact are read from their stored tables, the cleansed tables from the
        silver layer."""
        silver = {n: read_table(spark, root, "silver", n).drop("dwh_create_date")
                  for n in FEED_NAMES}
        wh = cls(spark, {}, **kwargs)
        wh.__dict__.update({
            "customers": silver["crm_cust_info"],
            "products": silver["crm_prd_info"],
            "sales": silver["crm_sales_details"],
            "demographics": silver["erp_cust_az12"],
            "locations": silver["erp_loc_a101"],
            "categories": silver["erp_px_cat_g1v2"],
        })
        for name in ("dim_customers", "dim_products", "fact_sales"):
            wh.__dict__[name] = read_table(spark, root, "gold", name)
        return wh

    # silver (no audit column: analytics never read it)
    @cached_property
    def customers(self) -> DataFrame:
        return S.clean_customers(self.feeds["crm_cust_info"])

    @cached_property
    def products(self) -> DataFrame:
        return S.clean_products(self.feeds["crm_prd_info"])

    @cached_property
    def sales(self) -> DataFrame:
        return S.clean_sales(self.feeds["crm_sales_details"])

    @cached_property
    def demographics(self) -> DataFrame:
        return S.clean_demographics(self.feeds["erp_cust_az12"], self.as_of)

    @cached_property
    def locations(self) -> DataFrame:
        return S.clean_locations(self.feeds["erp_loc_a101"])

    @cached_property
    def categories(self) -> DataFrame:
        return S.clean_categories(self.feeds["erp_px_cat_g1v2"])

    # gold
    @cached_property
    def _feed_version(self) -> str:
        """Changes with any file that the dimensions are built from, the
        reporting date and the release of this package."""
        files = self.spark.read.format("binaryFile").load(self.dimension_files)
        found = files.agg(F.count("path").alias("n"), F.hex(F.bit_xor(F.xxhash64(
            "path", "length", "modificationTime"))).alias("hash")).first()
        return f"{found['hash']}_{found['n']}_{self.as_of:%Y%m%d}_{__version__}".replace(".", "_")

    def _stored_dimension(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The dimension as stored for these feeds, built first if it is missing."""
        if not self.dimension_files:
            return build()
        root, layer = warehouse_root(self.spark), f"dimensions/{self._feed_version}"
        if not has_table(self.spark, root, layer, name):
            write_version(build(), root, layer, name)
        return read_table(self.spark, root, layer, name)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._stored_dimension("customers", lambda: star.build_dim_customers(
            self.customers, self.demographics, self.locations))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._stored_dimension("products", lambda: star.build_dim_products(
            self.products, self.categories))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.build_fact_sales(self.sales, self.dim_products, self.dim_customers)
