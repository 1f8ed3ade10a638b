"""Tell order lines that don't fit the sales table from those that do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.plans import silver as S
from starloom.sources.feeds import DEFAULT_MAX_LENGTH

INT_MIN, INT_MAX = -2_147_483_648, 2_147_483_647
#: First whole number that a decimal(10,2) can't hold.
PRICE_LIMIT = 100_000_000

REJECTED_COLUMNS = ["feed", "dlv_seq", "order_number", "product_number", "sales", "quantity", "price", "reason"]


def rejection_reasons() -> Column:
    """Why an order line doesn't fit the sales table; empty if it does.

    The amount and the price are those that cleansing derives, here without
    the limits of their columns.  An unreadable order date is no reason.
    """
    amount, quantity, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    product = quantity * F.abs(price)  # cut to a whole number it must lie within the integers
    unit = F.when(price > 0, F.lit(None).cast("long")).otherwise(C.int_div(amount, quantity))
    too_long = [F.char_length(c) > DEFAULT_MAX_LENGTH for c in ("sls_ord_num", "sls_prd_key", "sls_order_dt")]
    rules = {
        "missing_key": F.col("sls_ord_num").isNull() | F.col("sls_prd_key").isNull(),
        "text_too_long": F.exists(F.array(*too_long), lambda long: F.coalesce(long, F.lit(False))),
        "amount_out_of_range": (product >= INT_MAX + 1) | (product <= INT_MIN - 1),
        "price_out_of_range": F.abs(unit) >= PRICE_LIMIT,
    }
    return F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for reason, broken in rules.items()]))


def delivery_reasons() -> Column:
    """As ``rejection_reasons`` for the change feed: a cancellation always fits."""
    return F.when(F.coalesce("dlv_deleted", F.lit(False)), F.array().cast("array<string>")).otherwise(rejection_reasons())


def rejected_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per line that doesn't fit and reason, for the full feed and the change feed."""
    def of(feed: str, df: DataFrame, seq: Column, reasons: Column) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"), seq.alias("dlv_seq"), F.col("sls_ord_num").alias("order_number"),
            F.col("sls_prd_key").alias("product_number"), F.col("sls_sales").alias("sales"),
            F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"), F.explode(reasons).alias("reason"))

    return of("full", lines, F.lit(None).cast("long"), rejection_reasons()).union(
        of("changes", deliveries, F.col("dlv_seq"), delivery_reasons()))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Cleansed lines of the full feed that fit the sales table."""
    return S.cleanse_sales_lines(lines.where(F.size(rejection_reasons()) == 0))


def accepted_deliveries(deliveries: DataFrame) -> DataFrame:
    """Cleansed records of the change feed that fit the sales table, cancellations included."""
    return S.repair_sales_lines(deliveries.where(F.size(delivery_reasons()) == 0))
