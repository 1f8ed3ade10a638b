"""The six raw feeds: declared schemas, load contracts and readers.

Feeds bind to a declared schema, Parquet by name and text by position.  A feed
can arrive as Parquet (already typed) or as comma-separated text with one
header row; both land in the same typed columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import bound_tasks

DEC = T.DecimalType(10, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared raw feed layouts, in delivery order.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", T.LongType()), ("cst_key", T.StringType()),
        ("cst_firstname", T.StringType()), ("cst_lastname", T.StringType()),
        ("cst_marital_status", T.StringType()), ("cst_gndr", T.StringType()),
        ("cst_create_date", T.DateType())),
    "crm_prd_info": _schema(
        ("prd_id", T.LongType()), ("prd_key", T.StringType()),
        ("prd_name", T.StringType()), ("prd_cost", DEC),
        ("prd_line", T.StringType()), ("prd_start_dt", T.DateType()),
        ("prd_end_dt", T.DateType())),
    "crm_sales_details": _schema(
        ("sls_ord_num", T.StringType()), ("sls_prd_key", T.StringType()),
        ("sls_cust_id", T.LongType()), ("sls_order_dt", T.StringType()),
        ("sls_ship_dt", T.DateType()), ("sls_due_dt", T.DateType()),
        ("sls_sales", T.IntegerType()), ("sls_quantity", T.IntegerType()),
        ("sls_price", DEC)),
    "erp_cust_az12": _schema(
        ("cid", T.StringType()), ("bdate", T.DateType()), ("gen", T.StringType())),
    "erp_loc_a101": _schema(("cid", T.StringType()), ("cntry", T.StringType())),
    "erp_px_cat_g1v2": _schema(
        ("id", T.StringType()), ("cat", T.StringType()),
        ("subcat", T.StringType()), ("maintenance", T.StringType())),
}

FEED_NAMES = tuple(FEED_SCHEMAS)

# Change feed of order lines: every delivery of a line, numbered, with a mark for cancelled lines.
DELIVERIES = "crm_sales_deliveries"
DELIVERY_SCHEMA = T.StructType([
    *_schema(("dlv_seq", T.LongType()), ("dlv_loaded_at", T.TimestampNTZType()), ("dlv_deleted", T.BooleanType()),
             ("sls_ord_num", T.StringType()), ("sls_line_num", T.LongType())).fields,
    *FEED_SCHEMAS["crm_sales_details"].fields[1:]])

# Declared string lengths: 50 characters, except the two 10-character columns.
DEFAULT_MAX_LENGTH = 50
SHORT_COLUMNS = {"gen": 10, "maintenance": 10}

# Columns the raw layer declares NOT NULL.
REQUIRED_COLUMNS = {
    "crm_sales_details": ("sls_ord_num", "sls_prd_key"),
    "erp_cust_az12": ("cid",),
    "erp_loc_a101": ("cid",),
}


@dataclass(frozen=True)
class FeedContract:
    """What a stored table promises: required columns and string limits."""

    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)


def feed_contract(name: str, schema: T.StructType | None = None) -> FeedContract:
    schema = schema or FEED_SCHEMAS[name]
    lengths = {f.name: SHORT_COLUMNS.get(f.name, DEFAULT_MAX_LENGTH)
               for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return FeedContract(name, schema, REQUIRED_COLUMNS.get(name, ()), lengths)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind Parquet columns by name to the declared names and types.

    Parquet names its columns, so their order doesn't matter; a missing one
    fails the read and further ones are left out.  The casts pin the declared
    layout where a producer wrote a compatible type.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"feed lacks the columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # Decimals are read with more places than they may have, to see those that don't fit.
    wide = T.StructType([
        T.StructField(f.name, T.DecimalType(38, 10) if isinstance(f.dataType, T.DecimalType) else f.dataType)
        for f in schema.fields])
    df = (spark.read.schema(wide)
          .options(header=True, quote='"', escape='"', multiLine=True, mode="FAILFAST", columnPruning=False,
                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1,
                   dateFormat="yyyy-MM-dd", enableDateTimeParsingFallback=False, enforceSchema=True)
          .csv(path))

    def fitting(f: T.StructField) -> Column:
        value = F.col(f.name)
        if not isinstance(f.dataType, T.DecimalType):
            return value
        fits = value.isNull() | (value == value.try_cast(f.dataType))
        problem = F.concat(F.lit(f"{f.name} doesn't fit {f.dataType.simpleString()}: "), value.cast("string"))
        return F.when(F.coalesce(fits, F.lit(False)), value.try_cast(f.dataType)).otherwise(
            F.raise_error(problem)).alias(f.name)

    return df.select(*[fitting(f) for f in schema.fields])


def read_feed(spark: SparkSession, path: str, schema: T.StructType,
              fmt: str = "parquet") -> DataFrame:
    """Typed scan of one feed, a file or a folder of files.

    ``fmt='csv'`` reads comma-separated text from row 2 and binds fields by
    position.  Text may be quoted, and quoted text may hold commas, doubled
    quotes and line breaks; padding is kept and an empty field is NULL.  A line
    with too few or too many fields, or a value that doesn't fit its type, fails
    the read.  As text may run over lines, each file is read by one task: deliver
    large feeds as many files.
    """
    bound_tasks(spark)
    if fmt == "csv":
        return _read_csv(spark, path, schema)
    if fmt == "parquet":
        return conform(spark.read.parquet(path), schema)
    raise ValueError(f"unknown feed format {fmt!r}")


def feed_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    ext = "parquet" if fmt == "parquet" else "csv"
    return f"{source_dir.rstrip('/')}/{name}.{ext}"


def read_feeds(spark: SparkSession, source_dir: str,
               fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six feeds from one folder, keyed by feed name."""
    return {name: read_feed(spark, feed_path(source_dir, name, fmt), schema, fmt)
            for name, schema in FEED_SCHEMAS.items()}
