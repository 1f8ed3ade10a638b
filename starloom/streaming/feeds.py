"""Streaming versions of the cleansing jobs.

Progress lives in each query's checkpoint folder, so a stopped job resumes
where it left off: files already committed are not read again and nothing
is lost.  Sinks are either Spark's exactly-once file sink or a changelog
written per micro-batch id (a replayed batch overwrites its own folder),
and the current state is read back by keeping each key's latest change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import columns as C
from starloom.plans import silver as S
from starloom.sources.feeds import FEED_SCHEMAS
from starloom.sources.tables import full_refresh, has_table, read_table


def read_feed_stream(spark: SparkSession, folder: str, feed: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, or a single file, as a stream
    with the feed's declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def files_of(spark: SparkSession, source: str) -> DataFrame:
    """Path, size and change time of a feed's files."""
    meta = F.col("_metadata")
    return spark.read.parquet(source).select(
        meta["file_path"].alias("path"), meta["file_size"].alias("size"),
        meta["file_modification_time"].alias("changed")).distinct()


def remember(files: DataFrame, run_id: str, root: str, name: str) -> None:
    full_refresh(files.withColumn("run_id", F.lit(run_id)), root, "stream_files", name)


def unchanged_run(spark: SparkSession, files: DataFrame, root: str, name: str) -> str | None:
    """The last run's id if all files it read are still as they were."""
    if not has_table(spark, root, "stream_files", name):
        return None
    before = read_table(spark, root, "stream_files", name)
    gone = before.join(files, ["path", "size", "changed"], "left_anti")
    last = before.select("run_id").first()
    return last["run_id"] if last and gone.isEmpty() else None


def run_to_end(query: StreamingQuery) -> None:
    """Run to the end of the available input (availableNow trigger)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ clean sales

def start_clean_sales(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Cleanse each order line as it arrives and append it to a Parquet
    sink (exactly once through the file sink's commit log)."""
    cleaned = S.cleanse_sales_lines(stream)
    return (cleaned.writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_clean_sales(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the cleansing stream over everything available; return the sink."""
    stream = read_feed_stream(spark, source, "crm_sales_details", max_files_per_trigger)
    run_to_end(start_clean_sales(stream, sink, checkpoint))
    return spark.read.parquet(sink)


# -------------------------------------------------------- changelog sinks

def _changelog_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting this batch's own folder makes a replayed batch
        # idempotent.
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def latest_changes(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current state from a changelog: each key's row from its latest batch.

    ``max`` over a struct led by the batch id is a map-side combined
    aggregate, so a key updated in every batch costs no more than others.
    """
    log = spark.read.parquet(sink)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])


# --------------------------------------------------------- monthly sales

def start_monthly_sales(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep per-(month, customer) running totals in the state store and
    write each batch's changed totals to a changelog.  No watermark: late
    lines always count in their own month."""
    cleaned = S.cleanse_sales_lines(stream).where(F.col("sls_order_dt").isNotNull())
    totals = (cleaned.groupBy(C.month_start("sls_order_dt").alias("month"),
                              F.col("sls_cust_id").alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("sls_sales").alias("total_sales"),
                   F.sum("sls_quantity").alias("total_quantity")))
    return (totals.writeStream.outputMode("update")
            .foreachBatch(_changelog_writer(sink))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def monthly_sales_from_changelog(spark: SparkSession, sink: str) -> DataFrame:
    """Month totals from the per-(month, customer) changelog."""
    state = latest_changes(spark, sink, ["month", "customer_id"])
    return (state.groupBy("month").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("total_sales").cast("long").alias("total_sales"),
        F.sum("total_quantity").cast("long").alias("total_quantity"),
        F.count("customer_id").alias("customers"))
        .orderBy("month"))


def stream_monthly_sales(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_feed_stream(spark, source, "crm_sales_details", max_files_per_trigger)
    run_to_end(start_monthly_sales(stream, sink, checkpoint))
    # The merged totals are a table of their own, next to the change log.
    return full_refresh(monthly_sales_from_changelog(spark, sink), sink + "_tables", "streams",
                        "monthly_sales").orderBy("month")


# ------------------------------------------------------- customer upsert

UPSERT_ORDER = ["cst_create_date", "cst_key", "cst_firstname", "cst_lastname",
                "cst_marital_status", "cst_gndr"]


def start_customer_upsert(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the winning raw record per customer id in the state store (a
    later date wins, a date beats NULL, ties by the raw columns) and write
    changed winners to a changelog."""
    winners = (stream.where(F.col("cst_id").isNotNull()).groupBy("cst_id")
               .agg(F.max(F.struct(*[F.col(c) for c in UPSERT_ORDER])).alias("_w"))
               .select("cst_id", *[F.col(f"_w.{c}").alias(c) for c in UPSERT_ORDER]))
    return (winners.writeStream.outputMode("update")
            .foreachBatch(_changelog_writer(sink))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def customers_from_changelog(spark: SparkSession, sink: str) -> DataFrame:
    """The cleansed customer table from the upsert changelog."""
    state = latest_changes(spark, sink, ["cst_id"])
    return S.decode_customer(state).select(*S.CUSTOMER_COLUMNS)


def stream_customer_upsert(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_feed_stream(spark, source, "crm_cust_info", max_files_per_trigger)
    run_to_end(start_customer_upsert(stream, sink, checkpoint))
    return full_refresh(customers_from_changelog(spark, sink), sink + "_tables", "streams",
                        "current_customers")
