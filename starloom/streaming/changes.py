"""Keep a stored table of current order lines up to date from the change feed.

Each batch is merged into the table by order line: the record with the greatest
delivery number wins, whatever order records are read in.  Cancelled lines stay
in the table as marks, so an older record that is read later revives nothing.
Merging a batch twice changes nothing, so a restart is safe at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.screening import accepted_deliveries
from starloom.sources.feeds import DELIVERY_SCHEMA
from starloom.sources.tables import has_table, read_table, replace_parts
from starloom.streaming.feeds import run_to_end

KEYS = ["sls_ord_num", "sls_line_num"]
VALUES = ["dlv_seq", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
          "sls_sales", "sls_quantity", "sls_price"]
LAYER, TABLE = "changes", "order_lines"


def _order_range():
    """Part of the table that an order belongs to.  Order numbers ascend, so recent
    orders share their length and first characters, and a batch touches few parts."""
    first = F.regexp_replace(F.left("sls_ord_num", F.lit(4)), "[^A-Za-z0-9]", "_")
    return F.concat(F.char_length("sls_ord_num").cast("string"), F.lit("_"), first)


def latest_records(records: DataFrame) -> DataFrame:
    """The record with the greatest delivery number of each order line."""
    rest = ["dlv_seq", "dlv_deleted", *VALUES[1:]]
    latest = records.groupBy(*KEYS).agg(F.max(F.struct(*rest)).alias("latest"))
    return latest.select(*KEYS, *[F.col("latest")[c].alias(c) for c in rest])


def merge_changes(batch: DataFrame, root: str) -> None:
    """Merge records of the change feed into the stored table; rewrite only the parts they touch."""
    new = latest_records(accepted_deliveries(batch)).persist()
    parts = [r[0] for r in new.select(_order_range()).distinct().collect()]
    if parts or not has_table(batch.sparkSession, root, LAYER, TABLE):
        merged = new
        if has_table(batch.sparkSession, root, LAYER, TABLE):
            merged = latest_records(read_table(batch.sparkSession, root, LAYER, TABLE, parts).unionByName(new))
        replace_parts(merged, root, LAYER, TABLE, _order_range(), parts)
    new.unpersist()


def start_sales_changes(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(lambda batch, _: merge_changes(batch, root))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def order_line_changes(spark: SparkSession, root: str) -> DataFrame:
    """The stored table: the latest record of every line, with ``dlv_deleted`` true for cancelled ones."""
    return read_table(spark, root, LAYER, TABLE)


def current_lines(changes: DataFrame) -> DataFrame:
    """The lines that are not cancelled."""
    return changes.where(~F.coalesce("dlv_deleted", F.lit(False))).select(*KEYS, *VALUES)


def merge_available(spark: SparkSession, source: str, root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge everything available of the change feed; return the stored table."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_to_end(start_sales_changes(reader.parquet(source), root, checkpoint))
    if not has_table(spark, root, LAYER, TABLE):  # nothing was delivered yet
        merge_changes(spark.createDataFrame([], DELIVERY_SCHEMA), root)
    return order_line_changes(spark, root)


def stream_sales_changes(spark: SparkSession, source: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge everything available of the change feed; return the current lines."""
    return current_lines(merge_available(spark, source, root, checkpoint, max_files_per_trigger))
