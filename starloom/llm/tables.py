"""Shared steps of the corpus operators: row keys, words and stored tables.

Document operators take any table with a document id and a text column.
They keep each input row whole in a struct column ``row``, so further input
columns pass through whatever their names are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

ROW_GROUP_BYTES = 16 << 20
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``row`` (all input columns), ``id`` and ``tag``.

    ``id`` and ``tag`` name a document by its id and text alone, so a task
    that runs again after a lost executor derives the same key.  Rows that
    repeat both share a key and get the same decision.  A document without
    an id is named by its text.
    """
    row = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[text_col]
    return row.select(
        "row",
        F.coalesce(F.col("row")[id_col].cast("long"), F.xxhash64(text)).alias("id"),
        F.hash(text).alias("tag"))


def utf8(column: Column | str) -> Column:
    """Text as UTF-8 bytes: ``bytes.split`` and ``bytes.lower`` then treat
    exactly the ASCII blanks and letters, which ``str`` methods do not."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def stored(df: DataFrame, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    A task holds a row group in memory while it writes it, so these are kept small.
    Where rows take megabytes, ``group_rows`` bounds their number in a group too, as
    sizes are only checked every hundred rows.

    The table cuts the lineage and outlives lost executors.  The folder stays
    until the cluster clears its checkpoint folder, as the returned frame is
    read lazily.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    limits = {"parquet.block.size": ROW_GROUP_BYTES}
    if group_rows:
        limits["parquet.block.row.count.limit"] = group_rows
    df.write.options(**limits).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each table stored meanwhile as soon as it is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def bound_batches(spark: SparkSession) -> None:
    """Hand text to Python workers in batches of a few megabytes, unless the session sets a size.

    By default a batch has a number of rows instead, which long texts make large.
    """
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, "4m")
