"""Streaming jobs: any batch split and restarts give the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import silver as S
from starloom.sources.feeds import FEED_SCHEMAS, read_feed
from starloom.streaming import feeds as ST
from tests.compare import normalize


def _slices(spark, folder: str, feed: str, parts: int, out: str) -> list[str]:
    """Write the feed as ``parts`` files (one per slice) under ``out``;
    return the written file names in order."""
    df = read_feed(spark, f"{folder}/{feed}.parquet", FEED_SCHEMAS[feed])
    sliced = df.withColumn("_s", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    staging = out + "-staging"
    sliced.write.partitionBy("_s").parquet(staging)
    names = []
    for i in range(parts):
        part_dir = f"{staging}/_s={i}"
        for f in sorted(os.listdir(part_dir)):
            if f.endswith(".parquet"):
                names.append((f"{part_dir}/{f}", f"slice{i:02d}-{f}"))
    return names


def _publish(files, target: str) -> None:
    os.makedirs(target, exist_ok=True)
    for src, name in files:
        with open(src, "rb") as a, open(os.path.join(target, name), "wb") as b:
            b.write(a.read())


@pytest.fixture()
def sales_slices(spark, data_dir, scratch_dir):
    files = _slices(spark, f"{data_dir}/odd", "crm_sales_details", 4,
                    os.path.join(scratch_dir, "sales"))
    return files


def test_clean_sales_stream_matches_batch_across_restarts(spark, data_dir, scratch_dir,
                                                          sales_slices):
    incoming = os.path.join(scratch_dir, "incoming")
    sink, cp = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "cp")
    half = len(sales_slices) // 2
    _publish(sales_slices[:half], incoming)
    ST.stream_clean_sales(spark, incoming, sink, cp, max_files_per_trigger=1)
    # Restart with nothing new: nothing is repeated.
    ST.stream_clean_sales(spark, incoming, sink, cp, max_files_per_trigger=1)
    _publish(sales_slices[half:], incoming)
    got = ST.stream_clean_sales(spark, incoming, sink, cp, max_files_per_trigger=1)
    raw = read_feed(spark, f"{data_dir}/odd/crm_sales_details.parquet",
                    FEED_SCHEMAS["crm_sales_details"])
    expected = S.clean_sales(raw)
    assert got.columns == expected.columns
    assert normalize(got.collect()) == normalize(expected.collect())


def test_monthly_sales_stream(spark, data_dir, scratch_dir, sales_slices):
    incoming = os.path.join(scratch_dir, "incoming")
    sink, cp = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "cp")
    _publish(sales_slices[:1], incoming)
    ST.stream_monthly_sales(spark, incoming, sink, cp, max_files_per_trigger=1)
    _publish(sales_slices[1:], incoming)
    got = ST.stream_monthly_sales(spark, incoming, sink, cp, max_files_per_trigger=2)
    raw = read_feed(spark, f"{data_dir}/odd/crm_sales_details.parquet",
                    FEED_SCHEMAS["crm_sales_details"])
    clean = S.clean_sales(raw).where(F.col("sls_order_dt").isNotNull())
    expected = (clean.groupBy(F.trunc("sls_order_dt", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum("sls_sales").cast("long").alias("total_sales"),
                     F.sum("sls_quantity").cast("long").alias("total_quantity"),
                     F.countDistinct("sls_cust_id").alias("customers")))
    assert normalize(got.collect()) == normalize(expected.collect())


def test_customer_upsert_stream(spark, data_dir, scratch_dir):
    files = _slices(spark, f"{data_dir}/odd", "crm_cust_info", 3,
                    os.path.join(scratch_dir, "cust"))
    incoming = os.path.join(scratch_dir, "incoming")
    sink, cp = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "cp")
    for f in files:
        _publish([f], incoming)
        got = ST.stream_customer_upsert(spark, incoming, sink, cp, max_files_per_trigger=1)
    raw = read_feed(spark, f"{data_dir}/odd/crm_cust_info.parquet", FEED_SCHEMAS["crm_cust_info"])
    expected = S.clean_customers(raw)
    assert got.columns == expected.columns
    assert normalize(got.collect()) == normalize(expected.collect())


def test_stream_jobs_read_feeds_delivered_as_folders(spark, data_dir, scratch_dir):
    """Part files are all read; a replaced feed is read anew, an unchanged one isn't repeated."""
    for feed in ("crm_sales_details", "crm_cust_info"):
        whole = read_feed(spark, f"{data_dir}/sf0.001/{feed}.parquet", FEED_SCHEMAS[feed])
        whole.limit(50).repartition(2).write.parquet(f"{scratch_dir}/{feed}.parquet")
    assert jobs.stream_clean_sales(spark, scratch_dir).count() == 50
    for feed in ("crm_sales_details", "crm_cust_info"):
        whole = read_feed(spark, f"{data_dir}/sf0.001/{feed}.parquet", FEED_SCHEMAS[feed])
        whole.repartition(3).write.mode("overwrite").parquet(f"{scratch_dir}/{feed}.parquet")
    for _ in range(2):
        for name, feed, batch in (("stream_clean_sales", "crm_sales_details", S.clean_sales),
                                  ("stream_customer_upsert", "crm_cust_info", S.clean_customers)):
            expected = batch(read_feed(spark, f"{scratch_dir}/{feed}.parquet", FEED_SCHEMAS[feed]))
            got = getattr(jobs, name)(spark, scratch_dir)
            assert normalize(got.collect()) == normalize(expected.collect())


def test_stream_job_reads_a_single_file(spark, data_dir):
    expected = jobs.clean_sales(spark, f"{data_dir}/sf0.001").count()
    assert jobs.stream_clean_sales(spark, f"{data_dir}/sf0.001").count() == expected
