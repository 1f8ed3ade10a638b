"""Tasks take small portions of the feeds, however large these are."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.sources.feeds import FEED_SCHEMAS, read_feed


def test_tasks_grow_with_the_feed(spark, scratch_dir):
    # Made-up customers in many files; a file counts as 4 MB at least.
    feed = spark.range(4000).select(F.col("id").cast("string").alias("cid"), F.lit("DE").alias("cntry"))
    feed.repartition(80).write.parquet(f"{scratch_dir}/feed")
    own = spark.newSession()
    assert read_feed(own, f"{scratch_dir}/feed", FEED_SCHEMAS["erp_loc_a101"]).rdd.getNumPartitions() >= 20


def test_a_size_set_by_the_session_stays(spark, scratch_dir):
    spark.range(1).selectExpr("'1' AS cid", "'DE' AS cntry").write.parquet(f"{scratch_dir}/feed")
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    read_feed(own, f"{scratch_dir}/feed", FEED_SCHEMAS["erp_loc_a101"])
    assert own.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
