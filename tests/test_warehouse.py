"""Load jobs: validation before writing, full refresh, reruns, gold names."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators.cleanse import reconcile_amounts, stamp_load
from starloom.sources.feeds import FEED_SCHEMAS, read_feed
from starloom.sources.tables import full_refresh, read_table
from tests.compare import normalize

AS_OF = dt.date(2026, 1, 1)
LOADED = dt.datetime(2026, 1, 1, 6, 30)


def _counts(df, key):
    return {r[key]: r["rows"] for r in df.collect()}


def test_validate_feeds_counts_long_strings(spark):
    from starloom.plans.quality import validate_feed
    schema = FEED_SCHEMAS["erp_cust_az12"]
    # Made-up rows: an over-long gender text and a missing id.
    df = spark.createDataFrame([("CU1", None, "x" * 11), (None, None, "Male"),
                                ("C" * 51, None, None)], schema)
    got = {(r["column_name"], r["rule"]): r["violations"]
           for r in validate_feed("erp_cust_az12", df).collect()}
    assert got == {("cid", "required"): 1, ("cid", "max_length"): 1,
                   ("gen", "max_length"): 1}


def test_unfinished_version_is_not_read(spark, scratch_dir):
    done = full_refresh(spark.range(3), scratch_dir, "layer", "numbers")
    assert done.count() == 3
    # Made-up leftovers of a run that stopped before it logged its version.
    spark.range(5).write.parquet(f"{scratch_dir}/layer/numbers/data/99999999999999999999-stopped")
    assert read_table(spark, scratch_dir, "layer", "numbers").count() == 3


def test_parquet_binds_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "erp_loc_a101.parquet")
    spark.createDataFrame([("DE", "CU-1")], "cntry string, cid string").write.parquet(path)
    assert read_feed(spark, path, FEED_SCHEMAS["erp_loc_a101"]).first().asDict() == {
        "cid": "CU-1", "cntry": "DE"}
    with pytest.raises(ValueError, match="bdate"):
        read_feed(spark, path, FEED_SCHEMAS["erp_cust_az12"])


def test_load_time_ignores_the_local_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamped = stamp_load(spark.range(1), LOADED).select(F.col("dwh_create_date").cast("string"))
        assert stamped.first()[0] == "2026-01-01 06:30:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_oversized_values_become_null(spark):
    # Made-up lines: an amount and a price beyond what their columns hold.
    lines = spark.createDataFrame([(None, 3000, Decimal("9999999.00")), (200_000_000, 1, None)],
                                  "amount int, quantity int, price decimal(10,2)")
    got = [tuple(r) for r in reconcile_amounts(lines, "amount", "quantity", "price").collect()]
    assert got == [(None, 3000, Decimal("9999999.00")), (200_000_000, 1, None)]
