"""The command-line runner lists every job and writes a result."""

from __future__ import annotations

import os

from starloom.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = set(available_jobs())
    assert {"sales_by_year", "customer_report", "refresh_warehouse",
            "stream_clean_sales"} <= names
    assert len(names) >= 81


def test_writes_parquet(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "by_year")
    main(["sales_by_year", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0
