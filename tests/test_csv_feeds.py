"""Typed, positional CSV reads of the feeds (all rows made up)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from starloom.sources.feeds import FEED_SCHEMAS, read_feed


def write(folder: str, text: str, newline: str = "\n") -> str:
    path = os.path.join(folder, "feed.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))
    return path


def test_crlf_and_padding_kept(spark, scratch_dir):
    path = write(scratch_dir, "cid,cntry\nCU-1, US \nCU-2,\n", newline="\r\n")
    rows = [tuple(r) for r in read_feed(spark, path, FEED_SCHEMAS["erp_loc_a101"], "csv")
            .collect()]
    assert rows == [("CU-1", " US "), ("CU-2", None)]


def test_header_only_gives_no_rows(spark, scratch_dir):
    path = write(scratch_dir, "cid,bdate,gen\n")
    assert read_feed(spark, path, FEED_SCHEMAS["erp_cust_az12"], "csv").count() == 0


def test_types_bind_by_position(spark, scratch_dir):
    path = write(scratch_dir, "a,b,c\nNASCU1,1990-02-03,F\n")
    row = read_feed(spark, path, FEED_SCHEMAS["erp_cust_az12"], "csv").first()
    assert tuple(row) == ("NASCU1", dt.date(1990, 2, 3), "F")


@pytest.mark.parametrize("text", [
    "cid,bdate,gen\nCU1,not-a-date,F\n",
    "prd_id,prd_key,prd_name,prd_cost,prd_line,prd_start_dt,prd_end_dt\nx1,K,N,1,M,,\n",
])
def test_malformed_field_fails(spark, scratch_dir, text):
    schema = FEED_SCHEMAS["erp_cust_az12" if text.startswith("cid") else "crm_prd_info"]
    path = write(scratch_dir, text)
    with pytest.raises(Exception):
        read_feed(spark, path, schema, "csv").collect()


def test_quoted_text_survives(spark, scratch_dir):
    """Commas, quotes and line breaks in quoted text; quoted empty text is NULL."""
    path = write(scratch_dir, 'cid,cntry\n"CU,1"," ""US"" "\nCU2,"two\nlines"\n"",5" pipe\n')
    rows = [tuple(r) for r in read_feed(spark, path, FEED_SCHEMAS["erp_loc_a101"], "csv").collect()]
    assert rows == [("CU,1", ' "US" '), ("CU2", "two\nlines"), (None, '5" pipe')]


@pytest.mark.parametrize("cost,fits", [("12.50", True), ("12.500", True), ("12.345", False), ("123456789.00", False)])
def test_decimals_must_fit(spark, scratch_dir, cost, fits):
    path = write(scratch_dir, f"id,key,name,cost,line,start,end\n1,K,N,{cost},M,,\n")
    df = read_feed(spark, path, FEED_SCHEMAS["crm_prd_info"], "csv")
    if fits:
        assert df.first()["prd_cost"] == Decimal("12.50")
    else:
        with pytest.raises(Exception):
            df.collect()
