"""Boundary cases of the column functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import columns as C
from starloom.plans import silver as S


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_compact_date(spark):
    values = ["20230228", "20230228  ", "0", "00000000", "2023021", "202302281",
              "20230230", "abcdefgh", " 20230228", None, "20240229", "20230229"]
    got = one_col(spark, values, "string", C.parse_compact_date)
    assert got == [dt.date(2023, 2, 28), dt.date(2023, 2, 28), None, None, None, None,
                   None, None, None, None, dt.date(2024, 2, 29), None]


def test_int_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (5, 0), (None, 1)], "a long, b long")
    assert [r[0] for r in df.select(C.int_div("a", "b")).collect()] == [3, -3, -3, None, None]


def test_months_diff_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 31), dt.date(2023, 2, 1)),
                                (dt.date(2022, 12, 31), dt.date(2024, 1, 1)),
                                (dt.date(2023, 5, 1), dt.date(2023, 5, 31))], "a date, b date")
    assert [r[0] for r in df.select(C.months_diff("a", "b")).collect()] == [1, 13, 0]


def test_strip_prefix(spark):
    got = one_col(spark, ["nasCU1", "NASNASCU1", "CUNAS1", "NA", None], "string",
                  lambda c: C.strip_prefix(c, "NAS"))
    assert got == ["CU1", "NASCU1", "CUNAS1", "NA", None]


def test_percent_text(spark):
    df = spark.createDataFrame([(8100, 8222), (115, 8222), (1, 1), (0, 5), (None, 5), (5, 0),
                                (1, 8), (-1, 8), (1, 3)], "p long, w long")
    got = [r[0] for r in df.select(C.percent_text("p", "w")).collect()]
    assert got == ["98.52%", "1.4%", "100%", "0%", "%", None, "12.5%", "-12.5%", "33.33%"]


def test_round_half_away_is_exact(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(C.round_half_away_ratio("a", "b", 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), Decimal("0.67")]


def test_decode_and_aliases(spark):
    got = one_col(spark, [" s ", "M", "m ", "x", "", None], "string",
                  lambda c: C.decode(c, S.MARITAL_STATUS, "Unknown"))
    assert got == ["Single", "Married", "Married", "Unknown", "Unknown", "Unknown"]
    got = one_col(spark, ["DE", " usa ", "Us", "  ", None, " France "], "string",
                  lambda c: C.normalize_aliases(c, S.COUNTRY_ALIASES))
    assert got == ["Germany", "United States", "United States", "n/a", "n/a", "France"]


def test_cost_band_edges(spark):
    from starloom.plans.analytics import cost_band
    got = one_col(spark, [Decimal(x) for x in ["100", "100.01", "500", "500.01", "1000",
                                               "1000.01", "-5"]], "decimal(10,2)", cost_band)
    assert got == ["Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000",
                   "Below 100"]


def test_reconcile_reads_raw_inputs(spark):
    from starloom.operators.cleanse import reconcile_amounts
    df = spark.createDataFrame(
        [(-50, 2, Decimal("-20")), (None, 3, Decimal("3000")), (101, 3, None), (10, 0, None),
         (30, 3, Decimal("9.99")), (None, None, None), (7, None, Decimal("0"))],
        "a int, q int, p decimal(10,2)")
    got = [tuple(r) for r in reconcile_amounts(df, "a", "q", "p").collect()]
    assert got == [(40, 2, Decimal("-25.00")), (9000, 3, Decimal("3000.00")),
                   (101, 3, Decimal("33.00")), (10, 0, None), (29, 3, Decimal("9.99")),
                   (None, None, None), (7, None, None)]
